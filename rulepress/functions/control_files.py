"""Parse the two sync control files: the source's version file and our manifest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    replace,
    schema_of_variant,
    struct,
    when,
)

from rulepress.functions.delimited import delimiter_pattern
from rulepress.functions.text import trim_text

MANIFEST_KEYS = ("source_version", "last_sync_run")

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _second_row_pattern(sep: str) -> str:
    """Build a regex matching the header and the first field of the second row.

    The groups capture that field's opening quote, quoted content and unquoted content.
    """
    delimiter = delimiter_pattern(sep)
    unquoted = rf"[^{delimiter}\r\n]*+"
    field = rf'(?:"{_QUOTED_CONTENT}"?+)?+{unquoted}'
    header = rf"{field}(?:{delimiter}{field})*+(?>\r\n|\r|\n)"
    return rf'\A{header}(?:(")({_QUOTED_CONTENT})"?+)?+({unquoted})'


def has_complete_header(text: Column, sep: str = "|") -> Column:
    """Check whether a version file prefix contains the entire header row."""
    return text.rlike(_second_row_pattern(sep))


def has_complete_version(text: Column, sep: str = "|") -> Column:
    """Check whether a version file prefix is long enough to determine the version."""
    return text.rlike(_second_row_pattern(sep) + r"(?!\z)")


def announced_version(text: Column, sep: str = "|") -> Column:
    """Return the trimmed first field of the second row, or null if that row is missing or empty.

    Unlike the exports, a version file may use CSV-style quoting.
    """
    pattern = _second_row_pattern(sep)
    quoted = replace(regexp_extract(text, pattern, 2), lit('""'), lit('"'))
    unquoted = regexp_extract(text, pattern, 3)
    row_has_text = (
        (regexp_extract(text, pattern, 1) != "")
        | (unquoted != "")
        | text.rlike(pattern + delimiter_pattern(sep))
    )
    return when(row_has_text, trim_text(concat(quoted, unquoted)))


def parse_manifest(text: Column) -> Column:
    """Parse a manifest into a struct, returning null unless the text is exactly one JSON object.

    Missing keys and non-string values become null fields.
    """

    def parse_as_array(suffix: str, value_type: str) -> Column:
        fields = ", ".join(f"{key}: {value_type}" for key in MANIFEST_KEYS)
        json_array = concat(lit("["), text, lit(suffix))
        return from_json(json_array, f"array<struct<{fields}>>", _STRICT_JSON)

    # Spark ignores trailing content after a complete JSON value. Wrapping the text in an array
    # forces it to keep parsing, and it only reaches the sentinel if the text is one complete value.
    strings = parse_as_array("]", "string")
    variants = parse_as_array(", {}]", "variant")
    is_single_value = (array_size(strings) == 1) & (array_size(variants) == 2)

    def get_string_field(key: str) -> Column:
        value = get(strings, 0)[key]
        variant = get(variants, 0)[key]
        is_string = (schema_of_variant(variant) == "STRING") & (
            variant.cast("string") == value
        )
        return when(is_string, value).alias(key)

    is_object = is_single_value & get(strings, 0).isNotNull()
    return when(is_object, struct(*map(get_string_field, MANIFEST_KEYS)))
