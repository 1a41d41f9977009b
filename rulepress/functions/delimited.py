"""Parse the lines, records and fields of a delimited export.

The format has no quoting. Fields are separated by a delimiter, which also follows the last field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from rulepress.functions.arrays import let

BYTE_ORDER_MARK = "\ufeff"

# Regex character class contents: line breaks other than LF, and the padding allowed after a
# record's trailing delimiter.
OTHER_LINE_BREAKS = r"\x0B\f\r\x1C\x1D\x1E\x85\x{2028}-\x{2029}"
PADDING = r"\p{IsWhite_Space}\x1F"


def delimiter_pattern(sep: str) -> str:
    """Escape the delimiter for use in a regex, inside or outside a character class."""
    if len(sep) != 1 or sep.isalnum() or sep.isspace():
        raise ValueError(
            f"the delimiter must be one punctuation character, not {sep!r}"
        )
    return "\\" + sep


def row_text() -> Column:
    """Cast a lines table's ``content`` to string and append LF, preserving invalid UTF-8 bytes."""
    return concat(col("content").cast("string"), lit("\n"))


def infer_width(header_count: Column, terminated_counts: Column) -> Column:
    """Infer the number of delimiters per record from the counts on a file's terminated lines.

    The header may lack the trailing delimiter, so use its delimiter count plus one if any
    terminated line has exactly that many. Otherwise use the header's count.
    """
    return header_count + array_contains(terminated_counts, header_count + 1).cast(
        "int"
    )


def count_character(text: Column, character: str) -> Column:
    """Count the occurrences of a character in the text."""
    return length(text) - length(replace(text, lit(character)))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only padding."""
    return text.rlike(rf"\A[{PADDING}]*+\z")


def is_terminated(text: Column, sep: str = "|") -> Column:
    """Check whether the text ends with the delimiter, ignoring trailing padding."""
    return text.endswith(sep) | text.rlike(rf"{delimiter_pattern(sep)}[{PADDING}]++\z")


def strip_last_character(text: Column) -> Column:
    """Remove the last character of the text."""
    return substring(text, 1, length(text) - 1)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark, if present."""
    return regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")


def normalize_line_breaks(text: Column) -> Column:
    """Replace each line break with a single LF."""
    without_crlf = replace(text, lit("\r\n"), lit("\n"))
    return regexp_replace(without_crlf, f"[{OTHER_LINE_BREAKS}]", "\n")


def strip_record_terminator(record: Column, sep: str = "|") -> Column:
    """Remove trailing padding, then one trailing delimiter if present."""
    pattern = rf"(?:{delimiter_pattern(sep)}|(?<![{PADDING}]))[{PADDING}]*+\z"
    stripped = regexp_replace(record, pattern, "")
    return when(record.endswith(sep), strip_last_character(record)).otherwise(stripped)


def split_fields(record: Column, sep: str = "|") -> Column:
    """Split a record or header into fields, treating quotes and backslashes as literals."""
    return split(strip_record_terminator(record, sep), delimiter_pattern(sep), -1)


def select_fields(record: Column, positions: Column, sep: str = "|") -> Column:
    """Select fields by zero-based position. Empty and missing fields become null."""

    def project(fields: Column) -> Column:
        return transform(
            positions, lambda i: when(get(fields, i) != "", get(fields, i))
        )

    return let(split_fields(record, sep), project)
