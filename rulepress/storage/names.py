"""Encode arbitrary names as valid path elements.

Valid names are used unchanged. An invalid name, such as an empty or overlong one, is replaced by
its SHA-256 digest, and a mapping file under the same root stores the original name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    split,
    substr,
    transform,
    url_decode,
    when,
)

from rulepress.operators.joins import lookup_join
from rulepress.storage import hadoop
from rulepress.storage.files import read_small_files, write_small_files

NAMES_FOLDER = "rulepress-names"
MAX_ELEMENT_BYTES = 255

_DIGEST_PATTERN = r"\Asha256-[0-9a-f]{64}\z"
_INVALID_FILE_NAME = rf"[/\x00]|\A(\.{{0,2}}|{NAMES_FOLDER})\z"

# Characters that Spark percent-encodes in partition folder names, and values that it would read
# back as null or mistake for an in-progress copy.
_PARTITION_ESCAPE_CHARS = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_INVALID_PARTITION_VALUE = rf"\x00|\A({_NULL_PARTITION})?\z|\._COPYING_\z"
_UNESCAPED_PERCENT = r"%(?!\p{XDigit}{2})"


def to_path_element(name: Column) -> Column:
    """Return a valid file or folder name for ``name``, hashing it if necessary."""
    return _hash_if_invalid(name, name, _INVALID_FILE_NAME)


def partition_value(column: str) -> Column:
    """Return a column's partition value, hashing names that would be lost or rejected."""
    name = col(column)
    return _hash_if_invalid(
        name, _format_partition_folder(column, name), _INVALID_PARTITION_VALUE
    )


def partition_folder(column: str) -> Column:
    """Return the folder name that Spark writes for a column's :func:`partition_value`."""
    return _format_partition_folder(column, partition_value(column))


def parse_partition_value(folder: Column, column: str) -> Column:
    """Parse a column's :func:`partition_value` from a Spark partition folder name."""
    encoded = substr(folder, lit(len(column) + 2))
    # Unlike in a URL, plus signs and percent signs outside an escape sequence are literal.
    escaped = replace(
        regexp_replace(encoded, _UNESCAPED_PERCENT, "%25"), lit("+"), lit("%2B")
    )
    return when(encoded != _NULL_PARTITION, url_decode(escaped))


def write_name_mappings(names: DataFrame, root: str) -> None:
    """Write a digest-to-name mapping file for each hashed name in rows of ``(name, element)``."""
    mappings = names.toDF("content", "element").filter("content != element").distinct()
    path = concat(lit(f"{NAMES_FOLDER}/"), "element")
    write_small_files(mappings.withColumn("path", path), root)


def restore_original_names(df: DataFrame, column: str, root: str) -> DataFrame:
    """Replace the digests in a column of path elements with their original names."""
    if not hadoop.exists(df.sparkSession, f"{root}/{NAMES_FOLDER}"):
        return df
    digests = df.select(column).filter(col(column).rlike(_DIGEST_PATTERN)).distinct()
    files = read_small_files(
        digests.withColumn("path", col(column)), f"{root}/{NAMES_FOLDER}"
    )
    mappings = files.selectExpr(column, "string(content) AS _name")
    joined = lookup_join(df, mappings, [column], "left")
    return joined.withColumn(column, coalesce("_name", column)).select(*df.columns)


def _hash_if_invalid(name: Column, path_element: Column, invalid_regex: str) -> Column:
    fits_limit = octet_length(path_element) <= MAX_ELEMENT_BYTES
    digest = concat(lit("sha256-"), sha2(name, 256))
    return when(
        fits_limit & ~name.rlike(f"{invalid_regex}|{_DIGEST_PATTERN}"), name
    ).otherwise(digest)


def _format_partition_folder(column: str, value: Column) -> Column:
    def percent_encode(character: Column) -> Column:
        escape = format_string("%%%02X", F.ascii(character))
        return when(character.rlike(_PARTITION_ESCAPE_CHARS), escape).otherwise(
            character
        )

    encoded = array_join(transform(split(value, ""), percent_encode), "")
    folder_value = when(value.rlike(_PARTITION_ESCAPE_CHARS), encoded).otherwise(value)
    return concat(lit(f"{column}="), folder_value)
