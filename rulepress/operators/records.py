"""Parse headers, records and fields from delimited files with line breaks embedded in records.

The input is a table of ``(file_id, line_no, content)``: the bytes of each file split on LF, stored
in any order. After the header, lines are concatenated until the text has more than ``width``
delimiters, or has exactly ``width`` and ends with one, or the file ends. Files that are not valid
UTF-8 produce no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    is_valid_utf8,
    lit,
    min_by,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    when,
)

from rulepress.functions import delimited
from rulepress.functions.delimited import count_character, is_terminated
from rulepress.operators.block_scan import FAN_IN
from rulepress.operators.blocks import BLOCK_ROWS, BlockedFiles


def file_headers(lines: DataFrame, sep: str = "|") -> DataFrame:
    """Return ``(file_id, names, has_records)``: each file's header and whether text follows it."""
    has_text = delimited.row_text().rlike(
        f"[^{delimited.PADDING}{delimited.OTHER_LINE_BREAKS}]"
    )
    last_text_line_no = coalesce(
        F.max(when(has_text, col("line_no"))), F.min("line_no")
    )
    files = lines.groupBy("file_id").agg(
        bool_and(is_valid_utf8(delimited.row_text())).alias("is_utf8"),
        min_by("content", "line_no").alias("content"),
        (last_text_line_no > F.min("line_no")).alias("has_later_text"),
    )
    first_row = split(delimited.normalize_line_breaks(delimited.row_text()), "\n", 2)
    names = delimited.split_fields(delimited.strip_byte_order_mark(first_row[0]), sep)
    has_records = col("has_later_text") | ~delimited.is_blank(first_row[1])
    utf8_files = files.filter("is_utf8")
    return utf8_files.select(
        "file_id", names.alias("names"), has_records.alias("has_records")
    )


def infer_record_width(lines: DataFrame, sep: str = "|") -> DataFrame:
    """Compute ``(file_id, header_pipes, width, n_lines)`` in one pass, shuffling only counts."""
    line = col("line")
    row_lines = split(delimited.strip_last_character(col("text")), "\n")
    line_stats = (
        lines.withColumns(
            {
                "is_utf8": is_valid_utf8(delimited.row_text()),
                "text": delimited.normalize_line_breaks(delimited.row_text()),
            }
        )
        .select("*", posexplode(row_lines).alias("at", "line"))
        .groupBy("file_id", count_character(line, sep).alias("n_pipes"))
        .agg(
            bool_and("is_utf8").alias("is_utf8"),
            bool_or(is_terminated(line, sep)).alias("is_terminated"),
            F.min(when(col("at") == 0, col("line_no"))).alias("first_row"),
            count("*").alias("n_lines"),
        )
    )
    header_pipes = min_by("n_pipes", "first_row")
    terminated_widths = collect_list(when(col("is_terminated"), col("n_pipes")))
    files = line_stats.groupBy("file_id").agg(
        header_pipes.alias("header_pipes"),
        delimited.infer_width(header_pipes, terminated_widths).alias("width"),
        F.sum("n_lines").alias("n_lines"),
        bool_and("is_utf8").alias("is_utf8"),
    )
    return files.filter("is_utf8").drop("is_utf8")


def header_width() -> Column:
    """Return a ``width`` based only on the header, so one over-wide line cannot affect others."""
    return size("names")


def repair_split_records(
    lines: DataFrame,
    sep: str = "|",
    width: Column | int | None = None,
    block_rows: int = BLOCK_ROWS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return the records of all files, reassembling those that span multiple lines.

    In addition to the columns of :meth:`ScannedBlocks.records`, each record has the header's
    ``names`` and its own ``n_lines`` and ``n_pipes``. ``width`` overrides the inferred width and
    may be an expression over the columns of :attr:`BlockedFiles.layouts`.
    """
    files = BlockedFiles(lines, sep, block_rows, fan_in)
    record_width = col("width") if width is None else lit(width).alias("width")
    layouts = files.layouts.filter("is_utf8").select(
        "file_id", "names", record_width, "extent"
    )
    counts = {
        "n_lines": (octet_length("lines") - octet_length("record")).cast("bigint"),
        "n_pipes": count_character(col("record"), sep),
    }
    return files.scan(layouts).records().withColumns(counts)


def parse_delimited(records: DataFrame, sep: str = "|") -> DataFrame:
    """Split records into raw ``fields``, truncated or null-padded to the length of ``names``."""
    positions = sequence(lit(0), size("names") - 1)
    fields = delimited.select_fields(col("record"), positions, sep)
    return records.select("file_id", "record_no", "names", fields.alias("fields"))


def diagnose_records(records: DataFrame, sep: str = "|") -> DataFrame:
    """Add ``expected_pipes`` and ``reason``, which is null for a well-formed record.

    ``merged`` records contain part of another record, ``extra_fields`` records would be truncated
    and ``incomplete`` records would be padded.
    """
    pipe = delimited.delimiter_pattern(sep)
    n_pipes = col("n_pipes")
    expected = header_width()
    is_valid = (n_pipes == expected) & is_terminated(col("record"), sep)
    pipes_span_lines = col("lines").rlike(
        rf"\A[^{pipe}]*+{pipe}[^\n]*+\n[^{pipe}]*+{pipe}"
    )
    overflow_reason = when(pipes_span_lines, "merged").otherwise("extra_fields")
    reason = when(n_pipes > expected, overflow_reason).when(~is_valid, "incomplete")
    return records.withColumns({"expected_pipes": expected, "reason": reason})
