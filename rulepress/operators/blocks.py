"""Split files of any size into records, processing blocks in parallel.

Whether a line starts a record depends on all preceding lines, but only through one small state
value: the delimiter count of the current incomplete record. Each file is grouped into blocks of
rows, and then:

1. each block is reduced to its *shape*, the delimiters and line endings without the text;
2. a prefix scan over the shapes computes each block's entry state;
3. each block's text is split into records independently, starting from that state;
4. record fragments at block boundaries are reassembled.

Text is only shuffled by block, so one very large file is distributed as evenly as many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    call_function,
    coalesce,
    col,
    collect_set,
    explode_outer,
    get,
    instr,
    is_valid_utf8,
    lit,
    min_by,
    posexplode,
    replace,
    stack,
    struct,
    substr,
    substring_index,
    when,
)

from rulepress.functions import delimited, shapes
from rulepress.functions.arrays import concat_in_order
from rulepress.functions.delimited import count_character, is_blank
from rulepress.operators.block_scan import FAN_IN, with_entry_states
from rulepress.operators.gathering import gather_blocks
from rulepress.operators.joins import lookup_join
from rulepress.operators.sizing import check_for_broadcast, total_bytes
from rulepress.storage.scratch import run_with_metrics, stage

BLOCK_ROWS = 1024

_BLOCKS_PER_SALT = 64

# Spark decodes thousands of rows of a Parquet row group at once, so blocks use small row groups.
_FOR_LARGE_ROWS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 4,
    "parquet.page.size.row.check.max": 64,
    "parquet.enable.dictionary": False,
}


class BlockedFiles:
    """Lines of ``(file_id, line_no, content)``, staged as blocks of text.

    A source that reads its files sequentially may provide ``(file_id, block, text)`` instead.
    Blocks that do not satisfy ``keeps_text`` are stored as shapes only, which is enough to validate
    and count records. Prebuilt blocks may be partitioned by ``stored_by`` columns that are constant
    within a file. Any downstream filter on those columns then skips the other files' text through
    partition pruning.

    ``layouts`` has one row per non-empty file: ``file_id``, ``is_utf8``, ``header``,
    ``names``, the inferred ``width``, ``has_records`` and the ``extent`` of its blocks.
    """

    def __init__(
        self,
        lines: DataFrame,
        sep: str = "|",
        block_rows: int = BLOCK_ROWS,
        fan_in: int = FAN_IN,
        keeps_text: Column | bool = True,
        stored_by: Sequence[str] = (),
    ):
        self._sep = sep
        self._fan_in = fan_in
        self.stored_by = stored_by
        blocks = lines if "block" in lines.columns else gather_blocks(lines, block_rows)
        self._blocks, block_range = run_with_metrics(
            lambda df: stage(df, *stored_by, **_FOR_LARGE_ROWS),
            _with_block_metadata(blocks, sep).withColumn(
                "text", when(lit(keeps_text), col("text"))
            ),
            F.max("block") - F.min("block"),
        )
        self._n_places = (block_range or 0) + 1
        self.layouts = _layouts(self._blocks, sep)

    def scan(
        self, layouts: DataFrame, layout_bytes: int | None = None
    ) -> ScannedBlocks:
        """Compute the block entry states that locate record boundaries in the given files.

        ``layouts`` is derived from :attr:`layouts` and has ``file_id``, ``extent``, ``width`` and
        the ``stored_by`` partition columns. Any other columns are passed through to the records.
        ``layout_bytes`` is an upper bound on the size of ``layouts``, if measured at write time.
        """
        passthrough_cols = [
            name for name in layouts.columns if name not in ("file_id", "extent")
        ]
        block_shapes = self._blocks.select("file_id", "block", "shape")
        blocks = lookup_join(
            block_shapes,
            layouts,
            ["file_id"],
            "inner",
            _BLOCKS_PER_SALT,
            lookup_bytes=layout_bytes,
        )

        block = col("block")
        position = block - col("extent.first_block")
        is_last = block == col("extent.last_block")
        transitions = blocks.withColumn(
            "shape", _strip_header(col("shape"), position)
        ).select(
            "file_id",
            "block",
            *passthrough_cols,
            position.alias("place"),
            is_last.alias("is_last"),
            when(block == col("extent.last_text"), col("shape")).alias("last_shape"),
            when(~is_last, shapes.moves("shape", self._sep)).alias("moves"),
        )
        transitions = transitions.withColumn("exits", col("moves"))
        entry_states = with_entry_states(transitions, self._n_places, self._fan_in)
        entry_states, entry_bytes = run_with_metrics(
            stage, entry_states, total_bytes(entry_states.drop("last_shape"))
        )
        texts = self._blocks.select("file_id", "block", *self.stored_by, "text")
        return ScannedBlocks(
            texts, entry_states, entry_bytes, passthrough_cols, self._sep
        )


@dataclass(frozen=True)
class ScannedBlocks:
    """Blocks with known entry states, which can be split into records independently."""

    texts: DataFrame
    entries: DataFrame
    entry_bytes: int
    carried: list[str]
    sep: str

    def record_counts(self) -> DataFrame:
        """Return ``(file_id, n_records)`` without reading any text."""
        n_block_records = shapes.record_count("last_shape", "entry.state", self.sep)
        n_records = (col("entry.closed") + n_block_records).alias("n_records")
        return self.entries.filter("last_shape is not null").select(
            "file_id", n_records
        )

    def records(self, keep_blank_tail: bool = False) -> DataFrame:
        """Split the blocks into records and return one row per record.

        The output has ``file_id``, ``record_no`` (1-based), the passthrough columns, ``lines`` and
        ``record``. ``lines`` is the record with an LF after each line. A file's last record is
        dropped if it is blank; set ``keep_blank_tail`` to retain it when more lines may follow.
        """
        blocks = self._bodies()
        record_cols = ("file_id", "record_no", *self.carried)
        inner_records = _extract_inner_records(blocks, self.sep).select(
            *record_cols, "lines"
        )
        fragments = _extract_boundary_fragments(blocks, self.sep)
        reassembled = fragments.groupBy(*record_cols).agg(
            concat_in_order("lines", by="block").alias("lines")
        )
        records = inner_records.unionByName(reassembled).withColumn(
            "record", replace("lines", lit("\n"))
        )
        return records if keep_blank_tail else records.filter(~is_blank(col("lines")))

    def _bodies(self) -> DataFrame:
        entry_states, can_broadcast = check_for_broadcast(
            self.entries.drop("last_shape"), self.entry_bytes
        )
        strategy = "broadcast" if can_broadcast else "shuffle_hash"
        blocks = self.texts.join(
            entry_states.hint(strategy), self.texts.drop("text").columns
        )
        return blocks.withColumn("text", _strip_header(col("text"), col("place")))


def _extract_inner_records(blocks: DataFrame, sep: str) -> DataFrame:
    """Split each block and keep the records that cannot extend into an adjacent block."""
    fragment = col("piece")
    fragment_idx = col("at")
    is_unterminated = ~fragment.endswith("\n")
    fragments = posexplode(shapes.pieces("text", "entry.state", sep)).alias(
        "at", "piece"
    )
    is_boundary = ((col("place") > 0) & (fragment_idx == 0)) | (
        ~col("is_last") & is_unterminated
    )
    lines = when(is_unterminated, delimited.strip_last_character(fragment)).otherwise(
        fragment
    )
    records = blocks.select("*", fragments).filter(~is_boundary)
    return records.withColumns(
        {"record_no": col("entry.closed") + fragment_idx + 1, "lines": lines}
    )


def _extract_boundary_fragments(blocks: DataFrame, sep: str) -> DataFrame:
    """Return the fragments :func:`_extract_inner_records` omits, without re-splitting blocks."""
    has_previous = col("place") > 0
    has_next = ~col("is_last")
    first_record_no = col("entry.closed") + 1
    transition = get("exits", col("entry.state"))
    head = when(has_previous, shapes.first_piece("text", "entry.state", sep))
    partial_record = call_function(
        "substring_index", col("text"), lit("\n"), -1 - transition["open"]
    )
    tail = when(has_next & (~has_previous | (transition["closed"] > 0)), partial_record)
    stacked = stack(
        lit(2), first_record_no, head, first_record_no + transition["closed"], tail
    )
    fragments = blocks.filter(has_previous | has_next).select(
        "*", stacked.alias("record_no", "lines")
    )
    return fragments.filter("lines is not null")


def _with_block_metadata(blocks: DataFrame, sep: str) -> DataFrame:
    """Normalize line endings to LF, and add ``shape`` and the columns for layout inference."""
    text, shape = col("text"), col("shape")
    decoded_cols = {
        "is_utf8": is_valid_utf8(text),
        "text": delimited.normalize_line_breaks(text),
    }
    summary_cols = {
        "first_line": substring_index(text, "\n", 1),
        "is_blank": is_blank(shape),
        "rest_is_blank": is_blank(_after_first_line(shape)),
        "terminated_at": shapes.terminated_counts("shape", sep),
    }
    with_shape = blocks.withColumns(decoded_cols).withColumn(
        "shape", shapes.shape_of("text", sep)
    )
    return with_shape.withColumns(summary_cols)


def _layouts(blocks: DataFrame, sep: str) -> DataFrame:
    last_text_block = coalesce(
        F.max(when(~col("is_blank"), col("block"))), F.min("block")
    )
    extent = struct(
        F.min("block").alias("first_block"),
        F.max("block").alias("last_block"),
        last_text_block.alias("last_text"),
    )
    files = (
        blocks.withColumn("n_pipes", explode_outer("terminated_at"))
        .groupBy("file_id")
        .agg(
            bool_and("is_utf8").alias("is_utf8"),
            delimited.strip_byte_order_mark(min_by("first_line", "block")).alias(
                "header"
            ),
            collect_set("n_pipes").alias("terminated_at"),
            ((last_text_block > F.min("block")) | ~bool_and("rest_is_blank")).alias(
                "has_records"
            ),
            extent.alias("extent"),
        )
    )
    header = col("header")
    width = delimited.infer_width(count_character(header, sep), col("terminated_at"))
    derived_cols = {"names": delimited.split_fields(header, sep), "width": width}
    return files.withColumns(derived_cols).drop("terminated_at")


def _after_first_line(text: Column) -> Column:
    return substr(text, instr(text, "\n") + 1)


def _strip_header(text: Column, position: Column) -> Column:
    """Remove the header line from a file's first block, leaving other blocks unchanged."""
    return when(position == 0, _after_first_line(text)).otherwise(text)
