"""Group file rows into blocks of roughly equal row count, regardless of gaps in line numbers."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rulepress.functions.delimited import row_text
from rulepress.operators.sizing import task_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def gather_blocks(lines: DataFrame, block_rows: int) -> DataFrame:
    """Group ``(file_id, line_no, content)`` rows into ``(file_id, block, text)`` in one shuffle.

    Lines are bucketed into ranges of ``block_rows`` line numbers. Consecutive buckets are merged
    until they hold that many rows, so sparse line numbers produce no more blocks than dense ones.
    Each block is identified by its first bucket.
    """
    bucket_id = expr(f"line_no div {block_rows}").alias("block")
    sorted_lines = (
        lines.select("file_id", bucket_id, "line_no", "content")
        .repartitionByRange(task_count(lines), "file_id", "block")
        .sortWithinPartitions("file_id", "line_no")
    )
    blocks = sorted_lines.drop("line_no").mapInArrow(
        partial(_concat_rows_into_blocks, block_rows=block_rows),
        "file_id bigint, block bigint, content binary",
    )
    return blocks.select("file_id", "block", row_text().alias("text"))


def _concat_rows_into_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks, buffering each batch's last block as it may continue in the next batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = _block_starts(
            rows["file_id"].to_numpy(), rows["block"].to_numpy(), block_rows
        )
        yield _build_block_batch(rows, starts)
        pending = [rows.slice(starts[-1])]
    for rows in pending:
        yield _build_block_batch(rows, np.array([0, rows.num_rows]))


def _block_starts(
    file_ids: np.ndarray, bucket_ids: np.ndarray, block_rows: int
) -> np.ndarray:
    is_file_start = np.append(True, file_ids[1:] != file_ids[:-1])
    starts = np.flatnonzero(
        is_file_start | np.append(True, bucket_ids[1:] != bucket_ids[:-1])
    )
    block_indices = (
        starts - np.maximum.accumulate(starts * is_file_start[starts])
    ) // block_rows
    return starts[
        is_file_start[starts] | np.append(True, block_indices[1:] != block_indices[:-1])
    ]


def _build_block_batch(rows: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
    contents = pa.ListArray.from_arrays(
        offsets.astype(np.int32), rows["content"].fill_null(b"")
    )
    block_keys = rows.drop_columns("content").take(offsets[:-1])
    return block_keys.append_column("content", pc.binary_join(contents, b"\n"))
