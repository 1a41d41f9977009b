"""List text files and read them in byte ranges, all inside Spark tasks.

Spark's built-in text source lists every path on one machine, skips some file names, and strips
byte order marks and carriage returns. This module keeps the paths in an ordinary DataFrame and
preserves the raw bytes.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    octet_length,
    posexplode,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rulepress.operators.sizing import task_count
from rulepress.storage.files import Batches, TaskFileSystem, to_arrow_url
from rulepress.storage.scratch import run_with_metrics, stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 128 << 10
BLOCKS_PER_RANGE = 128

_PART_NAME = re.compile(r"part-([0-9]+)")
_PARTS_TYPE = (
    "array<struct<path: string, size: bigint, offset: bigint, first_block: bigint>>"
)
_BLOCK_SCHEMA = "file_id bigint, file_name string, block bigint, text binary"
# ``before`` is a line's file offset minus the number of preceding line feeds in its block.
_SPLIT_BLOCK_SCHEMA = (
    "file_id bigint, content array<binary>, before array<bigint>, end bigint"
)
_ROWS_PER_BATCH = 128


def list_folders(spark: SparkSession, root: str) -> DataFrame:
    """List the names of the immediate subfolders of ``root`` in a ``folder`` column."""
    url = to_arrow_url(spark, root)

    def list_root(batches: Batches) -> Batches:
        for _ in batches:
            entries = TaskFileSystem(url).entries("")
            names = [
                entry.base_name for entry in entries if entry.type == FileType.Directory
            ]
            yield pa.record_batch({"folder": pa.array(names, pa.string())})

    return spark.range(1, numPartitions=1).mapInArrow(list_root, "folder string")


def find_files(
    folders: DataFrame,
    root: str,
    names: Sequence[str] | None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``file_name`` and ``parts`` for each file in ``folder``, limited to ``names`` if given.

    A regular file has a single part. A folder of ``part-<number>`` files is one multipart file.
    """
    url = to_arrow_url(folders.sparkSession, root)
    schema = StructType.fromDDL(
        f"{folders.schema.toDDL()}, file_name string, parts {_PARTS_TYPE}"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_folder_files(row: dict, fs: TaskFileSystem) -> Iterator[dict]:
        for entry in fs.entries(row["folder"], names):
            parts, offset, block = [], 0, 0
            for path, size in _list_parts(
                entry, f"{row['folder']}/{entry.base_name}", fs
            ):
                parts.append(
                    {"path": path, "size": size, "offset": offset, "first_block": block}
                )
                offset += size
                block += -(-size // block_bytes)
            if parts:
                yield row | {"file_name": entry.base_name, "parts": parts}

    def list_files(batches: Batches) -> Batches:
        fs = TaskFileSystem(url)
        for batch in batches:
            file_rows = [
                file for row in batch.to_pylist() for file in iter_folder_files(row, fs)
            ]
            yield pa.RecordBatch.from_pylist(file_rows, arrow_schema)

    return folders.repartition(task_count(folders)).mapInArrow(list_files, schema)


@dataclass(frozen=True)
class FileRanges:
    """Byte ranges of a set of files. A line belongs to the range and block in which it starts."""

    ranges: DataFrame
    root: str
    block_bytes: int
    n_bytes: int

    @classmethod
    def of(
        cls, files: DataFrame, root: str, n_bytes: int, block_bytes: int
    ) -> FileRanges:
        """Split rows of ``(file_id, file_name, parts)``, ``n_bytes`` in total, into byte ranges."""
        range_bytes = block_bytes * BLOCKS_PER_RANGE
        starts = sequence(lit(0), col("size") - 1, lit(range_bytes))
        parts = files.select("file_id", "file_name", inline("parts")).where("size > 0")
        return cls(
            parts.withColumn("start", explode(starts)), root, block_bytes, n_bytes
        )

    def only(self, files: DataFrame) -> FileRanges:
        """Filter the ranges to the given files, so that other files are never opened."""
        return replace(self, ranges=self.ranges.join(files, "file_id", "left_semi"))

    def blocks(self) -> DataFrame:
        """Read blocks of complete, LF-terminated lines as ``(file_id, file_name, block, text)``."""
        return self._read(as_lines=False).withColumn("text", col("text").cast("string"))

    def lines(self) -> DataFrame:
        """Read ``(file_id, line_no, content)``, split on LF. ``line_no`` is the byte offset."""
        return self.exact_lines().drop("lacks_lf")

    def exact_lines(self) -> DataFrame:
        """Return :meth:`lines` plus ``lacks_lf``, which flags a last line with no trailing LF."""
        lines = posexplode(arrays_zip("content", "before")).alias("at", "line")
        df = self._read(as_lines=True).select("file_id", "end", lines)
        offset = col("line.before") + col("at")
        content = col("line.content")
        lacks_lf = offset + octet_length(content) == col("end")
        return df.select(
            "file_id", offset.alias("line_no"), content, lacks_lf.alias("lacks_lf")
        )

    def _read(self, as_lines: bool) -> DataFrame:
        url = to_arrow_url(self.ranges.sparkSession, self.root)
        block_bytes = self.block_bytes

        def to_block_row(part: dict, position: int, text: bytes) -> dict:
            block = part["first_block"] + position // block_bytes
            return {"file_name": part["file_name"], "block": block, "text": text}

        def to_lines_row(part: dict, position: int, text: bytes) -> dict:
            lines = text.split(b"\n")[:-1]
            base_offsets = list(
                accumulate(map(len, lines[:-1]), initial=part["offset"] + position)
            )
            return {
                "content": lines,
                "before": base_offsets,
                "end": part["offset"] + part["size"],
            }

        def iter_blocks(batches: Batches) -> Iterator[dict]:
            fs = TaskFileSystem(url)
            to_row = to_lines_row if as_lines else to_block_row
            for row in (row for batch in batches for row in batch.to_pylist()):
                with fs.open(row["path"]) as file:
                    for position, text in _read_blocks_in_range(
                        file, row["start"], block_bytes
                    ):
                        yield {"file_id": row["file_id"]} | to_row(row, position, text)

        def read_partition(batches: Batches) -> Batches:
            for block_rows in batched(iter_blocks(batches), _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(block_rows))

        schema = _SPLIT_BLOCK_SCHEMA if as_lines else _BLOCK_SCHEMA
        parallelism = self.ranges.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(self.n_bytes // (block_bytes * BLOCKS_PER_RANGE), parallelism)
        return self.ranges.repartition(n_tasks).mapInArrow(read_partition, schema)


def stage_file_ranges(
    files: DataFrame, root: str, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, FileRanges]:
    """Stage a :func:`find_files` result with an added ``file_id`` and split it into byte ranges."""
    size = aggregate("parts.size", lit(0).cast("bigint"), lambda acc, x: acc + x)
    files, n_bytes = run_with_metrics(stage, files, F.sum(size))
    return files.drop("parts"), FileRanges.of(files, root, n_bytes or 0, block_bytes)


def _list_parts(
    entry: FileInfo, path: str, fs: TaskFileSystem
) -> list[tuple[str, int]]:
    if entry.is_file:
        return [(path, entry.size)]
    child_files = (part for part in fs.entries(path) if part.is_file)
    numbered_parts = [
        (int(match[1]), f"{path}/{part.base_name}", part.size)
        for part in child_files
        if (match := _PART_NAME.fullmatch(part.base_name))
    ]
    return [part[1:] for part in sorted(numbered_parts)]


def _read_blocks_in_range(
    file: pa.NativeFile, start: int, block_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the byte position and text of each block in which a line starts."""
    # Include the byte before the range to detect a line that starts exactly on the boundary.
    read_start = max(start - 1, 0)
    read_end = start + block_bytes * BLOCKS_PER_RANGE
    file.seek(read_start)
    data = file.read(min(read_end, file.size()) - read_start)
    cursor = (data.find(b"\n") + 1 or len(data)) if start else 0
    while cursor < len(data):
        block_index = (read_start + cursor) // block_bytes
        block_end = data.find(
            b"\n", (block_index + 1) * block_bytes - 1 - read_start
        ) + 1 or len(data)
        chunks = [data[cursor:block_end]]
        while not chunks[-1].endswith(b"\n"):
            next_chunk = file.read(block_bytes) or b"\n"
            chunks.append(next_chunk[: next_chunk.find(b"\n") + 1 or None])
        yield read_start + cursor, b"".join(chunks)
        cursor = block_end
