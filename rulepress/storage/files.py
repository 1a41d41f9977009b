"""Read and write explicitly named files from inside Spark tasks.

Spark's writers generate their own file names. These functions use ``pyarrow.fs`` instead, which
supports mounted disks, HDFS, S3 and GCS. Every file is written to a hidden temporary path and then
renamed, so readers never see a partial file and failed tasks are safe to retry.
"""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, explode, lit
from pyspark.sql.types import StructType

from rulepress.operators.joins import lookup_join
from rulepress.operators.sizing import task_count
from rulepress.storage import hadoop

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_START, _LINE, _END = range(3)


class TaskFileSystem:
    """File system access for Spark tasks, relative to a root folder."""

    def __init__(self, url: str):
        self._file_system, self._root = FileSystem.from_uri(url)

    def entries(
        self, folder: str, names: Sequence[str] | None = None
    ) -> list[FileInfo]:
        """List a folder's entries, optionally limited to ``names``. Empty if it is not a folder."""
        if names is not None:
            infos = self._file_system.get_file_info(
                [self._full(folder, name) for name in names]
            )
            return [entry for entry in infos if entry.type != FileType.NotFound]
        if (
            self._file_system.get_file_info(self._full(folder)).type
            != FileType.Directory
        ):
            return []
        return self._file_system.get_file_info(FileSelector(self._full(folder)))

    def open(self, path: str) -> pa.NativeFile:
        return self._file_system.open_input_file(self._full(path))

    def read(self, path: str) -> bytes | None:
        try:
            with self.open(path) as file:
                return file.read()
        except FileNotFoundError:
            return None

    def draft(self, chunks: Iterable[bytes]) -> str:
        temp_path = self._full(f".draft-{uuid4().hex}")
        with self._file_system.open_output_stream(temp_path) as stream:
            stream.writelines(chunks)
        return temp_path

    def publish(self, temp_path: str, path: str) -> None:
        target = self._full(path)
        self._file_system.create_dir(target.rpartition("/")[0])
        self._file_system.move(temp_path, target)

    def _full(self, *path: str) -> str:
        return posixpath.normpath("/".join([self._root, *path]))


def read_small_files(files: DataFrame, root: str) -> DataFrame:
    """Add ``content``, the bytes of ``root/path`` (null if missing), without listing any folder."""
    url = to_arrow_url(files.sparkSession, root)

    def read_partition(batches: Batches) -> Batches:
        fs = TaskFileSystem(url)
        for batch in batches:
            contents = [fs.read(path) for path in batch["path"].to_pylist()]
            yield batch.append_column("content", pa.array(contents, pa.binary()))

    return files.mapInArrow(
        read_partition, StructType([*files.schema]).add("content", "binary")
    )


def with_entry_names(folders: DataFrame, root: str) -> DataFrame:
    """Add ``entries``, the entry names in ``root/folder``, or null if ``folder`` is null."""
    url = to_arrow_url(folders.sparkSession, root)

    def list_entries(batches: Batches) -> Batches:
        fs = TaskFileSystem(url)
        for batch in batches:
            names = [
                (
                    None
                    if folder is None
                    else [entry.base_name for entry in fs.entries(folder)]
                )
                for folder in batch["folder"].to_pylist()
            ]
            yield batch.append_column("entries", pa.array(names, pa.list_(pa.string())))

    schema = f"{folders.schema.toDDL()}, entries array<string>"
    return folders.repartition(task_count(folders), "folder").mapInArrow(
        list_entries, schema
    )


def write_small_files(files: DataFrame, root: str) -> None:
    """Write each row of ``(path, content)`` as the file ``root/path``."""

    def write_partition(folder: TaskFileSystem, batches: Batches) -> None:
        for batch in batches:
            for file in batch.to_pylist():
                folder.publish(folder.draft([file["content"]]), file["path"])

    _write_in_tasks(
        files.select("path", col("content").cast("binary")), root, write_partition
    )


def write_whole_files(lines: DataFrame, root: str, n_tasks: int) -> None:
    """Write rows of ``(path, order, line)`` as the files ``root/path``, each from a single task."""

    def write_partition(folder: TaskFileSystem, batches: Batches) -> None:
        for path, runs in groupby(
            split_batches_by_key(batches, "path"), key=itemgetter(0)
        ):
            chunks = (
                b"".join(run["content"].to_numpy(zero_copy_only=False))
                for _, run in runs
            )
            folder.publish(folder.draft(chunks), path)

    sorted_lines = lines.repartition(n_tasks, "path").sortWithinPartitions(
        "path", "order"
    )
    content = concat("line", lit("\n")).cast("binary").alias("content")
    _write_in_tasks(sorted_lines.select("path", content), root, write_partition)


def write_line_files(
    files: DataFrame, lines: DataFrame, root: str, path_bytes: int | None = None
) -> None:
    """Write the ``lines`` of each row of ``(file_id, path)`` as the file ``root/path``.

    A file that spans several partitions becomes a folder of that name with numbered part files. A
    partition holds a complete file if it contains both the file's start and end marker rows.
    ``path_bytes`` is the in-memory size of ``files``, if it was measured when they were stored.
    """
    markers = files.withColumn("section", explode(lit([_START, _END])))
    lines_with_path = lookup_join(lines, files, ["file_id"], lookup_bytes=path_bytes)
    sort_keys = ("file_id", "section", "line_no")
    sorted_df = (
        lines_with_path.withColumn("section", lit(_LINE))
        .unionByName(markers, allowMissingColumns=True)
        .repartitionByRange(task_count(lines), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    content = coalesce(concat("content", lit(b"\n")), lit(b"")).alias("content")
    _write_in_tasks(
        sorted_df.select("path", "section", content), root, _write_sorted_lines
    )


def _write_sorted_lines(folder: TaskFileSystem, batches: Batches) -> None:
    def iter_chunks(
        runs: Iterable[tuple[str, pa.RecordBatch]], seen: set[int]
    ) -> Iterator[bytes]:
        for _, run in runs:
            seen.update((run["section"][0].as_py(), run["section"][-1].as_py()))
            yield b"".join(run["content"].to_numpy(zero_copy_only=False))

    part_name = f"part-{TaskContext.get().partitionId():06d}"
    for path, runs in groupby(split_batches_by_key(batches, "path"), key=itemgetter(0)):
        sections: set[int] = set()
        temp_path = folder.draft(iter_chunks(runs, sections))
        folder.publish(
            temp_path, path if {_START, _END} <= sections else f"{path}/{part_name}"
        )


def split_batches_by_key(
    batches: Batches, column: str
) -> Iterator[tuple[Any, pa.RecordBatch]]:
    """Yield ``(key, slice)`` for each run of equal ``column`` values within each batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch[column])
        ends = runs.run_ends.to_pylist()
        for key, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield key, batch.slice(start, end - start)


def _write_in_tasks(
    df: DataFrame, root: str, write_partition: Callable[[TaskFileSystem, Batches], None]
) -> None:
    hadoop.make_folder(df.sparkSession, root)
    url = to_arrow_url(df.sparkSession, root)

    def run_task(batches: Batches) -> Batches:
        write_partition(TaskFileSystem(url), batches)
        return iter(())

    df.mapInArrow(run_task, "nothing int").write.format("noop").mode("append").save()


def to_arrow_url(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a PyArrow URL for :class:`TaskFileSystem`."""
    scheme, _, location = hadoop.qualify_path(spark, path).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
