"""Landing folders in the layout a downloader writes: ``<root>/<dataset>/<file name>``.

A very large file may instead be a folder of the same name containing ``part-<number>`` files. See
:mod:`rulepress.storage.names` for names that are not valid in file system paths.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bool_or,
    col,
    concat_ws,
    first,
    format_string,
    inline,
    lit,
    raise_error,
    struct,
    transform,
    when,
    xxhash64,
)

from rulepress.operators.sizing import total_bytes
from rulepress.sources.archive import Archive
from rulepress.storage import hadoop
from rulepress.storage.files import write_line_files
from rulepress.storage.names import (
    NAMES_FOLDER,
    to_path_element,
    write_name_mappings,
    restore_original_names,
)
from rulepress.storage.ranges import (
    BLOCK_BYTES,
    FileRanges,
    find_files,
    list_folders,
    stage_file_ranges,
)
from rulepress.storage.scratch import run_with_metrics, stage


def restore_folders(archive: Archive, root: str) -> None:
    """Write an archive's downloads (at most one per dataset and file name) to an empty folder."""
    names = array("dataset", "file_name")
    elements = transform(names, lambda name: to_path_element(name))
    files = archive.files.select(
        "file_id", names.alias("names"), elements.alias("elements")
    )
    files = files.withColumn("path", array_join("elements", "/"))
    files, any_hashed, path_bytes = run_with_metrics(
        stage,
        files,
        bool_or(col("names") != col("elements")),
        total_bytes(files.select("file_id", "path")),
    )
    write_line_files(files.select("file_id", "path"), archive.lines, root, path_bytes)
    if any_hashed:
        write_name_mappings(files.select(inline(arrays_zip("names", "elements"))), root)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as ``(file_id, file_name, block, text)``; a missing file yields no rows."""
    root, name = posixpath.split(hadoop.qualify_path(spark, path))
    root_folder = spark.range(1).select(
        col("id").alias("file_id"), lit("").alias("folder")
    )
    return stage_file_ranges(find_files(root_folder, root, [name]), root)[1].blocks()


@dataclass(frozen=True)
class LandingArchive(Archive):
    """An archive that lazily reads its files directly from the landing folder.

    It contains one download per file, and only for the datasets it lists.
    """

    ranges: FileRanges

    def text(self) -> DataFrame:
        return self.ranges.blocks()

    def named(self, *file_names: str) -> Archive:
        return self.with_files(self.files.filter(col("file_name").isin(*file_names)))

    def current(self) -> Archive:
        return self

    def trimmed(self) -> LandingArchive:
        ranges = self.ranges.only(self.files)
        return LandingArchive(self.datasets, self.files, ranges.lines(), ranges)


class LandingFolder:
    """Files under ``root``, listed on the executors and read in byte ranges of bounded size.

    ``file_id`` maps the path ``<dataset>/<file name>`` to a unique numeric ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_id: Callable[[Column], Column] = xxhash64,
        block_bytes: int = BLOCK_BYTES,
    ):
        if not hadoop.exists(spark, root):
            raise FileNotFoundError(root)
        self._spark = spark
        self._root = root
        self._file_id = file_id
        self._block_bytes = block_bytes

    def datasets(self) -> DataFrame:
        """Return one ``dataset`` row per folder of any name, except the name mapping folder."""
        folders = list_folders(self._spark, self._root).toDF("dataset")
        folders = stage(folders.filter(col("dataset") != NAMES_FOLDER))
        return restore_original_names(folders, "dataset", self._root)

    def archive(
        self, datasets: DataFrame | None = None, file_names: Sequence[str] | None = None
    ) -> LandingArchive:
        """Build an archive, optionally limiting file discovery to the given datasets and names."""
        datasets = self.datasets() if datasets is None else datasets
        folders = datasets.select(
            "dataset", to_path_element(col("dataset")).alias("folder")
        )
        listing = find_files(folders, self._root, file_names, self._block_bytes)
        with_ids = _assign_file_ids(listing, self._file_id)
        files, ranges = stage_file_ranges(with_ids, self._root, self._block_bytes)
        if file_names is None:
            files = restore_original_names(files, "file_name", self._root)
        downloads = files.withColumn("fetched_at", lit(None).cast("timestamp_ntz"))
        return LandingArchive(datasets, downloads, ranges.lines(), ranges)


def _assign_file_ids(
    files: DataFrame, file_id: Callable[[Column], Column]
) -> DataFrame:
    path = concat_ws("/", "folder", "file_name")
    collision = raise_error(
        format_string("%s and %s share an id", F.min(path), F.max(path))
    )
    file = first(struct("dataset", "file_name", "parts"))
    validated = (
        when(F.min(path) == F.max(path), file).otherwise(collision).alias("file")
    )
    return (
        files.groupBy(file_id(path).alias("file_id"))
        .agg(validated)
        .select("file_id", "file.*")
    )
