"""Read and write published output: JSON Lines documents and per-dataset manifests."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    forall,
    from_json,
    lit,
    map_values,
    monotonically_increasing_id,
    parse_json,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from rulepress.functions.control_files import MANIFEST_KEYS
from rulepress.functions.text import column_named
from rulepress.operators.joins import lookup_join
from rulepress.operators.sizing import task_count, total_bytes
from rulepress.session import run_concurrently
from rulepress.storage import hadoop, names
from rulepress.storage.files import (
    read_small_files,
    with_entry_names,
    write_small_files,
    write_whole_files,
)
from rulepress.storage.ranges import find_files, list_folders, stage_file_ranges
from rulepress.storage.scratch import checkpoint, run_with_metrics, stage

MANIFEST_FILE = "manifest.json"

# A dataset with more documents of one kind than this is split across multiple tasks and files.
MAX_DOCUMENTS_IN_ONE_FILE = 20_000

_ONLY_PART = "part-00000.json"
_WRITTEN_BY_SPARK = re.compile(r"part-.*\.json(\.\w+)?|_SUCCESS|_temporary|\..*\.crc")


def write_json_documents(documents: DataFrame, path: str) -> int:
    """Overwrite the documents at ``path`` and return the number written.

    Keys follow column order, and null values are written as JSON null rather than omitted. Raises
    ``FileExistsError`` if the folder contains unrelated files, so a mistyped path loses no data.
    """
    entries = hadoop.list_names(documents.sparkSession, path)
    unexpected = [name for name in entries if not _WRITTEN_BY_SPARK.fullmatch(name)]
    if unexpected:
        raise FileExistsError(
            f"{path} holds more than JSON documents, such as {unexpected[0]}"
        )

    observation = Observation()
    observed = documents.observe(observation, count("*").alias("n"))
    observed.write.json(path, mode="overwrite", ignoreNullFields=False)
    return observation.get["n"]


def read_json_documents(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read documents with an explicit schema, so that IDs such as ``007`` remain strings."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


class OutputFolder:
    """Published output under ``root``, partitioned by dataset::

        dataset=<name>/manifest.json
        dataset=<name>/documents=<kind>/part-*.json

    Jobs that write different documents isolate their state by using different ``manifest_file``
    names.
    """

    def __init__(
        self, spark: SparkSession, root: str, manifest_file: str = MANIFEST_FILE
    ):
        self._spark = spark
        self._manifest_file = manifest_file
        self.root = root

    def publish(
        self, kind: str, documents: DataFrame, datasets: DataFrame
    ) -> DataFrame:
        """Overwrite one document kind for the given datasets, leaving other partitions untouched.

        The first two columns of ``documents`` must be ``dataset`` and the document key. Returns
        ``(dataset, n_documents)``.

        Spark's writer has per-partition overhead and commits partitions serially on the driver, so
        a small dataset is written as a single file that a task replaces atomically. Spark's writer
        only handles large datasets and folders containing other files, which it clears.
        """
        datasets = datasets.select("dataset")
        documents = stage(documents)
        folders = with_entry_names(
            datasets.withColumn("folder", _folder(lit(kind))), self.root
        )
        counts = documents.groupBy("dataset").agg(count("*").alias("n_documents"))
        totals = folders.join(counts, "dataset", "left").fillna({"n_documents": 0})
        has_no_other_files = forall(
            "entries", lambda name: name == _ONLY_PART
        ).eqNullSafe(True)
        use_single_file = has_no_other_files & (
            col("n_documents") <= MAX_DOCUMENTS_IN_ONE_FILE
        )
        in_one_file = col("in_one_file")
        partition_value = names.partition_value("dataset")
        totals = totals.withColumn("in_one_file", use_single_file).drop("entries")
        targets, n_bytes, any_single_file, any_overwrite, any_empty, any_hashed = (
            run_with_metrics(
                checkpoint,
                totals,
                total_bytes(totals, in_one_file),
                bool_or(in_one_file),
                bool_or(~in_one_file & (col("n_documents") > 0)),
                bool_or(~in_one_file & (col("n_documents") == 0)),
                bool_or(col("dataset") != partition_value),
            )
        )
        file_targets = targets.filter(in_one_file)
        folder_targets = targets.filter(~in_one_file)
        writes = []
        if any_single_file:
            writes.append(
                partial(self._write_single_files, documents, file_targets, n_bytes)
            )
        if any_overwrite:
            writes.append(
                partial(self._replace_folders, kind, documents, folder_targets)
            )
        run_concurrently(self._spark, *writes)
        if any_hashed:
            names.write_name_mappings(
                targets.select("dataset", partition_value), self.root
            )
        if any_empty:
            # Dynamic overwrite only replaces partitions that receive rows, so write a blank line.
            blank = folder_targets.filter("n_documents = 0").select(
                "dataset", lit("").alias("value")
            )
            _replacing(blank, kind).text(self.root)
        return targets.select("dataset", "n_documents")

    def _write_single_files(
        self, documents: DataFrame, targets: DataFrame, n_bytes: int
    ) -> None:
        fields = [column_named(name) for name in documents.columns[1:]]
        line = to_json(struct(*fields), {"ignoreNullFields": "false"})
        path = concat("folder", lit(f"/{_ONLY_PART}"))
        paths = targets.select("dataset", path.alias("_path")).distinct()
        with_paths = lookup_join(documents, paths, ["dataset"], lookup_bytes=n_bytes)
        lines = with_paths.select("_path", fields[0], line).toDF(
            "path", "order", "line"
        )
        blank = targets.filter("n_documents = 0").select(path, lit(None), lit(""))
        write_whole_files(lines.union(blank), self.root, task_count(documents))

    def _replace_folders(
        self, kind: str, documents: DataFrame, targets: DataFrame
    ) -> None:
        documents = lookup_join(
            documents, targets.select("dataset"), ["dataset"], "left_semi"
        )
        # Range partitioning keeps a small dataset in one file and splits a large one across many.
        partitioned = documents.repartitionByRange(
            task_count(documents), *documents.columns[:2]
        )
        _replacing(partitioned, kind).json(self.root, ignoreNullFields=False)

    def documents(self, kind: str, schema: StructType | str) -> DataFrame:
        """Read all published documents of one kind. ``schema`` includes the ``dataset`` column.

        Files are listed and read on the executors. Spark's built-in reader would visit each
        dataset's folder from the driver, then launch one task per folder just to list it.
        """
        empty_df = self._spark.createDataFrame([], schema).limit(0)
        if not hadoop.exists(self._spark, self.root):
            return empty_df
        folders = list_folders(self._spark, self.root).filter(
            col("folder").startswith("dataset=")
        )
        files, lines = self._stored_lines(
            folders.select(
                names.parse_partition_value(col("folder"), "dataset").alias("dataset"),
                concat("folder", lit(f"/documents={kind}")).alias("folder"),
            )
        )
        file_datasets = names.restore_original_names(
            files.select("file_id", "dataset"), "dataset", self.root
        )
        document = from_json(
            "line", empty_df.drop("dataset").schema, {"mode": "FAILFAST"}
        )
        parsed = lookup_join(lines, file_datasets, ["file_id"]).withColumn(
            "document", document
        )
        return parsed.select("dataset", "document.*").select(
            *map(column_named, empty_df.columns)
        )

    def inventory(self, datasets: DataFrame, kinds: Sequence[str]) -> DataFrame:
        """Return ``(dataset, kind, n_documents, n_list_items)`` for the published ``kinds``.

        List items are the elements of the documents' top-level arrays. Executors list and read the
        files, so the counts reflect what a consumer would see, regardless of which run wrote them.
        """
        kind = explode(lit(list(kinds))).alias("kind")
        folders = datasets.select("dataset", kind).withColumn(
            "folder", _folder(col("kind"))
        )
        files, lines = self._stored_lines(folders)
        per_file = lines.groupBy("file_id").agg(
            count("*").alias("n_documents"),
            F.sum(_count_list_items(col("line"))).alias("n_list_items"),
        )
        totals = (
            coalesce(F.sum(name), lit(0)).alias(name) for name in per_file.columns[1:]
        )
        return (
            files.join(per_file, "file_id", "left")
            .groupBy("dataset", "kind")
            .agg(*totals)
        )

    def _stored_lines(self, folders: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the part files in each ``folder`` and their documents as ``(file_id, line)``."""
        parts = find_files(folders, self.root, None).filter(
            col("file_name").startswith("part-")
        )
        with_ids = parts.withColumn("file_id", monotonically_increasing_id())
        files, ranges = stage_file_ranges(with_ids, self.root)
        lines = ranges.lines().select(
            "file_id", col("content").cast("string").alias("line")
        )
        return files, lines.filter(col("line").rlike(r"\S"))

    def write_manifests(self, manifests: DataFrame) -> None:
        """Write ``(dataset, manifest)`` rows, replacing each file atomically."""
        files = manifests.select(
            self._manifest_path(), col("manifest").alias("content")
        )
        write_small_files(files.dropna(subset="content"), self.root)

    def manifests(self, datasets: DataFrame) -> DataFrame:
        """Read a snapshot of ``(dataset, manifest)``; ``manifest`` is null if there is no file."""
        files = read_small_files(
            datasets.select("dataset", self._manifest_path()), self.root
        )
        return checkpoint(files.selectExpr("dataset", "string(content) as manifest"))

    def _manifest_path(self) -> Column:
        folder = names.partition_folder("dataset")
        return concat(folder, lit(f"/{self._manifest_file}")).alias("path")


def _folder(kind: Column) -> Column:
    """Return the partition path for each row's ``dataset`` and ``kind``, relative to the root."""
    return concat(names.partition_folder("dataset"), lit("/documents="), kind)


def _count_list_items(document: Column) -> Column:
    def add_array_size(acc: Column, value: Column) -> Column:
        return acc + coalesce(array_size(value.try_cast("array<variant>")), lit(0))

    values = map_values(parse_json(document).cast("map<string, variant>"))
    return aggregate(values, lit(0), add_array_size)


def _replacing(rows: DataFrame, kind: str) -> DataFrameWriter:
    """Return a writer that overwrites only the ``kind`` partitions of the datasets in ``rows``."""
    partition_cols = {
        "dataset": names.partition_value("dataset"),
        "documents": lit(kind),
    }
    writer = rows.withColumns(partition_cols).write.partitionBy(*partition_cols)
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def render_manifest(version: Column, last_sync_run: Column) -> Column:
    """Serialize a manifest as a JSON string."""
    values = (version, last_sync_run)
    return to_json(
        struct(*(value.alias(key) for key, value in zip(MANIFEST_KEYS, values)))
    )
