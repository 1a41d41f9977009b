"""Archive of downloaded export files for multiple datasets, stored as three tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from rulepress.operators.joins import lookup_join
from rulepress.operators.sizing import total_bytes
from rulepress.sources.tables import table_path
from rulepress.storage.scratch import checkpoint, run_with_metrics

DATASETS_SCHEMA = "dataset string, title string, manifest string"
FILES_SCHEMA = (
    "file_id bigint, dataset string, file_name string, fetched_at timestamp_ntz"
)
LINES_SCHEMA = "file_id bigint, line_no bigint, content binary"
SCHEMAS = {
    "datasets": DATASETS_SCHEMA,
    "export_files": FILES_SCHEMA,
    "export_lines": LINES_SCHEMA,
}

# Downloads of the same file share FILE_KEY and are ordered by DOWNLOAD_ORDER. The latest download
# is the current one.
FILE_KEY = ("dataset", "file_name")
DOWNLOAD_ORDER = ("fetched_at", "file_id")


def download_sort_key() -> Column:
    """Return a struct that identifies a download and sorts in download order."""
    return struct(*DOWNLOAD_ORDER)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Archive:
    """Configured datasets (``datasets``), their downloads (``files``) and raw bytes (``lines``).

    Filters only apply to ``files``; call :meth:`trimmed` to drop the excluded files' lines too.
    """

    datasets: DataFrame
    files: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Archive:
        """Read the Parquet tables ``datasets``, ``export_files`` and ``export_lines``."""
        tables = (
            spark.read.schema(schema).parquet(table_path(folder, name))
            for name, schema in SCHEMAS.items()
        )
        return cls(*tables)

    def text(self) -> DataFrame:
        """Return the file contents for record repair: lines, or blocks where those are cheaper."""
        return self.lines

    def with_files(self, files: DataFrame) -> Archive:
        """Return a copy of the archive restricted to the given downloads."""
        return replace(self, files=files)

    def named(self, *file_names: str) -> Archive:
        """Filter to downloads with the given file names that belong to a configured dataset."""
        return self.with_files(
            self.files.filter(col("file_name").isin(*file_names))
        ).listed()

    def listed(self) -> Archive:
        """Filter to downloads that belong to a configured dataset."""
        datasets = self.datasets.select("dataset")
        return self.with_files(
            lookup_join(self.files, datasets, ["dataset"], "left_semi")
        )

    def current(self) -> Archive:
        """Filter to the latest download of each file, even if it is invalid."""
        latest = self.files.groupBy("dataset", "file_name").agg(
            F.max(download_sort_key()).alias("latest")
        )
        return self.with_files(latest.select("dataset", "file_name", "latest.*"))

    def as_of(self, cutoff: datetime) -> Archive:
        """Filter to downloads fetched at or before ``cutoff``, including late-arriving ones."""
        return self.with_files(
            self.files.filter(col("fetched_at") <= timestamp_ntz_literal(cutoff))
        )

    def trimmed(self) -> Archive:
        """Return the archive with ``lines`` filtered to the downloads remaining in ``files``."""
        metrics = (
            F.min("file_id"),
            F.max("file_id"),
            total_bytes(self.files.select("file_id")),
        )
        files, min_id, max_id, id_bytes = run_with_metrics(
            checkpoint, self.files, *metrics
        )
        # IDs increase in arrival order, so for recent files this filter skips most of the table.
        lines_in_range = self.lines.filter(col("file_id").between(min_id, max_id))
        ids = files.select("file_id")
        lines = lookup_join(
            lines_in_range, ids, ["file_id"], "left_semi", lookup_bytes=id_bytes
        )
        return Archive(self.datasets, files, lines)
