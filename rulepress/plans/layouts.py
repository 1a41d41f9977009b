"""Load datasets that each have their own tables and columns.

Loading is metadata-driven: layouts are ``(dataset, file_name, column_names)`` rows joined to the
files, so a single set of Spark jobs can load any number of different layouts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, coalesce, col, lit, min_by

from rulepress.functions.arrays import or_empty
from rulepress.functions.delimited import select_fields
from rulepress.operators.blocks import BlockedFiles
from rulepress.operators.joins import lookup_join
from rulepress.operators.records import file_headers
from rulepress.plans.catalog import LOADED, NEEDED_TO_LOAD, validate_files, scrub_array
from rulepress.session import run_concurrently
from rulepress.sources.archive import FILE_KEY, Archive, download_sort_key
from rulepress.sources.tables import table_path
from rulepress.spec import RULE_EXPORT, ExportSpec
from rulepress.storage.batched import KeyedTable
from rulepress.storage.scratch import store

LAYOUT_SCHEMA = "dataset string, file_name string, column_names array<string>"


class LayoutRegistry(KeyedTable):
    """Persisted layouts for all datasets. Use ``write`` to add or correct layouts manually."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/layouts", LAYOUT_SCHEMA, FILE_KEY)

    def learn(self, archive: Archive, spec: ExportSpec = RULE_EXPORT) -> None:
        """Infer and register layouts for the listed datasets' unregistered ``.csv`` files.

        A table's columns are the distinct header names, in order, of its earliest download that
        contains records. Only the delimiter and version file name are read from ``spec``.
        """
        file_name = col("file_name")
        tables = archive.files.filter(
            file_name.endswith(".csv") & (file_name != spec.version_file)
        )
        unregistered = tables.join(self.read(), self.keys, "left_anti")
        pending = archive.with_files(unregistered).listed().trimmed()
        headers = file_headers(pending.lines, spec.sep).filter("has_records")
        columns = array_distinct(min_by("names", download_sort_key())).alias(
            "column_names"
        )
        self.write(
            pending.files.join(headers, "file_id").groupBy(*FILE_KEY).agg(columns)
        )


@dataclass(frozen=True)
class LoadedLayouts:
    """The two tables persisted by a load.

    ``records`` has ``dataset``, ``file_name``, ``record_no`` and the cleaned ``fields``. ``report``
    has one row per declared table with ``file_id``, ``status``, ``missing_columns`` and ``n_rows``.
    """

    records: DataFrame
    report: DataFrame

    def records_and_failures(self) -> DataFrame:
        """Join records to the report, adding a ``record_no`` 0 row for each table not loaded."""
        report = self.report.drop("n_rows")
        failures = report.filter(col("status") != LOADED).withColumn(
            "record_no", lit(0)
        )
        records = lookup_join(self.records, report, FILE_KEY)
        report_cols = ("file_id", "status", "column_names", "missing_columns")
        combined = records.unionByName(failures, allowMissingColumns=True)
        return combined.select(*FILE_KEY, "record_no", *report_cols, "fields")


def load_layouts(
    archive: Archive, layouts: DataFrame, folder: str, sep: str = "|"
) -> LoadedLayouts:
    """Validate each current file against its layout and write the records and report to ``folder``.

    Fields are reordered to match ``column_names``, and undeclared columns are dropped. Statuses
    match those of :class:`CheckedFiles`, and an invalid file never affects other files.
    Each load needs its own folder so that an interrupted load cannot corrupt the previous one.
    """
    keys, current = list(FILE_KEY), archive.current()
    declared = current.with_files(current.files.join(layouts, keys)).trimmed()
    blocks = BlockedFiles(declared.text(), sep)
    validation_results, n_bytes = validate_files(
        declared.files, blocks, col("column_names")
    )

    valid_files = validation_results.filter(col("status") == LOADED)
    scanned = blocks.scan(
        valid_files.select("file_id", *keys, *NEEDED_TO_LOAD), n_bytes
    )
    raw_fields = select_fields(col("record"), col("positions"), sep).alias("fields")
    records = scanned.records().select(*keys, "record_no", raw_fields)
    cleaned = records.withColumn("fields", scrub_array("fields"))

    file_stats = validation_results.drop("column_names").join(
        scanned.record_counts(), "file_id", "left"
    )
    report = layouts.join(file_stats, keys, "left").select(
        *keys,
        "column_names",
        "file_id",
        coalesce("status", lit("missing")).alias("status"),
        or_empty("missing_columns"),
        coalesce("n_records", lit(0)).alias("n_rows"),
    )
    stored = run_concurrently(
        layouts.sparkSession,
        lambda: store(cleaned, table_path(folder, "records")),
        lambda: store(report, table_path(folder, "report")),
    )
    return LoadedLayouts(*stored)
