"""Streaming jobs that parse incoming export files, or their individual lines, into records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    first,
    is_valid_utf8,
    when,
)

from rulepress.functions.delimited import count_character, is_terminated
from rulepress.operators.blocks import BlockedFiles
from rulepress.operators.records import header_width
from rulepress.operators.sizing import total_bytes
from rulepress.plans.catalog import LOADED, CheckedFiles, named_fields
from rulepress.sources.archive import LINES_SCHEMA, Archive
from rulepress.spec import RULE_EXPORT, ExportSpec
from rulepress.storage.batched import AppendTable, KeyedTable
from rulepress.storage.scratch import checkpoint, run_with_metrics, stage
from rulepress.streaming.job import StreamJob


class ExportIngest(StreamJob):
    """Validate each incoming download and append its cleaned records to its table.

    ``archive_dir`` contains the dataset list and the lines of the incoming files. Files that fail
    to load are recorded in :attr:`rejected`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive_dir: str,
        spec: ExportSpec = RULE_EXPORT,
    ):
        super().__init__(spark, folder)
        self._archive_dir = archive_dir
        self._spec = spec
        self._records = AppendTable(
            spark,
            f"{folder}/records",
            "file_id bigint, record_no bigint, dataset string, table_name string, "
            "fetched_at timestamp_ntz, fields array<string>",
            partition_by=["table_name"],
        )
        self.rejected = AppendTable(
            spark,
            f"{folder}/rejected",
            "file_id bigint, dataset string, table_name string, fetched_at timestamp_ntz, "
            "status string, missing_columns array<string>",
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        archive = Archive.read(self.spark, self._archive_dir).with_files(df)
        checked = CheckedFiles(archive, self._spec)
        self._records.write(checked.catalog().records(), batch_id)
        self.rejected.write(checked.files.filter(col("status") != LOADED), batch_id)

    def result(self) -> DataFrame:
        return self._records.read()

    def table(self, name: str) -> DataFrame:
        """Return all records ingested so far for a table, with its declared columns."""
        columns = named_fields(self._spec.table(name).columns)
        records = self.result().filter(col("table_name") == name)
        return records.select("dataset", "file_id", "fetched_at", "record_no", *columns)


class RecordRepair(StreamJob):
    """Emit each record as soon as its last line arrives. A file's rows must arrive in order.

    State between batches is one row per file: its header, partial record and record count. The
    header and partial record are prepended to the new rows, which then go through the same
    block-wise repair as a complete file, so a high-volume file is spread across multiple tasks.
    Rows with invalid UTF-8 are written to :attr:`quarantine`.
    """

    copies_batches = False

    def __init__(self, spark: SparkSession, folder: str, sep: str = "|"):
        super().__init__(spark, folder)
        self._sep = sep
        self._records = AppendTable(
            spark,
            f"{folder}/records",
            "file_id bigint, record_no bigint, record string",
        )
        self._open_files = KeyedTable(
            spark,
            f"{folder}/open_files",
            "file_id bigint, header string, unfinished string, n_records bigint",
            ["file_id"],
        )
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", LINES_SCHEMA)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        is_utf8 = is_valid_utf8(col("content").cast("string"))
        per_file = df.groupBy("file_id").agg(
            F.min(when(is_utf8, col("line_no"))).alias("start"),
            bool_or(is_utf8).alias("has_valid"),
            bool_or(~is_utf8).alias("has_invalid"),
        )
        file_stats, any_invalid = run_with_metrics(
            checkpoint, per_file, bool_or("has_invalid")
        )
        self.quarantine.write(
            df.filter(~is_utf8) if any_invalid else df.limit(0), batch_id
        )

        # Keep the state on the left so later steps run in the job's session, not the stream's.
        starts = file_stats.filter("has_valid").select("file_id", "start")
        state = checkpoint(
            self._open_files.look_up(starts, batch_id).join(starts, "file_id")
        )
        prefix_lines = state.selectExpr(
            "file_id",
            "stack(2, start - 2, binary(header), start - 1, binary(unfinished))"
            " as (line_no, content)",
        )
        blocked_files = BlockedFiles(
            prefix_lines.unionByName(df.filter(is_utf8)), self._sep
        )
        files = (
            blocked_files.layouts.join(
                state.select("file_id", "n_records"), "file_id", "left"
            )
            .select(
                "file_id",
                "header",
                header_width().alias("width"),
                "extent",
                "n_records",
            )
            .fillna({"n_records": 0})
        )
        files, layout_bytes = run_with_metrics(
            stage, files, total_bytes(files.drop("header"))
        )

        record = col("record")
        n_fields = count_character(record, self._sep) + is_terminated(
            record, self._sep
        ).cast("int")
        scanned = blocked_files.scan(files.drop("header"), layout_bytes)
        records = checkpoint(
            scanned.records(keep_blank_tail=True).select(
                "file_id",
                (col("n_records") + col("record_no")).alias("record_no"),
                "record",
                (n_fields > col("width")).alias("is_complete"),
            )
        )
        self._records.write(records.filter("is_complete"), batch_id)

        progress = records.groupBy("file_id").agg(
            count_if("is_complete").alias("n_new"),
            first(when(~col("is_complete"), record), ignorenulls=True).alias(
                "unfinished"
            ),
        )
        updates = files.join(progress, "file_id", "left").fillna(
            {"n_new": 0, "unfinished": ""}
        )
        self._open_files.write(
            updates.withColumn("n_records", expr("n_records + n_new")), batch_id
        )

    def result(self) -> DataFrame:
        return self._records.read()
