"""Streaming jobs that process downloads: rows of ``(file_id, dataset, file_name, fetched_at)``.

Downloads may arrive months late and must still be processed, so these jobs use no watermark. They
keep one state row per file, per dataset or per dataset and 30-minute window, never per download.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    when,
    window,
)

from rulepress.operators.joins import lookup_join
from rulepress.operators.ordering import with_preceding_max, with_previous
from rulepress.plans.versions import file_versions, load_sync_state, refresh_reason
from rulepress.sources.archive import Archive, download_sort_key
from rulepress.spec import RULE_EXPORT, ExportSpec
from rulepress.storage.batched import AppendTable, KeyedTable
from rulepress.storage.scratch import checkpoint
from rulepress.streaming.job import StreamJob

SESSION_GAP = "30 minutes"


def _flag_late_arrivals(
    files: DataFrame, keys: list[str], state: DataFrame
) -> DataFrame:
    """Add ``is_late``: a lower-id download, in this batch or ``state``, was fetched later."""
    stored_times = state.select(*keys, col("fetched_at").alias("stored_time"))
    with_max_time = with_preceding_max(
        files, keys, ["file_id"], col("fetched_at"), "batch_time"
    )
    latest_time = greatest("stored_time", "batch_time", "fetched_at")
    return lookup_join(with_max_time, stored_times, keys, "left").select(
        *files.columns, (col("fetched_at") < latest_time).alias("is_late")
    )


class CurrentFiles(StreamJob):
    """Track the latest download and the number of late arrivals for each file."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "dataset string, file_name string, file_id bigint, fetched_at timestamp_ntz, "
            "n_downloads bigint, n_late bigint"
        )
        self._current = KeyedTable(
            spark, f"{folder}/current", schema, ["dataset", "file_name"]
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        keys = self._current.keys

        def aggregate_downloads(files: DataFrame) -> DataFrame:
            return files.groupBy(*keys).agg(
                F.max(download_sort_key())["file_id"].alias("file_id"),
                F.max("fetched_at").alias("fetched_at"),
                F.sum("n_downloads").alias("n_downloads"),
                F.sum("n_late").alias("n_late"),
            )

        downloads = _flag_late_arrivals(
            df, keys, self._current.look_up(df, batch_id)
        ).withColumns({"n_downloads": lit(1), "n_late": col("is_late").cast("int")})
        combined = self._current.with_stored(
            checkpoint(aggregate_downloads(downloads)), batch_id
        )
        self._current.write(aggregate_downloads(combined), batch_id)

    def result(self) -> DataFrame:
        return self._current.read()


class VersionChanges(StreamJob):
    """Emit a refresh request when a dataset reports a version other than its last known one.

    ``archive_dir`` contains the dataset list and the lines of the incoming files.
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
        self._known = KeyedTable(
            spark,
            f"{folder}/known",
            "dataset string, fetched_at timestamp_ntz, version string",
            ["dataset"],
        )
        self._requests = AppendTable(
            spark,
            f"{folder}/requests",
            "file_id bigint, dataset string, fetched_at timestamp_ntz, previous_version string, "
            "version string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("file_name") == self._spec.version_file)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        archive = Archive.read(self.spark, self._archive_dir).with_files(df)
        versions = file_versions(archive.named(self._spec.version_file), self._spec.sep)
        initial = load_sync_state(archive.datasets).selectExpr(
            "dataset", "version as initial"
        )
        state = checkpoint(
            initial.join(self._known.look_up(df, batch_id), "dataset", "left").select(
                "dataset",
                "fetched_at",
                coalesce("version", "initial").alias("known_version"),
            )
        )
        files = checkpoint(_flag_late_arrivals(versions, ["dataset"], state))
        is_eligible = ~col("is_late") & isnotnull("version")

        # Every eligible file updates the known version, whether or not it triggers a request.
        lagged = with_previous(
            files.filter(is_eligible), ["dataset"], ["file_id"], ["version"]
        )
        transitions = lookup_join(
            lagged, state.drop("fetched_at"), ["dataset"]
        ).withColumn("previous_version", coalesce("previous.version", "known_version"))
        reason = refresh_reason(col("version"), col("previous_version"))
        self._requests.write(transitions.filter(reason.isNotNull()), batch_id)

        latest = files.groupBy("dataset").agg(
            F.max("fetched_at").alias("batch_time"),
            max_by("version", when(is_eligible, col("file_id"))).alias("batch_version"),
        )
        updates = latest.join(state, "dataset").select(
            "dataset",
            greatest("fetched_at", "batch_time").alias("fetched_at"),
            coalesce("batch_version", "known_version").alias("version"),
        )
        self._known.write(updates, batch_id)

    def result(self) -> DataFrame:
        return self._requests.read()


class FetchSessions(StreamJob):
    """Sessionize each dataset's downloads and report the tables missing from each session.

    Downloads in one ``SESSION_GAP`` tumbling window always share a session, so Spark keeps one
    small aggregate per dataset and window. Windows are merged into sessions at read time, so a
    late download can merge two sessions without retracting earlier output.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, spec: ExportSpec = RULE_EXPORT
    ):
        super().__init__(spark, folder)
        self._spec = spec
        schema = (
            "dataset string, slot timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "n_downloads bigint, tables array<string>"
        )
        self._slots = KeyedTable(spark, f"{folder}/slots", schema, ["dataset", "slot"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        slots = stream.groupBy("dataset", window("fetched_at", SESSION_GAP)).agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("n_downloads"),
            collect_set(self._spec.table_of(col("file_name"))).alias("tables"),
        )
        return slots.withColumn("slot", col("window.start")).drop("window")

    def apply(self, df: DataFrame, batch_id: int) -> None:
        self._slots.write(df, batch_id)

    def result(self) -> DataFrame:
        # Window partitions stay small: a dataset has at most 48 slots per day.
        window_spec = Window.partitionBy("dataset").orderBy("slot")
        session_expiry = lag("ended_at").over(window_spec) + expr(
            f"interval {SESSION_GAP}"
        )
        flagged_slots = self._slots.read().withColumn(
            "opens", col("started_at") > session_expiry
        )
        fetched = flatten(collect_set("tables"))
        return (
            flagged_slots.withColumn("session", count_if("opens").over(window_spec))
            .groupBy("dataset", "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("n_downloads").alias("n_downloads"),
                array_except(lit(sorted(self._spec.names)), fetched).alias(
                    "missing_tables"
                ),
            )
            .drop("session")
        )
