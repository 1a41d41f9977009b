"""Streaming jobs, each backfilled from a stored table in multiple batches with restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rulepress.sources.archive import Archive
from rulepress.sources.tables import FieldTables, read_table
from rulepress.storage.scratch import new_scratch_path
from rulepress.streaming.abilities import InlineDefinitions, LinkedAbilities
from rulepress.streaming.downloads import CurrentFiles, FetchSessions, VersionChanges
from rulepress.streaming.exports import ExportIngest, RecordRepair
from rulepress.streaming.job import StreamJob, replay_in_batches


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid download once on arrival and return the cleaned records."""
    return _replay_downloads(
        ExportIngest(spark, new_scratch_path(spark, "ingest"), data_dir), data_dir
    )


def stream_current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each dataset's current files, handling late and out-of-order downloads."""
    return _replay_downloads(
        CurrentFiles(spark, new_scratch_path(spark, "current")), data_dir
    )


def stream_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a refresh request for each new source version."""
    job = VersionChanges(spark, new_scratch_path(spark, "versions"), data_dir)
    return _replay_downloads(job, data_dir)


def stream_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize downloads and list the declared tables missing from each fetch session."""
    return _replay_downloads(
        FetchSessions(spark, new_scratch_path(spark, "sessions")), data_dir
    )


def stream_repair_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair records incrementally as the lines of each file arrive."""
    job = RecordRepair(spark, new_scratch_path(spark, "repair"))
    return replay_in_batches(job, Archive.read(spark, data_dir).lines, col("line_no"))


def stream_entity_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the catalog rows of the ability master from a stream of links."""
    abilities = FieldTables(spark, data_dir)["abilities"]
    return _replay_links(
        LinkedAbilities(spark, new_scratch_path(spark, "master"), abilities), data_dir
    )


def stream_inline_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate inline definitions and assign each a stable id."""
    return _replay_links(
        InlineDefinitions(spark, new_scratch_path(spark, "definitions")), data_dir
    )


def _replay_downloads(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_in_batches(
        job, Archive.read(job.spark, data_dir).files, col("file_id")
    )


def _replay_links(job: StreamJob, data_dir: str) -> DataFrame:
    links = read_table(job.spark, data_dir, "datasheets_abilities")
    return replay_in_batches(job, links, F.hash("datasheet_id", "line"))
