"""Queries that track changes across successive downloads of each file."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, unix_date

from rulepress.operators.ordering import consecutive_ranges
from rulepress.plans import history, master
from rulepress.plans.catalog import CheckedFiles
from rulepress.plans.registers import DefinitionRegistry, UnitRegistry
from rulepress.plans.sync import build_master_per_dataset
from rulepress.session import run_concurrently
from rulepress.sources.archive import Archive
from rulepress.spec import RULE_EXPORT
from rulepress.storage.scratch import checkpoint, new_scratch_path

CUT_OFF = datetime(2025, 9, 1)
N_BATCHES = 2


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: downloads with added, removed or reordered columns."""
    return history.header_drift(Archive.read(spark, data_dir))


def unchanged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag downloads that are byte-identical to the previous download of the same file."""
    return history.unchanged_files(Archive.read(spark, data_dir))


def export_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added and removed by each download of a declared table."""
    return history.export_change_feed(Archive.read(spark, data_dir))


def ability_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog ability's text revisions with their validity periods (SCD Type 2)."""
    return history.ability_history(Archive.read(spark, data_dir))


def points_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit price changes between consecutive downloads."""
    return history.points_changes(Archive.read(spark, data_dir))


def entity_master_as_of(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Return a snapshot of each dataset's ability documents as of ``cut_off``."""
    return build_master_per_dataset(Archive.read(spark, data_dir).as_of(cut_off))


def entity_master_changes(
    spark: SparkSession, data_dir: str, since: datetime = CUT_OFF
) -> DataFrame:
    """Return the ability documents added, removed or changed since the given time."""
    archive = Archive.read(spark, data_dir)
    old_master, new_master = run_concurrently(
        spark,
        lambda: build_master_per_dataset(archive.as_of(since)),
        lambda: build_master_per_dataset(archive),
    )
    return master.entity_master_changes(old_master, new_master, ["dataset"])


def upsert_datasheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all unit downloads in batches, in arrival order, and return the unit registry."""
    registry = UnitRegistry(spark, new_scratch_path(spark, "units"))
    for downloads, rows in _iter_download_batches(
        spark, data_dir, "datasheets", col("file_id")
    ):
        registry.merge(downloads, rows)
    return registry.read()


def stable_generated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the surrogate id registry for inline abilities incrementally, by download date."""
    registry = DefinitionRegistry(spark, new_scratch_path(spark, "definitions"))
    fetch_day = unix_date(to_date("fetched_at"))
    for downloads, rows in _iter_download_batches(
        spark, data_dir, "datasheets_abilities", fetch_day
    ):
        registry.extend(downloads, rows)
    return registry.read()


def _iter_download_batches(
    spark: SparkSession, data_dir: str, table_name: str, order_by: Column
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield a table's valid downloads and their rows, batched by ascending ``order_by`` range."""
    checked_files = CheckedFiles(
        Archive.read(spark, data_dir), RULE_EXPORT.only(table_name)
    )
    downloads = checkpoint(checked_files.loaded())
    rows = checked_files.catalog().staged()[table_name]
    for batch_filter in consecutive_ranges(downloads, order_by, N_BATCHES):
        yield downloads.filter(batch_filter), rows.filter(batch_filter)
