"""End-to-end pipeline that converts landed exports into JSON ability documents per dataset.

All datasets are processed by the same Spark jobs, so the job count does not grow with the number
of datasets, and a very large dataset is distributed across tasks like any other.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from rulepress.operators.joins import lookup_join
from rulepress.plans.catalog import CheckedFiles
from rulepress.plans.master import build_entity_master, linked_abilities
from rulepress.plans.versions import (
    compare_versions,
    load_sync_state,
    read_source_versions,
)
from rulepress.session import run_concurrently
from rulepress.sources.archive import Archive
from rulepress.sources.documents import OutputFolder, render_manifest
from rulepress.sources.folders import LandingFolder
from rulepress.spec import RULE_EXPORT, ExportSpec
from rulepress.storage.batched import KeyedTable
from rulepress.storage.scratch import stage, stage_result

log = logging.getLogger(__name__)

ABILITY_TABLES = ("abilities", "datasheets_abilities")
ABILITY_DOCUMENTS = "abilities"
ABILITY_SCHEMA = (
    "dataset string, id string, name string, description string, type string, "
    "faction_ids array<string>"
)
RUN_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def run_sync(
    datasets: DataFrame,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    spec: ExportSpec = RULE_EXPORT,
) -> DataFrame:
    """Refresh the datasets whose source has changed, and report on every dataset.

    A manifest is written only after its dataset's documents, so an interrupted run is safe to
    retry: completed datasets are skipped and the rest are rewritten.
    """
    output = OutputFolder(datasets.sparkSession, output_dir)

    def sync() -> DataFrame:
        outcomes = publish_changes(datasets, input_dir, output_dir, spec)
        commit_sync_state(outcomes.filter("outcome = 'synced'"), output, run_time)
        state = load_sync_state(output.manifests(datasets)).select(
            "dataset", col("version").alias("stored_version"), "last_sync_run"
        )
        return outcomes.join(state, "dataset")

    return stage_result(datasets.sparkSession, sync)


def publish_changes(
    datasets: DataFrame, input_dir: str, output_dir: str, spec: ExportSpec = RULE_EXPORT
) -> DataFrame:
    """Write the documents of changed datasets without committing the sync state.

    Returns ``(dataset, source_version, outcome, n_documents)``. A dataset is ``skipped`` if its
    version is unchanged, and ``failed`` if its version or an ability table cannot be read.
    """
    spark = datasets.sparkSession
    landing = LandingFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    comparison = check_versions(datasets, landing, output, spec)
    to_refresh = comparison.filter("reason is not null and source_version is not null")
    checked_files = CheckedFiles(
        landing.archive(to_refresh, spec.file_names), spec, ABILITY_TABLES
    )
    counts = _publish_abilities(checked_files, output, _build_full_master)

    outcome = (
        when(isnull("reason"), "skipped")
        .when(isnull("n_documents"), "failed")
        .otherwise("synced")
    )
    return comparison.join(counts, "dataset", "left").select(
        "dataset", "source_version", outcome.alias("outcome"), "n_documents"
    )


def check_versions(
    datasets: DataFrame, landing: LandingFolder, output: OutputFolder, spec: ExportSpec
) -> DataFrame:
    """Run :func:`compare_versions`, reading only version files and manifests."""
    versions, state = run_concurrently(
        datasets.sparkSession,
        lambda: read_source_versions(
            landing.archive(datasets, [spec.version_file]), spec
        ),
        lambda: load_sync_state(output.manifests(datasets)),
    )
    return stage(compare_versions(versions, state))


def commit_sync_state(
    processed: DataFrame, output: OutputFolder, run_time: datetime
) -> None:
    """Write each processed dataset's ``source_version`` and the run time to its manifest.

    Manifests are replaced individually and atomically, so an interruption leaves each dataset
    with either its previous state or its new one.
    """
    manifest = render_manifest(
        col("source_version"), lit(run_time.strftime(RUN_TIME_FORMAT))
    )
    output.write_manifests(processed.select("dataset", manifest.alias("manifest")))


def convert_datasets(
    datasets: DataFrame, input_dir: str, output_dir: str, spec: ExportSpec = RULE_EXPORT
) -> DataFrame:
    """Rewrite the linked catalog abilities of every dataset, regardless of version.

    Inline abilities are excluded and manifests are not modified. Writes and returns the report
    ``(dataset, outcome, n_documents)``, where the outcome is ``converted`` or ``failed``.
    """
    spark = datasets.sparkSession

    def convert() -> DataFrame:
        archive = LandingFolder(spark, input_dir).archive(datasets, spec.file_names)
        checked_files = CheckedFiles(archive, spec, ABILITY_TABLES)
        counts = _publish_abilities(
            checked_files, OutputFolder(spark, output_dir), _build_linked_master
        )
        outcome = when(isnull("n_documents"), "failed").otherwise("converted")
        outcomes = datasets.select("dataset").join(counts, "dataset", "left")
        return outcomes.select("dataset", outcome.alias("outcome"), "n_documents")

    report = stage_result(spark, convert)
    get_conversion_report_table(spark, output_dir).write(report)
    return report


def read_ability_documents(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published ability documents of all datasets."""
    return OutputFolder(spark, output_dir).documents(ABILITY_DOCUMENTS, ABILITY_SCHEMA)


def get_load_report_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the report table with the latest load status per dataset and declared table."""
    schema = (
        "dataset string, table_name string, status string, n_rows bigint, "
        "missing_columns array<string>"
    )
    return KeyedTable(
        spark, f"{output_dir}/load_report", schema, ["dataset", "table_name"]
    )


def get_conversion_report_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the report table with the latest conversion outcome per dataset."""
    schema = "dataset string, outcome string, n_documents bigint"
    return KeyedTable(spark, f"{output_dir}/conversion_report", schema, ["dataset"])


def build_master_per_dataset(
    archive: Archive, spec: ExportSpec = RULE_EXPORT
) -> DataFrame:
    """Build the documents that a sync would write from the archive's current files."""
    checked_files = CheckedFiles(archive.current(), spec.only(*ABILITY_TABLES))
    master = _build_full_master(*_load_ability_tables(checked_files))
    return lookup_join(
        master, checked_files.datasets_with(*ABILITY_TABLES), ["dataset"]
    )


def _load_ability_tables(checked_files: CheckedFiles) -> list[DataFrame]:
    catalog = checked_files.catalog().only(*ABILITY_TABLES).staged()
    return [catalog[name] for name in ABILITY_TABLES]


def _publish_abilities(
    checked_files: CheckedFiles,
    output: OutputFolder,
    build: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    spark = checked_files.files.sparkSession
    report = checked_files.report()
    valid_datasets = checked_files.datasets_with(*ABILITY_TABLES)
    counts, _ = run_concurrently(
        spark,
        lambda: output.publish(
            ABILITY_DOCUMENTS,
            build(*_load_ability_tables(checked_files)),
            valid_datasets,
        ),
        lambda: get_load_report_table(spark, output.root).write(report),
    )
    log.info("Published ability documents and the load report below %s", output.root)
    return counts


def _build_full_master(abilities: DataFrame, links: DataFrame) -> DataFrame:
    return build_entity_master(abilities, links, ["dataset"])


def _build_linked_master(abilities: DataFrame, links: DataFrame) -> DataFrame:
    return linked_abilities(
        abilities, links, ["dataset"], blank_is_missing=False, order_by="record_no"
    )
