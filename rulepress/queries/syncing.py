"""Version checks and end-to-end syncs, run on folders restored from the archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from rulepress.operators.ordering import consecutive_ranges
from rulepress.plans import archiving, publishing, sync, versions
from rulepress.plans.publishing import PUBLICATION_MANIFEST
from rulepress.session import run_concurrently
from rulepress.sources.archive import Archive
from rulepress.sources.documents import MANIFEST_FILE, OutputFolder
from rulepress.sources.folders import LandingFolder, restore_folders
from rulepress.storage.scratch import checkpoint, new_scratch_path

# Fixed run times keep these queries deterministic. The CLI uses the current time.
EARLIER_RUN_TIME = datetime(2025, 9, 1)
RUN_TIME = datetime(2026, 1, 1)


def read_source_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current source version of each dataset."""
    return versions.read_source_versions(Archive.read(spark, data_dir))


def load_sync_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each dataset's sync state, using defaults if its manifest is missing or malformed."""
    return versions.load_sync_state(Archive.read(spark, data_dir).datasets)


def changed_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datasets whose source version differs from the stored version."""
    return versions.changed_datasets(
        read_source_versions(spark, data_dir), load_sync_state(spark, data_dir)
    )


def commit_sync_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit every changed dataset with a readable version and return the stored sync state."""
    datasets = Archive.read(spark, data_dir).datasets
    output = _restore_output_folder(datasets)
    to_commit = checkpoint(
        changed_datasets(spark, data_dir).dropna(subset="source_version")
    )
    sync.commit_sync_state(to_commit, output, RUN_TIME)

    state = versions.load_sync_state(output.manifests(datasets)).join(
        to_commit, "dataset", "left"
    )
    is_updated = isnotnull("reason").alias("updated")
    return state.select("dataset", "version", "last_sync_run", is_updated)


def run_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all datasets and return each one's outcome (skipped, failed, synced) and final state."""
    return sync.run_sync(*_restore_sync_folders(spark, data_dir), RUN_TIME)


def sync_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all six document kinds twice and return the stored state after each run."""
    archive = Archive.read(spark, data_dir)
    datasets = archive.datasets.select("dataset")
    output_dir = _restore_output_folder(archive.datasets, PUBLICATION_MANIFEST).root

    def sync_once(run_no: int, run_time: datetime) -> DataFrame:
        input_dir = _restore_input_folder(archive, run_time)
        report = publishing.sync_all_documents(
            datasets, input_dir, output_dir, run_time
        )
        state = publishing.read_publication_state(datasets, output_dir)
        report_with_state = report.drop("n_documents").join(state, ["dataset", "kind"])
        return report_with_state.select(lit(run_no).alias("run_no"), "*")

    return sync_once(1, EARLIER_RUN_TIME).unionByName(sync_once(2, RUN_TIME))


def archive_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive new and changed files over two runs and list the copies with their checksums."""
    archive = Archive.read(spark, data_dir)
    archive_dir = new_scratch_path(spark, "archive")
    for run_time in (EARLIER_RUN_TIME, RUN_TIME):
        landing_snapshot = LandingFolder(
            spark, _restore_input_folder(archive, run_time)
        ).archive()
        archiving.archive_landed_files(landing_snapshot, archive_dir, run_time)
    return archiving.list_archived_files(spark, archive_dir)


def resume_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a sync interrupted while committing state, rerun it and return the documents."""
    datasets, input_dir, output_dir = _restore_sync_folders(spark, data_dir)
    synced = sync.publish_changes(datasets, input_dir, output_dir).filter(
        "outcome = 'synced'"
    )
    commit_filter = consecutive_ranges(synced, col("n_documents"), 2)[-1]
    sync.commit_sync_state(
        synced.filter(commit_filter), OutputFolder(spark, output_dir), RUN_TIME
    )

    sync.run_sync(datasets, input_dir, output_dir, RUN_TIME)
    return sync.read_ability_documents(spark, output_dir)


def convert_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's linked ability documents after a full refresh with no version check."""
    datasets, input_dir, output_dir = _restore_sync_folders(spark, data_dir)
    sync.convert_datasets(datasets, input_dir, output_dir)
    return sync.read_ability_documents(spark, output_dir)


def _restore_output_folder(
    datasets: DataFrame, manifest_file: str = MANIFEST_FILE
) -> OutputFolder:
    spark = datasets.sparkSession
    output = OutputFolder(spark, new_scratch_path(spark, "output"), manifest_file)
    output.write_manifests(datasets)
    return output


def _restore_input_folder(archive: Archive, run_time: datetime = RUN_TIME) -> str:
    """Restore the landing folder as of ``run_time``. The latest run has no download cutoff."""
    snapshot = archive if run_time == RUN_TIME else archive.as_of(run_time)
    input_dir = new_scratch_path(archive.files.sparkSession, "exports")
    restore_folders(snapshot.current(), input_dir)
    return input_dir


def _restore_sync_folders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str, str]:
    """Restore current files and manifests, returning the datasets, input path and output path."""
    archive = Archive.read(spark, data_dir)
    input_dir, output = run_concurrently(
        spark,
        lambda: _restore_input_folder(archive),
        lambda: _restore_output_folder(archive.datasets),
    )
    return archive.datasets.select("dataset"), input_dir, output.root
