"""Tests that stateful job results are unaffected by batch boundaries, restarts and replays."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month

from rulepress.operators.ordering import consecutive_ranges
from rulepress.plans.catalog import CheckedFiles
from rulepress.plans.registers import DefinitionRegistry, UnitRegistry
from rulepress.queries import history_sql, streams_sql
from rulepress.queries.views_sql import EXPORT_VIEWS, FIELD_VIEWS
from rulepress.sources.archive import LINES_SCHEMA, Archive
from rulepress.sources.tables import FieldTables, read_table
from rulepress.spec import RULE_EXPORT
from rulepress.storage.scratch import checkpoint
from rulepress.streaming.abilities import InlineDefinitions, LinkedAbilities
from rulepress.streaming.downloads import CurrentFiles, FetchSessions, VersionChanges
from rulepress.streaming.exports import ExportIngest, RecordRepair
from rulepress.streaming.job import StreamJob
from tests.support import assert_matches_sql, assert_same_rows, table


def run_increment(job: StreamJob, df: DataFrame, stop_once: bool = False) -> None:
    """Run a job on new rows. With ``stop_once``, fail before the batch commits, then restart."""
    input_dir = f"{job.folder}/inbox"
    df.write.parquet(input_dir, mode="append")
    stream_df = job.spark.readStream.schema(df.schema).parquet(input_dir)
    if stop_once:
        original_apply = job.apply

        def apply_and_fail(batch_df: DataFrame, batch_id: int) -> None:
            original_apply(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(job, "apply", apply_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job.start(stream_df).awaitTermination()
    job.start(stream_df).awaitTermination()


def run_with_restart(job: StreamJob, df: DataFrame, order_col) -> DataFrame:
    in_first_batch, in_second_batch = consecutive_ranges(df, order_col, 2)
    run_increment(job, df.filter(in_first_batch))
    run_increment(job, df.filter(in_second_batch), stop_once=True)
    return job.result()


@pytest.fixture
def archive(spark, odd_dir) -> Archive:
    return Archive.read(spark, odd_dir)


def test_current_files_recover_after_restart(spark, archive, odd_dir, tmp_path):
    actual_df = run_with_restart(
        CurrentFiles(spark, str(tmp_path)), archive.files, col("file_id")
    )
    assert_matches_sql(actual_df, odd_dir, streams_sql.STREAM_CURRENT_FILES)


def test_fetch_sessions_recover_after_restart(spark, archive, odd_dir, tmp_path):
    actual_df = run_with_restart(
        FetchSessions(spark, str(tmp_path)), archive.files, col("file_id")
    )
    assert_matches_sql(actual_df, odd_dir, streams_sql.STREAM_FETCH_SESSIONS)


def test_version_changes_recover_after_restart(spark, archive, odd_dir, tmp_path):
    job = VersionChanges(spark, str(tmp_path), odd_dir)
    actual_df = run_with_restart(job, archive.files, col("file_id"))
    assert_matches_sql(actual_df, odd_dir, streams_sql.STREAM_VERSION_CHANGES)


def test_ingest_recovers_after_restart_and_lists_rejected_files(
    spark, archive, odd_dir, tmp_path
):
    job = ExportIngest(spark, str(tmp_path), odd_dir)
    actual_df = run_with_restart(job, archive.files, F.hash("file_id"))
    assert_matches_sql(actual_df, odd_dir, streams_sql.STREAM_EXPORT_INGEST)
    rejected_sql = (
        f"{EXPORT_VIEWS} SELECT file_id, status FROM checked WHERE status <> 'loaded'"
    )
    assert_matches_sql(
        job.rejected.read().select("file_id", "status"), odd_dir, rejected_sql
    )
    assert job.table("factions").columns[-3:] == ["id", "name", "link"]


def test_linked_abilities_recover_after_restart(spark, odd_dir, tmp_path):
    job = LinkedAbilities(
        spark, str(tmp_path), FieldTables(spark, odd_dir)["abilities"]
    )
    links_df = read_table(spark, odd_dir, "datasheets_abilities")
    actual_df = run_with_restart(job, links_df, F.hash("type", "line"))
    assert_matches_sql(actual_df, odd_dir, streams_sql.STREAM_ENTITY_MASTER)


def test_inline_definition_ids_are_stable_across_batches(spark, sample_dir, tmp_path):
    job = InlineDefinitions(spark, str(tmp_path))
    links_df = read_table(spark, sample_dir, "datasheets_abilities")
    in_first_batch = F.hash("datasheet_id") < 0
    run_increment(job, links_df.filter(in_first_batch))
    initial_definitions = set(job.result().drop("n_rows").collect())
    run_increment(job, links_df.filter(~in_first_batch), stop_once=True)

    registry_df = job.result()
    assert initial_definitions < set(registry_df.drop("n_rows").collect())
    ids = sorted(int(row.id) for row in registry_df.collect())
    assert ids == list(range(111_000_001, 111_000_001 + len(ids)))
    counts_sql = (
        "SELECT name, description, type, count(*) AS n_rows FROM inline GROUP BY ALL"
    )
    assert_matches_sql(registry_df.drop("id"), sample_dir, FIELD_VIEWS + counts_sql)


def test_repair_emits_only_complete_records(spark, tmp_path):
    job = RecordRepair(spark, str(tmp_path))
    # A synthetic file with worst-case batch boundaries and two rows of invalid UTF-8.
    batches = [
        ([(1, b"\xff"), (2, b"\xef\xbb\xbfa|b\r")], []),
        ([(5, b"1|x|\r "), (6, b"\xc3|")], ["1|x|"]),
        ([(7, b"2|y")], ["1|x|"]),
        ([(9000, b"z| "), (9001, b"3|")], ["1|x|", " 2|yz| "]),
    ]
    for index, (rows, expected) in enumerate(batches):
        run_increment(
            job,
            table(spark, LINES_SCHEMA, [(1, *row) for row in rows]),
            stop_once=index == 1,
        )
        assert_same_rows(job.result().drop("file_id"), enumerate(expected, 1))
    assert_same_rows(job.quarantine.read().select("line_no"), [(1,), (6,)])


def test_repair_scans_valid_batch_at_most_three_times(spark, tmp_path):
    job = RecordRepair(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    job.apply(table(spark, LINES_SCHEMA, [(1, 1, b"a|b|"), (1, 2, b"1|x")]), 0)
    second_batch_df = table(spark, LINES_SCHEMA, [(1, 3, b"y|"), (1, 4, b"2|z|")])
    job.apply(second_batch_df.mapInArrow(count_rows_read, LINES_SCHEMA), 1)
    assert_same_rows(job.result(), [(1, 1, "1|xy|"), (1, 2, "2|z|")])
    assert rows_read.value <= 3 * second_batch_df.count()


def test_repair_handles_nulls_duplicates_and_fully_invalid_batches(spark, tmp_path):
    job = RecordRepair(spark, str(tmp_path))
    # Synthetic files. The second batch contains only deliberately corrupted rows.
    invalid_rows = [(1, 4, b"\xff"), (1, 4, b"\xff"), (None, 1, b"\xc3")]
    initial_rows = [(1, 1, b"a|b|"), (1, 2, None), (1, 3, b"1|x"), (2, 1, None)]
    for rows in (
        initial_rows,
        invalid_rows,
        [],
        [(1, 5, b"y|"), (1, 6, b"2|z|"), (1, 6, b"2|z|")],
    ):
        run_increment(job, table(spark, LINES_SCHEMA, rows))
    assert_same_rows(job.result(), [(1, 1, "1|xy|"), (1, 2, "2|z|"), (1, 3, "2|z|")])
    assert_same_rows(job.quarantine.read(), invalid_rows)


def load_valid_downloads(
    archive: Archive, table_name: str
) -> tuple[DataFrame, DataFrame]:
    checked_files = CheckedFiles(archive, RULE_EXPORT.only(table_name))
    return (
        checkpoint(checked_files.loaded()),
        checked_files.catalog().staged()[table_name],
    )


def test_unit_upsert_handles_late_and_replayed_batches(
    spark, archive, odd_dir, tmp_path
):
    downloads_df, records_df = load_valid_downloads(archive, "datasheets")
    is_recent = month("fetched_at") > 8
    for in_batch in (is_recent, ~is_recent, ~is_recent):
        UnitRegistry(spark, str(tmp_path)).merge(
            downloads_df.filter(in_batch), records_df.filter(in_batch)
        )
    units_df = UnitRegistry(spark, str(tmp_path)).read()
    assert_matches_sql(units_df, odd_dir, history_sql.UPSERT_DATASHEETS)


def test_definition_registry_extend_is_idempotent(spark, archive, odd_dir, tmp_path):
    downloads_df, records_df = load_valid_downloads(archive, "datasheets_abilities")
    registry = DefinitionRegistry(spark, str(tmp_path))
    is_recent = month("fetched_at") > 6
    for in_batch in (~is_recent, is_recent, is_recent):
        registry.extend(downloads_df.filter(in_batch), records_df.filter(in_batch))
    assert_matches_sql(registry.read(), odd_dir, history_sql.STABLE_GENERATED_IDS)
