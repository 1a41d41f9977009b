from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from rulepress.storage import batched, hadoop, scratch
from rulepress.storage.batched import AppendTable, KeyedTable
from tests.support import assert_same_rows, table

SCHEMA = "key string, value int"


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])


def test_replayed_batch_is_not_appended_twice(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA, partition_by=["key"])
    assert append_table.read().count() == 0
    for batch_id, rows in [
        (0, [("a", 1)]),
        (1, [("a", 1), ("07", 2)]),
        (1, [("07", 2)]),
        (2, []),
    ]:
        append_table.write(table(spark, SCHEMA, rows), batch_id)
    assert_same_rows(append_table.read(), [("a", 1), ("07", 2)])


def test_upserts_replace_by_key_and_preserve_history(spark, keyed):
    keyed.write(table(spark, SCHEMA, [("a", 1), ("b", 1)]))
    keyed.write(table(spark, SCHEMA, [("b", None), ("c", 2)]))
    assert_same_rows(keyed.read(), [("a", 1), ("b", None), ("c", 2)])
    assert_same_rows(keyed.read(before=1), [("a", 1), ("b", 1)])


def test_failed_upsert_leaves_table_unchanged(spark, keyed):
    keyed.write(table(spark, SCHEMA, [("a", 1)]))
    value = when(col("id") < 7, 2).otherwise(raise_error("stop"))
    failing_df = spark.range(8).select(lit("a").alias("key"), value.alias("value"))
    with pytest.raises(Exception, match="stop"):
        keyed.write(failing_df)
    assert_same_rows(keyed.read(), [("a", 1)])


def test_read_starts_from_latest_snapshot(spark, keyed, monkeypatch):
    monkeypatch.setattr(batched, "SNAPSHOT_EVERY", 2)
    for batch_id, key in enumerate("abca"):
        keyed.write(table(spark, SCHEMA, [(key, batch_id)]))
    assert_same_rows(keyed.read(), [("a", 3), ("b", 1), ("c", 2)])
    assert {Path(file).parent.name for file in keyed.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_lookup_prunes_buckets_by_key(spark, keyed):
    keyed.write(table(spark, SCHEMA, [(str(n), 0) for n in range(50)]))
    keyed.write(table(spark, SCHEMA, [("7", 1), ("8", 1)]))
    result = keyed.look_up(table(spark, "key string", zip(["7", "7", "9", "absent"])))
    assert_same_rows(result, [("7", 1), ("9", 0)])
    assert "In(_bucket" in result._jdf.queryExecution().executedPlan().toString()


def test_staging_leaves_session_config_unchanged(spark):
    original_conf = spark.conf.getAll
    scratch.stage(spark.range(3).repartition(2))
    assert spark.conf.getAll == original_conf


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = scratch.stage(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = scratch.stage(spark.range(3)).inputFiles()[0]
        assert hadoop.glob(spark, scoped_file)
    assert not hadoop.glob(spark, scoped_file)
    assert unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    session = Mock(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    scratch.get_shared_folder(session)
    context.setCheckpointDir.assert_called_once_with("hdfs:///shared")
