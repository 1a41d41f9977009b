"""Test the inverted index on synthetic abilities."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from rulepress.plans import search
from tests.support import assert_same_rows, settings, table

SCHEMA = "id string, name string, description string"


def test_counts_terms_per_id_and_skips_rows_with_null_text(spark):
    rows = [
        ("1", "Aim", "aim, AIM high"),
        ("1", "Aim", ""),
        (None, "aim", ""),
        ("2", None, "aim"),
    ]
    assert_same_rows(
        search.ability_search_index(table(spark, SCHEMA, rows)),
        [("aim", "1", 2, 2, 2), ("high", "1", 0, 1, 1), ("aim", None, 1, 0, 2)],
    )


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_partition_count_scales_with_text_size(spark, monkeypatch, broadcast_threshold):
    monkeypatch.setattr(search, "TEXT_BYTES_PER_TASK", 4000, raising=False)
    master = table(spark, SCHEMA, [(str(n), f"own{n}", "a b c") for n in range(1500)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        index = search.ability_search_index(master).withColumn(
            "task", spark_partition_id()
        )
        rows = index.collect()
    assert len(rows) == 6000
    assert len({row.task for row in rows}) >= 12
