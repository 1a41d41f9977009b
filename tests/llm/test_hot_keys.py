"""Tests that a skewed key shared by most documents is split across tasks in every join on it."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest

from rulepress.llm.near_duplicates import near_duplicate_groups
from rulepress.llm.substrings import remove_repeats
from rulepress.storage import scratch
from tests.llm.corpus import documents, assign_doc_ids
from tests.support import LARGE_DATA_SETTINGS, settings

# Spark's default AQE skew join handling, with size thresholds scaled down for the test data.
SMALL_PARTITIONS = LARGE_DATA_SETTINGS | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.files.minPartitionNum": "8",
}


@pytest.fixture
def split_keys(spark, monkeypatch) -> Iterator[set[str]]:
    """Collect the first join key of each skew-optimized join run while staging tables."""
    skewed_keys, original_store = set(), scratch.store

    def store_and_record_skewed_keys(df, *args, **kwargs):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        skewed_keys.update(re.findall(r"Join\(skew=true\) \[(\w+)", plan))
        return original_store(df, *args, **kwargs)

    monkeypatch.setattr(scratch, "store", store_and_record_skewed_keys)
    with settings(spark, SMALL_PARTITIONS):
        yield skewed_keys


def test_splits_skewed_joins_for_passage_in_every_document(spark, split_keys):
    docs = documents(spark, assign_doc_ids([[f"w{i}" for i in range(20)]] * 3000))
    cleaned = remove_repeats(docs.repartition(4))
    assert dict(cleaned.groupBy("n_removed").count().collect()) == {0: 1, 20: 2999}
    assert split_keys >= {"anchor", "there"}


def test_splits_skewed_joins_for_large_group_of_exact_and_near_duplicates(
    spark, split_keys
):
    original = [f"w{i}" for i in range(200)]
    texts = [*[original] * 12_000, *([*original, f"own{n}"] for n in range(600))]
    groups = near_duplicate_groups(
        documents(spark, assign_doc_ids(texts)).repartition(4)
    )
    assert groups.filter("kept").count() == 1
    assert split_keys >= {"fingerprint", "group", "b"}
