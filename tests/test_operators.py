"""Test join, ordering and relational operators on skewed data."""

from __future__ import annotations

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, repeat, spark_partition_id

from rulepress.operators import relational
from rulepress.operators.joins import lookup_join, salted_join
from rulepress.operators.ordering import (
    consecutive_ranges,
    number_rows,
    with_preceding_max,
    with_previous,
)
from rulepress.operators.sizing import (
    check_for_broadcast,
    estimated_bytes,
    stage_with_size,
)
from rulepress.storage.scratch import stage
from tests.support import assert_same_rows, table


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = Random(0)
    keys = ["hot"] * 20 + [None, *"abcdefghijklmnopqrs"]
    numbers = rng.sample(range(9999), 3000)
    return [(rng.choice(keys), n, rng.randrange(1000)) for n in numbers]


@pytest.fixture
def rows(spark, skewed):
    return table(spark, "key string, n int, value int", skewed)


def group_sorted_rows(skewed: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(skewed, key=lambda row: row[1])
    return [
        [row for row in sorted_rows if row[0] == key]
        for key in {row[0] for row in skewed}
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, rows, how):
    right = table(
        spark, "label int, key string", enumerate(["hot", "hot", "a", None, "z"])
    )
    salted = salted_join(rows, right, ["key"], how, rows_per_salt=50)
    assert salted.columns == rows.join(right, "key", how).columns
    assert_same_rows(salted, rows.join(right, "key", how))


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates = spark.range(0, 64_000, numPartitions=64).select(
        (col("id") < 0).alias("key")
    )
    right = table(spark, "key boolean", [(False,)])
    joined = salted_join(duplicates, right, ["key"], rows_per_salt=1000)
    partition_sizes = joined.groupBy(spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < 64_000 / 3


def test_lookup_is_broadcast_only_within_threshold(spark, rows, request):
    def uses_salted_join() -> bool:
        joined = lookup_join(rows, rows.groupBy("key").count(), ["key"])
        return "_salt" in joined._jdf.queryExecution().optimizedPlan().toString()

    assert not uses_salted_join()
    request.getfixturevalue("as_if_large")
    assert uses_salted_join()


def test_broadcast_check_uses_uncompressed_size(spark):
    texts = array(repeat(lit("the same wording "), 1000)).alias("texts")
    lookup = stage(spark.range(4000).select("id", texts))
    assert estimated_bytes(lookup) < 1 << 20
    assert not check_for_broadcast(lookup)[1]
    assert check_for_broadcast(lookup.filter("id < 100"))[1]


def test_broadcast_check_uses_size_measured_during_staging(spark):
    large_df = spark.range(4000).select(
        repeat(lit("the same wording "), 1000).alias("text")
    )
    staged, n_bytes = stage_with_size(large_df)
    assert n_bytes == 4000 * (8 + 17_000)
    assert not check_for_broadcast(staged, n_bytes)[1]
    assert check_for_broadcast(*stage_with_size(large_df.filter("false")))[1]


def test_size_estimate_handles_nested_types_nulls_and_quoted_column_names(spark):
    df = spark.sql(
        "SELECT array(named_struct('x', array('ab', null))) AS x, map('k', 1) AS `a.b``c`,"
        " string(null) AS n"
    )
    nested_bytes = 5 * 8 + 2
    map_bytes = 5 * 8 + 1
    null_bytes = 8
    assert stage_with_size(df)[1] == nested_bytes + map_bytes + null_bytes


def test_number_rows_within_groups(as_if_large, rows, skewed):
    expected = [
        (*row, i)
        for group in group_sorted_rows(skewed)
        for i, row in enumerate(group, 1)
    ]
    assert_same_rows(number_rows(rows, ["key"], ["n"], "at"), expected)


def test_number_rows_without_partition_keys(as_if_large, rows, skewed):
    expected = enumerate(sorted(row[1] for row in skewed), 1)
    assert_same_rows(number_rows(rows, [], ["n"], "at").select("at", "n"), expected)


def test_preceding_max_across_slice_boundaries(as_if_large, rows, skewed):
    expected = [
        (*row, preceding_max)
        for group in group_sorted_rows(skewed)
        for row, preceding_max in zip(
            group, [None, *accumulate((row[2] for row in group), max)]
        )
    ]
    assert_same_rows(
        with_preceding_max(rows, ["key"], ["n"], col("value"), "peak"), expected
    )


def test_previous_row_across_slice_boundaries(as_if_large, rows, skewed):
    expected = [
        (*row, previous_row and previous_row[1:])
        for group in group_sorted_rows(skewed)
        for row, previous_row in zip(group, [None, *group])
    ]
    assert_same_rows(with_previous(rows, ["key"], ["n"], ["value"]), expected)


def test_consecutive_ranges_cover_each_row_exactly_once(rows, skewed):
    ranges = consecutive_ranges(rows, col("n"), 4)
    partitions = [
        sorted(row.n for row in rows.filter(cond).collect()) for cond in ranges
    ]
    assert sum(partitions, []) == sorted(row[1] for row in skewed)
    assert all(700 < len(partition) < 800 for partition in partitions)


def test_select_declared_columns_orders_columns_and_is_case_sensitive(rows):
    assert relational.select_declared_columns(rows, ["value", "key"]).columns == [
        "value",
        "key",
    ]
    with pytest.raises(KeyError, match="KEY"):
        relational.select_declared_columns(rows, ["KEY"])


def test_blank_keys_are_inline_only_when_treated_as_missing(spark):
    links = table(spark, "key string", [(None,), ("",), ("1",)])
    assert_same_rows(relational.inline_rows(links, "key"), [(None,), ("",)])
    assert_same_rows(relational.linked_rows(links, "key"), [("1",)])
    assert_same_rows(
        relational.inline_rows(links, "key", blank_is_missing=False), [(None,)]
    )
    assert_same_rows(
        relational.linked_rows(links, "key", blank_is_missing=False), [("",), ("1",)]
    )


def test_collect_memberships_preserves_duplicates(spark):
    data = [(1, "b", 1), (1, "", 3), (1, "b", 4), (1, "a", 2)]
    members = table(spark, "key int, value string, at int", data)
    collected = relational.collect_memberships(members, ["key"], "value", "values")
    assert_same_rows(collected, [(1, ["", "a", "b", "b"])])
    ordered = relational.collect_memberships(
        members, ["key"], "value", "values", order_by="at"
    )
    assert_same_rows(ordered, [(1, ["b", "a", "", "b"])])


def test_deduplicate_keeps_one_complete_row_per_key(rows, skewed):
    expected = [
        (*min(group, key=lambda row: (row[2], row[1])), len(group))
        for group in group_sorted_rows(skewed)
    ]
    deduplicated = relational.deduplicate_by_key(
        rows, ["key"], ["value"], count_as="copies"
    )
    assert_same_rows(deduplicated, expected)


def test_stable_ids_continue_sequence_per_scope(spark):
    registry = table(
        spark, "scope string, key string, id string", [("s", "m", "111000001")]
    )
    incoming = table(spark, "scope string, key string", zip("ssst", "zmam"))
    assert_same_rows(
        relational.assign_stable_ids(
            incoming, registry, ["key"], ["key"], scope=["scope"]
        ),
        [
            ("s", "m", "111000001"),
            ("s", "a", "111000002"),
            ("s", "z", "111000003"),
            ("t", "m", "111000001"),
        ],
    )
