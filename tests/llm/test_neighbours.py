"""Test nearest-neighbour search against brute-force cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from rulepress.llm import queries
from rulepress.llm.neighbours import TreeSettings, VectorIndex
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, table

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(
    vectors: dict[int, list], query_ids: list[int], k: int = 5
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        query = np.array(vectors[query_id], float)
        scores = (
            (matrix * query).sum(axis=1)
            / np.linalg.norm(matrix, axis=1)
            / math.hypot(*query)
        )
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [(query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)]
    return rows


def recall(actual: list, vectors: dict[int, list]) -> float:
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    assert len(actual) == len(expected)
    for row in actual:
        query = vectors[row.query_id]
        neighbour = vectors[row.vec_id]
        cosine = (
            math.sumprod(query, neighbour) / math.hypot(*query) / math.hypot(*neighbour)
        )
        assert row.score == pytest.approx(cosine, abs=1e-14)
    return len({row[:3:2] for row in actual} & {row[:3:2] for row in expected}) / len(
        expected
    )


def test_clustered_vectors_need_few_leaves_even_for_uncalibrated_queries(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=8000)]
    vectors = dict(enumerate((points + 0.4 * rng.normal(size=points.shape)).tolist()))
    vectors_df = table(spark, SCHEMA, vectors.items())
    settings = TreeSettings(
        branching=4,
        sample_values=40_000,
        calibration_queries=60,
        shard_rows=900,
        lane_queries=70,
    )
    index = VectorIndex.build(vectors_df, settings)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    assert index.rows.count() == len(vectors)
    assert (
        index.calibrate(queries_df.toArrow(), 5) < len(index.layout.tree.leaves()) / 4
    )
    assert recall(index.search(queries_df).collect(), vectors) >= 0.9


def test_spreads_duplicate_vectors_across_shards_and_breaks_ties_by_lowest_id(spark):
    points = np.random.default_rng(1).normal(size=(600, 8))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, SCHEMA, vectors.items())
    index = VectorIndex.build(vectors_df, TreeSettings(leaf_rows=10, shard_rows=40))
    assert max(n for _, n in index.rows.groupBy("shard").count().collect()) <= 120
    result_df = index.search(vectors_df.filter("vec_id < 30"), n_leaves=math.inf)
    assert_same_rows(result_df, brute_force_knn(vectors, list(range(30))))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (1, [4e300, 3e300]),
        (2, [-3e-300, -4e-300]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = add_conflicting_columns(
        table(
            spark,
            SCHEMA,
            [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
        )
    )
    result_df = VectorIndex.build(vectors_df, TreeSettings(leaf_rows=1)).search(
        vectors_df.filter("vec_id != 1")
    )
    assert_same_rows(
        result_df, [(0, 1, 1, 0.96), (0, 2, 2, -1.0), (2, 1, 1, -0.96), (2, 2, 0, -1.0)]
    )


def test_sample_embeddings(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet")
    vectors = dict(
        zip(embeddings["vec_id"].to_pylist(), embeddings["embedding"].to_pylist())
    )
    assert (
        recall(queries.nearest_neighbours(spark, sample_dir).collect(), vectors) >= 0.9
    )
