"""Approximate nearest neighbours by cosine similarity, using a k-means tree with calibrated recall.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Neighbouring leaves
are stored together in *shards* of bounded size, and an oversized leaf is split across several
shards. A query is routed once to each shard that holds a leaf it probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    expr,
    forall,
    isnotnull,
    lit,
    row_number,
    size,
    xxhash64,
)

from rulepress.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    ranges,
    run_starts,
)
from rulepress.llm.kmeans_tree import KMeansTree
from rulepress.operators.joins import lookup_join
from rulepress.operators.sizing import task_count
from rulepress.storage.scratch import run_with_metrics, stage

_QUERIES_PER_BATCH = 256
_ROUNDING_MARGIN = 1e-12
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double, leaf int"


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and searching the index.

    The tree is fitted on at most ``sample_values`` scalar values, which also bounds its size.
    A sample of ``calibration_queries`` queries is searched exhaustively to estimate how many leaves
    each query must probe to reach ``recall``. A task holds about ``shard_rows`` vectors and
    ``lane_queries`` queries.
    """

    recall: float = 0.96
    branching: int = 32
    leaf_rows: int = 64
    sample_values: int = 1 << 22
    calibration_queries: int = 256
    shard_rows: int = 4096
    lane_queries: int = 16_384
    seed: int = 0


def get_valid_vectors(df: DataFrame, dimension: int | None = None) -> DataFrame:
    """Return valid ``(vec_id, embedding)`` rows, deduplicated to the minimum vector per id.

    A row is dropped if its id or vector is null, or if the vector is all zeros, contains a null or
    non-finite value, or does not match ``dimension`` when one is given.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid = df.select(col("vec_id").cast("long"), vector).filter(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    )
    if dimension is not None:
        valid = valid.filter(size(vector) == dimension)
    return valid.groupBy("vec_id").agg(F.min(vector).alias("embedding"))


@dataclass(frozen=True)
class _IndexLayout:
    """The tree, plus each leaf's row count and contiguous shard range, indexed by node."""

    tree: KMeansTree
    sizes: np.ndarray
    first_shard: np.ndarray
    n_shards: np.ndarray

    @classmethod
    def of(cls, tree: KMeansTree, sizes: np.ndarray, shard_rows: int) -> _IndexLayout:
        leaves = tree.leaves()
        first_shard = np.zeros_like(sizes)
        first_shard[leaves] = lengths_to_offsets(sizes[leaves])[:-1] // shard_rows
        return cls(tree, sizes, first_shard, -(-sizes // shard_rows))

    def visits(
        self, query: np.ndarray, n_leaves: float, min_rows: int = 0
    ) -> np.ndarray:
        """Return the best ``n_leaves`` non-empty leaves, plus any needed to reach ``min_rows``."""
        leaves, n_rows = [], 0
        for leaf in self.tree.best_bins(query):
            if len(leaves) >= n_leaves and n_rows >= min_rows:
                break
            if self.sizes[leaf]:
                leaves.append(leaf)
                n_rows += self.sizes[leaf]
        return np.array(leaves, np.int32)


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree and its valid vectors, stored as ``(vec_id, embedding, leaf, shard)``."""

    rows: DataFrame
    layout: _IndexLayout
    settings: TreeSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> VectorIndex:
        """Index the vectors from :func:`get_valid_vectors` that have the most common dimension.

        Other columns are ignored. Searching an empty index returns no results.
        """
        valid = stage(get_valid_vectors(vectors))
        dimension_counts = valid.groupBy(size("embedding").alias("size")).count()
        dimension, n_rows = dimension_counts.orderBy(desc("count"), "size").first() or (
            1,
            0,
        )
        valid = valid.filter(size("embedding") == dimension)

        sample_size = max(settings.sample_values // dimension, 1)
        sample = _normalize_vectors(
            _sample(valid, n_rows, sample_size)["embedding"], dimension
        )
        leaf_rows = max(settings.leaf_rows * len(sample) / max(n_rows, 1), 2)
        tree = KMeansTree.fit(sample, settings.branching, leaf_rows, settings.seed)

        @arrow_udf("int")
        def assign_leaf(embeddings: pa.Array) -> pa.Array:
            return pa.array(tree.descend(_normalize_vectors(embeddings, dimension)))

        assigned = stage(valid.withColumn("leaf", assign_leaf("embedding")))
        counts = assigned.groupBy("leaf").count().toArrow()
        sizes = np.zeros(len(tree.centres), int)
        sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
        layout = _IndexLayout.of(tree, sizes, settings.shard_rows)

        leaf_shards = {
            "leaf": np.arange(len(sizes)),
            "first": layout.first_shard,
            "n": layout.n_shards,
        }
        rows = assigned.join(
            broadcast(assigned.sparkSession.createDataFrame(pa.table(leaf_shards))),
            "leaf",
        )
        shard = expr("first + pmod(hash(vec_id), n) AS shard")
        return cls(rows.select(*assigned.columns, shard), layout, settings)

    def search(
        self, queries: DataFrame, k: int = 5, n_leaves: float | None = None
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` matches of each valid query.

        A query never matches its own id, and gets all other rows if there are fewer than ``k``.
        Scores are exact cosine similarities in double precision, and ties go to the smaller id.
        Each query probes ``n_leaves`` leaves, which defaults to the result of :meth:`calibrate`.
        """
        valid_queries = get_valid_vectors(queries, self._dimension)
        valid_queries, n_queries = run_with_metrics(stage, valid_queries, count("*"))
        n_queries = n_queries or 0
        if n_leaves is None:
            sample = _sample(
                valid_queries, n_queries, self.settings.calibration_queries
            )
            n_leaves = self.calibrate(sample, k)
        return self._nearest(valid_queries, n_queries, k, n_leaves).drop("leaf")

    def calibrate(self, sample: pa.Table, k: int) -> int:
        """Return the number of leaves to probe to reach the target recall on the sample.

        The target is raised by its standard error, so a small sample errs towards more leaves.
        """
        queries = self.rows.sparkSession.createDataFrame(sample)
        ground_truth = self._nearest(queries, sample.num_rows, k, math.inf).toArrow()
        if not ground_truth.num_rows:
            return 1
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        n_probes = np.zeros(len(leaves), int)
        leaf_rank = np.zeros(len(self.layout.sizes), int)
        vectors = _normalize_vectors(sample["embedding"], self._dimension)
        for query_id, query in zip(sample["vec_id"].to_numpy(), vectors):
            probe_order = self.layout.visits(query, math.inf)
            leaf_rank[probe_order] = np.arange(1, len(probe_order) + 1)
            n_probes[query_ids == query_id] = leaf_rank[leaves[query_ids == query_id]]
        recall = self.settings.recall
        recall = min(recall + math.sqrt(recall * (1 - recall) / len(n_probes)), 1)
        return int(np.quantile(n_probes, recall, method="higher"))

    @property
    def _dimension(self) -> int:
        return self.layout.tree.centres.shape[1]

    def _nearest(
        self, queries: DataFrame, n_queries: int, k: int, n_leaves: float
    ) -> DataFrame:
        """Run the search, salting hot shards to spread their queries across tasks."""
        queries_per_task = self.settings.lane_queries
        parallelism = task_count(queries)
        probes = queries.repartition(
            max(n_queries // queries_per_task, parallelism), "vec_id"
        ).mapInArrow(
            partial(
                _route_queries, layout=self.layout, n_leaves=n_leaves, min_rows=k + 1
            ),
            f"{queries.schema.toDDL()}, shard long, leaves array<int>",
        )
        if n_queries <= queries_per_task:
            probes, rows = (df.withColumn("lane", lit(0)) for df in (probes, self.rows))
        else:
            probes, rows = _salt_shards(stage(probes), self.rows, queries_per_task)
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            rows.groupBy("shard", "lane")
        )
        dimension = self._dimension
        candidates = cogrouped.applyInArrow(
            lambda shard_queries, shard: _search_shard(
                shard_queries, shard, k, dimension
            ),
            _SEARCH_RESULT_SCHEMA,
        )
        score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(score_window))
        return ranked.filter(col("rank") <= k).select(
            "query_id", "rank", *candidates.columns[1:]
        )


def _salt_shards(
    probes: DataFrame, rows: DataFrame, queries_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, ``lane``, to each probe and replicate its shard's rows per salt value."""
    salt_counts = stage(
        probes.groupBy("shard").agg(
            ceil(count("*") / queries_per_task).alias("n_lanes")
        )
    )
    salt = expr("pmod(hash(vec_id), n_lanes)")
    all_salts = expr("explode(sequence(0, n_lanes - 1))")
    return (
        lookup_join(probes, salt_counts, ["shard"]).withColumn("lane", salt),
        lookup_join(rows, salt_counts, ["shard"]).withColumn("lane", all_salts),
    )


def _sample(df: DataFrame, n_rows: int, sample_size: int) -> pa.Table:
    """Sample the rows with the smallest id hashes, prefiltering to keep the sort small."""
    hash_fraction = xxhash64("vec_id") / 2.0**64 + 0.5
    candidates = df.filter(hash_fraction <= (2 * sample_size + 32) / max(n_rows, 1))
    return candidates.orderBy(hash_fraction, "vec_id").limit(sample_size).toArrow()


def _scale_vectors(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Convert to doubles and scale each row by a power of two.

    This preserves cosine similarity exactly and keeps squared values in floating-point range.
    """
    vectors = flatten_lists(embeddings).astype(float).reshape(-1, dimension)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(embeddings: pa.Array, dimension: int) -> np.ndarray:
    vectors = _scale_vectors(embeddings, dimension)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _route_queries(
    batches: Iterable[pa.RecordBatch],
    layout: _IndexLayout,
    n_leaves: float,
    min_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and target shard, listing the leaves to probe in that shard."""
    for batch in batches:
        for i, query in enumerate(
            _normalize_vectors(batch["embedding"], layout.tree.centres.shape[1])
        ):
            leaves = layout.visits(query, n_leaves, min_rows)
            shards = ranges(layout.first_shard[leaves], layout.n_shards[leaves])
            order = np.argsort(shards)
            leaves = np.repeat(leaves, layout.n_shards[leaves])
            starts = run_starts(shards[order])
            yield (
                batch.take(np.full(len(starts), i))
                .append_column("shard", pa.array(shards[order][starts]))
                .append_column(
                    "leaves",
                    to_list_array(leaves[order], np.append(starts, len(order))),
                )
            )


def _search_shard(
    shard_queries: pa.Table, shard: pa.Table, k: int, dimension: int
) -> pa.Table:
    """Return each query's top ``k`` matches among the leaves it probes in this shard."""
    shard = shard.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
    shard = shard.take(
        _limit_duplicate_vectors(_scale_vectors(shard["embedding"], dimension), k + 1)
    )
    ids = shard["vec_id"].to_numpy()
    leaves = shard["leaf"].to_numpy()
    vectors = _scale_vectors(shard["embedding"], dimension)
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]

    def search_batch(batch: pa.Table) -> pa.Table:
        query_ids = batch["vec_id"].to_numpy()
        queries = _scale_vectors(batch["embedding"], dimension)
        probed_leaves = flatten_lists(batch["leaves"])
        probe_query_idx = pc.list_parent_indices(
            batch["leaves"].combine_chunks()
        ).to_numpy()
        scores = np.full((len(queries), len(ids) + k), -np.inf)
        for leaf in np.unique(probed_leaves):
            leaf_slice = slice(*np.searchsorted(leaves, [leaf, leaf + 1]))
            leaf_queries = probe_query_idx[probed_leaves == leaf]
            scores[leaf_queries, leaf_slice] = (
                queries[leaf_queries] @ unit_vectors[leaf_slice].T
            )
        scores[:, : len(ids)][query_ids[:, None] == ids] = -np.inf

        # Matrix product rounding varies by position, so rescore top candidates in a fixed order.
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        query_idx, row_idx = np.nonzero(scores > kth_score - _ROUNDING_MARGIN)
        exact_scores = (queries[query_idx] * vectors[row_idx]).sum(axis=1)
        exact_scores /= np.linalg.norm(queries, axis=1)[query_idx] * norms[row_idx]
        order = np.lexsort((ids[row_idx], -exact_scores, query_idx))
        top_k = order[_rank_within_ties(query_idx) < k]
        columns = [
            query_ids[query_idx[top_k]],
            ids[row_idx[top_k]],
            exact_scores[top_k],
            leaves[row_idx[top_k]],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score", "leaf"])

    starts = range(0, max(shard_queries.num_rows, 1), _QUERIES_PER_BATCH)
    return pa.concat_tables(
        search_batch(shard_queries.slice(start, _QUERIES_PER_BATCH)) for start in starts
    )


def _limit_duplicate_vectors(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of the first ``max_copies`` occurrences of each vector.

    Later duplicates always lose the tie-break, so they can be dropped.
    """
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    return np.sort(order[_rank_within_ties(group_ids[order]) < max_copies])


def _rank_within_ties(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
