"""Near-duplicate detection: circulant MinHash LSH, exact verification, connected components.

Buckets are never expanded into all pairs. Each member is compared with the bucket's leader, which
resolves a duplicate group of any size in linear time. The few buckets that still span several
groups afterwards are resolved by exact prefix filtering on their members' rarest shingles.

Joins on potentially skewed keys run between staged tables, so that adaptive query execution can
split the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
)

from rulepress.llm.batches import lengths_to_run_ids, rebatch_by_size
from rulepress.llm.minhash import CirculantMinHash
from rulepress.llm.words import DOCUMENT_KEY_TYPE, document_key
from rulepress.operators.components import label_components
from rulepress.storage.scratch import run_with_metrics, stage, stage_result


def near_duplicate_groups(
    docs: DataFrame, method: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the row's connected component of near duplicates, and
    ``kept`` is true if it equals the row's own id. Text that is null or has no words has no
    shingles and matches nothing. Rows that share an id are each evaluated on their own text. A
    component's id is null only if it has no non-null id. Text is never truncated, other columns
    are ignored, and empty input produces empty output.
    """
    return _assign_components(docs, method).select(
        "doc_id",
        col("size").alias("n_shingles"),
        "component_id",
        col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by text hash, then by the other columns.
    """
    kept_keys = (
        _assign_components(docs, method)
        .filter("key = first_key")
        .select("key")
        .distinct()
    )
    tiebreaker = to_json(struct("*").dropFields("text"))
    rows = docs.select(
        document_key().alias("key"), struct("*").alias("row"), tiebreaker.alias("by")
    )
    deduplicated = rows.groupBy("key").agg(min_by("row", "by").alias("row"))
    return deduplicated.join(kept_keys, "key", "left_semi").select("row.*")


def _assign_components(docs: DataFrame, method: CirculantMinHash) -> DataFrame:
    """Return ``(doc_id, key, size, component_id, first_key)`` for each row."""
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("key"),
        col("text").cast("binary"),
    )
    permutations = spark.sparkContext.broadcast(method.permutations())

    def build_components() -> DataFrame:
        sketches = stage(
            texts.mapInArrow(
                lambda batches: method.sketch(batches, permutations.value),
                f"doc_id long, key {DOCUMENT_KEY_TYPE}, size long, fingerprint binary,"
                " buckets array<long>",
            )
        )
        # Collapse documents with identical shingle sets into one node before any comparison.
        nodes = stage(
            sketches.filter("size > 0")
            .groupBy("fingerprint")
            .agg(
                F.min(struct("key", "doc_id")).alias("first"),
                first("buckets").alias("buckets"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        labels = _label_nodes(nodes, texts, method)
        labelled = stage(_with_group(nodes.drop("buckets"), labels))
        representatives = stage(
            labelled.groupBy("group").agg(F.min("first").alias("first"))
        )
        by_fingerprint = labelled.drop("first").join(representatives, "group")
        return sketches.join(by_fingerprint, "fingerprint", "left").select(
            "doc_id",
            "key",
            "size",
            coalesce("first.doc_id", "doc_id").alias("component_id"),
            coalesce("first.key", "key").alias("first_key"),
        )

    return stage_result(spark, build_components)


def _label_nodes(
    nodes: DataFrame, docs: DataFrame, method: CirculantMinHash
) -> DataFrame:
    """Return ``(node, label)`` for the nodes that have a near duplicate."""
    members = _find_bucket_collisions(nodes)
    candidates = nodes.join(members, "node", "left_semi").select("node", "first.key")
    texts = stage(
        docs.dropDuplicates(["key"]).join(candidates, "key").select("node", "text")
    )

    # Use the member with the most collisions as leader: it is closest to the original document.
    leader = max_by("node", struct("n_collisions", "node")).alias("leader")
    leaders = stage(members.groupBy("bucket").agg(leader))
    non_leaders = stage(members.join(leaders, "bucket").filter("node != leader"))
    leader_pairs = non_leaders.select(col("node").alias("a"), col("leader").alias("b"))
    labels = label_components(_verify_pairs(leader_pairs, texts, method))

    unresolved, n_unresolved = run_with_metrics(
        stage, _find_unresolved_nodes(non_leaders, labels), count("*")
    )
    if not n_unresolved:
        return labels
    edges = _verify_pairs(
        _find_cross_group_candidates(texts.join(unresolved, "node"), method),
        texts,
        method,
    )
    return label_components(labels.toDF("a", "b").unionByName(edges))


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, n_collisions)`` for buckets with more than one member."""
    members = nodes.select(explode("buckets").alias("bucket"), "node")
    bucket_sizes = stage(members.groupBy("bucket").count().filter("count > 1"))
    n_collisions = F.sum("count").over(Window.partitionBy("node")).alias("n_collisions")
    return stage(
        members.join(bucket_sizes, "bucket").select("bucket", "node", n_collisions)
    )


def _with_group(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("group", coalesce("label", "node")).drop("label")


def _find_unresolved_nodes(non_leaders: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(node, group)`` for non-leaders that share a bucket with one from another group."""
    grouped = stage(_with_group(non_leaders.select("bucket", "node"), labels))
    mixed = grouped.groupBy("bucket").agg(
        (F.min("group") != F.max("group")).alias("is_mixed")
    )
    return (
        grouped.join(stage(mixed.filter("is_mixed")), "bucket")
        .select("node", "group")
        .distinct()
    )


def _find_cross_group_candidates(
    texts: DataFrame, method: CirculantMinHash
) -> DataFrame:
    """Return candidate pairs ``(a, b)`` that include every near-duplicate pair across groups.

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by the number
    of shingles each has left from their first common shingle onwards. This gives each shingle in
    a set a ``reach``: the maximum size of a near-duplicate set whose first match is that shingle.
    Boilerplate shingles sort too late to produce candidates.
    """
    shingles = stage(
        texts.mapInArrow(
            partial(_list_shingles, method=method),
            "node long, group long, size long, shingle long",
        )
    )
    shared_shingles = stage(
        shingles.groupBy("shingle")
        .agg(
            count("*").alias("n"),
            (F.min("group") != F.max("group")).alias("is_contested"),
        )
        .filter("is_contested")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("n"), "shingle")
    postings = stage(
        shingles.join(shared_shingles, "shingle")
        .withColumn("n_left", row_number().over(frequency_window).cast("long"))
        .filter(f"100 * n_left >= {method.percent} * size")
        .selectExpr(
            *shingles.columns,
            f"n_left * {100 + method.percent} div {method.percent} - size AS reach",
        )
    )
    # Join against per-group summaries first to avoid joining a group with itself.
    smaller = postings.filter("size <= reach").toDF(
        "b", "b_group", "b_size", "shingle", "b_reach"
    )
    summaries = stage(
        smaller.groupBy("shingle", "b_group", "b_size").agg(
            F.max("b_reach").alias("most_reach")
        )
    )
    probes = postings.join(summaries, "shingle").filter(
        "group != b_group AND b_size <= least(size, reach) AND size <= most_reach"
    )
    pairs = probes.join(smaller, ["shingle", "b_group", "b_size"]).filter(
        "size <= b_reach"
    )
    return pairs.filter("b_size < size OR b < node").select(col("node").alias("a"), "b")


def _list_shingles(
    batches: Iterable[pa.RecordBatch], method: CirculantMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        shingle_sets = method.hashed_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        rows = batch.select(["node", "group"]).append_column("size", pa.array(sizes))
        shingles = pa.array(np.concatenate(shingle_sets).view(np.int64))
        yield rows.take(lengths_to_run_ids(sizes)).append_column("shingle", shingles)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, method: CirculantMinHash
) -> DataFrame:
    """Return the pairs ``(a, b)`` whose full shingle sets meet the similarity threshold.

    Many pairs may share ``b``, so its text is joined last to avoid shuffling it once per pair.
    """

    def filter_similar_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(method.shingles)
        for batch in batches:
            is_similar = [
                method.are_near(
                    get_shingles(a_text.as_py()), get_shingles(b_text.as_py())
                )
                for a_text, b_text in zip(batch["a_text"], batch["b_text"])
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    with_texts = (
        pairs.distinct()
        .join(texts.toDF("a", "a_text"), "a")
        .join(texts.toDF("b", "b_text"), "b")
    )
    return with_texts.mapInArrow(filter_similar_pairs, "a long, b long")
