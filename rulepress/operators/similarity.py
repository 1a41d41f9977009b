"""Exact set similarity self-join using Jaccard similarity.

With features sorted by ascending frequency, two similar sets must share a feature in their
prefixes (prefix filtering: Chaudhuri et al., ICDE 2006; Xiao et al., WWW 2008). With prefixes one
feature longer they must share two (Wang et al., SIGMOD 2012), and pairs of rare features remain
selective where single features do not. Equivalent sets are deduplicated before comparison.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    col,
    concat,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from rulepress.functions.arrays import let, sorted_list
from rulepress.operators.joins import lookup_join, salted_join
from rulepress.storage.scratch import run_with_metrics, stage

# Larger sets have too many feature pairs in their prefix, so they use single-feature signatures.
MAX_PAIRED_SET_SIZE = 64

# Larger sets are never collected into a single row. Their overlaps are counted with a join.
MAX_LISTED_SET_SIZE = 10_000

# Many-to-many joins fan out, so keys are salted at a much lower row count than in a lookup join.
_ROWS_PER_TILE = 1_000


def find_similar_sets(
    members: DataFrame, threshold: Fraction, max_collect_size: int = MAX_LISTED_SET_SIZE
) -> DataFrame:
    """Find all ``(id_a, id_b, similarity)`` at or above the threshold in ``(id, feature)`` rows."""
    members = stage(
        members.select("id", xxhash64("feature").alias("feature")).distinct()
    )
    sizes = members.groupBy("id").agg(F.count("*").alias("size"))
    large_sizes = sizes.filter(col("size") > int(threshold * max_collect_size))
    large_sets, max_size = run_with_metrics(stage, large_sizes, F.max("size"))
    if (max_size or 0) <= max_collect_size:
        pairs = _find_pairs_by_signature(members, threshold)
    else:
        oversized_ids = large_sets.filter(col("size") > max_collect_size).select("id")
        signature_pairs = _find_pairs_by_signature(
            lookup_join(members, oversized_ids, ["id"], "left_anti"), threshold
        )
        oversized_pairs = _find_pairs_by_counting(
            lookup_join(members, large_sets, ["id"]), threshold, max_collect_size
        )
        pairs = signature_pairs.unionByName(oversized_pairs)
    return pairs.select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "similarity",
    )


def _find_pairs_by_counting(
    members: DataFrame, threshold: Fraction, size_cutoff: int
) -> DataFrame:
    """Find similar pairs whose larger set exceeds ``size_cutoff``, given ``(id, feature, size)``."""
    members = stage(members).select("feature", "id", "size")
    larger = members.filter(col("size") > size_cutoff).toDF("feature", "id_a", "size_a")
    smaller = members.toDF("feature", "id_b", "size_b")
    overlaps = (
        salted_join(larger, smaller, ["feature"], rows_per_salt=_ROWS_PER_TILE)
        .filter("size_b < size_a or (size_b = size_a and id_b < id_a)")
        .filter(col("size_b") >= _ceil_fraction(threshold, col("size_a")))
        .groupBy("id_a", "id_b", "size_a", "size_b")
        .count()
    )
    return _filter_by_similarity(overlaps, col("count"), threshold).select(
        "id_a", "id_b", "similarity"
    )


def _filter_by_similarity(
    pairs: DataFrame, overlap: Column, threshold: Fraction
) -> DataFrame:
    union_size = col("size_a") + col("size_b") - overlap
    matches = pairs.filter(overlap >= _ceil_fraction(threshold, union_size))
    return matches.withColumn("similarity", overlap / union_size)


def _find_pairs_by_signature(members: DataFrame, threshold: Fraction) -> DataFrame:
    sets = stage(_build_matchable_sets(members, threshold))
    distinct_sets = stage(sets.drop("id").dropDuplicates(["kind"]))

    candidates = stage(_find_candidate_kind_pairs(distinct_sets, threshold))
    for side in "ab":
        candidates = lookup_join(
            candidates, _add_column_suffix(distinct_sets, side), [f"kind_{side}"]
        )
    overlap = F.size(array_intersect("shared_a", "shared_b"))
    matches = stage(
        _filter_by_similarity(candidates, overlap, threshold).select(
            "kind_a", "kind_b", "similarity"
        )
    )

    ids = sets.select("kind", "id")
    pairs = lookup_join(_add_column_suffix(ids, "a"), matches, ["kind_a"])
    pairs = salted_join(
        pairs, _add_column_suffix(ids, "b"), ["kind_b"], rows_per_salt=_ROWS_PER_TILE
    )
    return pairs.filter("kind_a != kind_b or id_a < id_b").select(
        "id_a", "id_b", "similarity"
    )


def _build_matchable_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(id, size, shared, kind)`` for each set that could reach the threshold.

    ``shared`` lists the features that also occur in another set, rarest first. Features unique to
    one set only count towards ``size``. ``kind`` is a hash of ``size`` and ``shared`` that
    identifies an equivalence class: its sets are equally similar to every other set.
    """
    frequencies = (
        members.groupBy("feature")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    sort_key = when(isnotnull("holders"), struct("holders", "feature"))
    sets = (
        lookup_join(members, frequencies, ["feature"], "left")
        .groupBy("id")
        .agg(
            F.count("*").alias("size"), sorted_list(sort_key)["feature"].alias("shared")
        )
    )
    set_hash = unhex(sha2(to_json(struct("size", "shared")), 224))
    can_match = F.size("shared") >= _ceil_fraction(threshold, col("size"))
    return sets.filter(can_match).withColumn("kind", set_hash)


def _find_candidate_kind_pairs(
    distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate ``(kind_a, kind_b)`` pairs with ``size_a >= size_b``, including self-pairs."""
    size = col("size")
    min_probe_overlap = _ceil_fraction(threshold, size)
    min_index_overlap = _ceil_fraction(2 * threshold / (1 + threshold), size)

    # The larger set probes with either feature pairs or single features, so the smaller set is
    # indexed under every signature type it could be probed with.
    probe_with_pairs = (min_probe_overlap >= 2) & (size <= MAX_PAIRED_SET_SIZE)
    index_with_singles = (min_probe_overlap < 2) | (
        size > int(threshold * MAX_PAIRED_SET_SIZE)
    )
    probe_signatures = _signatures(
        min_probe_overlap, probe_with_pairs, ~probe_with_pairs
    )
    index_signatures = _signatures(
        min_index_overlap, size <= MAX_PAIRED_SET_SIZE, index_with_singles
    )

    def explode_signatures(signatures: Column, side: str) -> DataFrame:
        return distinct_sets.select(
            col("kind").alias(f"kind_{side}"),
            size.alias(f"size_{side}"),
            explode(signatures).alias("signature"),
        )

    larger = explode_signatures(probe_signatures, "a")
    smaller = explode_signatures(index_signatures, "b")
    joined = salted_join(larger, smaller, ["signature"], rows_per_salt=_ROWS_PER_TILE)
    is_ordered = "size_b < size_a or (size_b = size_a and kind_b <= kind_a)"
    size_filter = col("size_b") >= _ceil_fraction(threshold, col("size_a"))
    return (
        joined.filter(is_ordered)
        .filter(size_filter)
        .select("kind_a", "kind_b")
        .distinct()
    )


def _signatures(
    min_overlap: Column, with_pairs: Column, with_singles: Column
) -> Column:
    """Build prefix signatures such that sets overlapping by ``min_overlap`` share at least one."""
    max_mismatches = greatest(F.size("shared") - min_overlap, lit(-1)).cast("int")

    def hash_pairs(prefix: Column) -> Column:
        def hash_with_preceding(feature: Column, index: Column) -> Column:
            return transform(
                F.slice(prefix, 1, index), lambda other: xxhash64(other, feature)
            )

        return flatten(transform(prefix, hash_with_preceding))

    return concat(
        F.slice("shared", 1, when(with_singles, max_mismatches + 1).otherwise(0)),
        let(
            F.slice("shared", 1, when(with_pairs, max_mismatches + 2).otherwise(0)),
            hash_pairs,
        ),
    )


def _ceil_fraction(fraction: Fraction, count: Column) -> Column:
    """Compute ``ceil(fraction * count)`` without floating-point error."""
    dividend = count.cast("bigint") * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", dividend, lit(fraction.denominator))


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))
