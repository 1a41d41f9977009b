"""Suggest leader attachments that are likely missing from an export.

Each unit is assigned a leader class and a follower class, defined by its faction and its most
predictive keyword for that role. A degree-corrected block model (Karrer and Newman, 2011) is then
fitted to the known pairs: the affinity between two classes is their pair count, and within a
class, units with more existing links are more likely to have another.

Under this model, all leaders in a class share the same follower ranking. A leader's best
suggestions therefore come from the top of that ranking, and no other pairs need to be scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, row_number, sequence, struct

from rulepress.operators.joins import lookup_join
from rulepress.operators.ordering import number_rows
from rulepress.plans.related import get_valid_attachments
from rulepress.plans.units import get_keyword_tags, dedupe_leading_columns
from rulepress.storage.scratch import stage

# Smoothing pseudo-count: the number of negative examples added to each keyword, so that rare
# keywords do not appear predictive by chance.
PRIOR_UNITS = 20


def suggest_leader_attachments(
    datasheets: DataFrame, keywords: DataFrame, leaders: DataFrame, per_leader: int = 5
) -> DataFrame:
    """Suggest the ``per_leader`` most likely missing followers for each known leader.

    Returns ``(leader_id, place, attached_id, score, leader_keyword, attached_keyword)``. The score
    is the expected number of links between the two units; the keywords explain the suggestion.
    """
    units = stage(dedupe_leading_columns(datasheets, "faction_id").drop("name"))
    known_pairs = stage(get_valid_attachments(units, leaders))
    tags = get_keyword_tags(keywords)
    leader_units = _assign_classes(units, tags, known_pairs, "leader").filter(
        "leader_pairs > 0"
    )
    follower_units = _assign_classes(units, tags, known_pairs, "attached")
    classified_pairs = lookup_join(known_pairs, leader_units, ["leader_id"])

    # Rank extra candidates, since the leader itself and its known followers may fill the top ranks.
    depth = (F.max("leader_pairs") + 1 + per_leader).alias("depth")
    affinities = (
        lookup_join(classified_pairs, follower_units, ["attached_id"])
        .groupBy("leader_class", "attached_class")
        .agg(count("*").alias("n_pairs"))
    )
    depths = leader_units.groupBy("leader_class").agg(depth)
    ranking = _rank_followers(
        stage(lookup_join(affinities, depths, ["leader_class"])), follower_units
    )

    # A leader's best available ranks start at rank 1 or immediately after an excluded rank.
    excluded_pairs = classified_pairs.unionByName(
        leader_units.withColumn("attached_id", col("leader_id"))
    )
    excluded_ranks = stage(
        lookup_join(excluded_pairs, ranking, ["leader_class", "attached_id"])
    )
    start_ranks = excluded_ranks.select(*leader_units.columns, "rank").union(
        leader_units.withColumn("rank", lit(0))
    )
    next_ranks = explode(sequence(col("rank") + 1, col("rank") + per_leader))
    available_ranks = start_ranks.withColumn("rank", next_ranks).join(
        excluded_ranks, ["leader_id", "rank"], "left_anti"
    )
    candidates = lookup_join(
        available_ranks.distinct(), ranking, ["leader_class", "rank"]
    )

    suggestion_rank = row_number().over(Window.partitionBy("leader_id").orderBy("rank"))
    return (
        candidates.withColumn("place", suggestion_rank)
        .filter(col("place") <= per_leader)
        .select(
            "leader_id",
            "place",
            "attached_id",
            (col("leader_share") * col("pull")).alias("score"),
            col("leader_class.keyword").alias("leader_keyword"),
            "attached_keyword",
        )
    )


def _assign_classes(
    units: DataFrame, tags: DataFrame, known_pairs: DataFrame, role: str
) -> DataFrame:
    """Assign each unit to a class for the given role.

    Returns the unit's ``id``, ``class``, number of known ``pairs`` and ``share`` of the class's
    total weight, with each column name prefixed by the role.
    """
    pair_counts = known_pairs.groupBy(col(f"{role}_id").alias("id")).agg(
        count("*").alias("pairs")
    )
    keyword_rates = (
        lookup_join(tags, pair_counts, ["id"], "left")
        .groupBy("keyword")
        .agg((count("pairs") / (count("*") + PRIOR_UNITS)).alias("rate"))
    )
    top_keywords = (
        lookup_join(tags, keyword_rates, ["keyword"])
        .groupBy("id")
        .agg(F.max(struct("rate", "keyword"))["keyword"].alias("keyword"))
    )
    members = stage(
        units.join(top_keywords, "id", "left")
        .join(pair_counts, "id", "left")
        .fillna({"keyword": "", "pairs": 0})
        .select("id", struct("faction_id", "keyword").alias("class"), "pairs")
    )
    weight = col("pairs") + 1
    class_totals = members.groupBy("class").agg(F.sum(weight).alias("total"))
    shares = lookup_join(members, class_totals, ["class"]).select(
        *members.columns, (weight / col("total")).alias("share")
    )
    return shares.toDF(*(f"{role}_{name}" for name in shares.columns))


def _rank_followers(affinities: DataFrame, follower_units: DataFrame) -> DataFrame:
    """Rank followers per leader class by descending ``pull``. Ranks are exact up to ``depth``."""
    with_sort_key = follower_units.withColumn("order", -col("attached_share"))
    ranked_in_class = number_rows(
        with_sort_key, ["attached_class"], ["order", "attached_id"], "nth"
    )
    max_depths = affinities.groupBy("attached_class").agg(
        F.max("depth").alias("needed")
    )
    top_followers = lookup_join(ranked_in_class, max_depths, ["attached_class"]).filter(
        "nth <= needed"
    )
    affinity_score = col("n_pairs") * col("attached_share")
    candidates = (
        lookup_join(top_followers, affinities, ["attached_class"])
        .filter("nth <= depth")
        .select(
            "leader_class",
            "attached_id",
            col("attached_class.keyword").alias("attached_keyword"),
            affinity_score.alias("pull"),
            (-affinity_score).alias("order"),
        )
    )
    return stage(
        number_rows(candidates, ["leader_class"], ["order", "attached_id"], "rank")
    )
