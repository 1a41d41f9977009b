"""Pattern mining on units: profile clustering and frequent keyword itemsets."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    stddev_pop,
    try_divide,
)

from rulepress.operators.joins import lookup_join
from rulepress.plans.units import get_keyword_tags, typed_model_profiles
from rulepress.storage.scratch import checkpoint, run_with_metrics, stage

ARCHETYPE_STATISTICS = ("t", "sv", "w", "ld", "oc")


def cluster_unit_profiles(
    models: DataFrame, n_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return each unit's k-means ``cluster`` and squared distance to the cluster centroid.

    Features are the maximum of each statistic over the unit's models, standardized across all
    units. Units with a missing feature are dropped.
    """
    stat_cols = ARCHETYPE_STATISTICS
    profiles = typed_model_profiles(models.filter("datasheet_id != ''"))
    units = checkpoint(
        profiles.groupBy("datasheet_id")
        .agg(*(F.max(name).alias(name) for name in stat_cols))
        .dropna()
    )
    moments = units.agg(
        *(array(avg(name), stddev_pop(name)) for name in stat_cols)
    ).first()
    standardized = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(stat_cols, moments)
    }
    vectors = VectorAssembler(
        inputCols=list(stat_cols), outputCol="features"
    ).transform(units.withColumns(standardized))

    # Fit on weighted distinct vectors: statistics are small integers, so duplicates are common.
    distinct, n_distinct = run_with_metrics(
        checkpoint, vectors.groupBy("features").count(), count("*")
    )
    if n_distinct == 0:
        return units.selectExpr(
            "datasheet_id", "0 as cluster", "0d as squared_distance"
        )
    # The default solver fails when there are fewer distinct vectors than clusters.
    k_means = KMeans(k=n_clusters, seed=seed, weightCol="count", solver="row")
    clustered = (
        k_means.fit(distinct)
        .transform(vectors)
        .withColumnRenamed("prediction", "cluster")
    )

    means = (avg(name).alias(f"mean_{name}") for name in stat_cols)
    centroids = clustered.groupBy("cluster").agg(*means)
    squared_distance = sum((col(name) - col(f"mean_{name}")) ** 2 for name in stat_cols)
    return clustered.join(broadcast(centroids), "cluster").select(
        "datasheet_id", "cluster", squared_distance.alias("squared_distance")
    )


def frequent_keyword_sets(
    keywords: DataFrame, min_percent: int = 1, min_count: int = 3
) -> DataFrame:
    """Find frequent itemsets of two or more keywords with FP-growth.

    An itemset must occur in at least ``min_percent`` percent of units and ``min_count`` units.
    """
    tags = get_keyword_tags(keywords)
    n_units = tags.select("id").distinct().count()
    threshold = max(min_count, -(-n_units * min_percent // 100))

    # Rare keywords cannot be in a frequent itemset. Filtering them out bounds the basket size.
    frequent = (
        tags.groupBy("keyword")
        .count()
        .filter(col("count") >= threshold)
        .select("keyword")
    )
    items_col = collect_list("keyword").alias("items")
    baskets = lookup_join(tags, frequent, ["keyword"]).groupBy("id").agg(items_col)
    baskets, n_baskets = run_with_metrics(stage, baskets, count("*"))

    # Subtract 0.5 so that floating-point error cannot shift the count threshold.
    min_support = (threshold - 0.5) / max(n_baskets, threshold)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.filter(size("items") > 1).select(
        sort_array("items").alias("keywords"),
        col("freq").alias("n_datasheets"),
        try_divide("freq", lit(n_units)).alias("support"),
    )
