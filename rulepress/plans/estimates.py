"""Approximate statistics that use fixed-size sketches to avoid large shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from rulepress.functions.text import null_if_empty
from rulepress.operators.relational import linked_rows
from rulepress.plans.catalog import Catalog
from rulepress.plans.units import base_prices, dedupe_leading_columns
from rulepress.storage.scratch import checkpoint, run_with_metrics

# 2**15 HyperLogLog registers give a standard error of about 0.6 percent.
HLL_REGISTER_BITS = 15
# Limits the relative rank error of a quantile to 1 / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_column_distincts(catalog: Catalog) -> DataFrame:
    """Return non-empty and approximate distinct counts per declared column, across all datasets."""
    cells = catalog.cells().withColumn("value", null_if_empty("value"))
    sketch = hll_sketch_agg("value", HLL_REGISTER_BITS)
    return cells.groupBy("table_name", "column_name").agg(
        count("value").alias("n_values"),
        hll_sketch_estimate(sketch).alias("approx_distinct"),
    )


def approx_cost_quantiles(
    datasheets: DataFrame,
    costs: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Return approximate percentiles of unit base prices for each role."""
    units = dedupe_leading_columns(datasheets, "role").join(base_prices(costs), "id")
    probabilities = [percentile / 100 for percentile in percentiles]
    role_stats = units.groupBy("role").agg(
        count("*").alias("n_units"),
        percentile_approx("points", probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    exploded = role_stats.select(
        "role", "n_units", quantiles.alias("percent", "points")
    )
    return exploded.select("role", "percent", "n_units", "points")


def approx_frequent_abilities(links: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the ability ids that appear in at least ``min_percent`` percent of the links.

    A frequent-items sketch yields a bounded set of candidates with no false negatives. Only the
    candidates are counted individually; all other ids are counted as a single group.
    """
    ids = linked_rows(links.select("ability_id"), "ability_id")
    (candidates,) = ids.freqItems(["ability_id"], support=min_percent / 200).first()
    candidate_id = when(col("ability_id").isin(candidates), col("ability_id"))
    counts = ids.groupBy(candidate_id.alias("ability_id")).agg(
        count("*").alias("approx_links")
    )
    counts, n_total = run_with_metrics(checkpoint, counts, F.sum("approx_links"))
    candidate_counts = counts.dropna().withColumn(
        "n_total", lit(n_total).cast("bigint")
    )
    return candidate_counts.filter(
        col("approx_links") * 100 >= col("n_total") * min_percent
    )
