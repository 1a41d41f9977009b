"""Unit tables and numeric metrics for models, weapons and costs. Expects cleaned inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    isnotnull,
    isnull,
    lower,
    row_number,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)

from rulepress.functions import values
from rulepress.functions.text import trim_text
from rulepress.operators.joins import lookup_join
from rulepress.operators.relational import deduplicate_by_key
from rulepress.spec import RULE_EXPORT
from rulepress.storage.scratch import stage

MODEL_STATISTICS = ("m", "t", "sv", "inv_sv", "w", "ld", "oc")
PRICE_ORDER = ("points", "line", "description", "cost")


def dedupe_datasheets(datasheets: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Keep the row that sorts first per non-empty id, with the original row count as ``n_rows``."""
    return deduplicate_by_key(
        datasheets.filter("id != ''"), [*scope, "id"], count_as="n_rows"
    )


def select_unit_ids(datasheets: DataFrame) -> DataFrame:
    """Return the distinct non-empty unit ids."""
    return datasheets.select("id").filter("id != ''").distinct()


def dedupe_leading_columns(
    datasheets: DataFrame, last_column: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`dedupe_datasheets` to the columns up to and including ``last_column``.

    Rows are compared in column order, so the trailing free-text columns can be pruned.
    """
    declared_columns = RULE_EXPORT.table("datasheets").columns
    leading_columns = declared_columns[: declared_columns.index(last_column) + 1]
    return dedupe_datasheets(datasheets.select(*scope, *leading_columns), scope).drop(
        "n_rows"
    )


def get_keyword_tags(keywords: DataFrame) -> DataFrame:
    """Return distinct pairs of unit ``id`` and lowercase ``keyword``, excluding empty values."""
    tags = keywords.select(
        col("datasheet_id").alias("id"), lower("keyword").alias("keyword")
    )
    return stage(tags.distinct()).filter("id != '' and keyword != ''")


def typed_model_profiles(models: DataFrame) -> DataFrame:
    """Parse distinct model profiles into numbers; ``unparsed`` lists the columns that failed."""
    parsed_stats = {name: values.model_statistic(name) for name in MODEL_STATISTICS}
    parse_failures = (
        when(stat.isNull() & ~col(name).isin("", "-"), name)
        for name, stat in parsed_stats.items()
    )
    return models.distinct().select(
        "datasheet_id",
        "line",
        "name",
        *(stat.alias(name) for name, stat in parsed_stats.items()),
        array_compact(array(*parse_failures)).alias("unparsed"),
    )


def typed_weapon_profiles(wargear: DataFrame) -> DataFrame:
    """Parse distinct weapon profiles into numbers, replacing dice expressions with their mean."""
    return wargear.distinct().select(
        "datasheet_id",
        "line",
        "line_in_wargear",
        "name",
        (values.normalize_weapon_value("range") == "melee").alias("is_melee"),
        values.weapon_number("range", suffix='"').alias("range_inches"),
        values.weapon_number("bs_ws", suffix="+").alias("skill"),
        values.weapon_number("s").alias("strength"),
        values.weapon_number("ap", signed=True).alias("piercing"),
        values.dice_mean("a").alias("mean_attacks"),
        values.dice_mean("d").alias("mean_damage"),
    )


def _parse_costs(costs: DataFrame) -> DataFrame:
    return costs.filter("datasheet_id != ''").withColumns(
        {"points": values.points("cost"), "is_addon": col("cost").startswith("+")}
    )


def _select_base_costs(parsed_costs: DataFrame) -> DataFrame:
    """Return each unit's cheapest cost row, excluding add-ons, as ``(datasheet_id, base)``."""
    is_standalone = ~col("is_addon") & isnotnull("points")
    base = F.min(when(is_standalone, struct(*PRICE_ORDER))).alias("base")
    return parsed_costs.groupBy("datasheet_id").agg(base).dropna(subset="base")


def unit_cost_options(costs: DataFrame) -> DataFrame:
    """Parse distinct cost rows; ``is_base`` flags each unit's cheapest standalone option."""
    parsed_costs = _parse_costs(costs.distinct())
    n_models = values.model_count("description")
    return lookup_join(
        parsed_costs, _select_base_costs(parsed_costs), ["datasheet_id"], "left"
    ).select(
        *parsed_costs.columns,
        n_models.alias("n_models"),
        try_divide("points", n_models).alias("points_per_model"),
        col("base").eqNullSafe(struct(*PRICE_ORDER)).alias("is_base"),
    )


def base_prices(costs: DataFrame) -> DataFrame:
    """Return ``(id, points, n_models)`` from the base cost row of each unit that has one."""
    return _select_base_costs(_parse_costs(costs)).select(
        col("datasheet_id").alias("id"),
        "base.points",
        values.model_count("base.description").alias("n_models"),
    )


def cost_rollup(datasheets: DataFrame, costs: DataFrame) -> DataFrame:
    """Roll up unit counts and base prices by faction and role, by faction, and overall."""
    units = dedupe_leading_columns(datasheets, "role").join(
        base_prices(costs), "id", "left"
    )
    level = (
        when(grouping("role") == 0, "role")
        .when(grouping("faction_id") == 0, "faction")
        .otherwise("all")
    )
    metrics = {
        "n_units": count("*"),
        "n_priced": count("points"),
        "min_points": F.min("points"),
        "max_points": F.max("points"),
        "mean_points": avg("points"),
    }
    return (
        units.rollup("faction_id", "role")
        .agg(
            level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .filter("n_units > 0")
        .select("level", "faction_id", "role", *metrics)
    )


def leader_attachments(
    datasheets: DataFrame, leaders: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return leader attachments between known units, with names and minimum combined cost."""
    prices = base_prices(costs).select("id", "points")
    units = stage(
        dedupe_leading_columns(datasheets, "faction_id").join(prices, "id", "left")
    )
    unordered_pair_window = Window.partitionBy(
        sort_array(array("leader_id", "attached_id"))
    )
    pairs = (
        leaders.distinct()
        .filter("leader_id != attached_id")
        .withColumn("mutual", count("*").over(unordered_pair_window) == 2)
    )
    for side in ("leader", "attached"):
        prefixed_units = units.toDF(*(f"{side}_{name}" for name in units.columns))
        pairs = lookup_join(pairs, prefixed_units, [f"{side}_id"])
    return pairs.selectExpr(
        "leader_id",
        "attached_id",
        "leader_name",
        "attached_name",
        "leader_faction_id = attached_faction_id and leader_faction_id != '' as same_faction",
        "mutual",
        "bigint(leader_points) + attached_points as min_points",
    )


def weapon_trait_index(wargear: DataFrame) -> DataFrame:
    """Explode comma-separated weapon traits and count the profiles and datasheets using each."""
    exploded = wargear.filter("datasheet_id != ''").withColumn(
        "trait", explode(split(lower("description"), ","))
    )
    profiles = (
        exploded.withColumn("trait", trim_text("trait"))
        .filter("trait != ''")
        .groupBy("trait", "datasheet_id", "line", "line_in_wargear")
        .agg(bool_or(lower("type") == "melee").alias("is_melee"))
    )
    return profiles.groupBy("trait").agg(
        count("*").alias("n_profiles"),
        count_if("is_melee").alias("n_melee_profiles"),
        count_distinct("datasheet_id").alias("n_datasheets"),
    )


def unit_size_limits(composition: DataFrame) -> DataFrame:
    """Compute the minimum and maximum model count per dataset and unit."""
    lines = composition.select(
        "dataset", "datasheet_id", "line", "description"
    ).distinct()
    parsed = lines.filter("datasheet_id != ''").withColumn(
        "size", values.model_range("description")
    )
    return parsed.groupBy("dataset", "datasheet_id").agg(
        F.sum("size.least").alias("min_models"),
        F.sum("size.most").alias("max_models"),
        count("*").alias("n_lines"),
        count_if(isnull("size")).alias("n_unreadable"),
    )


def top_abilities_per_faction(
    datasheets: DataFrame, resolved: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` resolved abilities per faction, ranked by unit count."""
    units = stage(
        dedupe_leading_columns(datasheets, "faction_id")
        .filter("faction_id != ''")
        .select(col("id").alias("datasheet_id"), "faction_id")
    )
    unit_abilities = resolved.select("datasheet_id", "master_id", "name").dropna(
        subset="master_id"
    )
    counts = (
        lookup_join(unit_abilities, units, ["datasheet_id"])
        .groupBy("faction_id", "master_id", "name")
        .agg(count_distinct("datasheet_id").alias("n_units"))
    )
    # Spark applies the limit within each task before the shuffle, avoiding a full sort per faction.
    rank_window = Window.partitionBy("faction_id").orderBy(desc("n_units"), "master_id")
    top_n = counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= n
    )
    return top_n.join(units.groupBy("faction_id").count(), "faction_id").select(
        "faction_id",
        "place",
        "master_id",
        "name",
        "n_units",
        (col("n_units") / col("count")).alias("share"),
    )
