"""Predict unit points costs to detect mispriced units and typos."""

from __future__ import annotations

import math
import sys

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    element_at,
    expm1,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
)

from rulepress.learning.holdout import Predictions, evaluate, held_out
from rulepress.operators.joins import lookup_join
from rulepress.plans.units import (
    MODEL_STATISTICS,
    base_prices,
    typed_model_profiles,
    typed_weapon_profiles,
    dedupe_leading_columns,
)
from rulepress.sources.tables import TableProvider
from rulepress.storage.scratch import stage

RIDGE = 1e-3

_LARGEST_FINITE_LOG = math.floor(math.log(sys.float_info.max))


def predict_points_cost(tables: TableProvider) -> Predictions:
    """Compute ``predicted_points`` from role, size and statistics for each unit with a base price.

    Prices are multiplicative (twice the models, twice the price), so this fits a log-log ridge
    regression. It is solved with the normal equations, in one pass over the units.
    """
    units = stage(_build_unit_features(tables))
    median = (
        units.filter("NOT held_out").agg(percentile_approx("points", 0.5)).first()[0]
    )
    if median is None:
        predictions = units.withColumn("predicted_points", lit(0.0))
    else:
        clamped = least(greatest("estimate", lit(0.0)), lit(_LARGEST_FINITE_LOG))
        predictions = _with_log_price_estimate(units).withColumn(
            "predicted_points", expm1(clamped)
        )
    return evaluate(
        "predicted_points",
        predictions.select("id", "points", "held_out", "predicted_points"),
        error=F.abs(col("points") - col("predicted_points")),
        baseline_error=F.abs(col("points") - lit(median)),
    )


def _build_unit_features(tables: TableProvider) -> DataFrame:
    unit_id = col("datasheet_id").alias("id")
    models = typed_model_profiles(tables["datasheets_models"])
    profiles = models.groupBy(unit_id).agg(
        *(avg(name).alias(name) for name in MODEL_STATISTICS)
    )
    damage = col("mean_attacks") * col("mean_damage")
    wargear = typed_weapon_profiles(tables["datasheets_wargear"])
    weapons = wargear.groupBy(unit_id).agg(
        count("*").alias("n_weapons"),
        F.max("strength").alias("strength"),
        F.max("range_inches").alias("range_inches"),
        F.max(F.abs("piercing")).alias("piercing"),
        F.max(damage).alias("best_damage"),
        F.sum(damage).alias("total_damage"),
    )
    return (
        dedupe_leading_columns(tables["datasheets"], "role")
        .select("id", "role")
        .join(base_prices(tables["datasheets_models_cost"]), "id")
        .join(profiles, "id", "left")
        .join(weapons, "id", "left")
        .withColumn("held_out", held_out("id"))
    )


def _with_log_price_estimate(units: DataFrame) -> DataFrame:
    """Add ``estimate``, the log price predicted from log features and missing-value indicators.

    Features and label are centred on the training mean of the unit's role, or on the overall
    training mean for an unseen role. This gives each role its own intercept at any cardinality.
    """
    features = {}
    for name in units.drop("id", "role", "points", "held_out").columns:
        features[f"log_{name}"] = coalesce(log(greatest(name, lit(1))), lit(0.0))
        features[f"no_{name}"] = isnull(name).cast("double")
    columns = [*features, "label"]
    examples = units.withColumns(features | {"label": log1p("points")})

    training = examples.filter("NOT held_out")
    means = array(*map(avg, columns)).alias("means")
    means_with_fallback = coalesce("means", lit(training.agg(means).first()[0]))
    centred_cols = {name: col(name) - col("means")[i] for i, name in enumerate(columns)}
    centred = (
        lookup_join(examples, training.groupBy("role").agg(means), ["role"], "left")
        .withColumn("means", means_with_fallback)
        .withColumns(centred_cols)
    )
    vectors = VectorAssembler(inputCols=[*features], outputCol="features").transform(
        centred
    )
    model = LinearRegression(solver="normal", regParam=RIDGE).fit(
        vectors.filter("NOT held_out")
    )
    estimate = col("prediction") + element_at("means", -1)
    return model.transform(vectors).withColumn("estimate", estimate)
