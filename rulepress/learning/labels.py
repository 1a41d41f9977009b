"""Impute and cross-check two labels: unit role and inline ability type.

Both use multinomial naive Bayes. The model is a table of ``(token, label)`` counts applied with a
join, so even the rarest tokens are used and there is no limit on vocabulary size or label count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    get,
    lit,
    log,
    log1p,
    lower,
    posexplode,
    struct,
    transform,
)

from rulepress.functions.arrays import let
from rulepress.functions.text import words
from rulepress.learning.holdout import Predictions, evaluate, held_out
from rulepress.operators.joins import lookup_join
from rulepress.operators.sizing import stage_with_size, task_count_for_bytes
from rulepress.plans.master import generated_abilities
from rulepress.plans.units import (
    MODEL_STATISTICS,
    typed_model_profiles,
    dedupe_leading_columns,
)
from rulepress.storage.scratch import stage

SMOOTHING = 0.1
TOKEN_BYTES_PER_TASK = 32 << 20

# Floating-point sums vary with summation order. Round scores so that this noise cannot break ties.
_SCORE_DIGITS = 8


def predict_unit_role(
    datasheets: DataFrame, models: DataFrame, keywords: DataFrame
) -> Predictions:
    """Compute ``predicted_role`` for each unit from its model profiles and keywords."""
    stat_tokens = array(*(concat(lit(f"{name}="), name) for name in MODEL_STATISTICS))
    raw_tokens, n_bytes = stage_with_size(
        typed_model_profiles(models)
        .select(col("datasheet_id").alias("id"), explode(stat_tokens).alias("token"))
        .union(
            keywords.select("datasheet_id", concat(lit("keyword="), lower("keyword")))
        )
        .dropna()
    )
    n_tasks = task_count_for_bytes(
        raw_tokens.sparkSession, n_bytes, TOKEN_BYTES_PER_TASK
    )
    tokens = raw_tokens.repartition(n_tasks, "id", "token").distinct()
    units = stage(
        dedupe_leading_columns(datasheets, "role").select(
            *_example_columns("role", split_by="id")
        )
    )
    return _classify(units, lookup_join(tokens, units, ["id"], n_tasks=n_tasks), "role")


def predict_ability_type(links: DataFrame) -> Predictions:
    """Compute ``predicted_type`` for each inline definition from its unigrams and bigrams."""

    def add_bigrams(unigrams: Column) -> Column:
        bigrams = transform(
            unigrams, lambda word, i: concat_ws(" ", get(unigrams, i - 1), word)
        )
        return concat(unigrams, bigrams)

    token_array = array_distinct(
        concat(words("name"), let(words("description"), add_bigrams))
    )
    columns = *_example_columns("type", split_by="description"), token_array.alias(
        "tokens"
    )
    abilities = stage(generated_abilities(links).select(*columns))
    tokens = abilities.withColumn("token", explode("tokens")).drop("tokens")
    return _classify(abilities.drop("tokens"), tokens, "type")


def _example_columns(label: str, split_by: str) -> list[Column]:
    """Build the ``(id, label, held_out)`` columns. An empty label marks an unlabeled example."""
    is_held_out = (col(label) != "") & held_out(split_by)
    return [col("id"), col(label).alias("label"), is_held_out.alias("held_out")]


def _classify(examples: DataFrame, tokens: DataFrame, label: str) -> Predictions:
    """Train the classifier, predict a label for each example and evaluate on the holdout set.

    ``tokens`` has one row per example and distinct token. Examples that share no tokens with the
    training set fall back to the most frequent label.
    """
    is_training = "label != '' AND NOT held_out"
    priors = stage(examples.filter(is_training).groupBy("label").count())
    majority_label, _ = priors.orderBy(desc("count"), "label").first() or (None, 0)
    tokens, n_bytes = stage_with_size(tokens)
    n_tasks = task_count_for_bytes(tokens.sparkSession, n_bytes, TOKEN_BYTES_PER_TASK)
    training = tokens.filter(is_training)
    best_labels = _likeliest_labels(
        tokens.select("id", "token"), training, priors, n_tasks
    )

    prediction_col = f"predicted_{label}"
    predictions = examples.join(best_labels, "id", "left").select(
        "id",
        col("label").alias(label),
        "held_out",
        coalesce("likeliest", lit(majority_label)).alias(prediction_col),
    )
    return evaluate(
        prediction_col,
        predictions,
        error=col(label) != col(prediction_col),
        baseline_error=col(label) != lit(majority_label),
    )


def _likeliest_labels(
    tokens: DataFrame, training: DataFrame, priors: DataFrame, n_tasks: int
) -> DataFrame:
    """Return the most likely label for each example as ``(id, likeliest)``.

    Only labels seen in training with one of the example's tokens are considered. For each label,
    an in-vocabulary token contributes the log-likelihood of an unseen token plus a gain based on
    its count for that label.
    """
    token_counts = stage(training.groupBy("token", "label").count())
    gain = struct("label", log1p(col("count") / SMOOTHING).alias("gain"))
    vocabulary, n_bytes = stage_with_size(
        token_counts.groupBy("token").agg(collect_list(gain).alias("gains"))
    )
    unseen_log_prob = log(
        SMOOTHING / (F.sum("count") + SMOOTHING * vocabulary.count())
    ).alias("unseen")
    label_stats = (
        token_counts.groupBy("label").agg(unseen_log_prob).join(priors, "label")
    )

    # Repartition by example before exploding each token into one row per label.
    # Otherwise every task would hold partial aggregates for nearly all examples.
    matches = lookup_join(
        tokens, vocabulary, ["token"], lookup_bytes=n_bytes, n_tasks=n_tasks
    )
    label_gains = (
        matches.repartition(n_tasks, "id")
        .select("id", posexplode("gains").alias("at", "seen"))
        .groupBy("id", col("seen.label").alias("label"))
        .agg(
            F.sum("seen.gain").alias("gain"), count_if(col("at") == 0).alias("n_first")
        )
    )
    # Each in-vocabulary token has exactly one label at position 0, so it is counted once.
    label_gains = label_gains.withColumn(
        "n_known", F.sum("n_first").over(Window.partitionBy("id"))
    )
    neg_log_prob = -F.round(expr("ln(count) + n_known * unseen + gain"), _SCORE_DIGITS)
    candidates = lookup_join(label_gains, label_stats, ["label"], n_tasks=n_tasks)
    return candidates.groupBy("id").agg(
        F.min(struct(neg_log_prob, "label"))["label"].alias("likeliest")
    )
