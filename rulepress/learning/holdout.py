"""Evaluate a model on a holdout set."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, lit, pmod, when, xxhash64

from rulepress.storage.scratch import run_with_metrics, stage

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class Predictions:
    """Predictions for all rows, with the mean holdout error if any rows were held out."""

    rows: DataFrame
    n_held_out: int
    error: float | None
    baseline_error: float | None

    def metrics(self) -> DataFrame:
        """Return the holdout size, error and baseline error as a single-row DataFrame."""
        return self.rows.sparkSession.range(1, numPartitions=1).select(
            lit(self.n_held_out or 0).cast("bigint").alias("n_held_out"),
            lit(self.error).cast("double").alias("error"),
            lit(self.baseline_error).cast("double").alias("baseline_error"),
        )


def held_out(key: Column | str) -> Column:
    """Flag a deterministic holdout of about 20% of rows. Equal keys hash to the same split."""
    return pmod(xxhash64(key), lit(HOLDOUT_MODULUS)) == 0


def evaluate(
    model_name: str, df: DataFrame, error: Column, baseline_error: Column
) -> Predictions:
    """Materialize the predictions and compare their holdout error with a constant baseline.

    The metrics are logged, materialized and registered as the temp view ``<model_name>_metrics``.
    """
    is_held_out = col("held_out")
    mean_errors = (
        avg(when(is_held_out, column.cast("double")))
        for column in (error, baseline_error)
    )
    staged_df, *metrics = run_with_metrics(
        stage, df, count_if(is_held_out), *mean_errors
    )
    log.info(
        "%s: %s rows held out, error %s against a baseline of %s", model_name, *metrics
    )
    predictions = Predictions(staged_df, *metrics)
    stage(predictions.metrics()).createOrReplaceTempView(f"{model_name}_metrics")
    return predictions
