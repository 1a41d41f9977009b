"""Evaluate the models on held-out data."""

from __future__ import annotations

from collections import Counter
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    spark_partition_id,
    when,
)

from rulepress.learning import attachments, labels, patterns, prices
from rulepress.learning.holdout import Predictions, held_out
from rulepress.plans.related import get_valid_attachments
from rulepress.plans.units import typed_model_profiles, select_unit_ids
from rulepress.sources.tables import FieldTables
from tests.support import assert_same_rows, settings, table


@pytest.fixture
def tables(spark, sample_dir) -> FieldTables:
    return FieldTables(spark, sample_dir)


def split(rows: list) -> tuple[list, list]:
    holdout_rows = [row for row in rows if row.held_out]
    assert 0.1 < len(holdout_rows) / len(rows) < 0.3
    return [row for row in rows if not row.held_out], holdout_rows


def assert_halves_baseline_error(predictions: Predictions, label: str) -> None:
    rows = predictions.rows.collect()
    assert not any(row.held_out for row in rows if not row[label])
    train_rows, holdout_rows = split([row for row in rows if row[label]])
    label_counts = Counter(row[label] for row in train_rows)
    assert all(row[f"predicted_{label}"] in label_counts for row in rows)

    error = mean(row[label] != row[f"predicted_{label}"] for row in holdout_rows)
    baseline = mean(
        row[label] != label_counts.most_common(1)[0][0] for row in holdout_rows
    )
    assert (predictions.error, predictions.baseline_error) == pytest.approx(
        (error, baseline)
    )
    assert error <= baseline / 2
    metrics = predictions.rows.sparkSession.table(f"predicted_{label}_metrics").first()
    assert tuple(metrics) == pytest.approx((len(holdout_rows), error, baseline))


def test_price_model_beats_median_baseline_without_label_leakage(tables):
    predictions = prices.predict_points_cost(tables)
    train_rows, holdout_rows = split(predictions.rows.collect())
    median_points = median(row.points for row in train_rows)
    error = mean(abs(row.points - row.predicted_points) for row in holdout_rows)
    assert error == pytest.approx(predictions.error)
    assert error <= 0.75 * mean(abs(row.points - median_points) for row in holdout_rows)

    costs = tables["datasheets_models_cost"]
    scaled = when(held_out("datasheet_id"), regexp_replace("cost", r"(\d+)", "$10"))
    tables["datasheets_models_cost"] = costs.withColumn(
        "cost", scaled.otherwise(col("cost"))
    )
    retrained = prices.predict_points_cost(tables).rows.select("id", "predicted_points")
    expected = {row.id: row.predicted_points for row in train_rows + holdout_rows}
    assert dict(retrained.collect()) == pytest.approx(expected, rel=1e-4)


def test_role_model_beats_majority_baseline_without_label_leakage(tables):
    def predict(datasheets):
        feature_tables = tables["datasheets_models"], tables["datasheets_keywords"]
        return labels.predict_unit_role(datasheets, *feature_tables)

    predictions = predict(tables["datasheets"])
    assert predictions.rows.count() == select_unit_ids(tables["datasheets"]).count()
    assert_halves_baseline_error(predictions, "role")

    masked_role = when(held_out("id") & (col("role") != ""), "Hidden").otherwise(
        col("role")
    )
    retrained = predict(tables["datasheets"].withColumn("role", masked_role))
    assert_same_rows(retrained.rows.drop("role"), predictions.rows.drop("role"))


@pytest.mark.parametrize("broadcast_threshold", ["10m", "2k"])
def test_role_scoring_partition_count_scales_with_token_volume(
    spark, tables, monkeypatch, broadcast_threshold
):
    inputs = [
        tables[name]
        for name in ("datasheets", "datasheets_models", "datasheets_keywords")
    ]
    expected = labels.predict_unit_role(*inputs).rows
    partition_ids = set()
    score = labels._likeliest_labels

    def score_spy(*args):
        scored = score(*args)
        partition_ids.update(
            row[-1] for row in scored.select("*", spark_partition_id()).collect()
        )
        return scored

    monkeypatch.setattr(labels, "_likeliest_labels", score_spy)
    monkeypatch.setattr(labels, "TOKEN_BYTES_PER_TASK", 40_000, raising=False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        assert_same_rows(labels.predict_unit_role(*inputs).rows, expected)
    assert len(partition_ids) >= 12


def test_ability_type_model_beats_majority_baseline(tables):
    assert_halves_baseline_error(
        labels.predict_ability_type(tables["datasheets_abilities"]), "type"
    )


@pytest.mark.parametrize(("known", "answer"), [("", None), ("Core", "Core")])
def test_ability_type_model_handles_zero_or_one_class(spark, known, answer):
    rows = [("", "", "!" * n, known) for n in range(1, 9)] + [("", "", "", "")]
    links = table(
        spark, "ability_id string, name string, description string, type string", rows
    )
    predicted = labels.predict_ability_type(links).rows.select("predicted_type")
    assert_same_rows(predicted, [(answer,)] * 9)


def test_predicts_from_rare_token_in_large_vocabulary_and_stores_metrics(spark):
    def is_held_out(text: str) -> bool:
        return spark.range(1).select(held_out(lit(text))).first()[0]

    description = next(text for text in "abcdef" if not is_held_out(text))
    rows = [
        ("", " ".join(f"{label}{i}w{n}" for n in range(2000)), description, label)
        for label, n_rows in (("Core", 18), ("Faction", 17))
        for i in range(n_rows)
    ]
    rows.append(("", "Faction16w1999", description, ""))
    links = table(
        spark, "ability_id string, name string, description string, type string", rows
    )
    predicted = labels.predict_ability_type(links).rows.where("type = ''")
    assert predicted.first().predicted_type == "Faction"
    assert_same_rows(spark.table("predicted_type_metrics"), [(0, None, None)])


def test_clusters_are_compact_and_report_squared_distance_to_centroid(tables):
    models = tables["datasheets_models"]
    profiles = typed_model_profiles(models).where("datasheet_id != ''").toPandas()
    units = (
        profiles.groupby("datasheet_id")[list(patterns.ARCHETYPE_STATISTICS)]
        .max()
        .dropna()
    )
    standardized = (units - units.mean()) / units.std(ddof=0)

    result = (
        patterns.cluster_unit_profiles(models)
        .toPandas()
        .set_index("datasheet_id")
        .sort_index()
    )
    assert list(result.index) == list(standardized.index)
    assert set(result.cluster) == set(range(6))
    offsets = standardized - standardized.groupby(result.cluster).transform("mean")
    assert np.allclose(result.squared_distance, (offsets**2).sum(axis=1))
    assert result.squared_distance.sum() <= 0.4 * (standardized**2).to_numpy().sum()


def test_identical_profiles_form_one_cluster(tables):
    identical_models = tables["datasheets_models"].withColumns(
        dict.fromkeys(patterns.ARCHETYPE_STATISTICS, lit("3"))
    )
    result = patterns.cluster_unit_profiles(identical_models)
    assert_same_rows(
        result.select("cluster", "squared_distance").distinct(), [(0, 0.0)]
    )


def test_suggestions_recover_held_out_attachments(tables):
    units = select_unit_ids(tables["datasheets"])
    pairs = get_valid_attachments(units, tables["datasheets_leader"])
    is_test = held_out(concat("leader_id", "attached_id"))
    train, test = (
        {*map(tuple, pairs.where(cond).collect())} for cond in (~is_test, is_test)
    )

    suggestions = attachments.suggest_leader_attachments(
        tables["datasheets"], tables["datasheets_keywords"], pairs.where(~is_test)
    ).collect()
    suggested = {(row.leader_id, row.attached_id) for row in suggestions}
    assert len(suggested) == len(suggestions)
    assert not suggested & train
    assert all(leader != attached for leader, attached in suggested)
    random_recall = 5 / units.count()
    assert len(suggested & test) / len(test) > 40 * random_recall


def test_top_k_suggestions_match_top_of_full_ranking(tables):
    def suggest(per_leader: int):
        inputs = (
            tables["datasheets"],
            tables["datasheets_keywords"],
            tables["datasheets_leader"],
        )
        return attachments.suggest_leader_attachments(*inputs, per_leader)

    full_ranking = suggest(select_unit_ids(tables["datasheets"]).count())
    assert_same_rows(suggest(2), full_ranking.where("place <= 2"))
