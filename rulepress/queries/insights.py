"""Grouping, near-duplicate detection, approximate statistics and ML queries on the rule data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulepress.learning import attachments, labels, patterns, prices
from rulepress.plans import estimates, related
from rulepress.plans.catalog import load_current_catalog
from rulepress.queries.abilities import build_entity_master
from rulepress.sources.archive import Archive
from rulepress.sources.tables import FieldTables


def leader_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group units that are connected by leader attachments."""
    tables = FieldTables(spark, data_dir)
    return related.leader_groups(tables["datasheets"], tables["datasheets_leader"])


def ability_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group master abilities that are renamed or reworded variants of one another."""
    return related.ability_families(build_entity_master(spark, data_dir))


def similar_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate units, such as reprints under a different id."""
    return related.similar_units(FieldTables(spark, data_dir))


def frequent_keyword_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent keyword itemsets with a minimum support of 1% of units."""
    return patterns.frequent_keyword_sets(
        FieldTables(spark, data_dir)["datasheets_keywords"]
    )


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each declared column across all datasets."""
    return estimates.approx_column_distincts(
        load_current_catalog(Archive.read(spark, data_dir))
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate base price quantiles for each role."""
    tables = FieldTables(spark, data_dir)
    return estimates.approx_cost_quantiles(
        tables["datasheets"], tables["datasheets_models_cost"]
    )


def approx_frequent_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent abilities (heavy hitters) in the link table."""
    return estimates.approx_frequent_abilities(
        FieldTables(spark, data_dir)["datasheets_abilities"]
    )


def predict_points_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's actual base price and the price predicted from its stats."""
    return prices.predict_points_cost(FieldTables(spark, data_dir)).rows


def predict_unit_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's actual role and the role predicted from its profiles and keywords."""
    tables = FieldTables(spark, data_dir)
    return labels.predict_unit_role(
        tables["datasheets"], tables["datasheets_models"], tables["datasheets_keywords"]
    ).rows


def predict_ability_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inline ability's actual type and the type predicted from its text."""
    return labels.predict_ability_type(
        FieldTables(spark, data_dir)["datasheets_abilities"]
    ).rows


def cluster_unit_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster units into six archetypes by their stats."""
    return patterns.cluster_unit_profiles(
        FieldTables(spark, data_dir)["datasheets_models"]
    )


def suggest_leader_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five most likely units for each leader, excluding existing attachments."""
    tables = FieldTables(spark, data_dir)
    return attachments.suggest_leader_attachments(
        tables["datasheets"], tables["datasheets_keywords"], tables["datasheets_leader"]
    )
