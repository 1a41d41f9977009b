"""Queries over units and their parsed model profiles, weapon profiles and points costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulepress.plans import units
from rulepress.plans.catalog import load_current_catalog
from rulepress.plans.master import resolve_unit_abilities
from rulepress.sources.archive import Archive
from rulepress.sources.tables import FieldTables
from rulepress.spec import RULE_EXPORT


def dedupe_datasheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned datasheets deterministically, keeping one whole row per unit id."""
    return units.dedupe_datasheets(FieldTables(spark, data_dir)["datasheets"])


def typed_model_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse model profiles into numeric columns and list the fields that failed to parse."""
    return units.typed_model_profiles(FieldTables(spark, data_dir)["datasheets_models"])


def typed_weapon_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse weapon profiles into numeric columns, using the mean for dice expressions."""
    return units.typed_weapon_profiles(
        FieldTables(spark, data_dir)["datasheets_wargear"]
    )


def weapon_trait_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weapon profiles and datasheets that use each weapon trait."""
    return units.weapon_trait_index(FieldTables(spark, data_dir)["datasheets_wargear"])


def unit_cost_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse cost options, compute points per model and flag each unit's base cost."""
    return units.unit_cost_options(
        FieldTables(spark, data_dir)["datasheets_models_cost"]
    )


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up unit counts and base costs by faction and role, with subtotals and a grand total."""
    tables = FieldTables(spark, data_dir)
    return units.cost_rollup(tables["datasheets"], tables["datasheets_models_cost"])


def leader_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid leader and attached unit pair with its minimum combined cost."""
    tables = FieldTables(spark, data_dir)
    return units.leader_attachments(
        tables["datasheets"],
        tables["datasheets_leader"],
        tables["datasheets_models_cost"],
    )


def top_abilities_per_faction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each faction's top ten abilities, shared or inline, ranked by unit count."""
    tables = FieldTables(spark, data_dir)
    unit_abilities = resolve_unit_abilities(
        tables["abilities"], tables["datasheets_abilities"]
    )
    return units.top_abilities_per_faction(tables["datasheets"], unit_abilities)


def unit_size_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum model count per unit in each dataset."""
    table = "datasheets_unit_composition"
    catalog = load_current_catalog(
        Archive.read(spark, data_dir), RULE_EXPORT.only(table)
    )
    return units.unit_size_limits(catalog[table])
