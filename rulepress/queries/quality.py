"""Data quality checks and profiling used to validate an export before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulepress.plans import quality
from rulepress.plans.catalog import load_current_catalog
from rulepress.sources.archive import Archive
from rulepress.sources.tables import FieldTables, read_table
from rulepress.spec import RULE_EXPORT


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty and dangling values of each foreign key in the loaded tables."""
    return quality.check_references(load_current_catalog(Archive.read(spark, data_dir)))


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report empty and duplicate ids in the loaded tables, with any conflicting columns."""
    id_spec = RULE_EXPORT.only(
        *(table.name for table in RULE_EXPORT.tables if "id" in table.columns)
    )
    return quality.check_keys(
        load_current_catalog(Archive.read(spark, data_dir), id_spec)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every declared column of each loaded table."""
    return quality.column_profile(load_current_catalog(Archive.read(spark, data_dir)))


def leftover_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find HTML entities that remain after cleaning and would appear in published text."""
    return quality.leftover_entities(
        load_current_catalog(Archive.read(spark, data_dir))
    )


def shared_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog abilities that several datasets print with the same wording."""
    catalog = load_current_catalog(
        Archive.read(spark, data_dir), RULE_EXPORT.only("abilities")
    )
    return quality.shared_abilities(catalog["abilities"])


def deleted_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-ASCII characters that cleaning removes from the ability rows."""
    return quality.deleted_characters(
        read_table(spark, data_dir, "datasheets_abilities")
    )


def prose_lost_to_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ability text, such as ``< 2 and 3 >``, that cleaning wrongly strips as HTML tags."""
    return quality.prose_lost_to_tags(
        read_table(spark, data_dir, "datasheets_abilities")
    )


def records_lost_to_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record loss in files whose inferred column count does not match the header."""
    return quality.records_lost_to_width(Archive.read(spark, data_dir).lines)


def ability_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find linked abilities whose links have conflicting types."""
    return quality.ability_type_conflicts(
        FieldTables(spark, data_dir)["datasheets_abilities"]
    )


def ability_wording_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find description variants of inline abilities that share a name, with edit distances."""
    return quality.ability_wording_variants(
        FieldTables(spark, data_dir)["datasheets_abilities"]
    )
