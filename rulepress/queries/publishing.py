"""Queries that write JSON documents for a list builder, then read them back and return them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rulepress.plans import documents, publishing
from rulepress.plans.catalog import Catalog, CheckedFiles, load_current_catalog
from rulepress.sources import documents as sink
from rulepress.sources.archive import Archive
from rulepress.sources.tables import FieldTables, read_table
from rulepress.spec import RULE_EXPORT
from rulepress.storage.scratch import new_scratch_path


def write_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite earlier output with the raw unit table and read it back with the reported count."""
    datasheets = read_table(spark, data_dir, "datasheets")
    path = new_scratch_path(spark, "datasheets")
    sink.write_json_documents(datasheets, path)
    n_written = sink.write_json_documents(datasheets, path)
    published_df = sink.read_json_documents(spark, path, datasheets.schema)
    return published_df.withColumn("n_written", lit(n_written).cast("bigint"))


def build_faction_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each dataset's factions with their detachments, abilities and unit counts."""
    catalog = _catalog(
        spark, data_dir, "factions", "detachments", "abilities", "datasheets"
    )
    return _publish_per_dataset(
        "factions", documents.faction_documents(catalog), data_dir
    )


def build_detachment_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each dataset's detachments with nested abilities, stratagems and enhancements."""
    table_names = ("factions", "detachments", *documents.DETACHMENT_RULES.values())
    documents_df = documents.detachment_documents(
        _catalog(spark, data_dir, *table_names)
    )
    return _publish_per_dataset("detachments", documents_df, data_dir)


def build_enhancement_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each dataset's enhancements with their detachment and eligible units."""
    table_names = (
        "enhancements",
        "detachments",
        "datasheets",
        "datasheets_enhancements",
    )
    documents_df = documents.enhancement_documents(
        _catalog(spark, data_dir, *table_names)
    )
    return _publish_per_dataset("enhancements", documents_df, data_dir)


def build_keyword_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each keyword with its most common spelling and where it is used."""
    tables = FieldTables(spark, data_dir)
    documents_df = documents.keyword_documents(
        tables["datasheets"], tables["datasheets_keywords"]
    )
    return _publish("keywords", documents_df)


def build_unit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish units with nested profiles, weapons, prices, keywords, abilities and followers."""
    return _publish("units", documents.unit_documents(FieldTables(spark, data_dir)))


def publish_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six document types per dataset and return the status and count of each."""
    checked_files = CheckedFiles(Archive.read(spark, data_dir).current())
    output = sink.OutputFolder(spark, new_scratch_path(spark, "output"))
    return publishing.publish_all_documents(checked_files, output)


def unit_detachment_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stratagems, enhancements and abilities available per unit and detachment."""
    table_names = (name for pair in documents.UNIT_RULES.values() for name in pair)
    return documents.unit_detachment_options(
        _catalog(spark, data_dir, "datasheets", *table_names)
    )


def source_errata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule book with its errata date and the number of units that reference it."""
    return documents.source_errata(_catalog(spark, data_dir, "source", "datasheets"))


def _catalog(spark: SparkSession, data_dir: str, *table_names: str) -> Catalog:
    return load_current_catalog(
        Archive.read(spark, data_dir), RULE_EXPORT.only(*table_names)
    ).staged()


def _publish(document_type: str, documents_df: DataFrame) -> DataFrame:
    path = new_scratch_path(documents_df.sparkSession, document_type)
    sink.write_json_documents(documents_df, path)
    return sink.read_json_documents(
        documents_df.sparkSession, path, documents_df.schema
    )


def _publish_per_dataset(
    document_type: str, documents_df: DataFrame, data_dir: str
) -> DataFrame:
    spark = documents_df.sparkSession
    output = sink.OutputFolder(spark, new_scratch_path(spark, "output"))
    output.publish(document_type, documents_df, Archive.read(spark, data_dir).datasets)
    return output.documents(document_type, documents_df.schema)
