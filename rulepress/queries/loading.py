"""Queries that parse raw downloads into records, fields and declared tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, format_string, lit, substring_index

from rulepress.functions import delimited
from rulepress.operators import records
from rulepress.operators.relational import union_entities
from rulepress.operators.sizing import repartition_small_table
from rulepress.plans import catalog, layouts, quality
from rulepress.sources.archive import Archive
from rulepress.sources.folders import LandingFolder, restore_folders
from rulepress.spec import RULE_EXPORT
from rulepress.storage.scratch import new_scratch_path

_RECORD_COLUMNS = ("file_id", "record_no", "record", "n_lines", "n_pipes")


def infer_record_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the delimiter count of a complete record for each readable file."""
    return records.infer_record_width(
        repartition_small_table(Archive.read(spark, data_dir).lines)
    )


def repair_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of each readable file, reassembling any split by embedded newlines."""
    lines = Archive.read(spark, data_dir).lines
    return records.repair_split_records(lines).select(*_RECORD_COLUMNS)


def repair_with_header_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair split records using the header's width, regardless of the width of the data rows."""
    lines = Archive.read(spark, data_dir).lines
    repaired = records.repair_split_records(lines, width=records.header_width())
    return repaired.select(*_RECORD_COLUMNS)


def strip_record_terminator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the trailing delimiter so a standard CSV reader can parse the repaired records."""
    stripped = delimited.strip_record_terminator(col("record")).alias("record")
    return repair_split_records(spark, data_dir).select(
        "file_id", "record_no", stripped
    )


def parse_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split repaired records into raw fields and attach the column names from the file header."""
    lines = Archive.read(spark, data_dir).lines
    return records.parse_delimited(records.repair_split_records(lines))


def quarantine_damaged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed records that parsing would silently merge, truncate or pad."""
    lines = Archive.read(spark, data_dir).lines
    return quality.quarantine_damaged_records(
        lines, new_scratch_path(spark, "sound"), new_scratch_path(spark, "quarantine")
    )


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore each archived download as a text file and parse it into named, cleaned fields."""
    archive = Archive.read(spark, data_dir)
    renamed_files = archive.files.withColumn(
        "file_name", format_string("%d.csv", "file_id")
    )
    folder = new_scratch_path(spark, "exports")
    restore_folders(archive.with_files(renamed_files), folder)

    def extract_file_id(path: Column) -> Column:
        return substring_index(substring_index(path, "/", -1), ".", 1).cast("bigint")

    return catalog.read_export(
        LandingFolder(spark, folder, extract_file_id).archive().text()
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current file's load status or failure reason per dataset and declared table."""
    return catalog.load_report(Archive.read(spark, data_dir))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and store the declared tables from per-dataset folders, then read back their union."""
    archive = Archive.read(spark, data_dir)
    folder = new_scratch_path(spark, "exports")
    restore_folders(archive.current(), folder)

    landing_archive = LandingFolder(spark, folder).archive(
        archive.datasets, RULE_EXPORT.file_names
    )
    loaded_catalog = catalog.CheckedFiles(landing_archive).catalog()
    tables = catalog.store_catalog(loaded_catalog, new_scratch_path(spark, "catalog"))
    return union_entities(
        *(
            table.select(
                "dataset",
                lit(name).alias("table_name"),
                "record_no",
                array(*RULE_EXPORT.table(name).columns).alias("fields"),
            )
            for name, table in tables.items()
        )
    )


def load_dataset_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each dataset's current files using the schemas inferred from its earliest downloads."""
    archive = Archive.read(spark, data_dir)
    folder = new_scratch_path(spark, "layouts")
    registry = layouts.LayoutRegistry(spark, folder)
    registry.learn(archive)
    return layouts.load_layouts(archive, registry.read(), folder).records_and_failures()
