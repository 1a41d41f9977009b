"""Read a single dataset's Parquet tables, whose records are already split into fields."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from rulepress.functions.text import scrub_columns
from rulepress.operators.sizing import repartition_small_table


class TableProvider(Protocol):
    """Any object that provides cleaned tables by lowercase name, such as a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet`` without cleaning, repartitioning if needed to use all cores."""
    return repartition_small_table(spark.read.parquet(table_path(folder, name)))


class FieldTables(dict):
    """The cleaned tables in a folder, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._spark = spark
        self._folder = folder

    def __missing__(self, name: str) -> DataFrame:
        self[name] = scrub_columns(read_table(self._spark, self._folder, name))
        return self[name]
