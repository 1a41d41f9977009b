"""Streaming jobs that process raw unit ability rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rulepress.functions.text import scrub_columns
from rulepress.operators.relational import assign_stable_ids, inline_rows
from rulepress.plans.master import (
    DEFINITION,
    catalog_entries,
    inline_definitions,
    summarize_links,
)
from rulepress.storage.batched import KeyedTable
from rulepress.storage.scratch import stage
from rulepress.streaming.job import StreamJob


class LinkedAbilities(StreamJob):
    """Maintain the catalog rows of the ability master for a static, cleaned ability catalog.

    Link counts are kept in Spark's state store, so each micro-batch emits one row per updated id.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, abilities: DataFrame):
        super().__init__(spark, folder)
        self._catalog = stage(catalog_entries(abilities))
        schema = (
            "id string, name string, description string, type string, faction_ids array<string>, "
            "n_links bigint"
        )
        self._master = KeyedTable(spark, f"{folder}/master", schema, ["id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return summarize_links(scrub_columns(stream.select("ability_id", "type")))

    def apply(self, df: DataFrame, batch_id: int) -> None:
        self._master.write(df.join(self._catalog, "id"), batch_id)

    def result(self) -> DataFrame:
        return self._master.read()


class InlineDefinitions(StreamJob):
    """Maintain a registry of inline definitions, assigning each a stable id when first seen.

    The registry is the only state: each micro-batch adds its counts to those of the matching
    definitions, so executors retain no text between batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "name string, description string, type string, id string, n_rows bigint"
        )
        self._registry = KeyedTable(spark, f"{folder}/registry", schema, DEFINITION)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return inline_rows(
            scrub_columns(stream.select("ability_id", *DEFINITION)), "ability_id"
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        existing = stage(self._registry.look_up(df, batch_id))
        counts = inline_definitions(df).unionByName(existing.drop("id"))
        totals = counts.groupBy(*DEFINITION).agg(F.sum("n_rows").alias("n_rows"))
        last_id = self._registry.greatest(col("id").cast("bigint"), batch_id)
        updates = assign_stable_ids(
            totals, existing, DEFINITION, DEFINITION, last_id=last_id
        )
        self._registry.write(updates, batch_id)

    def result(self) -> DataFrame:
        return self._registry.read()
