"""Persistent registry tables, updated incrementally with each batch of downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, max_by

from rulepress.operators.joins import lookup_join
from rulepress.operators.relational import (
    assign_stable_ids,
    deduplicate_by_key,
    inline_rows,
)
from rulepress.plans.master import DEFINITION
from rulepress.sources.archive import DOWNLOAD_ORDER, download_sort_key
from rulepress.storage.batched import KeyedTable
from rulepress.storage.scratch import checkpoint

_DOWNLOAD_TYPE = "struct<fetched_at: timestamp_ntz, file_id: bigint>"


class _Registry:
    """Base registry that tracks the ``first`` and ``last`` download containing each entry.

    Each dataset's latest download is stored in a separate table. ``is_current`` is derived from
    both tables at read time, so a download never rewrites entries that it does not contain.
    """

    def __init__(self, spark: SparkSession, folder: str, value_schema: str):
        schema = f"dataset string, id string, {value_schema}, first {_DOWNLOAD_TYPE}, last {_DOWNLOAD_TYPE}"
        self._entries = KeyedTable(
            spark, f"{folder}/entries", schema, ["dataset", "id"]
        )
        self._newest = KeyedTable(
            spark,
            f"{folder}/newest",
            f"dataset string, newest {_DOWNLOAD_TYPE}",
            ["dataset"],
        )

    def _store(self, downloads: DataFrame, entries: DataFrame) -> None:
        """Upsert a batch. Merging by min and max makes this idempotent and order-independent."""
        value_columns = entries.drop("dataset", "id", "first", "last").columns
        merged = (
            self._entries.with_stored(checkpoint(entries))
            .groupBy("dataset", "id")
            .agg(
                *(max_by(name, "last").alias(name) for name in value_columns),
                F.min("first").alias("first"),
                F.max("last").alias("last"),
            )
        )
        self._entries.write(merged)

        def get_latest_downloads(df: DataFrame) -> DataFrame:
            return df.groupBy("dataset").agg(F.max("newest").alias("newest"))

        incoming = get_latest_downloads(
            downloads.withColumn("newest", download_sort_key())
        )
        self._newest.write(get_latest_downloads(self._newest.with_stored(incoming)))

    def _read(self) -> DataFrame:
        entries = lookup_join(
            self._entries.read(), self._newest.read(), ["dataset"], "left"
        )
        return entries.withColumn(
            "is_current", col("last") == greatest("last", "newest")
        )


class UnitRegistry(_Registry):
    """Registry of every unit ever seen in a dataset, with its latest attributes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "name string, faction_id string, role string")

    def merge(self, downloads: DataFrame, datasheets: DataFrame) -> None:
        """Upsert valid downloads of the unit table and their rows, in any arrival order."""
        # Deduplication keeps the row that sorts first. Trailing columns cannot affect the values
        # selected here, so they are pruned.
        keys = ["dataset", "id", *DOWNLOAD_ORDER]
        projected = datasheets.select(*keys, "name", "faction_id", "source_id", "role")
        per_download = deduplicate_by_key(projected.filter("id != ''"), keys)
        entries = per_download.groupBy("dataset", "id").agg(
            *(
                max_by(name, download_sort_key()).alias(name)
                for name in ("name", "faction_id", "role")
            ),
            F.min(download_sort_key()).alias("first"),
            F.max(download_sort_key()).alias("last"),
        )
        self._store(downloads, entries)

    def read(self) -> DataFrame:
        """Return all units, flagging those missing from the latest download as ``withdrawn``."""
        return self._read().select(
            "dataset",
            "id",
            "name",
            "faction_id",
            "role",
            "last.file_id",
            col("first.fetched_at").alias("first_seen"),
            col("last.fetched_at").alias("last_seen"),
            (~col("is_current")).alias("withdrawn"),
        )


class DefinitionRegistry(_Registry):
    """Registry of stable ids for inline abilities. Later downloads never change or reuse an id."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "name string, description string, type string")

    def extend(self, downloads: DataFrame, links: DataFrame) -> None:
        """Upsert valid downloads of the link table and their rows.

        New definitions are assigned ids in order of their first download, then of their text.
        """
        definitions = (
            inline_rows(links, "ability_id")
            .groupBy("dataset", *DEFINITION)
            .agg(
                F.min(download_sort_key()).alias("first"),
                F.max(download_sort_key()).alias("last"),
            )
        )
        entries = assign_stable_ids(
            definitions,
            self._entries.read(),
            DEFINITION,
            ["first", *DEFINITION],
            scope=["dataset"],
        )
        self._store(downloads, entries)

    def read(self) -> DataFrame:
        """Return all definitions, flagging those in the latest download as ``active``."""
        return self._read().select(
            "dataset",
            "id",
            *DEFINITION,
            col("first.file_id").alias("first_file_id"),
            col("is_current").alias("active"),
        )
