"""Incremental Parquet tables written in numbered batches, one folder per batch.

A batch is committed once its folder is complete, and rewriting a batch ID overwrites that batch.
A job that derives batch ``n`` from ``read(before=n)`` is therefore idempotent and can safely be
interrupted and retried.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from rulepress.storage import hadoop

SNAPSHOT_EVERY = 16
N_BUCKETS = 4096

# Overwrite the whole batch folder and write a _SUCCESS marker, regardless of session defaults.
_WHOLE_FOLDER = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class AppendTable:
    """A table whose contents are the union of all its batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._partition_by = list(partition_by)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = hadoop.glob(self._spark, f"{self._path}/batch=*/_SUCCESS")
        batch_ids = (
            int(re.search(r"batch=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        return self._read(self.batches(before)).select(*self._columns)

    def write(self, rows: DataFrame, batch: int | None = None) -> None:
        """Write rows as the given batch, defaulting to the next batch ID."""
        batch_id = max(self.batches(), default=-1) + 1 if batch is None else batch
        writer = self._to_store(rows.select(*self._columns), batch_id).write.options(
            **_WHOLE_FOLDER
        )
        writer.parquet(
            f"{self._path}/batch={batch_id}", "overwrite", self._partition_by or None
        )

    def _to_store(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return rows

    def _read(self, batch_ids: list[int], *internal_fields: str) -> DataFrame:
        schema = ", ".join([self._schema, *internal_fields, "batch bigint"])
        if not batch_ids:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(
            *(f"{self._path}/batch={batch_id}" for batch_id in batch_ids)
        )


class KeyedTable(AppendTable):
    """A table with one row per key, where writing a batch is an upsert.

    A batch stores only changed rows, and reads take each key's row from its latest batch. Every
    ``SNAPSHOT_EVERY``-th batch stores a full snapshot, so reads can skip earlier batches and those
    folders can be expired. Rows are sorted by their key's hash bucket, so a lookup of a few keys
    skips the files and pages of all other buckets.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def read(self, before: int | None = None) -> DataFrame:
        return self._latest(before, lambda df: df)

    def look_up(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the stored rows matching the given keys, reading only their buckets."""
        keys = keys.select(*self.keys)
        buckets = keys.agg(collect_set(self._bucket())).first()[0]
        bucket_filter = (
            f"_bucket IS NULL OR _bucket IN ({', '.join(map(str, [-1, *buckets]))})"
        )
        return self._latest(
            before,
            lambda df: df.filter(bucket_filter).join(
                keys.distinct(), self.keys, "left_semi"
            ),
        )

    def greatest(self, value: Column, before: int | None = None) -> Any:
        """Return the maximum ``value`` without grouping by key. Upserts must never decrease it."""
        return self._read(self._since_snapshot(before)).agg(F.max(value)).first()[0]

    def with_stored(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Union ``rows``, which must have unique keys, with the stored rows for those keys."""
        return self.look_up(rows, before).unionByName(rows)

    def _since_snapshot(self, before: int | None) -> list[int]:
        batch_ids = self.batches(before)
        snapshot_id = max(
            (batch for batch in batch_ids if batch % SNAPSHOT_EVERY == 0), default=0
        )
        return [batch for batch in batch_ids if batch >= snapshot_id]

    def _latest(
        self, before: int | None, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        batch_ids = self._since_snapshot(before)
        rows = filter_fn(self._read(batch_ids, "_bucket int"))
        if len(batch_ids) > 1:
            values = struct(*(name for name in self._columns if name not in self.keys))
            latest = rows.groupBy(*self.keys).agg(
                max_by(values, "batch").alias("latest")
            )
            rows = latest.select(*self.keys, "latest.*")
        return rows.select(*self._columns)

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(N_BUCKETS)).cast("int")

    def _to_store(self, rows: DataFrame, batch_id: int) -> DataFrame:
        if batch_id % SNAPSHOT_EVERY == 0 and self.batches(batch_id):
            snapshot = rows.unionByName(
                self.read(batch_id).join(rows, self.keys, "left_anti")
            )
            rows = snapshot.repartitionByRange(self._bucket())
        return rows.withColumn("_bucket", self._bucket()).sortWithinPartitions(
            "_bucket"
        )
