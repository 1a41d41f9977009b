"""Joins that handle skewed keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
The joins in this library usually have an aggregate on one side, so they salt hot keys explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from rulepress.operators.sizing import (
    check_for_broadcast,
    is_plain_scan,
    shuffle_partitions,
)
from rulepress.storage.scratch import checkpoint, stage

ROWS_PER_SALT = 200_000

# Caps the broadcast list of hot keys. Any key past the cap holds less than 1 / MAX_HOT_KEYS of
# the rows and is joined without salting.
MAX_HOT_KEYS = 100_000

# More salts than this would not distribute a key any further.
_SALTS_PER_PARTITION = 8


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    lookup_bytes: int | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with few rows per key.

    Broadcasts the lookup if it is small enough, and falls back to :func:`salted_join` otherwise.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup size is measured
    unless ``lookup_bytes`` gives an upper bound recorded at write time. ``n_tasks`` sets the number
    of shuffle partitions.
    """
    lookup, can_broadcast = check_for_broadcast(lookup, lookup_bytes)
    if can_broadcast:
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how, rows_per_salt, n_tasks)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    n_tasks: int | None = None,
) -> DataFrame:
    """Shuffle join two DataFrames, salting each hot key of ``left`` according to its row count.

    Only the rows of ``right`` with hot keys are replicated. The join keys must have the same types
    on both sides. ``left`` is read twice, so it is staged first unless it is a plain table scan.
    The join uses ``n_tasks`` partitions, defaulting to the session's shuffle partition count.
    """
    left = left if is_plain_scan(left) else stage(left)
    key_hash = xxhash64(*keys).alias("_key_hash")
    max_salts = _SALTS_PER_PARTITION * (
        n_tasks or shuffle_partitions(left.sparkSession)
    )
    hot_keys = checkpoint(
        left.groupBy(key_hash)
        .agg(least(ceil(count("*") / rows_per_salt), lit(max_salts)).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_counts = df.select("*", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        salted = with_counts.withColumn("_salt", salt).drop("_key_hash", "_salts")
        return salted.repartition(n_tasks, *keys, "_salt") if n_tasks else salted

    # Hashing the partition ID spreads out exact duplicates and, unlike a random number, is
    # deterministic across task retries.
    row_hash = xxhash64(spark_partition_id(), *left.columns)
    row_salt = when(isnull("_salts"), 0).otherwise(pmod(row_hash, "_salts"))
    all_salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
    joined = with_salt(left, row_salt).join(
        with_salt(right, all_salts), [*keys, "_salt"], how
    )
    return joined.drop("_salt")
