"""Projections, joins and aggregates for tables of shared and inline definitions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    flatten,
    lit,
    negative,
    struct,
    transform,
)

from rulepress.functions.arrays import empty_string_array, sorted_list
from rulepress.functions.text import column_named
from rulepress.operators.joins import lookup_join
from rulepress.operators.ordering import number_rows
from rulepress.storage.scratch import checkpoint

FIRST_GENERATED_ID = 111_000_001


def select_declared_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the declared columns in order. Unlike ``select``, matching is case-sensitive."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise KeyError(f"declared columns {missing} are not among {df.columns}")
    return df.select(*map(column_named, columns))


def inline_rows(links: DataFrame, key: str, blank_is_missing: bool = True) -> DataFrame:
    """Return the rows that have an inline definition instead of referencing a shared one."""
    return links.filter(~_is_set(key, blank_is_missing))


def linked_rows(links: DataFrame, key: str, blank_is_missing: bool = True) -> DataFrame:
    """Return the rows that reference a shared definition."""
    return links.filter(_is_set(key, blank_is_missing))


def _is_set(key: str, blank_is_missing: bool) -> Column:
    return coalesce(key, lit("")) != "" if blank_is_missing else col(key).isNotNull()


def with_empty_array(df: DataFrame, output_col: str) -> DataFrame:
    """Add an empty string array column to match the schema of rows that populate it."""
    return df.withColumn(output_col, empty_string_array())


def union_entities(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def attach_link_attributes(
    entities: DataFrame, links: DataFrame, entity_key: str, link_key: str
) -> DataFrame:
    """Join each link to the entities it references. The join key may be heavily skewed."""
    return lookup_join(
        links.withColumnRenamed(link_key, entity_key), entities, [entity_key]
    )


def collect_memberships(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    order_by: str | None = None,
) -> DataFrame:
    """Collect each key's values into an array sorted by value or ``order_by``, keeping duplicates."""
    if order_by is not None:
        return df.groupBy(*keys).agg(
            sorted_list(struct(order_by, value_col))[value_col].alias(output_col)
        )
    # Shuffle duplicates as counts and expand them only in the final array.
    value_counts = df.groupBy(*keys, value_col).agg(
        F.count("*").cast("int").alias("_times")
    )
    repeated = transform(
        sorted_list(struct(value_col, "_times")),
        lambda entry: array_repeat(entry[value_col], entry["_times"]),
    )
    return value_counts.groupBy(*keys).agg(flatten(repeated).alias(output_col))


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by`` and then by all remaining columns.

    Uses an aggregate rather than a window, so duplicates are dropped before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    count_cols = [count_as] if count_as else []
    deduplicated = df.groupBy(*keys).agg(
        F.min(struct(*order_by, *other_cols)).alias("_least"),
        *(F.count("*").alias(name) for name in count_cols),
    )
    columns = (name if name in keys else f"_least.{name}" for name in df.columns)
    return deduplicated.select(*columns, *count_cols)


def most_frequent(value: Column | str, count: Column | str) -> Column:
    """Aggregate value counts to the most frequent value, breaking ties by the smallest value."""
    return F.min(struct(negative(count), coalesce(value).alias("value")))["value"]


def assign_surrogate_ids(
    df: DataFrame,
    order_by: Sequence[str],
    scope: Sequence[str] = (),
    start: int | Column = FIRST_GENERATED_ID,
) -> DataFrame:
    """Add a sequential ``id`` as a string, counting from ``start`` within each scope."""
    numbered = number_rows(df, scope, order_by, "id")
    return numbered.withColumn("id", (col("id") - 1 + start).cast("string"))


def assign_stable_ids(
    df: DataFrame,
    registry: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scope: Sequence[str] = (),
    last_id: int | None = None,
) -> DataFrame:
    """Add ``id`` to rows with unique keys, using the registered ID or else the next unused one.

    With no scope and a given ``last_id``, ``registry`` only needs the rows for these keys.
    """
    known_ids = registry.select(*scope, *keys, "id")
    joined = checkpoint(df.join(known_ids, [*scope, *keys], "left"))
    unmatched = joined.filter("id is null").drop("id")
    if scope:
        id_counts = registry.groupBy(*scope).agg(F.count("*").alias("_used"))
        unmatched = lookup_join(unmatched, id_counts, scope, "left")
        start = coalesce("_used", lit(0)) + FIRST_GENERATED_ID
    else:
        start = (
            registry.count() + FIRST_GENERATED_ID if last_id is None else last_id + 1
        )
    new_rows = assign_surrogate_ids(unmatched, order_by, scope, start).drop("_used")
    return joined.filter("id is not null").unionByName(new_rows)
