"""Window functions that scale to groups of any size.

A regular window sorts each group in a single task. These operators instead range-partition the
rows into slices of roughly equal size, compute within each slice, and combine the results using
one summary row per slice. ``order_by`` must be unique within a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    struct,
)

from rulepress.operators.joins import lookup_join
from rulepress.storage.scratch import checkpoint


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``row_number()`` as a bigint. An empty ``group_by`` numbers the whole table."""
    sliced = _slice(df, group_by, order_by)
    sizes = sliced.groupBy("_slice").agg(
        count("*").alias("size"), F.min("_row").alias("first")
    )
    n_preceding = coalesce(F.sum("size").over(_preceding_slices_window()), lit(0))
    offsets = sizes.select("_slice", (n_preceding + 1 - col("first")).alias("_shift"))
    if group_by:
        numbered = lookup_join(sliced, offsets, ["_slice"])
    else:
        # Without groups there is only one slice per partition, so broadcasting is safe.
        numbered = sliced.join(broadcast(offsets), "_slice")
    return numbered.select(*df.columns, (col("_row") + col("_shift")).alias(output_col))


def with_preceding_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows, or null for its first row."""
    sliced = _slice(df, group_by, order_by)
    slice_max = sliced.groupBy("_slice").agg(F.max(value).alias("peak"))
    prefix_max = slice_max.select(
        "_slice", F.max("peak").over(_preceding_slices_window()).alias("_carried")
    )
    window = _preceding_rows_frame(Window.partitionBy("_slice").orderBy("_row"))
    running_max = greatest("_carried", F.max(value).over(window))
    return sliced.join(prefix_max, "_slice").select(
        *df.columns, running_max.alias(output_col)
    )


def with_previous(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``, a struct of ``order_by`` and ``columns`` from the group's previous row."""
    return with_preceding_max(
        df, group_by, order_by, struct(*order_by, *columns), "previous"
    )


def consecutive_ranges(df: DataFrame, sort_key: Column, n: int) -> list[Column]:
    """Return up to ``n`` predicates for ascending quantile ranges of a numeric ``sort_key``."""
    quantiles = [i / n for i in range(1, n)]
    bounds = (
        df.agg(percentile_approx(sort_key, quantiles)).first()[0] if quantiles else None
    )
    edges = [
        lit(False),
        *(sort_key <= bound for bound in sorted(set(bounds or []))),
        lit(True),
    ]
    return [upper & ~lower for lower, upper in pairwise(edges)]


def _slice(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``_slice`` (group key and range partition) and ``_row`` (consecutive within a slice)."""
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    # Wrapping the key in a struct makes joins on it null-safe.
    key = struct(*group_by) if group_by else lit(0)
    slice_id = struct(key.alias("key"), spark_partition_id().alias("partition"))
    # Range bounds are sampled, so checkpoint to ensure every consumer sees the same slices.
    return checkpoint(
        sorted_df.withColumns(
            {"_slice": slice_id, "_row": monotonically_increasing_id()}
        )
    )


def _preceding_slices_window() -> WindowSpec:
    return _preceding_rows_frame(
        Window.partitionBy("_slice.key").orderBy("_slice.partition")
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
