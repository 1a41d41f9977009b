"""Table size estimates for broadcast and partitioning decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from rulepress.storage.scratch import run_with_metrics, stage

BYTES_PER_TASK = 16 << 20
MIN_SPLIT_BYTES = 4 << 20
MIN_REPARTITION_BYTES = 256 << 10

# Spark's broadcast threshold refers to on-disk size. The in-memory size may be larger by this
# factor.
MEMORY_PER_STORED_BYTE = 4
_SLOT_BYTES = 8


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: on-disk size for a table, pessimistic after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def check_for_broadcast(
    df: DataFrame, n_bytes: int | None = None
) -> tuple[DataFrame, bool]:
    """Return the DataFrame and whether its uncompressed size is small enough to broadcast.

    The size is measured rather than estimated, since repeated values can make a table thousands of
    times smaller on disk. Data that may be expensive to recompute is staged in the same pass. That
    pass is skipped if ``n_bytes`` gives an upper bound on :func:`total_bytes` from write time.
    """
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    threshold = conf.autoBroadcastJoinThreshold()
    if n_bytes is None:
        if estimated_bytes(df) <= threshold and is_plain_scan(df):
            n_bytes = df.coalesce(1).agg(total_bytes(df)).first()[0]
        else:
            df, n_bytes = stage_with_size(df)
    return df, n_bytes <= MEMORY_PER_STORED_BYTE * threshold


def stage_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage the DataFrame and return it with its :func:`total_bytes`, in a single pass."""
    staged, n_bytes = run_with_metrics(stage, df, total_bytes(df))
    return staged, n_bytes or 0


def total_bytes(df: DataFrame, where: Column | bool = True) -> Column:
    """Build an aggregate of the in-memory size of ``df``'s columns over rows matching ``where``."""
    row_bytes = F.expr(_fields_size_sql(df.schema))
    return coalesce(F.sum(when(lit(where), row_bytes)), lit(0))


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the DataFrame scans a stored table directly and so is cheap to re-read."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter", "Generate"):
        plan = plan.child()
    return plan.children().isEmpty()


def _fields_size_sql(schema: StructType, prefix: str = "") -> str:
    sizes = (
        _value_size_sql(f"{prefix}`{field.name.replace('`', '``')}`", field.dataType)
        for field in schema
    )
    return " + ".join(sizes) or "0L"


def _value_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL for a value's size in a row: a fixed slot plus any variable-length content."""
    if isinstance(data_type, StringType | BinaryType):
        size_sql = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        size_sql = _fields_size_sql(data_type, f"{expr}.")
    elif isinstance(data_type, ArrayType):
        size_sql = f"aggregate({expr}, 0L, (n, x) -> n + {_value_size_sql('x', data_type.elementType)})"
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        size_sql = _value_size_sql(f"map_entries({expr})", ArrayType(entry_type))
    else:
        return f"{_SLOT_BYTES}L"
    return f"(coalesce({size_sql}, 0L) + {_SLOT_BYTES})"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame) -> int:
    """Return the partition count for CPU-heavy work on the DataFrame.

    Uses at least one partition per core, because AQE coalesces partitions by compressed size
    alone. Above that minimum, the count is capped at the session's shuffle partition count.
    """
    spark = df.sparkSession
    n_partitions = min(estimated_bytes(df) // BYTES_PER_TASK, shuffle_partitions(spark))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def task_count_for_bytes(spark: SparkSession, n_bytes: int, bytes_per_task: int) -> int:
    """Return a partition count that caps bytes per task, ignoring the shuffle partition setting."""
    return max(-(-n_bytes // bytes_per_task), spark.sparkContext.defaultParallelism)


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a stored table across all cores if it is too small for Spark to split.

    Even a few megabytes of compressed text take seconds to clean. Larger tables are unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        MIN_REPARTITION_BYTES <= estimated_bytes(df) < cores * MIN_SPLIT_BYTES
    )
    return df.repartition(cores) if should_repartition else df
