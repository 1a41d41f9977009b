"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rulepress.sources.archive import LINES_SCHEMA

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def build_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and literal rows."""
    return spark.createDataFrame(build_arrow_table(schema, rows), schema)


def create_lines_df(
    spark: SparkSession, files: dict[int, bytes], step: int = 1
) -> DataFrame:
    """Split LF-terminated files into a DataFrame with one row per line, in random order."""
    rows = [
        (file_id, index * step, line)
        for file_id, data in files.items()
        for index, line in enumerate(data.split(b"\n")[:-1], 1)
    ]
    return table(spark, LINES_SCHEMA, Random(0).sample(rows, len(rows)))


def write_files(root: Path, files: dict[str, str | bytes]) -> str:
    """Write files, keyed by their paths relative to ``root``, and return the root path."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def evaluate_column_function(
    spark: SparkSession, column_fn: Callable[[Column], Column], texts: Iterable
) -> list:
    """Apply a column function to each string and return the results in input order."""
    df = table(spark, "at int, text string", enumerate(texts))
    return [row[1] for row in sorted(df.select("at", column_fn(df["text"])).collect())]


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows: {extra[:3]!r:.900}\n"
            f"{len(missing)} missing rows: {missing[:3]!r:.900}"
        )


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    columns, rows = run_sql(data_dir, query)
    assert actual_df.columns == columns
    assert_same_rows(actual_df, rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = spark.conf.getAll
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
