"""Detect changes between consecutive downloads of a file.

Every download is a full snapshot of its table. To compare consecutive snapshots without a
self-join, each row is keyed to both its own download and the next one, then aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    coalesce,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    lead,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    try_divide,
    unhex,
    when,
)

from rulepress.functions.values import points
from rulepress.operators.digests import hash_sums
from rulepress.operators.ordering import number_rows, with_previous
from rulepress.operators.records import file_headers
from rulepress.plans.catalog import Catalog, CheckedFiles
from rulepress.sources.archive import DOWNLOAD_ORDER, FILE_KEY, Archive
from rulepress.spec import RULE_EXPORT, ExportSpec
from rulepress.storage.scratch import checkpoint


def header_drift(archive: Archive, sep: str = "|") -> DataFrame:
    """Return the readable downloads whose column names differ from the previous download's."""
    with_headers = archive.files.join(file_headers(archive.lines, sep), "file_id")
    files = with_previous(with_headers, FILE_KEY, DOWNLOAD_ORDER, ["names"])
    new, old = col("names"), col("previous.names")
    return files.filter(new != old).select(
        "file_id",
        *FILE_KEY,
        col("previous.file_id").alias("previous_file_id"),
        sort_array(array_except(new, old)).alias("added"),
        sort_array(array_except(old, new)).alias("removed"),
        (array_intersect(new, old) != array_intersect(old, new)).alias("reordered"),
    )


def unchanged_files(archive: Archive) -> DataFrame:
    """Return every download with its size and whether it is byte-identical to the previous one."""
    files = archive.files.join(_compute_fingerprints(archive.lines), "file_id", "left")
    compared = with_previous(files, FILE_KEY, DOWNLOAD_ORDER, ["fingerprint"])
    same_bytes = col("fingerprint").eqNullSafe(col("previous.fingerprint"))
    return compared.select(
        "file_id",
        *FILE_KEY,
        coalesce("fingerprint.n_bytes", lit(0)).alias("n_bytes"),
        col("previous.file_id").alias("previous_file_id"),
        (isnotnull("previous") & same_bytes).alias("unchanged"),
    )


def _compute_fingerprints(lines: DataFrame) -> DataFrame:
    """Fingerprint each file by summing hashes of each line's rank and SHA-256 digest.

    The result depends on line order but not on aggregation order.
    """
    digests = lines.select(
        "file_id",
        "line_no",
        (octet_length("content") + 1).alias("n_bytes"),
        unhex(sha2("content", 256)).alias("digest"),
    )
    sums = hash_sums("rank", "digest")
    fingerprint = struct(F.sum("n_bytes").alias("n_bytes"), *sums).alias("fingerprint")
    ranked = number_rows(digests, ["file_id"], ["line_no"], "rank")
    return ranked.groupBy("file_id").agg(fingerprint)


def export_change_feed(archive: Archive, spec: ExportSpec = RULE_EXPORT) -> DataFrame:
    """Return the rows added (``delta`` > 0) or removed between consecutive valid downloads."""

    def sum_deltas(changes: DataFrame) -> DataFrame:
        keys = ("dataset", "table_name", "file_id", "previous_file_id", "fields")
        return (
            changes.groupBy(*keys)
            .agg(F.sum("delta").alias("delta"))
            .filter("delta != 0")
        )

    raw = _explode_steps(
        _load_successive_downloads(archive, spec, with_first=False).raw
    )
    delta = when(col("is_new"), 1).otherwise(-1).alias("delta")
    raw_deltas = raw.select("dataset", "table_name", "step.*", "fields", delta)
    # Aggregate before cleaning: most raw rows cancel out and never need to be cleaned.
    return sum_deltas(Catalog(sum_deltas(raw_deltas), spec).records())


def points_changes(archive: Archive) -> DataFrame:
    """Return the unit options whose minimum price changed between consecutive valid downloads."""
    costs = _load_table_history(archive, "datasheets_models_cost", with_first=False)
    prices = costs.filter("datasheet_id != ''").withColumn("points", points("cost"))
    old, new = col("old"), col("new")
    changes = _min_old_and_new_values(
        prices, ["datasheet_id", "description"], col("points")
    )
    return changes.filter(old != new).select(
        "dataset",
        "file_id",
        "fetched_at",
        "datasheet_id",
        "description",
        old.alias("old_points"),
        new.alias("new_points"),
        try_divide(new - old, old).alias("relative_change"),
    )


def ability_history(archive: Archive) -> DataFrame:
    """Build an SCD Type 2 history of each catalog ability's name and description."""
    abilities = _load_table_history(archive, "abilities", with_first=True).filter(
        "id != ''"
    )
    compared = _min_old_and_new_values(abilities, ["id"], struct("name", "description"))
    # Filter first so the window only processes downloads in which an ability changed.
    changes = compared.filter("not old <=> new")
    window = Window.partitionBy("dataset", "id").orderBy(*DOWNLOAD_ORDER)
    periods = changes.select(
        "dataset",
        "id",
        count("new").over(window).cast("int").alias("revision"),
        "new.*",
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(window).alias("valid_to"),
    )
    return periods.dropna(subset="name")


def _load_successive_downloads(
    archive: Archive, spec: ExportSpec, with_first: bool
) -> Catalog:
    """Load valid downloads with a ``step_in`` from the previous one and ``step_out`` to the next.

    A step is a transition between consecutive downloads, identified by the newer one.
    ``with_first`` adds an initial step for the first download, which has no predecessor.
    """
    checked = CheckedFiles(archive, spec)
    step = struct(*DOWNLOAD_ORDER, col("previous.file_id").alias("previous_file_id"))
    files = checkpoint(
        with_previous(
            checked.loaded(), ["dataset", "table_name"], DOWNLOAD_ORDER
        ).select(
            "file_id",
            "dataset",
            "table_name",
            when(lit(with_first) | isnotnull("previous"), step).alias("step_in"),
        )
    )
    next_steps = files.selectExpr(
        "step_in.previous_file_id as file_id", "step_in as step_out"
    )
    with_steps = files.join(next_steps, "file_id", "left").dropna(
        "all", subset=["step_in", "step_out"]
    )
    return checked.catalog(with_steps)


def _load_table_history(archive: Archive, table: str, with_first: bool) -> DataFrame:
    return _load_successive_downloads(archive, RULE_EXPORT.only(table), with_first)[
        table
    ]


def _explode_steps(df: DataFrame) -> DataFrame:
    """Emit each row once per ``step`` it belongs to, with ``is_new`` marking the newer download."""
    steps = explode(create_map(lit(True), "step_in", lit(False), "step_out"))
    return df.select("*", steps.alias("is_new", "step")).dropna(subset="step")


def _min_old_and_new_values(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return the minimum value in the ``old`` and ``new`` downloads for each step and key."""
    is_new = col("is_new")
    return (
        _explode_steps(df)
        .groupBy("dataset", "step.file_id", "step.fetched_at", *keys)
        .agg(
            F.min(when(~is_new, value)).alias("old"),
            F.min(when(is_new, value)).alias("new"),
        )
    )
