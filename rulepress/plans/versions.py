"""Change detection: compare source and stored versions to find datasets that need a refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    is_valid_utf8,
    isnull,
    lit,
    row_number,
    when,
)

from rulepress.functions.arrays import concat_in_order
from rulepress.functions.control_files import (
    announced_version,
    has_complete_header,
    has_complete_version,
    parse_manifest,
)
from rulepress.functions.delimited import row_text, strip_byte_order_mark
from rulepress.operators.joins import lookup_join
from rulepress.sources.archive import Archive
from rulepress.spec import RULE_EXPORT, ExportSpec
from rulepress.storage.scratch import checkpoint, run_with_metrics

# The stored version of a dataset that has never been synced.
NEVER_SYNCED = "0000-00-00 00:00:00"

# Initial number of lines to read from a version file, and the factor by which that limit grows
# for files whose quoted fields extend past it.
_LINES_AT_FIRST = 64
_GROWTH = 16


def file_versions(archive: Archive, sep: str = "|") -> DataFrame:
    """Return the archive's ``files`` with each file's ``version``, or null if it has none."""
    archive = archive.trimmed()
    lines = checkpoint(
        archive.lines.select("file_id", "line_no", row_text().alias("text"))
    )
    non_utf8_files = lines.filter(~is_valid_utf8("text")).select("file_id").distinct()
    versions = _read_versions(lines, _LINES_AT_FIRST, sep).join(
        non_utf8_files, "file_id", "left_anti"
    )
    return archive.files.join(versions, "file_id", "left")


def _read_versions(lines: DataFrame, n_lines: int, sep: str) -> DataFrame:
    """Parse versions from a growing file prefix, to avoid collecting a large file into one row."""
    rank = row_number().over(Window.partitionBy("file_id").orderBy("line_no"))
    prefixes = (
        lines.withColumn("rank", rank)
        .filter(col("rank") <= n_lines)
        .groupBy("file_id")
        .agg(
            strip_byte_order_mark(concat_in_order("text", by="rank")).alias("text"),
            (count("*") < n_lines).alias("is_whole"),
            F.max("line_no").alias("last_line"),
        )
    )
    text = col("text")
    parsed, n_unresolved = run_with_metrics(
        checkpoint,
        prefixes.select(
            "file_id",
            announced_version(text, sep).alias("version"),
            (col("is_whole") | has_complete_version(text, sep)).alias("decided"),
            has_complete_header(text, sep).alias("has_header"),
            "last_line",
        ),
        count_if(~col("decided")),
    )
    versions = parsed.filter("decided").select("file_id", "version")
    if not n_unresolved:
        return versions
    # Skip files whose header has an open quote that no later line can close: no data row follows.
    quote_lines = lines.filter(col("text").contains('"'))
    last_quotes = quote_lines.groupBy("file_id").agg(
        F.max("line_no").alias("last_quote")
    )
    unresolved = (
        parsed.filter("not decided")
        .join(last_quotes, "file_id", "left")
        .filter("has_header or last_quote > last_line")
    )
    retry_lines = lookup_join(
        lines, unresolved.select("file_id"), ["file_id"], "left_semi"
    )
    return versions.unionByName(_read_versions(retry_lines, n_lines * _GROWTH, sep))


def read_source_versions(archive: Archive, spec: ExportSpec = RULE_EXPORT) -> DataFrame:
    """Return ``(dataset, version)``: empty if the version file is missing, null if unreadable."""
    version_files = file_versions(archive.named(spec.version_file).current(), spec.sep)
    joined = archive.datasets.select("dataset").join(version_files, "dataset", "left")
    version = when(isnull("file_id"), "").otherwise(col("version"))
    return joined.select("dataset", version.alias("version"))


def load_sync_state(manifests: DataFrame) -> DataFrame:
    """Parse sync state from ``(dataset, manifest)`` rows, with defaults if missing or malformed."""
    status = (
        when(isnull("manifest"), "absent")
        .when(isnull("parsed"), "broken")
        .otherwise("ok")
    )
    return manifests.withColumn("parsed", parse_manifest(col("manifest"))).select(
        "dataset",
        coalesce("parsed.source_version", lit(NEVER_SYNCED)).alias("version"),
        coalesce("parsed.last_sync_run", lit("")).alias("last_sync_run"),
        status.alias("manifest_status"),
    )


def refresh_reason(source_version: Column, stored_version: Column) -> Column:
    """Return the reason a dataset needs a refresh, or null if it is up to date.

    Versions are compared for string equality, so an older source version also triggers a refresh.
    """
    return (
        when(source_version.isNull(), "unreadable")
        .when(source_version == "", "unknown")
        .when(source_version != stored_version, "different")
    )


def compare_versions(versions: DataFrame, state: DataFrame) -> DataFrame:
    """Return each dataset's ``source_version``, ``stored_version`` and any refresh ``reason``."""
    source_versions = versions.select("dataset", col("version").alias("source_version"))
    stored_versions = state.select("dataset", col("version").alias("stored_version"))
    reason = refresh_reason(col("source_version"), col("stored_version"))
    return source_versions.join(stored_versions, "dataset").withColumn("reason", reason)


def changed_datasets(versions: DataFrame, state: DataFrame) -> DataFrame:
    """Return the datasets that need a refresh."""
    return compare_versions(versions, state).filter("reason is not null")
