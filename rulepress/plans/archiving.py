"""Archive landed files byte for byte before the next download overwrites them.

The result is a regular :class:`Archive`, so any history job can read it. It has two extra columns:
``fingerprint`` for each download, and ``lacks_lf``, which flags a last line with no trailing LF.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, sha2

from rulepress.operators.digests import compute_fingerprints, sha256_of_files
from rulepress.operators.joins import lookup_join
from rulepress.operators.ordering import number_rows
from rulepress.sources.archive import (
    FILE_KEY,
    SCHEMAS,
    download_sort_key,
    timestamp_ntz_literal,
)
from rulepress.sources.folders import LandingArchive
from rulepress.sources.tables import table_path
from rulepress.storage import hadoop
from rulepress.storage.scratch import scratch_scope, stage

_STORED_SCHEMAS = SCHEMAS | {
    "export_files": f"{SCHEMAS['export_files']}, fingerprint string",
    "export_lines": f"{SCHEMAS['export_lines']}, lacks_lf boolean",
}


def archive_landed_files(
    landing: LandingArchive, folder: str, archived_at: datetime
) -> None:
    """Append each new or changed landed file to the archive in ``folder``.

    The archive is append-only, and unchanged files are only read. Lines are written first, so
    readers never see a partial download and an interrupted run is safe to retry. Do not run this
    during a download or concurrently with another run.
    """
    spark = landing.files.sparkSession
    for name in SCHEMAS:
        hadoop.make_folder(spark, table_path(folder, name))
    datasets, files, lines = _read_archive_tables(spark, folder)

    with scratch_scope(spark):
        # Include IDs from the lines table: an interrupted run may have left orphaned lines.
        used_ids = files.select("file_id").union(lines.select("file_id"))
        last_id = used_ids.agg(F.max("file_id")).first()[0] or 0
        changed_files = stage(
            number_rows(
                stage(_find_changed_files(landing, files)), [], FILE_KEY, "new_id"
            )
        )
        new_lines = landing.ranges.only(changed_files).exact_lines()
        new_lines = lookup_join(
            new_lines, changed_files.select("file_id", "new_id"), ["file_id"]
        )

        file_id = (col("new_id") + last_id).alias("file_id")
        fetched_at = timestamp_ntz_literal(archived_at).alias("fetched_at")
        new_rows_by_table = {
            "export_lines": new_lines.select(file_id, "line_no", "content", "lacks_lf"),
            "datasets": landing.datasets.select("dataset").subtract(
                datasets.select("dataset")
            ),
            "export_files": changed_files.select(
                file_id, *FILE_KEY, fetched_at, "fingerprint"
            ),
        }
        for name, df in new_rows_by_table.items():
            df.write.parquet(table_path(folder, name), mode="append")


def list_archived_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``(dataset, file_name, archived_at, n_bytes, sha256)`` from the archived bytes.

    The digest matches the ``sha256sum`` of the original landed file, so it can be used for audits.
    """
    _, files, lines = _read_archive_tables(spark, folder)
    return files.join(sha256_of_files(lines), "file_id", "left").select(
        *FILE_KEY,
        col("fetched_at").alias("archived_at"),
        coalesce("n_bytes", lit(0)).alias("n_bytes"),
        coalesce("sha256", sha2(lit(b""), 256)).alias("sha256"),
    )


def _read_archive_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    schemas = _STORED_SCHEMAS.items()
    return [
        spark.read.schema(schema).parquet(table_path(folder, name))
        for name, schema in schemas
    ]


def _find_changed_files(
    landing: LandingArchive, archived_files: DataFrame
) -> DataFrame:
    """Return the landed files that are new or changed since last archived, with ``fingerprint``."""
    fingerprints = compute_fingerprints(landing.ranges.exact_lines())
    current_files = landing.files.join(fingerprints, "file_id", "left").fillna(
        {"fingerprint": ""}
    )
    latest_fingerprint = max_by("fingerprint", download_sort_key()).alias("fingerprint")
    latest_versions = archived_files.groupBy(*FILE_KEY).agg(latest_fingerprint)
    return current_files.join(latest_versions, [*FILE_KEY, "fingerprint"], "left_anti")
