"""Compute digests of files stored as rows of ``(file_id, line_no, content, lacks_lf)``.

A file's bytes are its ``content`` values in order, each followed by LF unless ``lacks_lf`` is set.
Empty files have no rows, so no digest is produced for them.
"""

from __future__ import annotations

import hashlib
import sys
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, sha2, when, xxhash64

from rulepress.operators.sizing import task_count
from rulepress.storage.files import Batches, split_batches_by_key

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FINGERPRINT_WORDS = 3
_FILES_PER_BATCH = 1024


def compute_fingerprints(lines: DataFrame) -> DataFrame:
    """Return ``(file_id, fingerprint)`` for lines whose ``line_no`` is their byte offset.

    The fingerprint sums hashes of each line's offset and SHA-256, so a large file is processed in
    parallel across tasks and only partial sums are shuffled.
    """
    digests = lines.select(
        "file_id", "line_no", sha2(_line_bytes(), 256).alias("digest")
    )
    fingerprint = concat_ws(" ", *hash_sums("line_no", "digest"))
    return digests.groupBy("file_id").agg(fingerprint.alias("fingerprint"))


def hash_sums(*columns: str) -> list[Column]:
    """Return aggregates that form an order-independent 192-bit hash of ``columns`` per group."""
    hashes = (xxhash64(lit(seed), *columns) for seed in range(_FINGERPRINT_WORDS))
    return [F.sum(value.cast("decimal(28, 0)")) for value in hashes]


def sha256_of_files(lines: DataFrame) -> DataFrame:
    """Return ``(file_id, n_bytes, sha256)`` for each file.

    SHA-256 must be computed sequentially, so each file streams through one task in bounded memory.
    To compare files, use :func:`compute_fingerprints`.
    """
    partitioned_lines = lines.repartition(task_count(lines), "file_id")
    partitioned_lines = partitioned_lines.sortWithinPartitions("file_id", "line_no")
    contents = partitioned_lines.select("file_id", _line_bytes().alias("content"))
    return contents.mapInArrow(
        _digest_files, "file_id bigint, n_bytes bigint, sha256 string"
    )


def _line_bytes() -> Column:
    content_with_lf = concat("content", lit(b"\n"))
    return when(col("lacks_lf"), col("content")).otherwise(content_with_lf)


def _digest_files(batches: Batches) -> Batches:
    def iter_digests():
        for file_id, file_batches in groupby(
            split_batches_by_key(batches, "file_id"), key=itemgetter(0)
        ):
            digest, n_bytes = hashlib.sha256(), 0
            for _, batch in file_batches:
                data = b"".join(batch["content"].to_numpy(zero_copy_only=False))
                digest.update(data)
                n_bytes += len(data)
            yield {"file_id": file_id, "n_bytes": n_bytes, "sha256": digest.hexdigest()}

    for rows in batched(iter_digests(), _FILES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows))
