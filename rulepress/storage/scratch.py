"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, lru_cache
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rulepress.storage.hadoop import TemporaryFolder

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_running_writes: Counter[SparkSession] = Counter()
_running_writes_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out.
    """
    return _get_checkpoint_folder(
        spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
    )


@lru_cache(maxsize=1)
def _get_checkpoint_folder(context: SparkContext, configured: str | None) -> str:
    if configured:
        context.setCheckpointDir(configured)
    elif context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="rulepress-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    scope = _scope.get()
    return (
        f"{scope.path}/{label}-{uuid4().hex}"
        if scope
        else new_application_path(spark, label)
    )


def new_application_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, retained until application exit in any scope."""
    return f"{_get_application_folder(spark, get_shared_folder(spark)).path}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch tables on exit, so long-running jobs do not accumulate them."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize rows and truncate their lineage. Use for results that are read in full."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str, **options: Any) -> DataFrame:
    """Materialize rows as a Parquet table. Use when readers need pruning or size statistics."""
    return store(
        rows, new_scratch_path(rows.sparkSession, "stage"), *partition_by, **options
    )


def store(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    mode: str = "errorifexists",
    **options: Any,
) -> DataFrame:
    """Write rows as the Parquet table at ``path`` and read it back."""
    with _shuffle_file_cleanup(rows.sparkSession):
        rows.write.save(path, "parquet", mode, list(partition_by) or None, **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        return store(build(), path)


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files once the write completes.

    They are no longer needed, but would occupy executor disk space until the next garbage
    collection. A value explicitly configured on the session is not overridden.
    """
    with _running_writes_lock:
        owns_setting = (
            _running_writes[spark] > 0 or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        )
        if owns_setting:
            _running_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _running_writes_lock:
            _running_writes[spark] -= owns_setting
            if owns_setting and not _running_writes[spark]:
                del _running_writes[spark]
                spark.conf.unset(_SHUFFLE_CLEANUP)


def run_with_metrics(
    action: Callable[[DataFrame], DataFrame], rows: DataFrame, *metrics: Column
) -> tuple:
    """Return ``action(rows)`` followed by the scalar ``metrics`` observed in the same pass."""
    observation = Observation()
    exprs = {f"measure_{i}": metric for i, metric in enumerate(metrics)}
    result = action(
        rows.observe(observation, *(expr.alias(name) for name, expr in exprs.items()))
    )
    return result, *map(observation.get.get, exprs)
