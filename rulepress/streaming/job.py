"""Base class for streaming jobs, and helpers to replay a stored table through a job."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rulepress.operators.ordering import consecutive_ranges
from rulepress.operators.sizing import task_count
from rulepress.storage.scratch import new_scratch_path, scratch_scope

# Keep state on executor disks instead of the heap, and upload only each batch's changelog.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder.

    Spark retries an interrupted micro-batch with the same batch id. :meth:`apply` reads its tables
    as they were before that batch and writes under the same id, which gives exactly-once
    semantics.
    """

    output_mode = "append"
    # Jobs that do not use Spark's state store can disable this and read each batch in place.
    copies_batches = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the job's streaming plan, including any stateful operators managed by Spark."""
        return stream

    @abstractmethod
    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has stored so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` or, if unset, until caught up.

        Read the stream with :func:`create_streaming_session` to configure its state store.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return writer.foreachBatch(self._run_batch).start()

    def _run_batch(self, df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            if self.copies_batches:
                # Materialize the batch so that repeated reads do not update Spark's state again.
                path = new_scratch_path(self.spark, "batch")
                df.write.parquet(path)
                df = self.spark.read.schema(df.schema).parquet(path)
            self.apply(df, batch_id)


def replay_in_batches(
    job: StreamJob, table: DataFrame, sort_key: Column, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table through a job in ascending ranges of ``sort_key``, as in a backfill.

    The job is restarted for each range, so it relies only on its persisted state.
    """
    source_path = new_scratch_path(job.spark, "inbox")
    session = create_streaming_session(job.spark, task_count(table))
    for in_range in consecutive_ranges(table, sort_key, n_batches):
        table.filter(in_range).write.parquet(source_path, mode="append")
        job.start(
            session.readStream.schema(table.schema).parquet(source_path)
        ).awaitTermination()
    return job.result()


def create_streaming_session(
    spark: SparkSession, state_partitions: int
) -> SparkSession:
    """Copy a session and apply state store settings without affecting other queries.

    Every micro-batch commits every state partition, however small. The partition count is fixed
    when a job first starts.
    """
    session = spark.newSession()
    overrides = _ROCKSDB_STATE_CONFIG | {
        "spark.sql.shuffle.partitions": str(state_partitions)
    }
    for key, value in (spark.conf.getAll | overrides).items():
        if key in overrides or spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
