"""Pack documents into training sequences with little padding and no unnecessary splits.

A document is split only if it is longer than a sequence. Packing is solved as a cutting-stock
problem on the histogram of chunk lengths, which has at most one row per length. Each chunk is then
assigned a slot by its rank among chunks of the same length, so no single task has to process all
chunks of a given length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
    xxhash64,
)

from rulepress.functions.arrays import sorted_list
from rulepress.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    rebatch_by_size,
)
from rulepress.llm.bpe import ENCODING_BATCH_BYTES, BytePairModel
from rulepress.llm.cutting_stock import plan_patterns
from rulepress.llm.encoding import valid_text
from rulepress.operators.ordering import number_rows
from rulepress.storage.scratch import stage

SEQUENCE_TOKENS = 1024
ID_TYPE = np.dtype("<u4")


def split_into_chunks(
    docs: DataFrame,
    model: BytePairModel,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document and split it into chunks of ``capacity`` tokens plus any remainder.

    Returns ``(doc_id, start, length, doc_tokens, ids)``, where ``ids`` holds little-endian uint32
    token ids. Every document ends with ``eos_id``, which is the only token for null or empty text.
    Rows with a null or duplicate id are split like any other. Text is never truncated, other
    columns are ignored, and empty input produces empty output.
    """

    def encode_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, ENCODING_BATCH_BYTES):
            encoded = model.encode(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.values.to_numpy().astype(ID_TYPE), offsets[1:], eos_id
            )
            doc_tokens = np.diff(offsets) + 1
            n_chunks = -(-doc_tokens // capacity)
            doc_idx = lengths_to_run_ids(n_chunks)
            starts = ranges(0 * n_chunks, n_chunks) * capacity
            lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": to_binary_array(
                        ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
                    ),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(col("doc_id").cast("long"), valid_text()).mapInArrow(
        encode_and_split, schema
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``(doc_id, start, length, ...)``.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are assigned in
    order of id, start and content hash. Only these keys are ranked; the other columns are shuffled
    once, in the final join. Existing ``sequence_id`` and ``offset`` columns are replaced, and
    empty input produces empty output.
    """
    columns = [name for name in chunks.columns if name not in ("sequence_id", "offset")]
    staged = stage(
        chunks.select(
            struct(*columns).alias("piece"),
            xxhash64(*columns).alias("content"),
            monotonically_increasing_id().alias("number"),
        ),
        compression="zstd",
    )
    sort_keys = staged.select(
        "piece.length", "piece.doc_id", "piece.start", "content", "number"
    )
    slots = _slots(
        chunks.sparkSession,
        *plan_patterns(_count_chunks_by_length(sort_keys, capacity)),
    )

    ranked = number_rows(sort_keys, ["length"], sort_keys.columns[1:], "rank")
    assignments = (
        ranked.join(broadcast(slots), "length")
        .filter(
            "rank - 1 BETWEEN first_rank AND first_rank + n_sequences * per_sequence - 1"
        )
        .selectExpr(
            "number",
            "first_sequence + (rank - 1 - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - 1 - first_rank) % per_sequence * length AS offset",
        )
    )
    assigned_chunks = staged.join(assignments.hint("shuffle_hash"), "number")
    return assigned_chunks.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return ``(sequence_id, ids, n_tokens, doc_ids, offsets)``, padding ``ids`` to capacity."""
    chunks = col("pieces")
    token_ids = aggregate(chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_list(struct("offset", "doc_id", "ids")).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    return sequences.select(
        "sequence_id",
        rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        "n_tokens",
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def _count_chunks_by_length(chunks: DataFrame, capacity: int) -> np.ndarray:
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def _slots(spark: SparkSession, patterns: np.ndarray, repeats: np.ndarray) -> DataFrame:
    """Return one row per pattern and chunk length. The row count depends only on the capacity."""
    chunk_counts = patterns * repeats[:, None]
    token_counts = patterns * np.arange(patterns.shape[1])
    pattern, length = np.nonzero(patterns)
    slots = {
        "length": length,
        "first_rank": (chunk_counts.cumsum(axis=0) - chunk_counts)[pattern, length],
        "per_sequence": patterns[pattern, length],
        "first_sequence": lengths_to_offsets(repeats)[pattern],
        "n_sequences": repeats[pattern],
        "first_offset": (token_counts.cumsum(axis=1) - token_counts)[pattern, length],
    }
    return spark.createDataFrame(pa.table(slots))
