"""Compute exact token counts for any context limit from a histogram of encoded lengths.

A corpus of ``T`` tokens has fewer than ``sqrt(2 T) + 1`` distinct lengths, so the histogram stays
small. Only the histogram is shuffled, and histograms from multiple corpora can be unioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, expr, lead, lit, when

from rulepress.llm.batches import rebatch_by_size
from rulepress.llm.bpe import ENCODING_BATCH_BYTES, BytePairModel
from rulepress.llm.encoding import valid_text
from rulepress.operators.joins import lookup_join
from rulepress.storage.scratch import stage

_LENGTHS_PER_BLOCK = 1024


def length_histogram(docs: DataFrame, model: BytePairModel) -> DataFrame:
    """Return a ``(length, n_docs)`` histogram of token counts, without truncating ``text``.

    Null and empty texts have length 0, duplicate rows are counted separately, other columns are
    ignored, and empty input produces empty output.
    """

    def count_lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, ENCODING_BATCH_BYTES):
            lengths = (
                model.encode(batch["text"]).value_lengths().to_numpy().astype(np.int64)
            )
            yield pa.record_batch(
                [*np.unique(lengths, return_counts=True)], ["length", "n_docs"]
            )

    return _merge_histogram(
        docs.select(valid_text()).mapInArrow(count_lengths, "length long, n_docs long")
    )


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add suffix sums of document and token counts to a length histogram.

    Returns one row per ``length``, covering context limits in ``(previous_length, length]``.
    ``docs_at_least`` and ``tokens_at_least`` are totals over documents of at least this length.
    With this length as the limit, ``truncated_tokens`` is how many of the corpus's
    ``total_tokens`` remain, and ``share_fitting`` is the fraction of ``total_docs`` not truncated.
    """
    bins = stage(_merge_histogram(histogram)).select(
        "*",
        expr("length * n_docs AS n_tokens"),
        expr(f"length div {_LENGTHS_PER_BLOCK} AS block"),
    )
    block_totals = bins.groupBy("block").agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("length").alias("longest"),
    )
    # Only the totals, one row per block of lengths, are shuffled to a single partition.
    descending_window = Window.partitionBy(lit(0)).orderBy(desc("block"))
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = block_totals.select(
        "block",
        (F.sum("n_docs").over(descending_window) - col("n_docs")).alias("docs_above"),
        (F.sum("n_tokens").over(descending_window) - col("n_tokens")).alias(
            "tokens_above"
        ),
        lead("longest", 1, -1).over(descending_window).alias("longest_below"),
        F.sum("n_docs").over(unbounded_window).alias("total_docs"),
        F.sum("n_tokens").over(unbounded_window).alias("total_tokens"),
    )
    block_window = Window.partitionBy("block").orderBy(desc("length"))
    suffix_sums = lookup_join(bins, block_offsets, ["block"]).select(
        "length",
        coalesce(lead("length").over(block_window), "longest_below").alias(
            "previous_length"
        ),
        "n_docs",
        "n_tokens",
        (F.sum("n_docs").over(block_window) + col("docs_above")).alias("docs_at_least"),
        (F.sum("n_tokens").over(block_window) + col("tokens_above")).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
    return suffix_sums.selectExpr(
        "*",
        "total_tokens - tokens_at_least + length * docs_at_least AS truncated_tokens",
        "(total_docs - docs_at_least + n_docs) / total_docs AS share_fitting",
    )


def truncated_totals(suffix_sums: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``(context_limit, truncated_tokens, n_truncated_docs, total_tokens)`` per limit.

    An empty corpus produces no rows.
    """
    with_limits = suffix_sums.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    exceeds_limit = col("length") > col("context_limit")
    n_docs, n_tokens = (
        F.max(when(exceeds_limit, col(name)).otherwise(0))
        for name in ("docs_at_least", "tokens_at_least")
    )
    total = F.max("total_tokens")
    return with_limits.groupBy("context_limit").agg(
        (total - n_tokens + col("context_limit") * n_docs).alias("truncated_tokens"),
        n_docs.alias("n_truncated_docs"),
        total.alias("total_tokens"),
    )


def length_quantiles(
    suffix_sums: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return exact document length quantiles as ``(share, length)``.

    ``length`` is the smallest length that covers at least the fraction ``share`` of documents.
    """
    with_probabilities = suffix_sums.withColumn(
        "share", explode(lit(list(probabilities)).cast("array<double>"))
    )
    candidates = with_probabilities.filter("share_fitting >= share")
    return candidates.groupBy("share").agg(F.min("length").alias("length"))


def _merge_histogram(histogram: DataFrame) -> DataFrame:
    return histogram.groupBy("length").agg(F.sum("n_docs").alias("n_docs"))
