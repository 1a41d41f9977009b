"""Remove duplicate substrings using seed-and-extend matching.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor in every window of words.
   Identical windows select the same anchor.
2. Each occurrence of an anchor is joined to its first occurrence. This produces one seed per
   occurrence, regardless of the anchor's frequency.
3. Seeds on the same diagonal are extended in both directions by comparing the surrounding words.
4. A window that differs from the anchor's first occurrence may still match a third occurrence.
   Only these windows are grouped by content.

Joins with potentially skewed keys use staged tables so that adaptive query execution can split
the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
)

from rulepress.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    run_starts,
    rebatch_by_size,
)
from rulepress.llm.words import DOCUMENT_KEY_TYPE, MIX_1, Words, document_key
from rulepress.storage.scratch import stage, stage_result

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_POSITION_BITS = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SeedAndExtend:
    """Parameters for seed-and-extend matching.

    ``min_words`` is the minimum duplicate length and ``anchor_words`` is the anchor length.
    Earlier documents are fetched in chunks of ``stretch_words`` words. Only ``min_words`` affects
    the result.
    """

    min_words: int = 20
    anchor_words: int = 8
    stretch_words: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must lie between 1 and min_words")

    @property
    def slack(self) -> int:
        """Maximum offset, in words, of an anchor from the start of its window."""
        return self.min_words - self.anchor_words


def remove_repeats(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    method: SeedAndExtend = SeedAndExtend(),
) -> DataFrame:
    """Remove duplicate passages from each document, keeping the first occurrence.

    Returns the ``carry`` columns and ``(text, n_words, n_removed, repeats)`` for each row.

    A word is removed if it is in a window of ``min_words`` words that also occurs earlier, either
    in a document with a smaller id or at an earlier position in the same document. ``repeats``
    lists the maximal removed spans as end-exclusive word positions. The remaining text keeps its
    formatting. Null texts and texts without duplicates are returned unchanged.

    Null ids sort last. Rows with the same id and text are treated as one document and get the same
    result; different texts with the same id are ordered by hash. Texts are searched in full
    regardless of length, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(document_key().alias("doc"), col("text").cast("binary"))
    spans = stage_result(docs.sparkSession, lambda: _find_repeated_spans(texts, method))
    keyed_docs = docs.select(
        document_key().alias("doc"), struct(*carry).alias("row"), "text"
    )
    schema = keyed_docs.select("row", "text").schema.toDDL()
    deduplicated = (
        keyed_docs.join(spans, "doc", "left")
        .drop("doc")
        .mapInArrow(
            _remove_spans,
            f"{schema}, n_words long, n_removed long, repeats {_SPANS_TYPE}",
        )
    )
    return deduplicated.select("row.*", *deduplicated.columns[1:])


def _find_repeated_spans(texts: DataFrame, method: SeedAndExtend) -> DataFrame:
    """Return ``(doc, spans)`` with the exact spans to remove, sorted and possibly overlapping."""
    winnowed = stage(
        texts.mapInArrow(
            partial(_winnow, method=method),
            f"doc {DOCUMENT_KEY_TYPE}, start int, end int, anchor long",
        )
    )
    seeds = _with_first_occurrence(
        winnowed.where("anchor IS NOT NULL").drop("end"), "anchor"
    )
    extended = stage(
        _with_excerpts(_merge_diagonal_seeds(seeds, method), texts).mapInArrow(
            partial(_extend_matches, method=method),
            f"doc {DOCUMENT_KEY_TYPE}, start int, end int, high long, low long",
        )
    )
    columns = ["doc", "start", "end"]
    spans = (
        winnowed.where("anchor IS NULL")
        .select(columns)
        .union(extended.where("high IS NULL").select(columns))
        .union(
            _with_first_occurrence(
                extended.where("high IS NOT NULL"), "high", "low"
            ).select(columns)
        )
    )
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    return spans.groupBy("doc").agg(sorted_spans.alias("spans"))


def _with_first_occurrence(occurrences: DataFrame, *key_cols: str) -> DataFrame:
    """Return duplicate occurrences with their key's ``first`` position and count, ``n_places``."""
    position = struct("doc", "start")
    first_occurrences = occurrences.groupBy(*key_cols).agg(
        F.min(position).alias("first"), count("*").alias("n_places")
    )
    duplicate_keys = stage(first_occurrences.where("n_places > 1"))
    return occurrences.join(duplicate_keys, list(key_cols)).where(
        position != col("first")
    )


def _merge_diagonal_seeds(seeds: DataFrame, method: SeedAndExtend) -> DataFrame:
    """Merge seeds that share a diagonal and a chunk of the earlier (source) document.

    ``here`` spans all target windows that can contain these seeds. ``there`` spans all source
    windows that can contain an anchor starting in the chunk.
    """

    def build_excerpt_span(doc_col: str, first: Column, last: Column) -> Column:
        start = greatest(first - method.slack, lit(0))
        end = last + method.min_words
        return struct(col(doc_col).alias("doc"), start.alias("start"), end.alias("end"))

    source_start = col("first.start")
    chunk_start = col("stretch")
    seed_runs = seeds.groupBy(
        "doc",
        col("first.doc").alias("source"),
        (col("start") - source_start).alias("diagonal"),
        (source_start - source_start % method.stretch_words).alias("stretch"),
    ).agg(
        F.min("start").alias("first_seed"),
        F.max("start").alias("last_seed"),
        (F.max("n_places") > 2).alias("has_third"),
    )
    return stage(
        seed_runs.select(
            build_excerpt_span("doc", col("first_seed"), col("last_seed")).alias(
                "here"
            ),
            build_excerpt_span(
                "source", chunk_start, chunk_start + method.stretch_words - 1
            ).alias("there"),
            "diagonal",
            "has_third",
        )
    )


def _with_excerpts(seed_runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``here_text`` and ``there_text``, extracting each distinct excerpt only once."""
    required_spans = (
        seed_runs.select(inline(array("here", "there")))
        .groupBy("doc")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    extracted = (
        texts.dropDuplicates(["doc"])
        .join(required_spans, "doc")
        .mapInArrow(
            _extract_excerpts,
            f"doc {DOCUMENT_KEY_TYPE}, start int, end int, text binary",
        )
    )
    excerpts = stage(
        extracted.select(struct("doc", "start", "end").alias("excerpt"), "text")
    )
    with_target_text = seed_runs.join(excerpts.toDF("here", "here_text"), "here")
    return with_target_text.join(excerpts.toDF("there", "there_text"), "there")


def _winnow(
    batches: Iterable[pa.RecordBatch], method: SeedAndExtend
) -> Iterator[pa.RecordBatch]:
    """Yield each text's anchors, plus its within-document duplicate spans with a null anchor."""
    for batch in rebatch_by_size(batches):
        words = Words(batch["text"])
        text_idx, window_starts = words.windows(method.min_words)
        window_keys = words.rolling_hashes(method.min_words)[
            window_starts
        ] + text_idx.view(np.uint64)
        is_duplicate = pd.Series(window_keys).duplicated().to_numpy()
        spans = _merge_overlapping_spans(
            window_starts[is_duplicate], window_starts[is_duplicate] + method.min_words
        )
        yield _spans_to_batch(batch["doc"], words, *spans, anchor=None)

        # Pack the position into the low bits so the minimum rank is the leftmost minimum hash.
        hashes = words.rolling_hashes(method.anchor_words)
        ranks = hashes & ~_POSITION_BITS | np.arange(len(words), dtype=np.uint64)
        min_ranks = _sliding_minimum(ranks, method.slack + 1)[
            window_starts[~is_duplicate]
        ]
        anchor_starts = (min_ranks[run_starts(min_ranks)] & _POSITION_BITS).view(
            np.int64
        )
        anchor_ends = anchor_starts + method.anchor_words
        yield _spans_to_batch(
            batch["doc"],
            words,
            anchor_starts,
            anchor_ends,
            anchor=hashes[anchor_starts],
        )


def _extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        words = Words(batch["text"])
        text_idx, starts, ends = _flatten_spans(batch["spans"])
        first = words.bounds[text_idx] + starts
        last = np.minimum(words.bounds[text_idx] + ends, words.bounds[text_idx + 1]) - 1
        excerpts = [
            words.data[a:b] for a, b in zip(words.starts[first], words.ends[last])
        ]
        columns = [
            batch["doc"].take(text_idx),
            starts,
            ends,
            pa.array(excerpts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc", "start", "end", "text"])


def _extend_matches(
    batches: Iterable[pa.RecordBatch], method: SeedAndExtend
) -> Iterator[pa.RecordBatch]:
    """Yield matches of at least ``min_words`` words, and unresolved windows with a 128-bit hash."""
    size = method.min_words
    for batch in rebatch_by_size(batches, column="there_text"):
        target = Words(batch["here_text"])
        source = Words(batch["there_text"])
        doc_keys = batch["here"].field("doc")
        doc_offsets = batch["here"].field("start").to_numpy()
        shifts = (
            doc_offsets
            - batch["diagonal"].to_numpy()
            - batch["there"].field("start").to_numpy()
        )

        run_ids = lengths_to_run_ids(target.counts)
        source_idx = (
            np.arange(len(target))
            + (source.bounds[:-1] + shifts - target.bounds[:-1])[run_ids]
        )
        is_equal = (source.bounds[run_ids] <= source_idx) & (
            source_idx < source.bounds[run_ids + 1]
        )
        is_equal &= target.hashes == source.hashes.take(source_idx, mode="clip")

        equal_cumsum = lengths_to_offsets(is_equal)
        run_ids, window_starts = target.windows(size)
        is_match = (
            equal_cumsum[window_starts + size] - equal_cumsum[window_starts] == size
        )
        spans = _merge_overlapping_spans(
            window_starts[is_match], window_starts[is_match] + size
        )
        yield _spans_to_batch(
            doc_keys, target, *spans, doc_offsets, high=None, low=None
        )

        unresolved = window_starts[
            ~is_match & batch["has_third"].to_numpy(zero_copy_only=False)[run_ids]
        ]
        high = target.rolling_hashes(size)[unresolved]
        low = target.rolling_hashes(size, MIX_1)[unresolved]
        yield _spans_to_batch(
            doc_keys,
            target,
            unresolved,
            unresolved + size,
            doc_offsets,
            high=high,
            low=low,
        )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and remove them along with their trailing whitespace."""
    for batch in rebatch_by_size(batches):
        words = Words(batch["text"])
        text_idx, starts, ends = _flatten_spans(batch["spans"])
        # Insert a gap between texts so adjacent spans merge only within the same text.
        text_offsets = words.bounds + np.arange(len(words.bounds))
        starts, ends = _merge_overlapping_spans(
            text_offsets[text_idx] + starts, text_offsets[text_idx] + ends + 1
        )
        bounds = np.searchsorted(starts, text_offsets)
        text_idx = lengths_to_run_ids(np.diff(bounds))
        starts = starts - text_offsets[text_idx]
        ends = ends - 1 - text_offsets[text_idx]

        output_texts = batch["text"].cast(pa.binary()).to_pylist()
        for i in np.flatnonzero(np.diff(bounds)):
            span_slice = slice(*bounds[i : i + 2])
            end = words.text_starts[i + 1] - 1
            offsets = np.append(words.starts[slice(*words.bounds[i : i + 2])], end)
            retained_ranges = zip(
                [words.text_starts[i], *offsets[ends[span_slice]]],
                [*offsets[starts[span_slice]], end],
            )
            output_texts[i] = b"".join(
                words.data[a:b] for a, b in retained_ranges
            ).rstrip()

        spans = pc.make_struct(
            starts.astype(np.int32), ends.astype(np.int32), field_names=["start", "end"]
        )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "text": pa.array(output_texts, pa.binary()).view(pa.string()),
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[bounds]),
                "repeats": to_list_array(spans, bounds),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values by repeated doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. The input must be sorted by start position."""
    max_ends = np.maximum.accumulate(ends)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_first], max_ends[np.roll(is_first, -1)]


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in a list column."""
    starts, ends = spans.flatten().flatten()
    return pc.list_parent_indices(spans).to_numpy(), starts.to_numpy(), ends.to_numpy()


def _spans_to_batch(
    doc_keys: pa.Array,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    doc_offsets: np.ndarray | int = 0,
    **hashes: np.ndarray | None,
) -> pa.RecordBatch:
    """Convert batch-relative word spans to rows with document-relative positions.

    ``doc_offsets`` holds the word offset of each text within its document.
    """
    text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
    shift = (doc_offsets - words.bounds[:-1])[text_idx]
    columns = {
        "doc": doc_keys.take(text_idx),
        "start": (starts + shift).astype(np.int32),
        "end": (ends + shift).astype(np.int32),
    }
    for name, values in hashes.items():
        columns[name] = (
            pa.nulls(len(text_idx), pa.int64())
            if values is None
            else values.view(np.int64)
        )
    return pa.record_batch(columns)
