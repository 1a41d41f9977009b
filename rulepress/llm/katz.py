"""An n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987).

Texts are grouped into size-bounded *shards*, and the model is range-partitioned by 64-bit n-gram
hash (the ``part`` column). A shard sends its distinct n-grams to each partition as one request
array and receives one response array. As a result, a frequent word or history costs one entry per
shard, no task collects every continuation of a history, and nothing that grows with the corpus is
broadcast. Rare n-grams are not pruned.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended per text.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)
from pyspark.sql.types import StructType

from rulepress.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    lengths_to_run_ids,
    run_starts,
    rebatch_by_size,
)
from rulepress.llm.words import GOLDEN, Words, mix_hash64
from rulepress.operators.sizing import shuffle_partitions
from rulepress.storage.scratch import (
    run_with_metrics,
    new_scratch_path,
    scratch_scope,
    stage,
    stage_result,
    store,
)

SHARD_BYTES = 8 << 20
TEXT_BYTES_PER_PARTITION = 4 << 20

# Counts above this threshold are considered reliable and get no Good-Turing discount.
MAX_DISCOUNTED_COUNT = 5
# Applied even to reliable counts; otherwise a history with only such counts could not back off.
MIN_DISCOUNT = 0.01
# The absolute discount for corpora whose counts of counts give no valid Good-Turing estimate.
FALLBACK_DISCOUNT = 0.5

_START, _END = 0, 1
_NO_SHARD = -1
_TABLE_SCHEMA = (
    "order int, part int, keys array<long>, counts array<long>, backoffs array<double>"
)
_MASS_SCHEMA = (
    "part int, keys array<long>, freed array<double>, taken array<double>, order int"
)
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# Parquet options for multi-megabyte rows. Writer version 2 delta-encodes the sorted keys.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata stored separately from the n-gram tables; a few numbers per order.

    ``discounts[n - 1][c]`` is subtracted from an n-gram count ``c``; the last entry also applies to
    all higher counts. ``unknown`` is the probability of the out-of-vocabulary token.
    """

    n_parts: int
    n_tokens: int
    n_types: int
    discounts: list[list[float]]
    unknown: float

    @property
    def order(self) -> int:
        return len(self.discounts)

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.take(self.discounts[order - 1], counts, mode="clip")

    def seen_probability(self, order: int, counts: dict[int, np.ndarray]) -> np.ndarray:
        """Return each token's discounted n-gram count divided by its history count."""
        history_counts = np.roll(counts[order - 1], 1) if order > 1 else self.n_tokens
        return (counts[order] - self.discount(order, counts[order])) / np.maximum(
            history_counts, 1
        )


@dataclass(frozen=True)
class KatzModel:
    """A persisted model. ``tables`` has one row of sorted keys per order and partition."""

    tables: DataFrame
    summary: ModelSummary
    training_scores: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        path: str | None = None,
        shard_bytes: int = SHARD_BYTES,
        carry: Sequence[str] = (),
    ) -> KatzModel:
        """Fit a model on the ``text`` column and write it to a new directory.

        A null or empty text contributes only an end token, and rows are not deduplicated. With
        empty input, the vocabulary contains only the unknown token, with probability 1.

        If ``carry`` lists passthrough columns, ``training_scores`` holds the :meth:`score` output
        for the training rows. These scores need no extra shuffle and are written to scratch
        storage rather than with the model.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        spark = docs.sparkSession
        path = path or new_scratch_path(spark, "katz")
        mode = "errorifexists"
        input_df = (
            docs.select(struct(*carry).alias("row"), "text")
            if carry
            else docs.select("text")
        )
        scores = None
        scores_path = new_scratch_path(spark, "scores")
        with scratch_scope(spark):
            shards, n_bytes = _build_shards(input_df, shard_bytes)
            n_parts = max(
                shuffle_partitions(spark), n_bytes // TEXT_BYTES_PER_PARTITION
            )
            ngram_counts, spectra = zip(
                *(_count_ngrams(shards, n, n_parts) for n in range(1, order + 1))
            )
            ngram_counts, summary = reduce(
                DataFrame.union, ngram_counts
            ), _build_summary(spectra, n_parts)
            masses_and_scores = _compute_masses_and_scores(
                shards, ngram_counts, summary, input_df.schema
            )
            if carry:
                masses_and_scores = store(
                    masses_and_scores, scores_path, **_LARGE_ROW_PARQUET_OPTIONS
                )
                scores = _flatten_scores(
                    masses_and_scores.filter(isnotnull("n_tokens"))
                )
            # Write sequentially so the first write's shuffle files are cleaned up before the second.
            for tables in _with_backoffs(masses_and_scores, ngram_counts, summary):
                store(
                    tables,
                    f"{path}/tables",
                    "order",
                    mode=mode,
                    **_LARGE_ROW_PARQUET_OPTIONS,
                )
                mode = "append"
        summary_df = spark.range(1, numPartitions=1).select(
            lit(json.dumps(asdict(summary)))
        )
        summary_df.write.text(f"{path}/summary")
        return replace(cls.load(spark, path), training_scores=scores)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        summary = ModelSummary(
            **json.loads(spark.read.text(f"{path}/summary").first()[0])
        )
        return cls(spark.read.schema(_TABLE_SCHEMA).parquet(f"{path}/tables"), summary)

    def score(
        self,
        docs: DataFrame,
        carry: Sequence[str] = ("doc_id",),
        shard_bytes: int = SHARD_BYTES,
    ) -> DataFrame:
        """Return the ``carry`` columns and ``(n_tokens, n_known, base_score, score)`` for each row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under a
        unigram model with add-one smoothing. Both are finite. A null or empty text is scored as a
        single end token. Rows are tracked by position within a shard, so ids may be null or
        duplicated. Texts are never truncated, columns not in ``carry`` are dropped, and empty input
        produces empty output.
        """
        input_df = docs.select(struct(*carry).alias("row"), "text")
        summary = self.summary

        def run_lookup_pass(
            shards: DataFrame, order: int, pass_index: int
        ) -> DataFrame:
            in_pass = col("part") % order == pass_index
            requests = (
                _requests(shards, order, summary.n_parts).filter(in_pass).drop("counts")
            )
            table = self.tables.filter((col("order") == order) & in_pass).groupBy(
                "part"
            )
            schema = "part int, shard long, counts array<long>, backoffs array<double>"
            responses = (
                requests.groupBy("part")
                .cogroup(table)
                .applyInArrow(_lookup_ngrams, schema)
            )
            return stage(
                responses.withColumn("order", lit(order)), **_LARGE_ROW_PARQUET_OPTIONS
            )

        def score_shards(shards: DataFrame, responses: DataFrame) -> DataFrame:
            cogrouped = shards.groupBy("shard").cogroup(responses.groupBy("shard"))
            return stage(
                cogrouped.applyInArrow(
                    lambda shard, shard_responses: _score_shard(
                        shard, shard_responses, summary
                    ),
                    f"{input_df.select('row').schema.toDDL()}, {_SCORE_SCHEMA}",
                )
            )

        def build_scores() -> DataFrame:
            shards, _ = _build_shards(input_df, shard_bytes)
            # Multiple passes limit shuffle disk usage. Longer n-grams repeat less, so need more passes.
            passes = (
                (n, pass_index)
                for n in range(summary.order, 0, -1)
                for pass_index in range(n)
            )
            responses = reduce(
                DataFrame.union,
                (run_lookup_pass(shards, *pass_args) for pass_args in passes),
            )
            shard_filters = (
                pmod(F.hash("shard"), lit(2)) == bucket for bucket in range(2)
            )
            return reduce(
                DataFrame.union,
                (score_shards(shards[cond], responses[cond]) for cond in shard_filters),
            )

        return _flatten_scores(stage_result(docs.sparkSession, build_scores))


def good_turing_discounts(spectrum: Sequence[int]) -> list[float]:
    """Compute the Katz discount for each count from the number of n-grams with count 1, 2, ...

    The count cutoff is lowered until every discounted count is positive and at most its raw count.
    """
    n = [0, *spectrum]
    for cutoff in range(len(spectrum) - 1, 1, -1):
        if (
            not all(n[1 : cutoff + 1])
            or (correction := (cutoff + 1) * n[cutoff + 1] / n[1]) >= 1
        ):
            continue
        discounts = [
            (c - (c + 1) * n[c + 1] / n[c]) / (1 - correction)
            for c in range(1, cutoff + 1)
        ]
        if all(
            0 <= discount < c - MIN_DISCOUNT for c, discount in enumerate(discounts, 1)
        ):
            return [
                0.0,
                *(max(discount, MIN_DISCOUNT) for discount in discounts),
                MIN_DISCOUNT,
            ]
    return [0.0, FALLBACK_DISCOUNT]


class _Shard:
    """A tokenized batch of texts. Each text begins with a start token, used only as a history."""

    def __init__(self, payload: pa.BinaryScalar):
        self.rows = pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
        words = Words(self.rows["text"], fold=True)
        self.bounds = lengths_to_offsets(words.counts + 2)
        self.starts = self.bounds[:-1]
        self.tokens = np.full(self.bounds[-1], _END, np.uint64)
        self.tokens[self.starts] = _START
        self.tokens[
            np.arange(len(words)) + 2 * lengths_to_run_ids(words.counts) + 1
        ] = words.hashes

    def keys(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram that ends at each token."""
        keys = self.tokens
        for _ in range(order - 1):
            keys = mix_hash64(np.roll(keys, 1) * GOLDEN + self.tokens)
            keys[self.starts] = _START
        return keys.view(np.int64)

    def answers(
        self, responses: pa.Table, order: int, *columns: str
    ) -> list[np.ndarray]:
        """Return each token's index into the distinct n-grams, then its response ``columns``."""
        order_responses = responses.filter(pc.equal(responses["order"], order)).sort_by(
            "part"
        )
        _, ranks = np.unique(self.keys(order), return_inverse=True)
        return [
            ranks,
            *(flatten_lists(order_responses[column])[ranks] for column in columns),
        ]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token ``values`` for each text, zeroing the start token entries in place."""
        values[self.starts] = 0
        return np.add.reduceat(values, self.starts)


def _build_shards(df: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return compressed batches as ``(shard, payload)`` rows, and the total text size in bytes."""

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in rebatch_by_size(batches, shard_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            payload = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                {"payload": [payload], "n_bytes": [batch["text"].nbytes]}
            )

    payloads = df.mapInArrow(serialize_batches, "payload binary, n_bytes long")
    with_ids = payloads.withColumn("shard", monotonically_increasing_id())
    shards, n_bytes = run_with_metrics(
        partial(stage, **_LARGE_ROW_PARQUET_OPTIONS), with_ids, F.sum("n_bytes")
    )
    return shards, n_bytes or 0


def _partition_by_key(
    keys: np.ndarray, n_parts: int, **values: np.ndarray
) -> dict[str, pa.Array]:
    """Range-partition sorted keys and their values into one row per non-empty partition."""
    partition_ids = ((keys >> 32) + (1 << 31)) * n_parts >> 32
    starts = run_starts(partition_ids)
    offsets = np.append(starts, len(keys))
    list_columns = {
        name: to_list_array(column, offsets)
        for name, column in {"keys": keys, **values}.items()
    }
    return {"part": pa.array(partition_ids[starts], pa.int32()), **list_columns}


def _requests(shards: DataFrame, order: int, n_parts: int) -> DataFrame:
    """Return each shard's distinct n-grams and local counts as ``(part, keys, counts, shard)``."""

    def count_shard_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, payload in zip(batch["shard"], batch["payload"]):
                keys, counts = np.unique(
                    _Shard(payload).keys(order), return_counts=True
                )
                columns = _partition_by_key(keys, n_parts, counts=counts)
                yield pa.record_batch(
                    columns | {"shard": pa.repeat(shard_id, len(columns["part"]))}
                )

    schema = "part int, keys array<long>, counts array<long>, shard long"
    return shards.mapInArrow(count_shard_ngrams, schema)


def _count_ngrams(
    shards: DataFrame, order: int, n_parts: int
) -> tuple[DataFrame, list[int]]:
    """Return all partitions' :func:`_aggregate_partition_counts` rows and their summed spectra."""
    schema = "part int, shard long, keys array<long>, counts array<long>, spectrum array<long>"
    aggregated = (
        _requests(shards, order, n_parts)
        .groupBy("part")
        .applyInArrow(_aggregate_partition_counts, schema)
    )
    ngram_counts = stage(
        aggregated.withColumn("order", lit(order)), **_LARGE_ROW_PARQUET_OPTIONS
    )
    sums = ngram_counts.agg(
        *(F.sum(get("spectrum", i)) for i in range(MAX_DISCOUNTED_COUNT + 3))
    )
    return ngram_counts, [total or 0 for total in sums.first()]


def _aggregate_partition_counts(requests: pa.Table) -> pa.Table:
    """Return a row of total counts for the partition, plus a response row of counts per shard.

    Each n-gram's count is negated in exactly one response, marking the shard that owns the n-gram
    when backoff weights are computed. The frequency spectrum holds the number of tokens, of types,
    and of types with count 1, 2, ...
    """
    requests = requests.sort_by("shard")
    keys, ranks = np.unique(flatten_lists(requests["keys"]), return_inverse=True)
    counts = np.bincount(ranks, flatten_lists(requests["counts"])).astype(np.int64)
    responses = counts[ranks]
    responses[_pick_position_per_rank(ranks, len(keys))] *= -1

    non_start_counts = counts[keys != _START]
    counts_of_counts = np.bincount(
        np.minimum(non_start_counts, MAX_DISCOUNTED_COUNT + 2),
        minlength=MAX_DISCOUNTED_COUNT + 3,
    )
    spectrum = np.concatenate(
        [[non_start_counts.sum(), len(non_start_counts)], counts_of_counts[1:-1]]
    )
    sizes = pc.list_value_length(requests["keys"]).to_numpy()

    def place_in_first_row(values: np.ndarray) -> pa.ListArray:
        return to_list_array(
            values, lengths_to_offsets(np.append(len(values), 0 * sizes))
        )

    return pa.table(
        {
            "part": pa.repeat(requests["part"][0], len(sizes) + 1),
            "shard": np.append(_NO_SHARD, requests["shard"].to_numpy()),
            "keys": place_in_first_row(keys),
            "counts": to_list_array(
                np.append(counts, responses),
                lengths_to_offsets(np.append(len(keys), sizes)),
            ),
            "spectrum": place_in_first_row(spectrum),
        }
    )


def _pick_position_per_rank(ranks: np.ndarray, n_ranks: int) -> np.ndarray:
    positions = np.empty(n_ranks, np.int64)
    positions[ranks] = np.arange(len(ranks))
    return positions


def _build_summary(spectra: Sequence[list[int]], n_parts: int) -> ModelSummary:
    discounts = [good_turing_discounts(spectrum[2:]) for spectrum in spectra]
    n_tokens, n_types, *counts_of_counts = spectra[0]
    counts_of_counts.append(n_types - sum(counts_of_counts))
    total_discount = (
        np.take(discounts[0], np.arange(1, len(counts_of_counts) + 1), mode="clip")
        @ counts_of_counts
    )
    return ModelSummary(
        n_parts,
        n_tokens,
        n_types,
        discounts,
        total_discount / n_tokens if n_tokens else 1.0,
    )


def _compute_masses_and_scores(
    shards: DataFrame,
    ngram_counts: DataFrame,
    summary: ModelSummary,
    payload_schema: StructType,
) -> DataFrame:
    """Cogroup each training shard with its counts to compute per-history probability masses.

    If ``payload_schema`` has a ``row`` column, also emit one score row per text. Mass rows have
    nulls in the score columns, and vice versa.
    """
    schema = StructType.fromDDL(_MASS_SCHEMA) if summary.order > 1 else StructType()
    if "row" in payload_schema.names:
        schema.add("row", payload_schema["row"].dataType)
        schema = StructType([*schema, *StructType.fromDDL(_SCORE_SCHEMA)])
    responses = ngram_counts.filter(col("shard") != _NO_SHARD).select(
        "shard", "order", "part", "counts"
    )
    cogrouped = shards.groupBy("shard").cogroup(responses.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda shard, shard_responses: _compute_shard_masses_and_scores(
            shard, shard_responses, summary
        ),
        schema,
    )


def _compute_shard_masses_and_scores(
    shard_table: pa.Table, responses: pa.Table, summary: ModelSummary
) -> pa.Table:
    shard = _Shard(shard_table["payload"][0])
    tables, counts = _compute_history_masses(shard, responses, summary)
    if "row" in shard.rows.column_names:
        # The model has seen every n-gram of a training text, so no backoff weight is needed.
        probabilities = summary.seen_probability(summary.order, counts)
        tables.append(_compute_text_scores(shard, counts[1], probabilities, summary))
    return pa.concat_tables(tables, promote_options="default")


def _with_backoffs(
    masses_and_scores: DataFrame, ngram_counts: DataFrame, summary: ModelSummary
) -> list[DataFrame]:
    """Return the lower-order tables with backoff weights, then the highest, which needs none."""
    tables = ngram_counts.filter(col("shard") == _NO_SHARD).select(
        "order", "part", "keys", "counts"
    )
    is_highest_order = col("order") == summary.order
    highest_order = tables.filter(is_highest_order).withColumn(
        "backoffs", array().cast("array<double>")
    )
    if summary.order == 1:
        return [highest_order]
    masses = masses_and_scores.filter(isnotnull("part")).select(
        StructType.fromDDL(_MASS_SCHEMA).names
    )
    lower_orders = tables.filter(~is_highest_order).groupBy("order", "part")
    weighted = lower_orders.cogroup(masses.groupBy("order", "part")).applyInArrow(
        _compute_backoff_weights, _TABLE_SCHEMA
    )
    return [weighted, highest_order]


def _compute_history_masses(
    shard: _Shard, responses: pa.Table, summary: ModelSummary
) -> tuple[list[pa.Table], dict[int, np.ndarray]]:
    """Sum the discounted mass (``freed``) and lower-order mass (``taken``) of n-grams by history.

    Return these tables along with the per-token counts for each order.
    """
    counts, tables = {}, []
    for order in range(1, summary.order + 1):
        ranks, signed_counts = shard.answers(responses, order, "counts")
        counts[order] = np.abs(signed_counts)
        if order == 1:
            continue
        signed_counts[shard.starts] = 0
        positions = _pick_position_per_rank(ranks, ranks.max() + 1)
        positions = positions[signed_counts[positions] < 0]
        history_keys, history_ranks = np.unique(
            shard.keys(order - 1)[positions - 1], return_inverse=True
        )
        discounted_mass = (
            summary.discount(order, counts[order][positions])
            / counts[order - 1][positions - 1]
        )
        lower_order_mass = summary.seen_probability(order - 1, counts)[positions]
        sums = {
            "freed": np.bincount(history_ranks, discounted_mass),
            "taken": np.bincount(history_ranks, lower_order_mass),
        }
        sums = {name: total.astype(float) for name, total in sums.items()}
        columns = _partition_by_key(history_keys, summary.n_parts, **sums)
        orders = np.full(len(columns["part"]), order - 1, np.int32)
        tables.append(pa.table(columns | {"order": orders}))
    return tables, counts


def _compute_backoff_weights(table: pa.Table, masses: pa.Table) -> pa.Table:
    """Append the backoff weight that normalizes each history's probabilities to sum to 1."""
    keys = flatten_lists(table["keys"])
    positions = np.searchsorted(keys, flatten_lists(masses["keys"]))
    discounted_mass, lower_order_mass = (
        np.bincount(positions, flatten_lists(masses[name]), len(keys))
        for name in ("freed", "taken")
    )
    backoffs = np.where(
        discounted_mass > 0,
        discounted_mass / np.maximum(1 - lower_order_mass, np.finfo(float).eps),
        1.0,
    )
    return table.append_column(
        "backoffs", to_list_array(backoffs, np.array([0, len(keys)]))
    )


def _lookup_ngrams(requests: pa.Table, table: pa.Table) -> pa.Table:
    """Look up each shard's n-grams. Unseen ones get count 0 and, as histories, backoff weight 1."""
    keys = flatten_lists(table["keys"])
    requested_keys = flatten_lists(requests["keys"])
    backoffs = flatten_lists(table["backoffs"])
    positions = np.searchsorted(keys, requested_keys)
    positions[np.append(keys, 0)[positions] != requested_keys] = len(keys)
    offsets = lengths_to_offsets(pc.list_value_length(requests["keys"]).to_numpy())
    has_backoffs = len(backoffs) == len(keys)
    return pa.table(
        {
            "part": requests["part"],
            "shard": requests["shard"],
            "counts": to_list_array(
                np.append(flatten_lists(table["counts"]), 0)[positions], offsets
            ),
            "backoffs": to_list_array(
                np.append(backoffs, 1.0)[positions] if has_backoffs else backoffs,
                offsets * has_backoffs,
            ),
        }
    )


def _score_shard(
    shard_table: pa.Table, responses: pa.Table, summary: ModelSummary
) -> pa.Table:
    shard = _Shard(shard_table["payload"][0])
    counts, backoffs = {}, {}
    for order in range(1, summary.order):
        _, counts[order], backoffs[order] = shard.answers(
            responses, order, "counts", "backoffs"
        )
    _, counts[summary.order] = shard.answers(responses, summary.order, "counts")

    def compute_probabilities(order: int) -> np.ndarray:
        """Evaluate the Katz backoff recursion, vectorized over all tokens."""
        if order == 1:
            unseen_probability = summary.unknown
        else:
            unseen_probability = np.roll(
                backoffs[order - 1], 1
            ) * compute_probabilities(order - 1)
        return np.where(
            counts[order] > 0,
            summary.seen_probability(order, counts),
            unseen_probability,
        )

    return _compute_text_scores(
        shard, counts[1], compute_probabilities(summary.order), summary
    )


def _compute_text_scores(
    shard: _Shard,
    unigram_counts: np.ndarray,
    probabilities: np.ndarray,
    summary: ModelSummary,
) -> pa.Table:
    add_one_probabilities = (unigram_counts + 1) / (
        summary.n_tokens + summary.n_types + 1
    )
    return pa.table(
        {
            "row": shard.rows["row"],
            "n_tokens": np.diff(shard.bounds) - 1,
            "n_known": shard.totals(np.minimum(unigram_counts, 1)),
            "base_score": shard.totals(np.log10(add_one_probabilities)),
            "score": shard.totals(np.log10(probabilities)),
        }
    )


def _flatten_scores(scores: DataFrame) -> DataFrame:
    return scores.select("row.*", *StructType.fromDDL(_SCORE_SCHEMA).names)
