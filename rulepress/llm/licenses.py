"""Detect license texts in documents by diagonal voting.

Each rolling n-gram hash of a document is joined to the template positions with the same hash. Hits
from one matching passage share a diagonal (document position minus template position), and a word
insertion or deletion shifts them to an adjacent diagonal. Only hits are materialized or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from rulepress.functions.arrays import or_empty, sorted_list
from rulepress.llm.batches import to_list_array, rebatch_by_size
from rulepress.llm.license_texts import TEMPLATES, LicenseTemplate
from rulepress.llm.words import NOT_ALPHANUMERIC, Words
from rulepress.storage.scratch import stage

NGRAM_SIZE = 3
MAX_DRIFT = 8

# Template n-grams are broadcast. The full texts of all common licenses fit well within this limit.
MAX_TEMPLATE_NGRAMS = 1_000_000

_TEMPLATE_TYPE = (
    "struct<number: int, label: string, n_words: int, min_share: double, drift: int>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Find license matches, returning ``(doc_id, n_words, spans)`` per ``(doc_id, text)`` row.

    A span is ``(start, end, template, label, score)``: ``start`` and ``end`` (exclusive) are word
    positions, ``template`` is the template index, and ``score`` is the fraction of words matched in
    order. Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased.
    Diagonals up to ``max_drift`` apart are merged, except for phrases.

    A null or empty text has no words and no spans. Rows are scanned independently, so ids may be
    null or duplicated. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    template_ngrams, sizes = _build_template_ngrams(
        docs.sparkSession, templates, ngram_size, max_drift
    )
    hits = _find_ngram_hits(docs, template_ngrams, sizes)
    spans = _verify_bands(_merge_diagonals(hits.filter("template IS NOT NULL")))
    spans_by_row = spans.groupBy("row").agg(sorted_list("span").alias("spans"))
    doc_rows = (
        hits.filter("is_first")
        .select("row", "doc_id", "n_words")
        .dropDuplicates(["row"])
    )
    return doc_rows.join(spans_by_row, "row", "left").select(
        "doc_id", "n_words", or_empty("spans")
    )


def _split(texts: pa.Array) -> Words:
    return Words(texts, NOT_ALPHANUMERIC, fold=True)


def _build_template_ngrams(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    ngram_size: int,
    max_drift: int,
) -> tuple[DataFrame, list[int]]:
    """Return a row per template position, and the n-gram sizes. A short template is one n-gram."""
    rows, sizes = [], {ngram_size}
    for template_index, template in enumerate(templates):
        words = _split(pa.array([template.text]))
        if not len(words):
            raise ValueError(f"the template {template.label!r} has no words")
        size = min(ngram_size, len(words))
        sizes.add(size)
        drift = min(max_drift, int(len(words) * (1 - template.min_share)))
        metadata = (
            template_index,
            template.label,
            len(words),
            float(template.min_share),
            drift,
        )
        hashes = words.rolling_hashes(size).view(np.int64)
        tokens = words.to_arrow().to_pylist()
        for offset in range(len(words) - size + 1):
            rows.append(
                (int(hashes[offset]), tokens[offset : offset + size], offset, metadata)
            )
    if len(rows) > MAX_TEMPLATE_NGRAMS:
        raise ValueError("too many templates for one scan; divide them among several")
    schema = (
        f"gram_hash long, gram array<binary>, offset int, template {_TEMPLATE_TYPE}"
    )
    return spark.createDataFrame(rows, schema), sorted(sizes)


def _find_ngram_hits(
    docs: DataFrame, template_ngrams: DataFrame, sizes: list[int]
) -> DataFrame:
    """Return exact matches of template n-grams, plus each row's first n-gram even if unmatched."""
    hashed = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        partial(_hash_ngrams, sizes=sizes),
        "doc_id long, words array<binary>, hashes array<long>",
    )
    positions = (
        hashed.withColumn("row", monotonically_increasing_id())
        .select(
            "row", "doc_id", "words", posexplode_outer("hashes").alias("index", "hash")
        )
        .withColumn("index", greatest("index", lit(0)))
        .withColumn("at", expr(f"int(index div {len(sizes)})"))
    )
    size = lit(sizes)[col("index") % len(sizes)]
    words_match = F.slice("words", col("at") + 1, size) == col("gram")
    join_condition = (
        (col("hash") == col("gram_hash")) & (size == F.size("gram")) & words_match
    )
    hits = positions.join(broadcast(template_ngrams), join_condition, "left").select(
        "row",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        expr("index = 0 AS is_first"),
        "template",
        "at",
        "offset",
        size.alias("size"),
    )
    return stage(hits.filter("is_first OR template IS NOT NULL"))


def _hash_ngrams(
    batches: Iterable[pa.RecordBatch], sizes: list[int]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each text and hash the n-gram of every size starting at each word."""
    for batch in rebatch_by_size(batches):
        words = _split(batch["text"])
        hashes = np.column_stack([words.rolling_hashes(size) for size in sizes]).view(
            np.int64
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "words": to_list_array(words.to_arrow(), words.bounds),
                "hashes": to_list_array(hashes.ravel(), words.bounds * len(sizes)),
            }
        )


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Merge nearby diagonals into ``(row, template, hits)`` bands; keep those with enough votes."""
    diagonals = hits.groupBy("row", "template", expr("at - offset AS diagonal")).agg(
        F.sum("size").alias("votes"),
        collect_list(struct("at", "offset", "size")).alias("hits"),
    )
    diagonal_window = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(diagonal_window)
    return (
        diagonals.withColumn("opens_band", gap > col("template.drift"))
        .withColumn("band", count_if("opens_band").over(diagonal_window))
        .groupBy("row", "template", "band")
        .agg(
            F.sum("votes").alias("votes"),
            sort_array(flatten(collect_list("hits"))).alias("hits"),
        )
        .filter("votes >= template.min_share * template.n_words")
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Return ``(row, span)`` for each band in which enough words match in template order."""

    def make_chain(
        n_words: Column, start: Column, end: Column, template_end: Column
    ) -> Column:
        names = ("n_words", "start", "end", "template_end")
        return struct(
            *(x.alias(n) for x, n in zip((n_words, start, end, template_end), names))
        )

    def extend_chain(acc: Column, hit: Column) -> Column:
        """Extend the chain by the hit's words beyond its end in both document and template."""
        end = hit["at"] + hit["size"]
        template_end = hit["offset"] + hit["size"]
        n_new_words = least(
            hit["size"], end - acc["end"], template_end - acc["template_end"]
        )
        extended = make_chain(
            acc["n_words"] + n_new_words, acc["start"], end, template_end
        )
        return when(n_new_words > 0, extended).otherwise(acc)

    empty_chain = make_chain(lit(0), col("hits")[0]["at"], lit(0), lit(0))
    score = expr("chain.n_words / greatest(template.n_words, chain.end - chain.start)")
    span = struct(
        "chain.start",
        "chain.end",
        col("template.number").alias("template"),
        "template.label",
        score.alias("score"),
    )
    chained = bands.withColumn("chain", aggregate("hits", empty_chain, extend_chain))
    return chained.filter(score >= col("template.min_share")).select(
        "row", span.alias("span")
    )
