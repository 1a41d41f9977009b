"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from rulepress.llm.bpe import BytePairModel, get_tokenizer_path
from rulepress.llm.encoding import encode
from rulepress.llm.katz import KatzModel
from rulepress.llm.license_texts import BASE_PHRASES, TEMPLATES
from rulepress.llm.licenses import scan_licenses
from rulepress.llm.near_duplicates import near_duplicate_groups
from rulepress.llm.neighbours import VectorIndex
from rulepress.llm.packing import split_into_chunks, assign_chunks_to_sequences
from rulepress.llm.quality import evaluate_quality
from rulepress.llm.substrings import remove_repeats
from rulepress.llm.token_counts import length_histogram, with_suffix_sums
from rulepress.llm.urls import UrlRule, classify_urls
from rulepress.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

N_FOLDS, HELD_OUT_FOLD = 7, 2
QUERY_ID_STEP = 50


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds.

    Documents with a null id belong to no fold, so they are never held out.
    """
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    held_out = fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out)
    passthrough = ["doc_id", "held_out"]
    model = KatzModel.fit(docs.filter("NOT held_out"), carry=passthrough)
    scores = model.training_scores.unionByName(
        model.score(docs.filter("held_out"), passthrough)
    )
    train_tokens = lit(model.summary.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match positions for three license names, and all matched labels."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    spans = col("spans")
    template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_spans = F.filter(spans, lambda span: span["template"].isin(template_ids))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).cast("long").alias("first_word"),
        array_max(base_spans["start"]).cast("long").alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["score"]), lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to the words in its URL."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's quality metrics against the thresholds for its language and source."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *metric_columns, "base_failed", "kept", "failed")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each id that is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    )


def token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encoded length's document count, quantile and tokens remaining at that limit."""
    model = BytePairModel(get_tokenizer_path(BYTE_TOKENIZER))
    return with_suffix_sums(
        length_histogram(read_table(spark, data_dir, "documents"), model)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    model = BytePairModel(get_tokenizer_path(WORD_TOKENIZER))
    return encode(
        read_table(spark, data_dir, "documents"), model, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    model = BytePairModel(get_tokenizer_path(BYTE_TOKENIZER))
    chunks = split_into_chunks(read_table(spark, data_dir, "documents"), model)
    checksum = crc32("ids").alias("ids_crc32")
    return assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen passages, and hash the remaining text."""
    single_spaced = regexp_replace(coalesce("text", lit("")), r"[\t-\r]\s*| \s+", " ")
    digest = sha2(trim(single_spaced), 256).alias("kept_sha256")
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", digest)
