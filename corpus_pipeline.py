"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written to Parquet and read
back as the next stage's ``docs``, so losing an executor never recomputes more than one stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from rulepress.llm.bpe import BytePairModel, get_tokenizer_path
from rulepress.llm.near_duplicates import drop_near_duplicates
from rulepress.llm.packing import split_into_chunks, assign_chunks_to_sequences
from rulepress.llm.quality import filter_by_quality
from rulepress.llm.queries import BYTE_TOKENIZER
from rulepress.llm.substrings import remove_repeats
from rulepress.operators.sizing import repartition_small_table
from rulepress.sources.tables import read_table
from rulepress.storage.scratch import stage_result

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop extra columns and documents failing the quality rules, including null or empty text."""
    return filter_by_quality(docs.select(DOCUMENT_COLUMNS))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id.

    A document with no words forms its own cluster.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, update ``n_chars`` and drop documents that lose every word.

    Documents with no duplicate passages, including those with null or empty text, are unchanged.
    """
    cleaned = remove_repeats(
        docs, carry=[name for name in DOCUMENT_COLUMNS if name != "text"]
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    remaining = cleaned.filter("n_removed = 0 OR n_removed < n_words")
    return remaining.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and sequence positions.

    Null text is encoded as just the end token.
    """
    chunks = split_into_chunks(docs, BytePairModel(get_tokenizer_path(BYTE_TOKENIZER)))
    checksum = crc32("ids").alias("ids_crc32")
    return assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        result = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
        docs = repartition_small_table(result)
    return result
