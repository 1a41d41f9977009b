"""Tokenized views of the ability master table, for search and cross-linking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    inline,
    lower,
    posexplode,
    size,
    struct,
    transform,
)

from rulepress.functions.text import words
from rulepress.operators.joins import lookup_join
from rulepress.operators.sizing import stage_with_size, task_count, task_count_for_bytes
from rulepress.plans.master import WORDING
from rulepress.plans.units import select_unit_ids
from rulepress.storage.scratch import stage

# Counting and sorting tokens takes over ten times as much memory as the input text.
TEXT_BYTES_PER_TASK = 8 << 20


def ability_search_index(master: DataFrame) -> DataFrame:
    """Build an inverted index of abilities with per-field term counts and document frequencies."""
    texts, n_bytes = stage_with_size(
        master.select("id", *WORDING).dropna(subset=WORDING)
    )
    n_tasks = task_count_for_bytes(master.sparkSession, n_bytes, TEXT_BYTES_PER_TASK)
    fields = posexplode(array(*WORDING)).alias("field", "text")

    # Repartitioning by id first is cheaper than shuffling the exploded tokens to count them. The
    # postings are not staged: they compress so well that one task would read back too many rows.
    postings = (
        texts.repartition(n_tasks, "id")
        .select("id", fields)
        .select("id", "field", explode(words("text")).alias("term"))
        .groupBy("term", "id")
        .agg(
            count_if(col("field") == 0).cast("int").alias("n_in_name"),
            count_if(col("field") == 1).cast("int").alias("n_in_description"),
        )
    )
    doc_frequencies = postings.groupBy("term").agg(count("*").alias("n_abilities"))
    return lookup_join(postings, doc_frequencies, ["term"], n_tasks=n_tasks)


def unit_keywords(datasheets: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return the distinct lowercase keywords of known units as ``keyword_key``."""
    matched = lookup_join(
        keywords, select_unit_ids(datasheets).toDF("datasheet_id"), ["datasheet_id"]
    )
    return matched.select(lower("keyword").alias("keyword_key")).distinct()


def keyword_mentions(master: DataFrame, keyword_keys: DataFrame) -> DataFrame:
    """Count the occurrences of each keyword phrase in each ability's description.

    The keyword set grows with the data, so it is joined rather than compiled into a regex. A join
    on each keyword's first token selects the candidate n-grams to extract from a description,
    and a second join matches those n-grams against the full phrases.
    """
    phrases = stage(
        keyword_keys.withColumn("words", words("keyword_key")).select(
            "keyword_key",
            array_join("words", " ").alias("phrase"),
            get("words", 0).alias("word"),
            size("words").alias("length"),
        )
    )
    repartitioned = master.repartition(task_count(master), "id")
    tokenized = stage(repartitioned.select("id", words("description").alias("words")))

    first_tokens = phrases.groupBy("word").agg(collect_set("length").alias("lengths"))
    token_positions = tokenized.select("id", posexplode("words").alias("at", "word"))
    spans = (
        lookup_join(token_positions, first_tokens, ["word"])
        .withColumn("length", explode("lengths"))
        .groupBy("id")
        .agg(collect_list(struct("at", "length")).alias("spans"))
    )
    ngrams = transform(
        "spans",
        lambda span: array_join(F.slice("words", span["at"] + 1, span["length"]), " "),
    )
    candidates = tokenized.join(spans, "id").select(
        "id",
        inline(arrays_zip(ngrams.alias("phrase"), col("spans.length").alias("length"))),
    )
    return (
        lookup_join(candidates, phrases.drop("word"), ["phrase", "length"])
        .groupBy("id", "keyword_key")
        .agg(count("*").cast("int").alias("n_mentions"))
    )
