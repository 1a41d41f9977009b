"""Test the pipeline end to end, and every corpus query on empty tables."""

from __future__ import annotations

import inspect
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rulepress.llm import queries
from tests.llm import corpus
from tests.llm.corpus import apply_random_edits, generate_words, add_conflicting_columns
from tests.llm.test_packing import assert_valid_packing
from tests.support import build_arrow_table, assert_same_rows, table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string",
    "embeddings": "vec_id long, embedding array<float>",
}
QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, library_ids):
    rng = Random(0)
    clean_docs = {doc_id: generate_words(rng, 200) for doc_id in range(10, 50)}
    new_passage = generate_words(rng, 150)
    words_by_doc = {
        1: clean_docs[10][:40],
        2: [f"{word}###" for word in generate_words(rng, 200)],
        **clean_docs,
        60: clean_docs[11],
        61: [*apply_random_edits(rng, clean_docs[12], 1), *new_passage[:25]],
        62: [*new_passage, *clean_docs[13][50:120]],
        63: [*clean_docs[14][:100], *clean_docs[15][:100]],
    }
    rows = [
        (doc_id, " ".join(words), "en", None, None)
        for doc_id, words in words_by_doc.items()
    ]
    rows += [
        rows[5],
        *((None, text, None, None, None) for text in corpus.EDGE_CASE_TEXTS),
    ]
    docs_df = add_conflicting_columns(table(spark, SCHEMAS["documents"], rows))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    expected = {
        doc_id: [*library_ids(" ".join(words)), 0]
        for doc_id, words in (clean_docs | {62: new_passage}).items()
    }
    assert_valid_packing(corpus_pipeline.run(spark, str(tmp_path)).collect(), expected)


def test_passage_removal_preserves_document_schema_and_updates_n_chars(spark):
    passage = " ".join(generate_words(Random(1), 30))
    rows = [
        (1, passage, "en", "a", 7),
        (3, None, None, None, None),
        (None, "", "fr", "c", 0),
    ]
    rows_with_repeats = [
        (2, f"\u00e9\n{passage}", "de", "b", 999),
        (4, passage, "en", "a", 7),
    ]
    docs_df = add_conflicting_columns(
        table(spark, SCHEMAS["documents"], rows + rows_with_repeats)
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    assert deduped_df.dtypes == docs_df.dtypes[:5]
    assert_same_rows(deduped_df, [*rows, (2, "\u00e9", "de", "b", 1)])


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    for name, schema in SCHEMAS.items():
        pq.write_table(build_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
