"""Test length histogram statistics against values computed from per-document token counts."""

from __future__ import annotations

import numpy as np

from rulepress.llm import queries, token_counts
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support import assert_same_rows


def test_merged_histogram_totals_and_quantiles_on_edge_cases(
    spark, byte_model, library_ids
):
    docs_df = documents(spark, [(None, text) for text in corpus.EDGE_CASE_TEXTS])
    histogram_df = token_counts.length_histogram(docs_df, byte_model)
    suffix_sums_df = token_counts.with_suffix_sums(histogram_df.union(histogram_df))
    lengths = np.array([len(library_ids(text)) for text in corpus.EDGE_CASE_TEXTS] * 2)

    limits = [0, 1, 2, 300, 301, 1024, 10**10]
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    assert_same_rows(
        token_counts.truncated_totals(suffix_sums_df, limits),
        [
            (n, np.minimum(lengths, n).sum(), (lengths > n).sum(), lengths.sum())
            for n in limits
        ],
    )
    quantiles = np.quantile(lengths, probs, method="inverted_cdf")
    assert_same_rows(
        token_counts.length_quantiles(suffix_sums_df, probs), zip(probs, quantiles)
    )


def test_sample_documents(spark, as_if_large, sample_dir, library_ids):
    lengths = np.array(
        [len(library_ids(text)) for _, text in corpus.read_documents(sample_dir)]
    )
    expected = [
        (
            *(n, lengths[lengths < n].max(initial=-1)),
            *((lengths == n).sum(), lengths[lengths == n].sum()),
            *((lengths >= n).sum(), lengths[lengths >= n].sum()),
            *(
                len(lengths),
                lengths.sum(),
                np.minimum(lengths, n).sum(),
                (lengths <= n).mean(),
            ),
        )
        for n in np.unique(lengths)
    ]
    assert_same_rows(queries.token_histogram(spark, sample_dir), expected)
