"""Test substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pytest

from rulepress.llm import queries
from rulepress.llm.substrings import SeedAndExtend, remove_repeats
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    assign_doc_ids,
    generate_words,
)
from tests.support import assert_same_rows


def remove_duplicate_windows(rows: list, window_size: int = 20) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = corpus.words(text), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return results


def assert_matches_brute_force(spark, rows: list, method: SeedAndExtend) -> None:
    actual = remove_repeats(documents(spark, rows), method=method).collect()
    assert_same_rows(
        [
            (row.doc_id, row.n_words, row.n_removed, corpus.words(row.text))
            for row in actual
        ],
        remove_duplicate_windows(rows, method.min_words),
    )


def test_handles_duplicates_shared_passages_periodic_text_and_edge_cases(
    spark, as_if_large
):
    rng = Random(2)
    passage = generate_words(rng, 70)
    long_doc = generate_words(rng, 30_000)
    texts = [
        *(
            long_doc,
            apply_random_edits(rng, long_doc, 300),
            passage[:19],
            passage[:20],
            passage * 3,
        ),
        *(
            generate_words(rng, 9)
            + apply_random_edits(rng, passage, 2)
            + generate_words(rng, 9)
            for _ in range(150)
        ),
        *(generate_words(rng, period) * 30 for period in (1, 2, 7, 21)),
        *corpus.EDGE_CASE_TEXTS * 2,
    ]
    assert_matches_brute_force(spark, assign_doc_ids(texts), SeedAndExtend())


@pytest.mark.parametrize("method", [SeedAndExtend(9, 2, 4), SeedAndExtend(8, 8, 1)])
def test_handles_false_positive_anchors_from_small_vocabulary(spark, method):
    rng = Random(3)
    texts = [rng.choices("abc", k=rng.randrange(60)) for _ in range(150)]
    assert_matches_brute_force(spark, assign_doc_ids(texts), method)


def test_preserves_whitespace_merges_spans_and_handles_null_and_duplicate_ids(spark):
    rows = [
        *[(1, " a b c\nd e f ")] * 2,
        (2, "x\ty  a b c d e f\n\nz d e f"),
        (3, "d e f a b c"),
        (None, "b c d !"),
        (4, None),
    ]
    assert_same_rows(
        remove_repeats(documents(spark, rows), method=SeedAndExtend(3, 2)),
        [
            *[(1, " a b c\nd e f ", 6, 0, [])] * 2,
            (2, "x\ty  z", 12, 9, [(2, 8), (9, 12)]),
            (3, "", 6, 6, [(0, 6)]),
            (None, "!", 4, 3, [(0, 3)]),
            (4, None, 0, 0, []),
        ],
    )


def test_sample_documents(spark, sample_dir):
    expected = [
        (*fields, sha256(" ".join(remaining_words).encode()).hexdigest())
        for *fields, remaining_words in remove_duplicate_windows(
            corpus.read_documents(sample_dir)
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
