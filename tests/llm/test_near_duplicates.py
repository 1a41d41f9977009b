"""Test near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rulepress.llm import queries
from rulepress.llm.minhash import CirculantMinHash
from rulepress.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    assign_doc_ids,
    generate_words,
)
from tests.support import assert_same_rows


def shingles(text: str | None) -> set:
    words = corpus.words(corpus.lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_duplicate_groups(rows: list) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and 4 * min(len(set_a), len(set_b)) >= 3 * max(len(set_a), len(set_b)):
            n_shared = len(set_a & set_b)
            if 100 * n_shared >= 75 * (len(set_a) + len(set_b) - n_shared):
                groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingle_sets
    ]


def test_signature_matches_circular_shifts_of_second_permutation():
    minhash = CirculantMinHash()
    first_perm, second_perm = permutations = minhash.permutations()
    (hashes,) = minhash.hashed_sets(
        pa.array([" ".join(generate_words(Random(0), 2000))])
    )
    slots = first_perm[hashes // ((1 << 64) // len(first_perm))]
    expected = [np.roll(second_perm, shift)[slots].min() for shift in range(1, 256)]
    assert minhash.signatures([hashes], permutations)[0].tolist() == expected


def test_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash()
    words = [f"w{i}" for i in range(804)]
    shingle_sets = minhash.hashed_sets(
        pa.array([" ".join(words[:704]), " ".join(words[100:])])
    )
    signature_a, signature_b = minhash.signatures(shingle_sets, minhash.permutations())
    assert (signature_a == signature_b).mean() == pytest.approx(0.75, abs=0.08)


def test_handles_transitive_matches_skewed_groups_boilerplate_and_edge_cases(
    spark, as_if_large
):
    rng = Random(1)
    original = generate_words(rng, 120)
    boilerplate = generate_words(rng, 90)
    chain = [generate_words(rng, 200)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    unique_words = [f"w{i}" for i in range(30)]
    rows = assign_doc_ids(
        [
            *chain,
            *[original] * 40,
            *(apply_random_edits(rng, original, rng.randint(1, 9)) for _ in range(200)),
            *(
                boilerplate + generate_words(rng, rng.randint(5, 40))
                for _ in range(120)
            ),
            *(
                unique_words[:8],
                unique_words[:7],
                unique_words[10:21],
                unique_words[10:19],
            ),
            *corpus.EDGE_CASE_TEXTS * 2,
        ]
    )
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows)),
        brute_force_duplicate_groups(rows),
    )


def test_handles_null_and_duplicate_ids(spark):
    text = "a b c d e f g"
    other_text = "h i j k l m n"
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (7, text.upper()),
        (7, other_text),
        (None, "alone"),
    ]
    docs_df = documents(spark, rows)
    assert_same_rows(
        near_duplicate_groups(docs_df),
        [
            *[(4, 3, 4, True)] * 2,
            *(
                (None, 3, 4, False),
                (7, 3, 4, False),
                (7, 3, 7, True),
                (None, 1, None, True),
            ),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(4, text), (7, other_text), (None, "alone")],
    )


def test_sample_documents(spark, sample_dir):
    expected = brute_force_duplicate_groups(corpus.read_documents(sample_dir))
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
