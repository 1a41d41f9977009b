"""Test the cutting-stock solver against known optima, and packing with an exact round trip."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations_with_replacement
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rulepress.llm import cutting_stock, queries
from rulepress.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    split_into_chunks,
    assign_chunks_to_sequences,
)
from tests.llm import corpus
from tests.llm.corpus import documents, assign_doc_ids, generate_words
from tests.support import assert_same_rows, table


def assert_valid_packing(chunks: list, tokens_by_doc: dict[int, list[int]]) -> float:
    """Assert that the chunks exactly cover each document and sequence; return the padding ratio."""
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (doc_offsets[chunk.doc_id], len(ids))
        assert chunk.ids_crc32 == crc32(
            np.array(ids[chunk.start :][: chunk.length], ID_TYPE)
        )
        doc_offsets[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 1024
    )
    return 1 - sum(sequence_lengths.values()) / (1024 * len(sequence_lengths))


@given(st.lists(st.integers(0, 3) | st.integers(0, 10**11), min_size=1, max_size=40))
@settings(deadline=None)
def test_patterns_fit_capacity_and_meet_demand_exactly(counts):
    demand = np.array([0, *counts])
    patterns, repeats = cutting_stock.plan_patterns(demand)
    assert (repeats @ patterns).tolist() == demand.tolist()
    assert (patterns @ np.arange(len(demand)) <= len(counts)).all()


@pytest.mark.parametrize("seed", range(3))
def test_column_generation_converges_to_known_optimum(seed):
    rng = np.random.default_rng(seed)
    demand = np.zeros(257, int)
    for length_a, length_b in rng.integers(65, 96, size=(12, 2)):
        np.add.at(demand, [length_a, length_b, 256 - length_a - length_b], 10_000)
    assert cutting_stock.solve_relaxation(demand)[1].sum() == pytest.approx(
        120_000, rel=3e-4
    )
    assert cutting_stock.plan_patterns(demand)[1].sum() == pytest.approx(
        120_000, rel=5e-4
    )


def test_knapsack_pricing_matches_brute_force():
    lengths = np.array([3, 4, 7, 9])
    prices = np.array([0.14, -0.1, 0.36, 0.45])
    price_by_length = dict(zip(lengths, prices))
    feasible = [
        c
        for n in range(7)
        for c in combinations_with_replacement(lengths, n)
        if sum(c) <= 20
    ]
    expected = [
        max(sum(map(price_by_length.get, c)) for c in feasible if length in c)
        for length in lengths
    ]
    patterns = cutting_stock.find_best_patterns(lengths, prices, 20)
    assert patterns[:, lengths] @ prices == pytest.approx(expected)


def test_packs_each_chunk_exactly_once_on_edge_cases(
    spark, as_if_large, byte_model, library_ids
):
    rng = Random(0)
    rows = assign_doc_ids(
        [*corpus.EDGE_CASE_TEXTS, *(generate_words(rng, n) for n in range(80))]
    )
    rows += [(None, "one row that repeats")] * 60
    assigned_df = assign_chunks_to_sequences(
        split_into_chunks(documents(spark, rows), byte_model, 64), 64
    )

    actual = []
    for sequence in assemble_sequences(assigned_df, 64, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE)
        assert ids[sequence.n_tokens :].tolist() == [7] * (64 - sequence.n_tokens)
        chunks = np.split(ids[: sequence.n_tokens], sequence.offsets[1:])
        actual += zip(sequence.doc_ids, map(np.ndarray.tolist, chunks))
    encoded_docs = [(doc_id, [*library_ids(text), 0]) for doc_id, text in rows]
    expected = [
        (doc_id, ids[i : i + 64])
        for doc_id, ids in encoded_docs
        for i in range(0, len(ids), 64)
    ]
    assert_same_rows(actual, expected)


def test_rejects_oversized_chunk(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        assign_chunks_to_sequences(
            table(spark, "doc_id long, start long, length long", [(1, 0, 9)]), 8
        )


def test_sample_documents(spark, sample_dir, library_ids):
    tokens_by_doc = {
        doc_id: [*library_ids(text), 0]
        for doc_id, text in corpus.read_documents(sample_dir)
    }
    assert (
        assert_valid_packing(
            queries.packed_pieces(spark, sample_dir).collect(), tokens_by_doc
        )
        < 0.01
    )
