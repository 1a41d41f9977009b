"""Test the Katz backoff model against a recursive, in-memory reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from math import log10
from random import Random
from unittest.mock import patch
from zlib import crc32

import pytest

from rulepress.llm import queries
from rulepress.llm.katz import FALLBACK_DISCOUNT, KatzModel, good_turing_discounts
from tests.llm import corpus
from tests.llm.corpus import documents, assign_doc_ids, generate_words
from tests.support import assert_same_rows

START, END = " start", " end"


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [START] * (order - 1) + corpus.words(corpus.lower(text)) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceKatzModel:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.following = defaultdict(Counter)
        self.discounts = {}
        for n in range(1, order + 1):
            counts = Counter(
                ngram for text in texts for ngram in extract_ngrams(text, n)
            )
            count_of_counts = Counter(counts.values())
            self.discounts[n] = good_turing_discounts(
                [count_of_counts[c] for c in range(1, 7)]
            )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
        self.total = cache(lambda history: self.following[history].total())
        self.weight = cache(self._weight)

    def probability(self, history: tuple, word: str) -> float:
        count = self.following[history][word]
        discounts = self.discounts[len(history) + 1]
        if count:
            return (count - discounts[min(count, len(discounts) - 1)]) / self.total(
                history
            )
        return self.weight(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def _weight(self, history: tuple) -> float:
        seen = self.following[history]
        backoff_mass = 1 - sum(self.probability(history, word) for word in seen)
        return (
            backoff_mass / (1 - sum(self.probability(history[1:], w) for w in seen))
            if history
            else backoff_mass
        )

    def row(self, text: str | None) -> tuple:
        unigrams = self.following[()]
        counts = [unigrams[word] for (word,) in extract_ngrams(text, 1)]
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(
                log10((count + 1) / (self.total(()) + len(unigrams) + 1))
                for count in counts
            ),
            sum(
                log10(self.probability(ngram[:-1], ngram[-1]))
                for ngram in extract_ngrams(text, self.order)
            ),
        )


def test_discounts_match_good_turing_formula_and_reserve_singleton_mass():
    count_of_counts = [1000, 300, 140, 80, 50, 35]
    discounts = good_turing_discounts(count_of_counts)
    assert 1 - discounts[1] == pytest.approx((2 * 300 / 1000 - 0.21) / (1 - 0.21))
    assert sum(d * n for d, n in zip(discounts[1:6], count_of_counts)) == pytest.approx(
        1000
    )
    assert len(good_turing_discounts([1000, 300, 140, 80, 90, 35])) == 5
    assert good_turing_discounts([0, 4, 0, 0, 0, 0]) == [0, FALLBACK_DISCOUNT]


@pytest.mark.parametrize("order", [1, 4])
def test_reloaded_sharded_model_matches_reference(spark, as_if_large, tmp_path, order):
    rng = Random(order)
    texts = [generate_words(rng, rng.randrange(150), 900) for _ in range(90)]
    rows = assign_doc_ids(
        [*corpus.EDGE_CASE_TEXTS, *texts, *corpus.EDGE_CASE_TEXTS, "never seen before"]
    )
    train_rows = rows[:80] + [(None, "one two")] * 2
    KatzModel.fit(
        documents(spark, train_rows), order, str(tmp_path / "model"), shard_bytes=4000
    )
    model = KatzModel.load(spark, str(tmp_path / "model"))
    scored = model.score(
        documents(spark, rows + train_rows[-2:]), shard_bytes=3000
    ).collect()

    reference = ReferenceKatzModel([text for _, text in train_rows], order)
    text_by_id = dict(rows + train_rows)
    assert len(scored) == len(rows) + 2
    for row in scored:
        assert row[1:] == pytest.approx(reference.row(text_by_id[row.doc_id]), rel=1e-9)


@pytest.mark.parametrize("order", [1, 3])
def test_training_scores_match_reference_on_edge_cases(spark, as_if_large, order):
    rng = Random(order)
    texts = [generate_words(rng, rng.randrange(150), 900) for _ in range(30)]
    rows = (
        assign_doc_ids([*corpus.EDGE_CASE_TEXTS, *texts])
        + [(None, "one two"), (-1, None), (-2, "")] * 2
    )
    model = KatzModel.fit(
        documents(spark, rows), order, shard_bytes=4000, carry=["doc_id"]
    )
    scored = model.training_scores.collect()

    reference = ReferenceKatzModel([text for _, text in rows], order)
    text_by_id = dict(rows)
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        assert row[1:] == pytest.approx(reference.row(text_by_id[row.doc_id]), rel=1e-9)


@pytest.mark.parametrize("ids", [[], [None, None], [*range(30), *range(30), None]])
def test_only_held_out_documents_are_passed_to_score(spark, tmp_path, ids):
    docs_df = documents(spark, [(doc_id, f"word {doc_id}") for doc_id in ids])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    with patch.object(
        KatzModel, "score", autospec=True, side_effect=KatzModel.score
    ) as score_spy:
        scored_df = queries.katz_scores(spark, str(tmp_path))

    assert_same_rows(scored_df.select("doc_id"), zip(ids))
    held_out = [
        doc_id
        for doc_id in ids
        if doc_id is not None and crc32(b"%d" % doc_id) % 7 == 2
    ]
    assert_same_rows(score_spy.call_args.args[1].select("doc_id"), zip(held_out))


def test_conditional_probabilities_sum_to_one(spark):
    rng = Random(5)
    texts = [generate_words(rng, 30, 40) for _ in range(30)]
    model = KatzModel.fit(documents(spark, assign_doc_ids(texts)))
    vocabulary = [*{word for text in texts for word in text}, "unseen"]
    histories = vocabulary[-4:]
    eval_texts = ["", *vocabulary, *(f"{h} {w}" for h in histories for w in vocabulary)]
    rows = model.score(
        documents(spark, assign_doc_ids(eval_texts)), carry=["text"]
    ).collect()
    text_probs = {row.text: 10**row.score for row in rows}

    reference = ReferenceKatzModel([" ".join(text) for text in texts], 2)
    end_probs = {word: reference.probability((word,), END) for word in vocabulary}
    for history in histories:
        prefix_prob = text_probs[history] / end_probs[history]
        continuation_prob = sum(
            text_probs[f"{history} {word}"] / end_probs[word] for word in vocabulary
        )
        assert continuation_prob / prefix_prob + end_probs[history] == pytest.approx(
            1, abs=1e-9
        )


def test_empty_model_assigns_zero_log_probability(spark):
    model = KatzModel.fit(documents(spark, []))
    scored_df = model.score(documents(spark, [(1, "two words"), (2, None)]))
    assert_same_rows(scored_df, [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)])


def test_sample_documents(spark, sample_dir):
    texts = dict(corpus.read_documents(sample_dir))
    held_out = {doc_id for doc_id in texts if crc32(b"%d" % doc_id) % 7 == 2}
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 2
    )
    scored = queries.katz_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scored) == sorted(texts)
    for row in scored:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            reference.total(()),
        )
        actual = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert actual == pytest.approx(reference.row(texts[row.doc_id]), rel=1e-9)
