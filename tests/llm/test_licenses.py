"""Test license scanning against a brute-force phrase search and on edited notices."""

from __future__ import annotations

import re
from random import Random

from rulepress.llm import queries
from rulepress.llm.license_texts import NOTICES, LicenseTemplate
from rulepress.llm.licenses import scan_licenses
from tests.llm import corpus
from tests.llm.corpus import documents, assign_doc_ids
from tests.support import assert_same_rows

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def find_phrase_matches(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def assert_finds_license_phrases(spark, data_dir: str) -> None:
    actual = queries.license_scan(spark, data_dir).collect()
    expected = [find_phrase_matches(*row) for row in corpus.read_documents(data_dir)]
    assert_same_rows([row[:6] for row in actual], expected)
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_sample_documents(spark, sample_dir):
    assert_finds_license_phrases(spark, sample_dir)


def test_finds_phrases_in_edge_case_rows(spark, as_if_large, tmp_path):
    rng = Random(0)
    parts = [
        "MIT",
        "license",
        "Apache",
        "general",
        "public",
        "licenseé",
        "m\u0130t",
        "_",
        "\n",
    ]
    texts = [rng.choices(parts, k=rng.randrange(80)) for _ in range(100)]
    rows = assign_doc_ids(
        [*texts, *corpus.EDGE_CASE_TEXTS, "mit", "license", "mit-LICENSE;" * 3000]
    )
    rows += [(None, "the MIT license")] * 2
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_finds_license_phrases(spark, str(tmp_path))


def test_merges_nearby_diagonals_and_rejects_reordered_or_partial_matches(spark):
    words = [f"w{i}" for i in range(30)]
    words_by_doc = {
        1: ["x", *words],
        2: [*words[:10], "x", "y", *words[10:20], *words[21:]],
        3: words[:15],
        4: [*words[:15], *["x"] * 20, *words[15:]],
        5: [
            word
            for start in (5, 0, 15, 10, 25, 20)
            for word in words[start : start + 5]
        ],
        6: words * 2,
    }
    docs_df = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in words_by_doc.items()]
    )
    result_df = scan_licenses(
        docs_df, [LicenseTemplate("made-up", " ".join(words), min_share=0.6)]
    )
    spans = {
        row.doc_id: [(s.start, s.end, s.score) for s in row.spans]
        for row in result_df.collect()
    }
    assert spans == {
        1: [(1, 31, 1.0)],
        2: [(0, 31, 29 / 31)],
        **dict.fromkeys((3, 4, 5), []),
        6: [(0, 30, 1.0), (30, 60, 1.0)],
    }


def test_detects_edited_notices_in_comments(spark):
    def to_edited_comment(notice: LicenseTemplate) -> str:
        words = notice.text.upper().split()
        return "\n * ".join([*words[:12], "ALTERED", "HERE", *words[13:]])

    actual = scan_licenses(
        documents(spark, enumerate(map(to_edited_comment, NOTICES))), NOTICES
    ).collect()
    labels = {row.doc_id: [span.label for span in row.spans] for row in actual}
    assert labels == {doc_id: [notice.label] for doc_id, notice in enumerate(NOTICES)}
