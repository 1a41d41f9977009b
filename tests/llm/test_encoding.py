"""Test byte-pair encoding and the lexicon against the ``tokenizers`` library."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from rulepress.llm import queries
from rulepress.llm.bpe import BytePairModel, get_tokenizer_path
from rulepress.llm.encoding import build_lexicon, decode, encode
from rulepress.llm.lexicon import Lexicon, compile_lexicon
from tests.llm import corpus
from tests.llm.corpus import documents, assign_doc_ids
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = (
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000.,'!1\u0663aAsS",
    *"\u00c0\u00df\u00ff\u0130\u03a3\u212b\u0301\u1100\u1161\u4e2d\U0001f600",
    *(
        "the",
        "'ll",
        "'S",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "aaaaaaa",
    ),
)
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


@pytest.fixture(scope="module", params=[queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def both(request) -> tuple[BytePairModel, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return BytePairModel(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(tokenizer_pair, texts: list) -> None:
    model, reference = tokenizer_pair
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoded = model.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert model.decode(encoded).to_pylist() == [
        reference.decode(ids, False) for ids in expected
    ]


@given(st.lists(TEXTS, max_size=12))
@settings(max_examples=150, deadline=None)
def test_matches_reference_on_arbitrary_texts(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_matches_reference_on_edge_cases_long_words_and_latin_letters(both):
    letter_texts = [f"{chr(code)} x{chr(code)}. {chr(code)}y" for code in range(0x250)]
    long_words = [("therein" * 20)[:n] for n in range(40, 60)]
    assert_matches_reference_tokenizer(
        both,
        [*corpus.EDGE_CASE_TEXTS, *letter_texts, *long_words, "\u4e2d\u6587" * 500],
    )


def test_decode_matches_reference_on_malformed_sequences_and_unknown_ids(both):
    model, reference = both
    id_lists = [[127], [127, 64, 160, 116], [64, 10**6, 65], []]
    decoded = model.decode(pa.array([*id_lists, None], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        *(reference.decode(ids, False) for ids in id_lists),
        "",
    ]


def lexicon_of(directory, entries: dict) -> Lexicon:
    (directory / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(str(directory / "lexicon"))


WORDS = st.text("abc", min_size=1, max_size=5).map(str.encode)


@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=4)), st.lists(WORDS))
@settings(deadline=None)
def test_lexicon_lookup_matches_compiled_entries(
    tmp_path_factory, entries, extra_words
):
    words = [*extra_words, *entries]
    lexicon = lexicon_of(tmp_path_factory.mktemp("lexicon"), entries)
    is_known, ids = lexicon.look_up(pa.array(words, pa.binary()))
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_lexicon_shares_states_for_common_suffixes(tmp_path):
    suffix_ids = {b"ing": 100, b"ed": 101}
    entries = {
        bytes([stem]) + suffix: [stem, token_id]
        for stem in b"abcdef"
        for suffix, token_id in suffix_ids.items()
    }
    # Expected states: initial, after a stem, after "i", "in" and "e", after any suffix, and final.
    assert lexicon_of(tmp_path, entries).n_states == 7


def test_round_trip_with_partial_lexicon(spark, byte_model):
    rows = (
        assign_doc_ids([*corpus.EDGE_CASE_TEXTS, "".join(EDGE_CASE_FRAGMENTS)])
        + [(None, "one again")] * 2
    )
    docs_df = documents(spark, rows)
    encoded_df = encode(
        docs_df, byte_model, build_lexicon(docs_df, byte_model, n_words=3)
    )
    decoded_df = encoded_df.select("doc_id", decode("ids", byte_model))
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])


def test_invalid_utf8_is_read_as_replacement_characters(spark, byte_model, library_ids):
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), expr("string(x'61FF') AS text")
    )
    assert encode(docs_df, byte_model).first().ids == library_ids("a\ufffd")


def test_sample_documents(spark, sample_dir):
    reference = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))

    def summarise_round_trip(text: str) -> tuple:
        ids = reference.encode(text, add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(sha256(output.encode()).hexdigest() for output in outputs)

    expected = [
        (doc_id, *summarise_round_trip(text))
        for doc_id, text in corpus.read_documents(sample_dir)
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)
