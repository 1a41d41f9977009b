"""Tests for the text cleaning rules. All inputs are synthetic; most are deliberately malformed."""

from __future__ import annotations

import time
from random import Random

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rulepress.functions import text
from rulepress.queries.views_sql import TEXT_RULES, scrub_text, apply_text_rules
from tests.support import evaluate_column_function, table

CASES = [
    (None, ""),
    ("a&amp;b &quot;c&quot; &apos;d&#39;&nbsp;e", "a&b \"c\" 'd' e"),
    ("&amp;quot;", '"'),
    ("&amp;amp;", "&amp;"),
    ("&lt;b&gt; &AMP; &#8217;", "&lt;b&gt; &AMP; &#8217;"),
    ("a<BR>b<br/>c<br />d", "a\nb\nc\nd"),
    ("a<br\xa0/>b", "a\nb"),
    ('a<br class="x">b', "ab"),
    ("<li>a</li><li>b</li>", "ab"),
    ("1 < 2 and 3 > 2", "1  2"),
    ("a <> b < c", "a <> b < c"),
    ("a<b\nc>d", "ad"),
    ("<script>f(1);</script>x", "f(1);x"),
    ("\u2018\u2019\u201a\u201b\u201c\u201d\u201e\u201f", "''''\"\"\"\""),
    ("\u2013\u2014\u2212\xa0\u2026\u2022\xb7\xd7\xf7", "--- ...*-x/"),
    ("caf\xe9 \U0001f600!", "caf !"),
    ("a\r\nb\rc", "a\nb\nc"),
    ("a \t\n \tb  c", "a\nb  c"),
    ("a<br> <br> <br> <br>b", "a\n\nb"),
    ("\v\f\n a\t ", "a"),
    ("$1 \\1 <b>$0", "$1 \\1 $0"),
]

# Synthetic fragments, randomly concatenated to produce deliberately malformed markup.
FRAGMENTS = [
    *"<>&;/ \t\n\r\v\x1f\x85\xa0\N{EM SPACE}\u2026\u201d\xe9\U0001f600",
    *("a", "br", "BR", "amp", "<br>", "&amp;", "nbsp;", "&#39;", "\r\n", "\n\n"),
]


def generate_fuzz_texts(n: int) -> list[str]:
    rng = Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(n)]


def evaluate_in_duckdb(expression: str, texts: list[str]) -> list[str]:
    with duckdb.connect() as connection:
        rows = connection.execute(
            f"SELECT [{expression} FOR t IN ?]", [texts]
        ).fetchall()
    return rows[0][0]


def test_scrub_known_cases(spark):
    inputs, expected = zip(*CASES)
    assert evaluate_column_function(spark, text.scrub, inputs) == list(expected)


def test_whitespace_matches_unicode_definition():
    python_whitespace = {char for char in map(chr, range(0x10000)) if char.isspace()}
    assert set(text.WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_optimized_scrub_matches_duckdb(spark):
    texts = generate_fuzz_texts(5000)
    assert evaluate_column_function(spark, text.scrub, texts) == evaluate_in_duckdb(
        scrub_text("t"), texts
    )


@pytest.mark.parametrize("rule", TEXT_RULES)
def test_each_rule_matches_duckdb(spark, rule):
    texts = [None, *generate_fuzz_texts(2000)]
    assert evaluate_column_function(
        spark, getattr(text, rule), texts
    ) == evaluate_in_duckdb(apply_text_rules("t", rule), texts)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.none(), min_size=30, max_size=60))
def test_typography_rules_produce_ascii_and_are_idempotent(spark, texts):
    def normalize(column):
        return text.scrub(column, text.TYPOGRAPHY_RULES)

    normalized = evaluate_column_function(spark, normalize, texts)
    assert all(value.isascii() for value in normalized)
    assert evaluate_column_function(spark, normalize, normalized) == normalized


def test_unicode_rules_preserve_letters_and_trim_all_whitespace(spark):
    padded = "\N{IDEOGRAPHIC SPACE}<i>caf\xe9</i>\N{HORIZONTAL ELLIPSIS}\N{EM SPACE}"
    cleaned = evaluate_column_function(
        spark, lambda column: text.scrub(column, text.UNICODE_RULES), [padded]
    )
    assert cleaned == ["caf\xe9..."]


def test_scrub_handles_repeated_characters_in_linear_time(spark):
    texts = ["<" * 500_000, ">" + "<" * 500_000, "a\nb" + " " * 500_000 + "c"]
    start_time = time.monotonic()
    assert evaluate_column_function(spark, text.scrub, texts) == texts
    assert time.monotonic() - start_time < 30


def test_scrub_columns_modifies_only_selected_columns(spark):
    df = table(spark, "`a.b` string, other string, n int", [("<b>x</b>", " y ", 1)])
    assert tuple(text.scrub_columns(df, ["a.b", "OTHER", "absent"]).first()) == (
        "x",
        " y ",
        1,
    )
    assert tuple(text.scrub_columns(df).first()) == ("x", "y", 1)
