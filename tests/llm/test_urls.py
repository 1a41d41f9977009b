"""Tests for URL rules and the weighted vocabulary. All URLs are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest

from rulepress.llm import queries, queries_sql
from rulepress.llm.urls import UrlRule, classify_urls
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, table


def evaluate_urls(spark, urls, *classifier_args) -> dict:
    pages_df = add_conflicting_columns(
        table(spark, "page_id long, url string", enumerate(urls))
    )
    return {
        urls[row.page_id]: row
        for row in classify_urls(pages_df, *classifier_args).collect()
    }


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://A.Example.NET/en/1?q#r": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://anexample.net/en/": ("anexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://\u00c9.ORG/": ("\u00c9.org", "/", None, "allow"),
        "http://example.com/de/\nx": (
            "example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        "://net/a://b": ("net", "/a://b", "net/", "block"),
        "http://warez.example.org/fr/": (
            "warez.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        "http://warez.example.org/es/": ("warez.example.org", "/es/", None, "block"),
    }
    actual = evaluate_urls(spark, list(expected), queries.URL_RULES)
    assert {url: row[1:5] for url, row in actual.items()} == expected


@pytest.mark.parametrize("is_large", [False, True])
def test_large_rule_list_matches_brute_force(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = Random(0)

    def generate_host_and_path(max_labels: int) -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", ""], k=rng.randint(1, max_labels))
        return ".".join(labels), "/" + "".join(rng.choices("x/", k=rng.randrange(4)))

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *generate_host_and_path(3))
        for _ in range(150)
    ]
    rules += [UrlRule("block", f"site{n}.b") for n in range(20_000)]
    url_parts = {generate_host_and_path(4) for _ in range(300)} | {
        ("www.site19999.b", "/"),
        ("mysite1.b", ""),
    }
    for row in evaluate_urls(
        spark, [f"http://{host}{path}" for host, path in url_parts], rules
    ).values():
        dotted_host = f".{row.host}"
        host_rules = (rule for rule in rules if dotted_host.endswith(f".{rule.host}"))
        matching_rules = (rule for rule in host_rules if row.path.startswith(rule.path))
        best = max(
            matching_rules,
            key=lambda rule: (len(rule.name), len(rule.host)),
            default=None,
        )
        assert (row.rule, row.verdict) == (
            (best.name, best.verdict) if best else (None, "allow")
        )


def test_blocks_one_strict_or_two_distinct_soft_terms_at_word_boundaries(spark):
    expected = {
        "http://example.org/KEYGEN2": ("block", ["keygen"]),
        "http://example.org/%6Beygen": ("block", ["keygen"]),
        "http://example.org/keygenerator": ("allow", []),
        "http://sussex.example.org/alphabet/winter": ("allow", []),
        "http://casino.example.org/casino/casino": ("allow", ["casino"]),
        "http://casino.example.org/?q=bonus": ("block", ["bonus", "casino"]),
        "http://example.org/" + "a/" * 200_000 + "xxx": ("block", ["xxx"]),
    }
    actual = evaluate_urls(spark, list(expected))
    assert {url: (row.verdict, row.terms) for url, row in actual.items()} == expected


def test_overlapping_terms_with_custom_weights_match_per_term_regex(spark):
    vocabulary = {"ab": 0.1, "aba": 0.2, "b": 0.7, "a-b": 1.0}
    rng = Random(0)
    urls = list({"".join(rng.choices("ab-1", k=rng.randrange(14))) for _ in range(600)})
    for url, row in evaluate_urls(spark, urls, (), vocabulary).items():
        terms = sorted(
            term for term in vocabulary if re.search(f"(?<![ab]){term}(?![ab])", url)
        )
        assert row.terms == terms
        assert (row.verdict == "block") == ("a-b" in terms or len(terms) == 3)


def test_handles_duplicate_rows_null_ids_and_empty_vocabulary(spark):
    pages_df = table(spark, "page_id long, url string", [(None, "xxx")] * 2)
    verdicts_df = classify_urls(pages_df, vocabulary={}).select("page_id", "verdict")
    assert_same_rows(verdicts_df, [(None, "allow")] * 2)


def test_sample_page_rules_match_sql(spark, sample_dir):
    rules_df = queries.url_verdicts(spark, sample_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(rules_df, sample_dir, queries_sql.LONGEST_URL_RULES)
