"""Test quality metrics against a pure-Python reference, and per-group thresholds."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from rulepress.llm import quality, queries
from rulepress.llm.quality import (
    QualityRules,
    Signal,
    filter_by_quality,
    evaluate_quality,
)
from tests.llm import corpus
from tests.llm.corpus import generate_words, add_conflicting_columns
from tests.support import assert_same_rows, table

SCHEMA = "doc_id long, text string, lang string, source string"
BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_reference_on_edge_cases(spark, as_if_large):
    rng = Random(0)
    texts = [
        "".join(rng.choices("ab#é \n\r", k=rng.randrange(200))) for _ in range(200)
    ]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        " ".join(generate_words(rng, 40_000)),
    ]
    rows = [(i % 90 or None, text, None, None) for i, text in enumerate(texts)] * 2
    evaluated_df = evaluate_quality(add_conflicting_columns(table(spark, SCHEMA, rows)))
    assert_same_rows(
        evaluated_df.select("doc_id", *BASE_COLUMNS),
        [compute_expected_metrics(*row[:2]) for row in rows],
    )
    assert evaluated_df.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_uses_source_thresholds_with_language_fallback_for_small_sources(spark):
    rng = Random(1)

    def make_text(suffix: str) -> str:
        return " ".join(word + suffix for word in generate_words(rng, 150))

    baseline = [("", "en", "news")] * 200 + [
        ("$", "en", "shell"),
        ("$", None, None),
    ] * 35
    should_pass = {
        ("en", "news"): False,
        ("en", "shell"): True,
        ("en", "new"): False,
        (None, "x"): True,
    }
    rows = [
        (doc_id, make_text(suffix), *group)
        for doc_id, (suffix, *group) in enumerate(baseline)
    ]
    rows += [(-1, make_text("$"), *group) for group in should_pass]
    docs_df = add_conflicting_columns(table(spark, SCHEMA, rows))

    rejected_df = (
        evaluate_quality(docs_df)
        .where("NOT kept")
        .select("doc_id", "lang", "source", "failed")
    )
    assert_same_rows(
        rejected_df,
        [
            (-1, *group, ["symbols"])
            for group, passes in should_pass.items()
            if not passes
        ],
    )
    filtered_df = filter_by_quality(docs_df)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs_df.columns,
        len(rows) - 2,
    )


def test_merged_sketches_approximate_global_quartiles(spark):
    values = np.random.default_rng(0).lognormal(1, 1, 3000)
    metrics_df = table(spark, "n double", zip(values)).withColumns(
        {"one": lit(1), "lang": lit("en"), "source": lit("web")}
    )
    rules = QualityRules([Signal("n", "n", "one", least_spread=0.0)], fence=0.0)
    sketches = (
        quality.sketch_signals(metrics_df.where(predicate), rules)
        for predicate in ("n < 2", "n >= 2")
    )
    thresholds = quality.compute_thresholds(
        next(sketches).union(next(sketches)), rules
    ).first()
    assert (thresholds.low, thresholds.high) == pytest.approx(
        np.quantile(values, [0.25, 0.75]), rel=0.015
    )


def test_metrics_plan_has_no_python_udfs_or_shuffles(spark):
    metrics_df = quality.compute_metrics(
        spark.range(1).selectExpr("id", "string(id) AS text"), "id"
    )
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_sample_documents(spark, sample_dir):
    evaluated_df = queries.quality_verdicts(spark, sample_dir)
    expected = [
        compute_expected_metrics(*row) for row in corpus.read_documents(sample_dir)
    ]
    assert_same_rows(evaluated_df.select("doc_id", *BASE_COLUMNS), expected)

    labelled_df = evaluated_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    by_label = labelled_df.where("NOT base_failed").groupBy("quality")
    pass_rates = dict(by_label.agg(avg(col("kept").cast("int"))).collect())
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.5
