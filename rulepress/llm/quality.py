"""Quality rules whose thresholds follow each language and source. Built-in functions only.

Every signal is summarised per group in a sketch of logarithmic buckets (Masson, Rim and Lee,
"DDSketch", 2019). Sketches merge by adding their counts, so a group that is too small borrows the
sketch of its language or of the corpus, and the sketches of several runs can simply be unioned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    expm1,
    expr,
    flatten,
    get,
    greatest,
    grouping,
    inline,
    length,
    lit,
    log1p,
    map_from_entries,
    min_by,
    regexp_count,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from rulepress.functions.arrays import let
from rulepress.llm.words import split_words
from rulepress.operators.joins import lookup_join
from rulepress.storage.scratch import stage

# A bucket spans 2 % of its value, or of this unit for values below it.
_BUCKET_WIDTH = 0.02
_BUCKET_UNIT = 0.001

_POSITION_BITS = 31
_GROUP_COLUMNS = ["lang", "source"]


@dataclass(frozen=True)
class Signal:
    """A ratio of two of a document's measures.

    ``least_spread`` stands in for the interquartile range where that is smaller, so that a group in
    which nearly all documents agree does not reject every slight departure.
    """

    name: str
    count: str
    per: str
    least_spread: float
    may_be_low: bool = True

    def value(self) -> Column:
        return try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.6, may_be_low=False),
    Signal("symbols", "n_symbols", "n_words", 0.03),
    Signal("capitals", "n_capitals", "word_chars", 0.06),
    Signal("digits", "n_digits", "word_chars", 0.06),
    Signal("repeated_lines", "n_dup_lines", "n_lines", 0.12),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.12),
)


@dataclass(frozen=True)
class QualityRules:
    """A signal fails beyond ``fence`` interquartile ranges from its group's quartiles.

    A group needs ``min_group`` documents to have thresholds of its own. Whatever the group, the
    base rule rejects a text under ``min_words`` words or over ``max_repeat_percent`` of repeats.
    """

    signals: Sequence[Signal] = SIGNALS
    fence: float = 3.0
    min_group: int = 30
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The measures of each row of ``(doc_id, text, lang, source)``, and the verdict on it.

    ``failed`` names the signals outside their thresholds, and ``kept`` says that neither they nor
    the base rule object. A value on a threshold passes. A null or wordless text measures 0
    throughout and fails the base rule. Null is a language or source like any other, and repeated
    rows each count. Texts of any length are measured whole, other columns are ignored, and no rows
    give none.
    """
    return _apply_quality_rules(docs, "doc_id", rules)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The whole rows that :func:`judge_quality` keeps.

    The rows are stored beside their measures, so the texts are measured once and never shuffled.
    """
    judged = _apply_quality_rules(docs, struct("*").alias("document"), rules)
    return judged.filter("kept").select("document.*")


def compute_metrics(docs: DataFrame, *carry: Column | str) -> DataFrame:
    """The ``carry`` columns and the counts that the signals are made of."""
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    parts = docs.select(
        struct(*carry).alias("row"),
        text.alias("text"),
        split_words(text).alias("words"),
        lines.alias("lines"),
    )
    # One pass over the text leaves the few characters that the three classes are counted in.
    parts = parts.withColumn("marks", regexp_replace("text", r"[a-z ,.]+", ""))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("marks", lit(r"[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("marks", lit(r"\p{Lu}")),
        "n_digits": regexp_count("marks", lit(r"\p{Nd}")),
    }
    return parts.select(
        "row.*", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def sketch_signals(
    measures: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """``(lang, source, signal, bucket, n)``. The union of two such tables is their merge."""
    values = (
        struct(lit(s.name).alias("signal"), s.value().alias("x")) for s in rules.signals
    )
    bucket = F.round(log1p(col("x") / _BUCKET_UNIT) / _BUCKET_WIDTH).cast("int")
    return (
        measures.select(*_GROUP_COLUMNS, inline(array(*values)))
        .filter("x IS NOT NULL")
        .groupBy(*_GROUP_COLUMNS, "signal", bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """``(lang, source, signal, low, high)``, from the finest sketch that is large enough."""
    level = grouping("lang") + grouping("source")
    merged = sketches.groupingSets(
        [["signal", "bucket", *_GROUP_COLUMNS[:n]] for n in range(3)],
        "signal",
        "bucket",
        *_GROUP_COLUMNS,
    ).agg(F.sum("n").alias("n"), level.cast("int").alias("level"))

    sketch = Window.partitionBy("level", *_GROUP_COLUMNS, "signal")
    value = expm1(col("bucket") * _BUCKET_WIDTH) * _BUCKET_UNIT
    lower, upper = (
        F.min(when(expr(f"4 * rank >= {n} * total"), value)) for n in (1, 3)
    )
    quartiles = stage(
        merged.withColumn("rank", F.sum("n").over(sketch.orderBy("bucket")))
        .withColumn("total", F.sum("n").over(sketch))
        .filter((col("total") >= rules.min_group) | (col("level") == 2))
        .groupBy(struct("level", *_GROUP_COLUMNS).alias("scope"), "signal")
        .agg(struct(lower.alias("lower"), upper.alias("upper")).alias("quartiles"))
    )

    level = col("level")
    scopes = (
        sketches.select(*_GROUP_COLUMNS, "signal")
        .distinct()
        .withColumn("level", explode(lit([0, 1, 2])))
        .withColumn(
            "scope",
            struct(
                level,
                when(level < 2, col("lang")).alias("lang"),
                when(level < 1, col("source")).alias("source"),
            ),
        )
    )
    finest = (
        lookup_join(scopes, quartiles, ["scope", "signal"])
        .groupBy(*_GROUP_COLUMNS, "signal")
        .agg(min_by("quartiles", "level").alias("quartiles"))
    )
    lower = col("quartiles.lower")
    upper = col("quartiles.upper")
    least = create_map(
        *(lit(x) for s in rules.signals for x in (s.name, s.least_spread))
    )
    margin = rules.fence * greatest(upper - lower, least[col("signal")])
    return finest.select(
        *_GROUP_COLUMNS,
        "signal",
        (lower - margin).alias("low"),
        (upper + margin).alias("high"),
    )


def apply_thresholds(
    measures: DataFrame, limits: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``failed``. A group without limits has the base rule."""
    group = struct(*_GROUP_COLUMNS).alias("group")
    by_signal = map_from_entries(collect_list(struct("signal", struct("low", "high"))))
    by_group = limits.groupBy(group).agg(by_signal.alias("limits"))

    def failure(signal: Signal) -> Column:
        value = signal.value()
        limit = try_element_at("limits", lit(signal.name))
        too_low = lit(not signal.may_be_low) & (value < limit["low"])
        return when(too_low | (value > limit["high"]), signal.name)

    failed = array_compact(array(*map(failure, rules.signals)))
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    return lookup_join(measures.select("*", group), by_group, ["group"], "left").select(
        *measures.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (size(failed) == 0)).alias("kept"),
        failed.alias("failed"),
    )


def _apply_quality_rules(
    docs: DataFrame, carried: Column | str, rules: QualityRules
) -> DataFrame:
    measures = stage(
        compute_metrics(docs, carried, *_GROUP_COLUMNS), compression="zstd"
    )
    return apply_thresholds(
        measures, compute_thresholds(sketch_signals(measures, rules), rules), rules
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """How many words lie in a run of three that the text has more than once.

    Sorting numbers that pack a hash with a position finds the suspects; only those few are then
    sorted by their words.
    """
    positions = (1 << _POSITION_BITS) - 1

    def triple(at: Column) -> list[Column]:
        return [words[at], words[at + 1], words[at + 2]]

    def packed(at: Column) -> Column:
        return xxhash64(*triple(at)).bitwiseAND(~positions).bitwiseOR(at)

    def spelled_out(number: Column) -> Column:
        at = number.bitwiseAND(positions).cast("int")
        return struct(concat_ws(" ", *triple(at)).alias("triple"), at.alias("at"))

    numbers = transform(sequence(lit(0), size(words) - 3), packed)
    suspects = _items_with_duplicate_keys(
        numbers, lambda number: shiftright(number, _POSITION_BITS)
    )
    repeats = _items_with_duplicate_keys(
        transform(suspects, spelled_out), lambda found: found["triple"]
    )
    covered = flatten(transform(repeats["at"], lambda at: array(at, at + 1, at + 2)))
    return when(size(words) > 3, size(array_distinct(covered))).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """The items whose key, a leading part of their value, some other item has too."""

    def beside_their_like(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: (key(item) == key(get(ordered, at - 1)))
            | (key(item) == key(get(ordered, at + 1))),
        )

    return let(sort_array(items), beside_their_like)
