"""Classify URLs using host and path rules, falling back to weighted keyword matching."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    create_map,
    get,
    least,
    lit,
    make_valid_utf8,
    map_keys,
    map_values,
    regexp_extract,
    size,
    struct,
    substring_index,
    translate,
    when,
)

from rulepress.operators.joins import lookup_join

STRICT_WEIGHT = 1.0
SOFT_WEIGHT = 0.5

# Keywords for adult, gambling and piracy sites. Strict terms are unambiguous; soft terms also have
# harmless uses.
STRICT_TERMS = ("camgirl", "hentai", "keygen", "porn", "porno", "warez", "xxx")
SOFT_TERMS = (
    *("adult", "erotic", "escort", "fetish", "naked", "nude", "sex", "sexy", "webcam"),
    *(
        "bet",
        "betting",
        "bonus",
        "casino",
        "gambling",
        "jackpot",
        "poker",
        "slots",
        "win",
    ),
    *("cialis", "crack", "payday", "pills", "replica", "torrent", "viagra"),
)
VOCABULARY = dict.fromkeys(SOFT_TERMS, SOFT_WEIGHT) | dict.fromkeys(
    STRICT_TERMS, STRICT_WEIGHT
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_TYPE = "struct<rank: int, path: string, name: string, verdict: string>"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: Mapping[str, float] = VOCABULARY,
    carry: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns the ``carry`` columns and
    ``(host, path, rule, verdict, n_strict, n_soft, weight, terms)``.

    The longest matching rule applies, with ties broken by longer host and then by input order. If
    no rule matches, a URL is blocked when the weights of its distinct terms sum to at least 1 (one
    strict term or two soft terms). Terms are matched against the full percent-decoded, lowercased
    URL and count only when not adjacent to a letter.

    A null URL, or one without ``://``, has an empty host and path. Rules are looked up by host, so
    each URL is checked only against the rules for its own domains. Pages are shuffled, with skewed
    hosts salted, only if the rules are too large to broadcast. Ids may be null or duplicated, URLs
    are searched in full regardless of length, other columns are ignored, and empty input produces
    empty output.
    """
    url = coalesce("url", lit(""))
    parsed_urls = pages.select(
        struct(*carry).alias("row"),
        translate(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), _UPPER, _LOWER).alias(
            "host"
        ),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        make_valid_utf8(url).alias("url"),
    )
    parsed_urls = _with_matching_rule(parsed_urls, rules).withColumn(
        "hits", _find_terms(col("url"), vocabulary)
    )
    weights = map_values("hits")
    total_weight = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
    term_verdict = when(F.round(total_weight, 9) >= STRICT_WEIGHT, "block").otherwise(
        "allow"
    )
    return parsed_urls.select(
        "row.*",
        "host",
        "path",
        col("ruling.name").alias("rule"),
        coalesce("ruling.verdict", term_verdict).alias("verdict"),
        size(F.filter(weights, lambda weight: weight >= STRICT_WEIGHT)).alias(
            "n_strict"
        ),
        size(F.filter(weights, lambda weight: weight < STRICT_WEIGHT)).alias("n_soft"),
        total_weight.alias("weight"),
        map_keys("hits").alias("terms"),
    )


def _with_matching_rule(parsed_urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``ruling``, the highest-priority matching rule, or null if none matches.

    Uses one join per distinct number of domain labels among the rule hosts.
    """
    rules_by_label_count = defaultdict(lambda: defaultdict(list))
    sorted_rules = sorted(rules, key=lambda rule: (-len(rule.name), -len(rule.host)))
    for rank, rule in enumerate(sorted_rules):
        host_rules = rules_by_label_count[rule.host.count(".") + 1][rule.host]
        host_rules.append((rank, rule.path, rule.name, rule.verdict))

    schema = f"domain string, rules array<{_RULE_TYPE}>"
    matching_rules = F.filter(
        "rules", lambda rule: col("path").startswith(rule["path"])
    )
    result = parsed_urls.withColumn("ruling", lit(None).cast(_RULE_TYPE))
    for n_labels, rules_by_host in rules_by_label_count.items():
        with_domain = result.withColumn(
            "domain", substring_index("host", ".", -n_labels)
        )
        rule_lookup = parsed_urls.sparkSession.createDataFrame(
            list(rules_by_host.items()), schema
        )
        result = lookup_join(with_domain, rule_lookup, ["domain"], "left").select(
            *parsed_urls.columns,
            least("ruling", get(matching_rules, 0)).alias("ruling"),
        )
    return result


def _find_terms(url: Column, vocabulary: Mapping[str, float]) -> Column:
    """Map the distinct terms found in a URL to their weights, using one Aho-Corasick pass."""
    weights = {
        term.lower(): float(weight) for term, weight in vocabulary.items() if term
    }

    @arrow_udf("map<string, double>")
    def find_terms_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def match_terms(raw_url: str) -> list[tuple[str, float]]:
            text = f" {unquote(raw_url).lower()} "
            matched_terms = {
                term
                for end, term in automaton.iter(text, 1, len(text) - 1)
                if not text[end - len(term)].isalpha() and not text[end + 1].isalpha()
            }
            return [(term, weights[term]) for term in sorted(matched_terms)]

        for urls in batches:
            yield pa.array(
                map(match_terms, urls.to_pylist()), pa.map_(pa.string(), pa.float64())
            )

    return find_terms_udf(url) if weights else create_map().cast("map<string, double>")
