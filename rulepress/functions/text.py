"""Rules that turn exported HTML fragments into plain text.

Every rule is callable on a column. :func:`scrub` chains them; their order affects the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    rlike,
    when,
)

from rulepress.functions.caching import built_once

# HTML entities to decode, in order. All other entities are left unchanged.
ENTITIES = {"&amp;": "&", "&nbsp;": " ", "&quot;": '"', "&apos;": "'", "&#39;": "'"}

# Typographic characters mapped to their ASCII replacements.
PUNCTUATION = {
    "\u2018\u2019\u201a\u201b": "'",
    "\u201c\u201d\u201e\u201f": '"',
    "\u2013\u2014\u2212\u00b7": "-",
    "\u00a0": " ",
    "\u2026": "...",
    "\u2022": "*",
    "\u00d7": "x",
    "\u00f7": "/",
}

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Matches a tag, or captures an unclosed '<' and the remaining text in group 1. Consuming the
# remainder in one match keeps the search linear, no matter how many '<' it contains.
TAG_OR_UNCLOSED = r"<[^>]++>|(<[^>]*+\z)"

# Printable ASCII with no '&', '<' or leading/trailing spaces. No rule changes such text.
_ALREADY_PLAIN = r"\A(?! )[ -%'-;=-~]*+(?<! )\z"


@dataclass(frozen=True)
class TextRule:
    """A SQL expression that rewrites ``text``, guarded by a cheap predicate.

    Most values need only one or two rules, and a byte search costs a tenth as much as a regex,
    so the guards make the full chain several times faster.
    """

    rewrite: str
    only_if: str = "true"

    def __call__(self, column: Column | str) -> Column:
        return apply_rules(column, [self])


def apply_rules(column: Column | str, rules: Iterable[TextRule]) -> Column:
    """Apply rules in order, preserving nulls."""
    # Each rule references its input repeatedly. Binding it in a lambda keeps the plan size linear.
    wrapped = array(column)
    for rule in rules:
        rule_expr = expr(f"text -> if({rule.only_if}, {rule.rewrite}, text)")
        wrapped = call_function("transform", wrapped, rule_expr)
    return wrapped[0]


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_contains(text: str) -> str:
    return f"contains(text, {_sql_literal(text)})"


def _sql_regexp_replace(pattern: str, replacement: str, source: str = "text") -> str:
    return f"regexp_replace({source}, {_sql_literal(pattern)}, {_sql_literal(replacement)})"


def _sql_replace_all(replacements: dict[str, str], source: str = "text") -> str:
    for old, new in replacements.items():
        source = f"replace({source}, {_sql_literal(old)}, {_sql_literal(new)})"
    return source


def _sql_translate(char_groups: dict[str, str]) -> str:
    pairs = [(old, new) for group, new in char_groups.items() for old in group]
    single_char = {old: new for old, new in pairs if len(new) == 1}
    from_chars = _sql_literal("".join(single_char))
    to_chars = _sql_literal("".join(single_char.values()))
    multi_char = {old: new for old, new in pairs if len(new) > 1}
    return _sql_replace_all(multi_char, f"translate(text, {from_chars}, {to_chars})")


_NOT_ASCII = "length(text) < octet_length(text)"

decode_entities = TextRule(_sql_replace_all(ENTITIES), only_if=_sql_contains("&"))
breaks_to_newlines = TextRule(
    _sql_regexp_replace(r"<[bB][rR]\p{IsWhite_Space}*+/?>", "\n"),
    only_if=_sql_contains("<"),
)
strip_tags = TextRule(
    _sql_regexp_replace(TAG_OR_UNCLOSED, "$1"), only_if=_sql_contains("<")
)
normalize_punctuation = TextRule(_sql_translate(PUNCTUATION), only_if=_NOT_ASCII)
drop_non_ascii = TextRule(_sql_regexp_replace(r"[^\x00-\x7F]+", ""), only_if=_NOT_ASCII)
normalize_newlines = TextRule(
    _sql_regexp_replace(r"\r\n?", "\n"), only_if=_sql_contains("\r")
)
trim_around_newlines = TextRule(
    _sql_regexp_replace(r"(?:(?<![ \t])[ \t]++)?\n[ \t]*+", "\n"),
    only_if=_sql_contains("\n"),
)
collapse_blank_lines = TextRule(
    _sql_regexp_replace(r"\n{3,}", "\n\n"), only_if=_sql_contains("\n\n\n")
)
trim_text = TextRule(f"btrim(text, {_sql_literal(WHITE_SPACE)})")

MARKUP_RULES = (decode_entities, breaks_to_newlines, strip_tags)
LAYOUT_RULES = (
    normalize_newlines,
    trim_around_newlines,
    collapse_blank_lines,
    trim_text,
)
TYPOGRAPHY_RULES = (normalize_punctuation, drop_non_ascii, *LAYOUT_RULES)
ALL_RULES = (*MARKUP_RULES, *TYPOGRAPHY_RULES)
UNICODE_RULES = (*MARKUP_RULES, normalize_punctuation, *LAYOUT_RULES)


def fill_null_text(column: Column | str) -> Column:
    """Replace nulls with empty strings."""
    return coalesce(column, lit(""))


def scrub(column: Column | str, rules: Sequence[TextRule] = ALL_RULES) -> Column:
    """Clean a string column with the given rules from this module. The result is never null."""
    needs_cleaning = ~rlike(column, lit(_ALREADY_PLAIN))
    # The trailing literal makes the result non-nullable, so Spark adds no null filter for it.
    return coalesce(when(needs_cleaning, apply_rules(column, rules)), column, lit(""))


def scrub_columns(
    rows: DataFrame,
    columns: Iterable[str] | None = None,
    rules: Sequence[TextRule] = ALL_RULES,
) -> DataFrame:
    """Clean the given columns (all string columns by default). Unknown names are ignored."""
    if columns is None:
        columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    existing_columns = set(rows.columns).intersection(columns)
    return rows.withColumns(
        {name: _scrub_column(name, tuple(rules)) for name in existing_columns}
    )


@built_once
def _scrub_column(name: str, rules: tuple[TextRule, ...]) -> Column:
    return scrub(column_named(name), rules)


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def words(column: Column | str) -> Column:
    """Tokenize cleaned text into lowercase ASCII alphanumeric words."""
    return regexp_extract_all(lower(column), lit("[a-z0-9]+"), 0)


def null_if_empty(column: Column | str) -> Column:
    """Convert empty strings to null so that aggregates ignore them."""
    return nullif(column, lit(""))
