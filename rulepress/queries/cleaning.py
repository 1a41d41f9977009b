"""Text cleaning queries: the full rule chain, subsets of it, and single rules on ability rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from rulepress.functions import text
from rulepress.sources.tables import read_table


def scrub_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every column of the unit ability rows."""
    return text.scrub_columns(read_table(spark, data_dir, "datasheets_abilities"))


def scrub_keep_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the ability catalog's text columns, preserving accents and non-Latin scripts."""
    abilities = read_table(spark, data_dir, "abilities")
    return text.scrub_columns(
        abilities, ["name", "description", "flavour"], text.UNICODE_RULES
    )


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode HTML entities and strip tags from web pages, preserving typography and layout."""
    plain_text = text.apply_rules(text.fill_null_text("html"), text.MARKUP_RULES)
    return read_table(spark, data_dir, "pages").select(
        "page_id", plain_text.alias("text")
    )


def normalize_typography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize ability descriptions to ASCII, preserving markup for consumers that render it."""
    return _clean_descriptions(
        spark, data_dir, lambda column: text.scrub(column, text.TYPOGRAPHY_RULES)
    )


def fill_null_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null ability descriptions with empty strings."""
    return _clean_descriptions(spark, data_dir, text.fill_null_text)


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the five supported HTML entities in ability descriptions."""
    return _clean_descriptions(spark, data_dir, text.decode_entities)


def breaks_to_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace plain ``<br>`` tags with newlines in ability descriptions."""
    return _clean_descriptions(spark, data_dir, text.breaks_to_newlines)


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip tags (anything enclosed in angle brackets) from ability descriptions."""
    return _clean_descriptions(spark, data_dir, text.strip_tags)


def normalize_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace typographic punctuation with ASCII equivalents in ability descriptions."""
    return _clean_descriptions(spark, data_dir, text.normalize_punctuation)


def drop_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove non-ASCII characters from ability descriptions."""
    return _clean_descriptions(spark, data_dir, text.drop_non_ascii)


def normalize_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert CRLF and CR line endings to LF in ability descriptions."""
    return _clean_descriptions(spark, data_dir, text.normalize_newlines)


def trim_around_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim spaces and tabs around newlines in ability descriptions."""
    return _clean_descriptions(spark, data_dir, text.trim_around_newlines)


def collapse_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive blank lines into one in ability descriptions."""
    return _clean_descriptions(spark, data_dir, text.collapse_blank_lines)


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from ability descriptions."""
    return _clean_descriptions(spark, data_dir, text.trim_text)


def _clean_descriptions(
    spark: SparkSession, data_dir: str, rule: Callable[[str], Column]
) -> DataFrame:
    links = read_table(spark, data_dir, "datasheets_abilities")
    return links.select(
        "datasheet_id", "line", rule("description").alias("description")
    )
