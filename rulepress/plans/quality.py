"""Data quality reports for validating an export before it is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    get,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from rulepress.functions import text
from rulepress.functions.arrays import let, sorted_list
from rulepress.operators.blocks import BlockedFiles
from rulepress.operators.joins import lookup_join
from rulepress.operators.records import (
    diagnose_records,
    header_width,
    repair_split_records,
)
from rulepress.operators.relational import inline_rows, linked_rows, most_frequent
from rulepress.plans.catalog import Catalog
from rulepress.spec import FOREIGN_KEYS, look_up
from rulepress.storage.scratch import checkpoint, stage, store

HTML_ENTITY = r"&(?:[A-Za-z][A-Za-z0-9]*+|#[0-9]++|#[xX][0-9A-Fa-f]++);"
TAG_START = r"\A<(?:/?[A-Za-z]|[!?])"
MAX_EDIT_DISTANCE = 50


def quarantine_damaged_records(
    lines: DataFrame, valid_path: str, quarantine_path: str, sep: str = "|"
) -> DataFrame:
    """Write valid and malformed records to separate paths and return the malformed ones."""
    columns = ("file_id", "record_no", "reason", "record", "n_pipes", "expected_pipes")
    records = stage(
        diagnose_records(repair_split_records(lines, sep), sep).select(*columns)
    )
    store(
        records.filter("reason is null").select("file_id", "record_no", "record"),
        valid_path,
    )
    return store(records.filter("reason is not null"), quarantine_path)


def records_lost_to_width(lines: DataFrame, sep: str = "|") -> DataFrame:
    """Report files whose inferred and header widths differ, with the record count for each width.

    A single line with extra fields raises the inferred width of the whole file, which causes
    valid rows to be merged in pairs.
    """
    files = BlockedFiles(lines, sep)
    mismatched = stage(
        files.layouts.filter(col("is_utf8") & (col("width") != header_width()))
    )
    inferred = files.scan(mismatched.select("file_id", "extent", "width"))
    declared = files.scan(
        mismatched.select("file_id", "extent", header_width().alias("width"))
    )
    return (
        mismatched.select("file_id", "width", header_width().alias("header_width"))
        .join(inferred.record_counts(), "file_id")
        .join(
            declared.record_counts().toDF("file_id", "n_records_by_header"), "file_id"
        )
    )


def check_references(catalog: Catalog) -> DataFrame:
    """Count empty and dangling values per dataset, table and foreign key.

    The dangling counts are null when the referenced table is not loaded.
    """
    is_id = col("column_name") == "id"
    referenced_table = look_up(FOREIGN_KEYS, col("column_name"))
    target = when(is_id, col("table_name")).otherwise(referenced_table)
    value_counts = (
        catalog.cells()
        .withColumn("target", target)
        .dropna(subset="target")
        .groupBy("dataset", "target", "table_name", "column_name", "value")
        .count()
    )
    # An id and its foreign keys share a window partition, with at most one row per key column.
    id_exists = bool_or(is_id).over(Window.partitionBy("dataset", "target", "value"))
    is_empty = col("value") == ""
    column_stats = (
        value_counts.withColumn("dangles", ~id_exists & ~is_empty)
        .groupBy("dataset", "target", "table_name", "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            _count_where(is_empty).alias("n_empty"),
            _count_where(col("dangles")).alias("n_dangling"),
            count_if("dangles").alias("n_dangling_ids"),
        )
    )
    target_loaded = bool_or(is_id).over(Window.partitionBy("dataset", "target"))
    dangling_counts = {
        name: when(target_loaded, col(name))
        for name in ("n_dangling", "n_dangling_ids")
    }
    return column_stats.withColumns(dangling_counts).filter(~is_id).drop("target")


def check_keys(catalog: Catalog) -> DataFrame:
    """Report empty or duplicate ids per dataset and table, with any conflicting columns."""
    declared_columns = catalog.spec.columns_of(col("table_name"))
    records = catalog.records().filter(array_contains(declared_columns, "id"))
    variants = records.groupBy("dataset", "table_name", "fields").count()

    max_columns = max(len(table.columns) for table in catalog.spec.tables)
    values = [get("fields", i) for i in range(max_columns)]
    key = element_at("fields", array_position(declared_columns, "id").cast("int"))
    id_stats = variants.groupBy("dataset", "table_name", key.alias("id")).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_variants"),
        array(*(F.min(value) != F.max(value) for value in values)).alias("differs"),
    )
    differing_columns = F.filter(declared_columns, lambda _, i: get("differs", i))
    violations = id_stats.filter("id = '' or n_rows > 1")
    return violations.withColumn("differing_columns", differing_columns).drop("differs")


def column_profile(catalog: Catalog) -> DataFrame:
    """Compute exact counts, maximum length and the most frequent value for each loaded column."""
    group_keys = ("dataset", "table_name", "column_name")
    is_non_empty = col("value") != ""
    non_empty_count = when(is_non_empty, col("count")).otherwise(0)
    value_counts = catalog.cells().groupBy(*group_keys, "value").count()
    return value_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("n_rows"),
        _count_where(~is_non_empty).alias("n_empty"),
        count_if(is_non_empty).alias("n_distinct"),
        _count_where(col("value").rlike(r"\A-?[0-9]++\z")).alias("n_numeric"),
        F.max(length("value")).alias("max_length"),
        most_frequent(text.null_if_empty("value"), non_empty_count).alias("top_value"),
        F.max(non_empty_count).alias("top_count"),
    )


def leftover_entities(catalog: Catalog) -> DataFrame:
    """Count the HTML entities that remain after cleaning, per table and column."""
    cells = catalog.cells().filter(col("raw_value").contains("&"))
    entities = regexp_extract_all("value", lit(HTML_ENTITY), 0)
    return (
        cells.select(
            "dataset", "table_name", "column_name", _explode_occurrences(entities)
        )
        .groupBy("table_name", "column_name", col("item").alias("entity"))
        .agg(*_occurrence_counts(), count_distinct("dataset").alias("n_datasets"))
    )


def deleted_characters(raw: DataFrame) -> DataFrame:
    """Count the non-ASCII characters that cleaning would remove from each column of a raw table."""
    cells = raw.unpivot([], raw.columns, "column_name", "value")
    normalized = text.apply_rules(
        "value", (*text.MARKUP_RULES, text.normalize_punctuation)
    )
    non_ascii_chars = regexp_extract_all(normalized, lit(r"[^\x00-\x7F]"), 0)
    return (
        cells.filter(length("value") < octet_length("value"))
        .select("column_name", _explode_occurrences(non_ascii_chars))
        .groupBy("column_name", F.ascii("item").alias("code_point"))
        .agg(*_occurrence_counts())
    )


def prose_lost_to_tags(raw: DataFrame) -> DataFrame:
    """Report text that cleaning would strip as an HTML tag although it does not start like one."""
    cells = raw.unpivot([], raw.columns, "column_name", "value")
    decoded = text.apply_rules("value", (text.decode_entities, text.breaks_to_newlines))
    spans = regexp_extract_all(decoded, lit(text.TAG_OR_UNCLOSED), 0)
    false_positives = F.filter(
        spans, lambda span: span.endswith(">") & ~span.rlike(TAG_START)
    )
    return (
        cells.filter(col("value").contains("<"))
        .select("column_name", _explode_occurrences(false_positives))
        .groupBy("column_name", col("item").alias("passage"))
        .agg(*_occurrence_counts())
    )


def ability_type_conflicts(links: DataFrame) -> DataFrame:
    """Report abilities whose links have conflicting types, with the most frequent type."""
    type_counts = linked_rows(links, "ability_id").groupBy("ability_id", "type").count()
    abilities = type_counts.groupBy("ability_id").agg(
        F.sum("count").alias("n_links"),
        sorted_list("type").alias("types"),
        most_frequent("type", "count").alias("main_type"),
        (F.max("count") / F.sum("count")).alias("main_share"),
    )
    return abilities.filter(size("types") > 1)


def ability_wording_variants(links: DataFrame) -> DataFrame:
    """Compare description variants of same-named inline abilities with the most frequent one.

    ``distance`` is the edit distance, or null if it exceeds ``MAX_EDIT_DISTANCE``.
    """
    variants = checkpoint(
        inline_rows(links, "ability_id")
        .groupBy(lower("name").alias("name_key"), "description")
        .agg(count("*").alias("n_rows"))
    ).filter("name_key != ''")
    name_stats = variants.groupBy("name_key").agg(
        most_frequent("description", "n_rows").alias("usual"),
        count("*").alias("n_wordings"),
    )
    baselines = name_stats.filter("n_wordings > 1")
    is_baseline = col("description") == col("usual")
    raw_distance = levenshtein("description", "usual", MAX_EDIT_DISTANCE)
    distance = when(is_baseline, 0).otherwise(
        let(raw_distance, lambda n: when(n >= 0, n))
    )
    return lookup_join(variants, baselines, ["name_key"]).select(
        *variants.columns, is_baseline.alias("is_usual"), distance.alias("distance")
    )


def shared_abilities(abilities: DataFrame) -> DataFrame:
    """Find catalog abilities in multiple datasets, matching on name and description, not id."""
    entries = abilities.select("name", "description", "dataset", "id").distinct()
    per_dataset = (
        entries.filter("id != '' and name != ''")
        .groupBy("name", "description", "dataset")
        .agg(count("*").alias("n_entries"), F.min("id").alias("first_id"))
    )
    ability_stats = per_dataset.groupBy("name", "description").agg(
        count("*").alias("n_datasets"),
        F.sum("n_entries").alias("n_entries"),
        F.min("dataset").alias("first_dataset"),
        min_by("first_id", "dataset").alias("first_id"),
    )
    return ability_stats.filter("n_datasets > 1")


def _count_where(condition: Column) -> Column:
    """Sum the pre-aggregated ``count`` column over the rows that match ``condition``."""
    return F.sum(when(condition, col("count")).otherwise(0))


def _explode_occurrences(items: Column) -> Column:
    """Explode to ``(item, stands_for_row)``: all items with false, distinct items with true."""

    def with_flag(values: Column, is_row_marker: bool) -> Column:
        flag = lit(is_row_marker).alias("stands_for_row")
        return transform(values, lambda item: struct(item.alias("item"), flag))

    def append_distinct(values: Column) -> Column:
        return concat(with_flag(values, False), with_flag(array_distinct(values), True))

    return inline(let(items, append_distinct))


def _occurrence_counts() -> tuple[Column, Column]:
    is_row_marker = col("stands_for_row")
    return count_if(~is_row_marker).alias("n_occurrences"), count_if(
        is_row_marker
    ).alias("n_rows")
