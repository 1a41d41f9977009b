"""The nested documents that a list builder loads: factions, detachments, enhancements and so on.

Children are made distinct and gathered per parent first, so every join here is one to one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    when,
)

from rulepress.functions.arrays import or_empty, sorted_list, sorted_set
from rulepress.functions.text import null_if_empty
from rulepress.functions.values import leading_date, parse_line_number
from rulepress.operators.joins import lookup_join
from rulepress.operators.relational import (
    deduplicate_by_key,
    most_frequent,
    union_entities,
)
from rulepress.plans.master import PreparedMaster, resolve_unit_abilities
from rulepress.plans.units import dedupe_leading_columns
from rulepress.session import run_concurrently
from rulepress.sources.tables import TableProvider
from rulepress.spec import RULE_EXPORT

KEY = ["dataset", "id"]

# The list in a detachment's document, and the table that its entries come from.
DETACHMENT_RULES = {
    "abilities": "detachment_abilities",
    "stratagems": "stratagems",
    "enhancements": "enhancements",
}

# The kinds of rule that a unit can use: the rules' table and the table that pairs them with units.
UNIT_RULES = {
    "stratagem": ("stratagems", "datasheets_stratagems"),
    "enhancement": ("enhancements", "datasheets_enhancements"),
    "detachment_ability": ("detachment_abilities", "datasheets_detachment_abilities"),
}

# The lists of structs in a unit's document: their table and their fields.
UNIT_DETAILS = {
    "models": ("datasheets_models", "line name m t sv inv_sv w ld oc base_size"),
    "wargear": (
        "datasheets_wargear",
        "line line_in_wargear name description range type a bs_ws s ap d",
    ),
    "costs": ("datasheets_models_cost", "line description cost"),
}


def faction_documents(catalog: TableProvider) -> DataFrame:
    """Per dataset and faction: its detachments, its abilities and its number of units."""
    factions = _deduplicate_entities(catalog, "factions")
    for table, summary in (
        ("detachments", sorted_list("child").alias("detachment_ids")),
        ("abilities", sorted_list("child").alias("ability_ids")),
        ("datasheets", count("*").alias("n_datasheets")),
    ):
        factions = factions.join(
            _aggregate_children(catalog[table], "faction_id", summary), KEY, "left"
        )
    return factions.select(
        *KEY,
        "name",
        "link",
        or_empty("detachment_ids"),
        or_empty("ability_ids"),
        "n_datasheets",
    ).fillna({"n_datasheets": 0})


def detachment_documents(catalog: TableProvider) -> DataFrame:
    """Per dataset and detachment: its faction, abilities, stratagems and enhancements."""
    factions = _deduplicate_entities(catalog, "factions").select(
        "dataset", col("id").alias("faction_id"), col("name").alias("faction_name")
    )
    detachments = lookup_join(
        _deduplicate_entities(catalog, "detachments"),
        factions,
        ["dataset", "faction_id"],
        "left",
    )
    for name, table in DETACHMENT_RULES.items():
        rules = _deduplicate_entities(catalog, table)
        entry = struct(*rules.drop("dataset", "detachment_id").columns)
        listed = rules.groupBy("dataset", "detachment_id").agg(
            sorted_list(entry).alias(name)
        )
        detachments = detachments.join(
            listed.withColumnRenamed("detachment_id", "id"), KEY, "left"
        )
    lists = map(or_empty, DETACHMENT_RULES)
    return detachments.select(*KEY, "name", "faction_id", "faction_name", *lists)


def enhancement_documents(catalog: TableProvider) -> DataFrame:
    """Per dataset and enhancement: its detachment, its faction and the units that may take it."""
    enhancements = _deduplicate_entities(catalog, "enhancements")
    detachments = _deduplicate_entities(catalog, "detachments").withColumnsRenamed(
        {"id": "detachment_id", "name": "detachment_name"}
    )
    pairs = catalog["datasheets_enhancements"].select(
        "dataset", "datasheet_id", "enhancement_id"
    )
    takers = (
        _filter_to_known_units(pairs.distinct(), catalog)
        .groupBy("dataset", col("enhancement_id").alias("id"))
        .agg(sorted_list("datasheet_id").alias("datasheet_ids"))
    )
    return (
        lookup_join(enhancements, detachments, ["dataset", "detachment_id"], "left")
        .join(takers, KEY, "left")
        .select(
            *KEY,
            "name",
            "cost",
            "description",
            "detachment_id",
            "detachment_name",
            "faction_id",
            or_empty("datasheet_ids"),
        )
    )


def unit_detachment_options(catalog: TableProvider) -> DataFrame:
    """Per dataset, unit and detachment: the ids of the rules of each kind that the unit can use."""

    def of_kind(kind: str, table: str, rule_id: str, other: str) -> DataFrame:
        rule = col(rule_id).alias("rule_id")
        return catalog[table].select("dataset", lit(kind).alias("kind"), rule, other)

    rules, pairs = [], []
    for kind, (rule_table, pair_table) in UNIT_RULES.items():
        rules.append(of_kind(kind, rule_table, "id", "detachment_id"))
        pairs.append(of_kind(kind, pair_table, f"{kind}_id", "datasheet_id"))
    options = lookup_join(
        _filter_to_known_units(union_entities(*pairs).distinct(), catalog),
        union_entities(*rules).filter("rule_id != ''").distinct(),
        ["dataset", "kind", "rule_id"],
    )
    lists = (
        sorted_list(when(col("kind") == kind, col("rule_id"))).alias(f"{kind}_ids")
        for kind in UNIT_RULES
    )
    return options.groupBy("dataset", "datasheet_id", "detachment_id").agg(*lists)


def source_errata(catalog: TableProvider) -> DataFrame:
    """Per dataset and rule book: the date of its errata and the number of units printed in it."""
    books = _deduplicate_entities(catalog, "source").withColumn(
        "errata_date", leading_date("errata_date")
    )
    newest = books.groupBy("dataset").agg(F.max("errata_date").alias("newest"))
    units = _aggregate_children(
        catalog["datasheets"], "source_id", count("*").alias("n_datasheets")
    )
    is_newest = (col("errata_date") == col("newest")).alias("is_newest")
    return (
        lookup_join(books, newest, ["dataset"])
        .join(units, KEY, "left")
        .select(*KEY, "name", "version", "errata_date", is_newest, "n_datasheets")
        .fillna({"is_newest": False, "n_datasheets": 0})
    )


def keyword_documents(
    datasheets: DataFrame, keywords: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Per keyword, whatever its case: its usual spelling and the units and factions that use it."""
    units = dedupe_leading_columns(datasheets, "faction_id", scope).withColumnRenamed(
        "id", "datasheet_id"
    )
    marked = bool_or(lower("is_faction_keyword") == "true").alias("is_faction_keyword")
    uses = (
        keywords.filter("keyword != ''")
        .groupBy(*scope, lower("keyword").alias("keyword_key"), "datasheet_id")
        .agg(marked, collect_set("keyword").alias("spellings"))
    )
    # A unit counts for each of its spellings, and for the keyword with the first of them.
    spellings = (
        lookup_join(uses, units.drop("name"), [*scope, "datasheet_id"])
        .select("*", posexplode("spellings").alias("at", "keyword"))
        .groupBy(*scope, "keyword_key", "keyword")
        .agg(
            count("*").alias("n_spelled"),
            count_if(col("at") == 0).alias("n_datasheets"),
            bool_or("is_faction_keyword").alias("is_faction_keyword"),
            collect_set(null_if_empty("faction_id")).alias("faction_ids"),
        )
    )
    factions = array_distinct(flatten(collect_list("faction_ids")))
    return spellings.groupBy(*scope, "keyword_key").agg(
        most_frequent("keyword", "n_spelled").alias("keyword"),
        bool_or("is_faction_keyword").alias("is_faction_keyword"),
        F.sum("n_datasheets").alias("n_datasheets"),
        sort_array(factions).alias("faction_ids"),
    )


def unit_documents(
    tables: TableProvider,
    scope: Sequence[str] = (),
    master: PreparedMaster | None = None,
) -> DataFrame:
    """Per unit: its profiles, weapons, prices, keywords, abilities and the units it can lead.

    The tables' ability ``master`` is prepared here unless it is given.
    """
    links = tables["datasheets_abilities"]

    def per_unit(
        rows: DataFrame, entries: Column, owner: str = "datasheet_id"
    ) -> DataFrame:
        return rows.groupBy(*scope, col(owner).alias("id")).agg(entries)

    def ability_ids() -> DataFrame:
        resolved = resolve_unit_abilities(tables["abilities"], links, scope, master)
        return per_unit(resolved, sorted_set("master_id").alias("ability_ids"))

    def all_else() -> DataFrame:
        keywords = sorted_set(null_if_empty("keyword")).alias("keywords")
        followers = sorted_set(null_if_empty("attached_id")).alias("leads")
        lists = [
            per_unit(tables["datasheets_keywords"], keywords),
            per_unit(tables["datasheets_leader"], followers, owner="leader_id"),
        ]
        for name, (table, fields) in UNIT_DETAILS.items():
            lists.append(
                per_unit(
                    tables[table], _collect_in_line_order(fields.split()).alias(name)
                )
            )
        units = _units_with_faction_name(tables, scope)
        for entries in lists:
            units = units.join(entries, [*scope, "id"], "left")
        return units

    # Resolving the abilities takes several jobs, so the rest is prepared meanwhile.
    abilities, units = run_concurrently(links.sparkSession, ability_ids, all_else)
    own = ("id", "name", "faction_id", "faction_name", "role", "loadout")
    lists = map(or_empty, ("keywords", "ability_ids", "leads", *UNIT_DETAILS))
    return units.join(abilities, [*scope, "id"], "left").select(*scope, *own, *lists)


def _units_with_faction_name(tables: TableProvider, scope: Sequence[str]) -> DataFrame:
    factions = (
        tables["factions"]
        .filter("id != ''")
        .groupBy(*scope, col("id").alias("faction_id"))
        .agg(F.min("name").alias("faction_name"))
    )
    units = dedupe_leading_columns(tables["datasheets"], "loadout", scope)
    return lookup_join(units, factions, [*scope, "faction_id"], "left")


def _collect_in_line_order(fields: Sequence[str]) -> Column:
    """Aggregate: the distinct structs by line number, those without a usable number last."""
    number = parse_line_number("line")
    entry = struct(*(col(name).alias(name) for name in fields)).alias("entry")
    return sorted_set(struct(number.isNull(), number, entry))["entry"]


def _deduplicate_entities(catalog: TableProvider, table: str) -> DataFrame:
    """One row per dataset and non-empty id: the least, comparing declared columns in order."""
    rows = catalog[table].select("dataset", *RULE_EXPORT.table(table).columns)
    return deduplicate_by_key(rows.filter("id != ''"), KEY)


def _aggregate_children(rows: DataFrame, parent: str, summary: Column) -> DataFrame:
    """An aggregate over the distinct ids, named ``child``, of the rows that name each parent."""
    pairs = rows.select("dataset", col(parent).alias("id"), col("id").alias("child"))
    return pairs.filter("child != ''").distinct().groupBy(*KEY).agg(summary)


def _filter_to_known_units(rows: DataFrame, catalog: TableProvider) -> DataFrame:
    units = catalog["datasheets"].select("dataset", col("id").alias("datasheet_id"))
    known = units.filter("datasheet_id != ''").distinct()
    return lookup_join(rows, known, ["dataset", "datasheet_id"])
