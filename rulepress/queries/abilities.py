"""Queries for the ability master table, its intermediate steps and derived views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulepress.operators import relational
from rulepress.plans import master, search
from rulepress.plans.master import DEFINITION, MASTER_COLUMNS
from rulepress.sources.tables import FieldTables, read_table
from rulepress.storage.scratch import new_scratch_path, store


def build_entity_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine linked catalog abilities and inline abilities (surrogate ids), one row per id."""
    return master.build_entity_master(*_load_catalog_and_links(spark, data_dir))


def build_entity_master_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only linked catalog abilities, treating an empty id as a valid join key."""
    return master.linked_abilities(
        *_load_catalog_and_links(spark, data_dir), blank_is_missing=False
    )


def resolve_unit_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each unit ability row to its id and text in the master table."""
    return master.resolve_unit_abilities(*_load_catalog_and_links(spark, data_dir))


def master_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows excluded from the master table, by reason and id."""
    return master.master_loss_report(*_load_catalog_and_links(spark, data_dir))


def collect_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the faction ids for each catalog definition, including unreferenced ones."""
    return master.catalog_definitions(FieldTables(spark, data_dir)["abilities"])


def group_inline_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inline definition with its surrogate id and the units that use it."""
    return master.group_inline_definitions(_load_links(spark, data_dir))


def attach_link_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each link row to the catalog definitions it references."""
    definitions = collect_memberships(spark, data_dir).drop("description")
    joined = relational.attach_link_attributes(
        definitions, linked_rows(spark, data_dir), "id", "ability_id"
    )
    return joined.select(
        "id", "name", "faction_ids", "datasheet_id", "type", "parameter"
    )


def select_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw ability columns needed for the master table. All must be present."""
    links = read_table(spark, data_dir, "datasheets_abilities")
    required_columns = ["ability_id", *DEFINITION, "parameter", "datasheet_id"]
    return relational.select_declared_columns(links, required_columns)


def inline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ability rows that are defined inline rather than in the catalog."""
    inline = relational.inline_rows(_load_links(spark, data_dir), "ability_id")
    return inline.select("name", "type", "description", "datasheet_id")


def linked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ability rows that reference a catalog id."""
    linked = relational.linked_rows(_load_links(spark, data_dir), "ability_id")
    return linked.select("ability_id", "type", "parameter", "datasheet_id")


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate ids to the distinct inline definitions, ordered by text."""
    return master.generated_abilities(_load_links(spark, data_dir)).select(
        "id", *DEFINITION
    )


def with_empty_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an empty ``faction_ids`` array to the inline definitions to match the master schema."""
    return relational.with_empty_array(
        assign_surrogate_ids(spark, data_dir), "faction_ids"
    )


def union_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all candidate master rows: one per link and definition, plus inline definitions."""
    linked = relational.attach_link_attributes(
        collect_memberships(spark, data_dir),
        linked_rows(spark, data_dir),
        "id",
        "ability_id",
    )
    inline = with_empty_array(spark, data_dir)
    return relational.union_entities(linked.select(*MASTER_COLUMNS), inline)


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog by id, keeping the row whose text sorts first.

    ``n_rows`` holds the row count for each id before deduplication.
    """
    abilities = FieldTables(spark, data_dir)["abilities"]
    return relational.deduplicate_by_key(
        abilities, ["id"], master.WORDING, count_as="n_rows"
    )


def ability_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an inverted index of the master table's names and descriptions."""
    index = search.ability_search_index(build_entity_master(spark, data_dir))
    return store(
        index.sortWithinPartitions("term"), new_scratch_path(spark, "search-index")
    )


def keyword_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unit keywords mentioned in each ability's description."""
    tables = FieldTables(spark, data_dir)
    keywords = search.unit_keywords(tables["datasheets"], tables["datasheets_keywords"])
    return search.keyword_mentions(build_entity_master(spark, data_dir), keywords)


def _load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return FieldTables(spark, data_dir)["datasheets_abilities"]


def _load_catalog_and_links(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return FieldTables(spark, data_dir)["abilities"], _load_links(spark, data_dir)
