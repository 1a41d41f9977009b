"""Connected components and near-duplicate detection for units and abilities."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    base64,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    sha2,
    unhex,
)

from rulepress.functions.text import null_if_empty
from rulepress.operators.components import EDGES_PER_TASK, connected_groups
from rulepress.operators.joins import lookup_join
from rulepress.operators.relational import union_entities
from rulepress.operators.similarity import find_similar_sets
from rulepress.plans.units import select_unit_ids
from rulepress.sources.tables import TableProvider
from rulepress.storage.scratch import stage

NEAR_DUPLICATE_THRESHOLD = Fraction(4, 5)


def get_valid_attachments(units: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return distinct ``(leader_id, attached_id)`` pairs that link two different known units."""
    pairs = (
        leaders.select("leader_id", "attached_id")
        .distinct()
        .filter("leader_id != attached_id")
    )
    for join_key in pairs.columns:
        pairs = lookup_join(pairs, units.select(col("id").alias(join_key)), [join_key])
    return pairs.select("leader_id", "attached_id")


def leader_groups(
    datasheets: DataFrame, leaders: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each unit to its connected component in the leader attachment graph."""
    units = stage(select_unit_ids(datasheets))
    return connected_groups(
        units, get_valid_attachments(units, leaders).toDF("a", "b"), edges_per_task
    )


def ability_families(
    master: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group abilities into families: connected components over shared names or descriptions.

    Each ability is connected to one vertex for its name and one for its description, so the edge
    count is linear rather than quadratic in the number of abilities that share a name.
    """

    def build_vertex_id(column: str) -> Column:
        # Cleaned ids never start with a space, so the prefix prevents collisions with ability ids.
        digest = base64(unhex(sha2(lower(null_if_empty(column)), 224)))
        return concat(lit(f" {column} "), digest)

    text_vertices = array(
        build_vertex_id("name"), build_vertex_id("description")
    ).alias("texts")
    abilities = stage(master.select("id", text_vertices))
    edges = abilities.select(explode("texts").alias("a"), col("id").alias("b"))
    return connected_groups(abilities, edges, edges_per_task).toDF(
        "id", "family_id", "family_size"
    )


def similar_units(
    tables: TableProvider, threshold: Fraction = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Find unit pairs whose keywords, weapons and abilities meet the set similarity threshold."""

    def build_feature(prefix: str, column: str) -> Column:
        return concat(lit(f"{prefix}:"), lower(null_if_empty(column)))

    ability = coalesce(
        build_feature("link", "ability_id"), build_feature("inline", "name")
    )
    feature_by_table = {
        "datasheets_keywords": build_feature("keyword", "keyword"),
        "datasheets_wargear": build_feature("weapon", "name"),
        "datasheets_abilities": ability,
    }
    features = stage(
        union_entities(
            *(
                tables[table].select(
                    col("datasheet_id").alias("id"), feature.alias("feature")
                )
                for table, feature in feature_by_table.items()
            )
        )
    )
    unit_features = lookup_join(
        features.dropna(), select_unit_ids(tables["datasheets"]), ["id"]
    )
    return find_similar_sets(unit_features, threshold)
