"""Build the ability master by merging shared and inline definitions into one row per id.

A unit's ability row either *links* to the shared catalog by ``ability_id`` or defines the ability
*inline*. All functions expect cleaned tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from rulepress.operators.joins import lookup_join
from rulepress.operators.relational import (
    FIRST_GENERATED_ID,
    assign_surrogate_ids,
    collect_memberships,
    deduplicate_by_key,
    inline_rows,
    linked_rows,
    union_entities,
    with_empty_array,
)
from rulepress.operators.sizing import total_bytes
from rulepress.session import run_concurrently
from rulepress.storage.scratch import checkpoint, run_with_metrics, stage

WORDING = ("name", "description")
DEFINITION = (*WORDING, "type")
MASTER_COLUMNS = ("id", *DEFINITION, "faction_ids")

_LIKE_GENERATED_ID = rf"\A(?!0)\d{{{len(str(FIRST_GENERATED_ID))},}}\z"


def catalog_definitions(
    abilities: DataFrame, scope: Sequence[str] = (), order_by: str | None = None
) -> DataFrame:
    """Group the catalog by id, name and description, collecting each group's ``faction_ids``."""
    keys = [*scope, "id", *WORDING]
    return collect_memberships(abilities, keys, "faction_id", "faction_ids", order_by)


def catalog_entries(
    abilities: DataFrame, scope: Sequence[str] = (), order_by: str | None = None
) -> DataFrame:
    """Deduplicate the catalog by id, keeping the first row ordered by name and description."""
    return deduplicate_by_key(
        catalog_definitions(abilities, scope, order_by), [*scope, "id"], WORDING
    )


def summarize_links(
    links: DataFrame, scope: Sequence[str] = (), blank_is_missing: bool = True
) -> DataFrame:
    """Return ``n_links`` and the minimum ``type`` per linked ``id``. Supports streaming input."""
    return (
        linked_rows(links, "ability_id", blank_is_missing)
        .groupBy(*scope, col("ability_id").alias("id"))
        .agg(F.min("type").alias("type"), count("*").alias("n_links"))
    )


def inline_definitions(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct inline definitions with their row counts in ``n_rows``."""
    inline = inline_rows(links, "ability_id")
    return inline.groupBy(*scope, *DEFINITION).agg(count("*").alias("n_rows"))


def group_inline_definitions(links: DataFrame) -> DataFrame:
    """Return each inline definition with a surrogate id and the ``datasheet_ids`` that use it."""
    inline = inline_rows(links, "ability_id")
    grouped = collect_memberships(inline, DEFINITION, "datasheet_id", "datasheet_ids")
    with_ids = with_empty_array(
        assign_surrogate_ids(grouped, DEFINITION), "faction_ids"
    )
    return with_ids.select("id", *DEFINITION, "datasheet_ids", "faction_ids")


def linked_abilities(
    abilities: DataFrame,
    links: DataFrame,
    scope: Sequence[str] = (),
    blank_is_missing: bool = True,
    order_by: str | None = None,
) -> DataFrame:
    """Return master rows for the catalog abilities referenced by at least one unit.

    Links are aggregated to one row per id before the join to avoid skew from popular abilities.
    If ``blank_is_missing`` is false, the empty string is treated as a valid id. ``faction_ids``
    is ordered by the ``order_by`` column if given, and by value otherwise.
    """
    referenced = catalog_entries(abilities, scope, order_by).join(
        summarize_links(links, scope, blank_is_missing), [*scope, "id"]
    )
    return referenced.select(*scope, *MASTER_COLUMNS)


def generated_abilities(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the inline definitions with ``n_rows`` and surrogate ids assigned in text order."""
    return assign_surrogate_ids(inline_definitions(links, scope), DEFINITION, scope)


class PreparedMaster(NamedTuple):
    """The linking and inline ability rows, and the master entries derived from each."""

    linking: DataFrame
    inline: DataFrame
    linked: DataFrame
    generated: DataFrame


def prepare_master(
    abilities: DataFrame, links: DataFrame, scope: Sequence[str] = ()
) -> PreparedMaster:
    """Precompute the inputs shared by :func:`build_entity_master` and :func:`resolve_unit_abilities`.

    Linking and inline rows are staged separately because no downstream step reads both.
    """
    df = links.select(
        *scope, "datasheet_id", "line", "ability_id", *DEFINITION, "parameter"
    )
    linking, inline = run_concurrently(
        links.sparkSession,
        lambda: stage(linked_rows(df, "ability_id").drop(*WORDING)),
        lambda: stage(inline_rows(df, "ability_id")),
    )
    return PreparedMaster(
        linking, inline, *_build_master_parts(abilities, linking, inline, scope)
    )


def build_entity_master(
    abilities: DataFrame,
    links: DataFrame,
    scope: Sequence[str] = (),
    prepared: PreparedMaster | None = None,
) -> DataFrame:
    """Union linked catalog abilities and inline abilities with surrogate ids, per scope.

    If a surrogate id collides with a linked catalog id, the catalog row takes precedence and no
    ids are renumbered. ``prepared`` is an optional result of :func:`prepare_master` for the same
    tables and scope.
    """
    if prepared:
        linked = prepared.linked
        generated = prepared.generated
    else:
        linked, generated = _build_master_parts(abilities, links, links, scope)
    return union_entities(linked, with_empty_array(generated, "faction_ids"))


def _build_master_parts(
    abilities: DataFrame, linking: DataFrame, inline: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the linked abilities and the generated ones whose ids do not collide with them."""
    keys = [*scope, "id"]
    may_collide = col("id").rlike(_LIKE_GENERATED_ID)

    def stage_linked() -> tuple[DataFrame, int]:
        df = linked_abilities(abilities, linking, scope)
        return run_with_metrics(stage, df, total_bytes(df.select(keys), may_collide))

    (linked, candidate_bytes), generated = run_concurrently(
        inline.sparkSession,
        stage_linked,
        lambda: generated_abilities(inline, scope).drop("n_rows"),
    )
    # Few catalog ids match the surrogate id format, so the anti-join rarely shuffles definitions.
    collision_candidates = linked.filter(may_collide).select(keys)
    return linked, lookup_join(
        generated, collision_candidates, keys, "left_anti", lookup_bytes=candidate_bytes
    )


def resolve_unit_abilities(
    abilities: DataFrame,
    links: DataFrame,
    scope: Sequence[str] = (),
    prepared: PreparedMaster | None = None,
) -> DataFrame:
    """Enrich each unit ability row with its ``origin``, ``master_id`` and the master's text.

    See :func:`build_entity_master` for ``prepared``.
    """
    row_keys = (*scope, "datasheet_id", "line")
    prepared = prepared or prepare_master(abilities, links, scope)
    master_id = col("id").alias("master_id")

    linked = lookup_join(
        prepared.linking,
        prepared.linked.select(
            *scope, col("id").alias("ability_id"), master_id, *WORDING
        ),
        [*scope, "ability_id"],
        "left",
    ).withColumn("origin", when(isnull("master_id"), "unknown").otherwise("catalog"))

    inline = lookup_join(
        prepared.inline.withColumn("digest", _definition_digest()),
        prepared.generated.select(
            *scope, _definition_digest().alias("digest"), master_id
        ),
        [*scope, "digest"],
        "left",
    ).withColumn("origin", lit("inline"))

    columns = (*row_keys, "origin", "master_id", *DEFINITION, "parameter")
    return union_entities(linked.select(*columns), inline.select(*columns))


def _definition_digest() -> Column:
    """Hash the definition columns into a compact, fixed-length join key."""
    return unhex(sha2(to_json(array(*DEFINITION)), 256))


def entity_master_changes(
    old: DataFrame, new: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the ids that were ``added``, ``removed`` or ``changed`` between two masters.

    A changed surrogate id usually refers to a different ability, which breaks saved lists.
    """
    keys = [*scope, "id"]
    value_cols = MASTER_COLUMNS[1:]
    joined = old.select(*keys, struct(*value_cols).alias("old")).join(
        new.select(*keys, struct(*value_cols).alias("new")), keys, "full"
    )
    change = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    changed_cols = (
        when(col("old")[name] != col("new")[name], name) for name in value_cols
    )
    return joined.filter("not old <=> new").select(
        *keys,
        change.alias("change"),
        array_compact(array(*changed_cols)).alias("changed_columns"),
        col("old.name").alias("old_name"),
        col("new.name").alias("new_name"),
    )


def master_loss_report(abilities: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(reason, id, n_rows)`` for the input rows excluded from the master.

    The possible reasons are:

    - ``unlinked``: no unit references the catalog id.
    - ``dangling``: the link references an id that is not in the catalog.
    - ``other_wording``: deduplication kept another name and description that sorts first.
    - ``id_clash``: the inline definition's surrogate id collides with a linked catalog id.
    """
    catalog_counts = (
        abilities.groupBy("id", *WORDING)
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("n_entries"),
            min_by("count", struct(*WORDING)).alias("n_chosen"),
        )
    )
    reason = (
        when(isnull("n_links"), "unlinked")
        .when(isnull("n_entries"), "dangling")
        .otherwise("other_wording")
    )
    n_rows = when(isnull("n_links"), col("n_entries")).otherwise(
        coalesce(col("n_entries") - col("n_chosen"), "n_links")
    )
    id_counts = checkpoint(
        catalog_counts.join(summarize_links(links).drop("type"), "id", "full")
    )
    collisions = generated_abilities(links).join(id_counts.dropna(), "id", "left_semi")
    return union_entities(
        id_counts.select(reason.alias("reason"), "id", n_rows.alias("n_rows")).filter(
            "n_rows > 0"
        ),
        collisions.select(lit("id_clash").alias("reason"), "id", "n_rows"),
    )
