from __future__ import annotations

import pytest

from rulepress.plans import master
from tests.support import assert_same_rows, table

CATALOG = [
    ("10", "Shield", "Blocks", "F2"),
    ("10", "Shield", "Blocks", "F1"),
    ("10", "Shield", "Blocks", "F2"),
    ("10", "Shield", "Parries", "F3"),
    ("20", "Dash", "Moves", ""),
    ("30", "Unused", "Never linked", "F1"),
    ("", "Nameless", "Has no id", ""),
    ("111000002", "Clash", "Linked", ""),
    ("111000003", "No clash", "Never linked", ""),
]
LINKS = [
    ("D1", "10", "", "", "Faction"),
    ("D1", "20", "", "", "Wargear"),
    ("D2", "20", "Ignored", "", "Core"),
    ("D3", "99", "", "", "Core"),
    ("D3", "111000002", "", "", "Core"),
    ("D1", "", "Rally", "Heals", "Datasheet"),
    ("D2", "", "Rally", "Heals", "Datasheet"),
    ("D3", "", "Rally", "Heals", "Wargear"),
    ("D4", "", "rally", "Heals", ""),
]
EXPECTED_LINKED_ROWS = [
    ("10", "Shield", "Blocks", "Faction", ["F1", "F2", "F2"]),
    ("20", "Dash", "Moves", "Core", [""]),
    ("111000002", "Clash", "Linked", "Core", [""]),
]


@pytest.fixture
def tables(spark):
    links = table(
        spark,
        "datasheet_id string, ability_id string, name string, description string, type string, "
        "line string, parameter string",
        [(*link, "1", "") for link in LINKS],
    )
    schema = "id string, name string, description string, faction_id string"
    return table(spark, schema, CATALOG), links


def test_master_assigns_inline_ids_and_prefers_catalog_on_collision(tables):
    generated = [
        ("111000001", "Rally", "Heals", "Datasheet", []),
        ("111000003", "rally", "Heals", "", []),
    ]
    assert_same_rows(
        master.build_entity_master(*tables), EXPECTED_LINKED_ROWS + generated
    )


def test_empty_id_matches_inline_rows_when_blank_is_not_missing(tables):
    linked = master.linked_abilities(*tables, blank_is_missing=False)
    assert_same_rows(
        linked, [*EXPECTED_LINKED_ROWS, ("", "Nameless", "Has no id", "", [""])]
    )


def test_resolved_rows_reference_master_ids(tables):
    resolved = master.resolve_unit_abilities(*tables).filter(
        "datasheet_id in ('D2', 'D3')"
    )
    assert_same_rows(
        resolved.select("origin", "master_id", "name"),
        [
            ("catalog", "20", "Dash"),
            ("catalog", "111000002", "Clash"),
            ("unknown", None, None),
            ("inline", "111000001", "Rally"),
            ("inline", None, "Rally"),
        ],
    )


def test_prepared_master_preserves_nulls_and_duplicate_rows(spark, tables, as_if_large):
    abilities, sample_links = tables
    inline = (None, None, None, "Heals", None)
    linking = ("D1", "20", None, None, "Core")
    rows = [(*row, "1", None) for row in (inline, inline, linking, linking)]
    links = table(spark, sample_links.schema.toDDL(), rows)
    prepared = master.prepare_master(abilities, links)
    assert (prepared.linking.count(), prepared.inline.count()) == (2, 2)
    assert_same_rows(
        master.build_entity_master(abilities, links, prepared=prepared),
        [("20", "Dash", "Moves", "Core", [""]), ("111000001", None, "Heals", None, [])],
    )
    resolved = master.resolve_unit_abilities(abilities, links, prepared=prepared)
    assert_same_rows(
        resolved.select("datasheet_id", "origin", "master_id"),
        2 * [(None, "inline", "111000001"), ("D1", "catalog", "20")],
    )


def test_loss_report_counts_dropped_rows_by_reason(tables):
    assert_same_rows(
        master.master_loss_report(*tables),
        [
            ("unlinked", "30", 1),
            ("unlinked", "", 1),
            ("unlinked", "111000003", 1),
            ("dangling", "99", 1),
            ("other_wording", "10", 1),
            ("id_clash", "111000002", 1),
        ],
    )
