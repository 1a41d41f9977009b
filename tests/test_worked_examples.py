"""Check documents and reports from a small synthetic archive against hand-computed results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from rulepress.queries import available
from rulepress.sources.archive import DATASETS_SCHEMA, FILES_SCHEMA, LINES_SCHEMA
from rulepress.spec import RULE_EXPORT
from tests.support import build_arrow_table, assert_same_rows

SUMMER = datetime(2025, 7, 1)
AUTUMN = datetime(2025, 10, 1)


def build_export_file(table_name: str, *records: str) -> tuple[str, list[str]]:
    """Return the file name and lines: the spec's header, then records padded to its width."""
    table_spec = RULE_EXPORT.table(table_name)
    rows = ["|".join(table_spec.columns), *records]
    num_columns = len(table_spec.columns)
    return table_spec.file_name, [
        row + "|" * (num_columns - row.count("|")) for row in rows
    ]


# Maps file ID to (dataset, download time, file name, lines).
DOWNLOADS = {
    1: (
        "g",
        SUMMER,
        *build_export_file("abilities", "1|Shield|Stops|F1", "2|Gone|Old|F1"),
    ),
    2: (
        *("g", AUTUMN),
        *build_export_file(
            "abilities", "1|Shield|Blocks|F1", "1|Shield|Blocks|F9", "3|Aim|&lt;&lt;"
        ),
    ),
    3: (
        "g",
        SUMMER,
        *build_export_file("datasheets_abilities", "D1|1|1", "D1|2|2", "D2|1|3"),
    ),
    4: (
        "g",
        SUMMER,
        *build_export_file("factions", "F1|Towns|t", "F1|Cities|c", "F2|Idle"),
    ),
    5: (
        "g",
        AUTUMN,
        *build_export_file("factions", "F1|Towns|t", "F1|Cities|c", "F2|Idle"),
    ),
    6: ("g", SUMMER, *build_export_file("detachments", "T1|F1|Van", "T2|F7|Lost")),
    7: (
        "g",
        SUMMER,
        *build_export_file("detachment_abilities", "R1|T1|March|<b>Far</b>"),
    ),
    8: (
        "g",
        SUMMER,
        *build_export_file("enhancements", "E1|Flag|5|T1|Waves", "E2|Horn|10|T9|Loud"),
    ),
    9: ("g", SUMMER, *build_export_file("datasheets", "D1|Pikers|F1", "D2|Riders|F1")),
    10: (
        "g",
        SUMMER,
        *build_export_file(
            "datasheets_enhancements", "D2|E1", "D1|E1", "D1|E1", "D9|E1"
        ),
    ),
    11: (
        "g",
        SUMMER,
        *build_export_file(
            "datasheets_models_cost", "D1|1|5 models|80", "D2|1|alone|50"
        ),
    ),
    12: (
        "g",
        AUTUMN,
        *build_export_file(
            "datasheets_models_cost", "D1|1|5 models|100", "D2|1|alone|50 pts"
        ),
    ),
    13: (
        "h",
        SUMMER,
        *build_export_file(
            "abilities", "7|Shield|Blocks", "8|Shield|Blocks", "3|Aim|Other"
        ),
    ),
    14: ("h", SUMMER, "Notes.csv", ["a|b|c|"]),
    15: ("h", AUTUMN, "Notes.csv", ["b|a|d|", "1|2|3|", "4|5|6|", "7|8|9|wide|"]),
}

FIELD_TABLES = {
    "datasheets": ["D1|Pikers|F1", "D2|Riders|F2", "D3|Strays"],
    "datasheets_keywords": [
        "D1|Foot",
        "D1|FOOT",
        "D2|Foot||TRUE",
        "D3|Lone||false",
        "D9|Ghost",
    ],
    "datasheets_abilities": [
        *("D1|1|1||||Core", "D2|1|1||||Faction", "D3|1|1||||Faction", "D3|2|2||||Core"),
        *("D1|2|||Rally|Heals 2", "D2|2|||RALLY|Heals 2", "D3|3|||rally|Heal 3"),
        "D1|3|||\xc9p\xe9\xe9|if < 2 or 3 > then <i title=\xe9>go</i>…",
    ],
}

# Maps query name to (filter condition, expected rows).
EXPECTED = {
    "build_faction_documents": (
        "true",
        [
            ("g", "F1", "Cities", "c", ["T1"], ["1"], 2),
            ("g", "F2", "Idle", "", [], [], 0),
        ],
    ),
    "build_detachment_documents": (
        "true",
        [
            (
                *("g", "T1", "Van", "F1", "Cities"),
                *([("R1", "March", "Far")], [], [("E1", "Flag", "5", "Waves")]),
            ),
            ("g", "T2", "Lost", "F7", None, [], [], []),
        ],
    ),
    "build_enhancement_documents": (
        "true",
        [
            ("g", "E1", "Flag", "5", "Waves", "T1", "Van", "F1", ["D1", "D2"]),
            ("g", "E2", "Horn", "10", "Loud", "T9", None, None, []),
        ],
    ),
    "build_keyword_documents": (
        "true",
        [("foot", "Foot", True, 2, ["F1", "F2"]), ("lone", "Lone", False, 1, [])],
    ),
    "check_references": (
        "table_name IN ('abilities', 'datasheets_enhancements')",
        [
            ("g", "abilities", "faction_id", 3, 1, 1, 1),
            ("h", "abilities", "faction_id", 3, 3, None, None),
            ("g", "datasheets_enhancements", "datasheet_id", 4, 0, 1, 1),
            ("g", "datasheets_enhancements", "enhancement_id", 4, 0, 0, 0),
        ],
    ),
    "check_keys": (
        "true",
        [
            ("g", "abilities", "1", 2, 2, ["faction_id"]),
            ("g", "factions", "F1", 2, 2, ["name", "link"]),
        ],
    ),
    "column_profile": (
        "table_name = 'datasheets_models_cost' AND column_name IN ('line', 'cost')",
        [
            ("g", "datasheets_models_cost", "line", 2, 0, 1, 2, 1, "1", 2),
            ("g", "datasheets_models_cost", "cost", 2, 0, 2, 1, 6, "100", 1),
        ],
    ),
    "leftover_entities": ("true", [("abilities", "description", "&lt;", 2, 1, 1)]),
    "shared_abilities": ("true", [("Shield", "Blocks", 2, 3, "g", "1")]),
    "deleted_characters": ("true", [("name", 0xC9, 1, 1), ("name", 0xE9, 2, 1)]),
    "prose_lost_to_tags": ("true", [("description", "< 2 or 3 >", 1, 1)]),
    "records_lost_to_width": ("true", [(15, 4, 3, 2, 3)]),
    "ability_type_conflicts": (
        "true",
        [("1", 3, ["Core", "Faction"], "Faction", 2 / 3)],
    ),
    "ability_wording_variants": (
        "true",
        [("rally", "Heals 2", 2, True, 0), ("rally", "Heal 3", 1, False, 2)],
    ),
    "header_drift": ("true", [(15, "h", "Notes.csv", 14, ["d"], ["c"], True)]),
    "unchanged_files": (
        "file_id IN (4, 5, 15)",
        [
            (4, "g", "Factions.csv", 49, None, False),
            (5, "g", "Factions.csv", 49, 4, True),
            (15, "h", "Notes.csv", 33, 14, False),
        ],
    ),
    "export_change_feed": (
        "fields[0] IN ('1', 'D1')",
        [
            ("g", "abilities", 2, 1, ["1", "Shield", "Stops", "F1"], -1),
            ("g", "abilities", 2, 1, ["1", "Shield", "Blocks", "F1"], 1),
            ("g", "abilities", 2, 1, ["1", "Shield", "Blocks", "F9"], 1),
            ("g", "datasheets_models_cost", 12, 11, ["D1", "1", "5 models", "80"], -1),
            ("g", "datasheets_models_cost", 12, 11, ["D1", "1", "5 models", "100"], 1),
        ],
    ),
    "ability_history": (
        "dataset = 'g'",
        [
            ("g", "1", 1, "Shield", "Stops", SUMMER, AUTUMN),
            ("g", "1", 2, "Shield", "Blocks", AUTUMN, None),
            ("g", "2", 1, "Gone", "Old", SUMMER, AUTUMN),
            ("g", "3", 1, "Aim", "&lt;&lt;", AUTUMN, None),
        ],
    ),
    "points_changes": ("true", [("g", 12, AUTUMN, "D1", "5 models", 80, 100, 0.25)]),
    "entity_master_changes": (
        "true",
        [
            ("g", "1", "changed", ["description", "faction_ids"], "Shield", "Shield"),
            ("g", "2", "removed", [], "Gone", None),
            ("g", "3", "added", [], None, "Aim"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    files = [
        (file_id, dataset, name, timestamp)
        for file_id, (dataset, timestamp, name, _) in DOWNLOADS.items()
    ]
    lines = [
        (file_id, line_no, text.encode())
        for file_id in DOWNLOADS
        for line_no, text in enumerate(DOWNLOADS[file_id][3])
    ]
    tables = {
        "datasets": build_arrow_table(
            DATASETS_SCHEMA, [(name, None, None) for name in "gh"]
        ),
        "export_files": build_arrow_table(FILES_SCHEMA, files),
        "export_lines": build_arrow_table(LINES_SCHEMA, lines),
    }
    for name, records in FIELD_TABLES.items():
        schema = ", ".join(
            f"{column} string" for column in RULE_EXPORT.table(name).columns
        )
        rows = (
            record.split("|")[:-1]
            for record in build_export_file(name, *records)[1][1:]
        )
        tables[name] = build_arrow_table(
            schema, ([field or None for field in row] for row in rows)
        )
    for name, rows in tables.items():
        pq.write_table(rows, data_dir / f"{name}.parquet")

    def run_query(name: str) -> list:
        return (
            available()[name](spark, str(data_dir)).filter(EXPECTED[name][0]).collect()
        )

    with ThreadPoolExecutor(6) as executor:
        return {name: executor.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name][1])
