"""Small synthetic test tables in which nearly every value is an edge case.

Values are drawn from short lists, so duplicate, orphaned and colliding keys are common. The export
files are deliberately corrupted in every way that the readers handle.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from rulepress.sources.archive import DATASETS_SCHEMA, FILES_SCHEMA, LINES_SCHEMA
from rulepress.spec import RULE_EXPORT, TableSpec
from tests.support import build_arrow_table

Rows = list[dict[str, str | None]]

LINE_BREAKS = [
    "\r\n",
    *"\n\r\v\f\x1c\x1d\x1e\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}",
]

IDS = [
    None,
    "",
    " 001 ",
    "<b>002</b>",
    "1",
    "a",
    "A",
    *(f"{n:03}" for n in range(1, 13)),
]
ABILITY_IDS = [*IDS, "111000001", "111000003", "0111000002"]
NAMES = [
    None,
    " ",
    "Shield",
    "shield",
    "<i>Shield</i>",
    "Dash\u2019s",
    "Iron Will",
    "iron  will",
    "\u00e9",
]
DESCRIPTIONS = [
    None,
    "Blocks &amp;quot;one&amp;quot; hit &lt;twice&gt; &#x1F; &#12; &lt; &;",
    "Blocks one hit.",
    "blocks one hit.",
    "Blocks one hat.<BR/> <br><br>Iron-will iron\nWILL, ha ha ha",
    "1 < 2 and 3 > 2 caf\u00e9 \U0001f600\U0001f600 \u00e9 <\u00e9>",
    "\u3000 searing, Arcing 1,,arcing 1 , \tbrittle\u2026 ",
    'back\\slash "quoted" \x00 \x1f',
    "Shield " * 40,
]
SIZES = [
    None,
    "5 models",
    "1 Warden and 4 Pikers",
    "4-9 Pikers",
    "9-4 Pikers",
    "0 models",
    "12345678901 x",
    "5",
]
COSTS = [
    None,
    "85",
    "85 pts",
    "085",
    "+10",
    "0",
    "\u2014",
    "90 PTS",
    "999999999",
    "1234567890",
    "120",
]
STATISTICS = [
    None,
    "-",
    '6"',
    "3+",
    "5*",
    "4",
    "7+\u201d",
    "x",
    "1234567890",
    "2 +",
    "1",
]
DICE = [
    None,
    "2",
    "D6",
    "2d6 + 3",
    "D3+",
    "-1",
    "4+",
    '12"',
    "Melee",
    " ME LEE",
    "N/A",
    "12345",
    "0D0",
]
DATES = [
    None,
    "2025-02-28 10:00",
    "28.02.2025",
    "2025-02-30",
    "0000-00-00",
    "0000-01-01",
    "1.2.2025",
    "2024-12-315",
]
TYPES = [None, "Core", "core", "Wargear", "Melee", "MELEE "]

VALUES_BY_COLUMN = {
    "id": ABILITY_IDS,
    "ability_id": [None] * 12 + ABILITY_IDS,
    "name": NAMES,
    "keyword": [*NAMES, "ha ha", "HA", "!!", "iron"],
    "is_faction_keyword": [None, "true", "TRUE", "false", "false", "false"],
    "line": [None, "1", "2", "10", "02", "x", "1234567890"],
    "line_in_wargear": [None, "1", "2"],
    "cost": COSTS,
    "errata_date": DATES,
    "type": TYPES,
    "role": TYPES,
    **dict.fromkeys(["m", "t", "sv", "inv_sv", "w", "ld", "oc"], STATISTICS),
    **dict.fromkeys(["range", "a", "bs_ws", "s", "ap", "d"], DICE),
}

FIELD_TABLE_ROW_COUNTS = {
    "factions": 12,
    "abilities": 40,
    "datasheets": 30,
    "datasheets_abilities": 300,
    "datasheets_keywords": 200,
    "datasheets_models": 60,
    "datasheets_wargear": 120,
    "datasheets_models_cost": 50,
    "datasheets_leader": 40,
}

MANIFESTS = {
    "plain": '{"source_version": "v1", "last_sync_run": "2025-01-01 00:00:00"}',
    "007": '{\n  "source_version": "v2",\n  "other": [1, {"source_version": "x"}]\n}',
    "two words+more": None,
    "_under.score": "",
    "a/b=c%41": '{"source_version": "v1"',
    "\u00e9p\u00e9e*[1]": '["v1"]',
    "repeated": '{"source_version": "v0", "source_version": "v2", "last_sync_run": 5}',
    "trailing": '{"source_version": "v1"} x',
    "blank": '{"source_version": "", "Last_sync_run": "x"}',
    "no_files": "null",
}

VERSION_FILES = [
    b"last_update|\nv1|\n",
    b"last_update|\nv2|\n",
    b"\xef\xbb\xbflast_update|\r\n v3\t|x|\r\nv1|\r\n",
    b'"last\nupdate"|\r" v|""4 "tail|x\n',
    b"last_update|\n|v1|\n",
    b"last_update|\nv5\n",
]
BROKEN_VERSION_FILES = [
    b"",
    b"last_update|\n",
    b"last_update|\n\nv1|\n",
    b"last_update|\nv1|\n\xff\n",
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write every query input table as Parquet, populated with edge-case data."""
    rng = Random(seed)
    tables = _generate_export_tables(rng)
    for name, n_rows in FIELD_TABLE_ROW_COUNTS.items():
        table_spec = RULE_EXPORT.table(name)
        schema = ", ".join(
            f"`{column.lower()}` string" for column in table_spec.columns
        )
        rows = _add_duplicate_units(rng, _generate_rows(rng, table_spec, n_rows))
        tables[name] = build_arrow_table(schema, map(dict.values, rows))
    tables["pages"] = build_arrow_table(
        "page_id bigint, html string", enumerate(DESCRIPTIONS)
    )
    for name, rows in tables.items():
        pq.write_table(rows, output_dir / f"{name}.parquet")


def write_empty_tables(output_dir: Path) -> None:
    """Write every query input table as Parquet, with its schema but no rows."""
    write_edge_case_tables(output_dir)
    for path in output_dir.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), path)


def _generate_rows(rng: Random, table_spec: TableSpec, n_rows: int) -> Rows:
    def get_candidate_values(column: str) -> list[str | None]:
        if column == "description" and table_spec.name.endswith(
            ("cost", "composition")
        ):
            return SIZES
        return VALUES_BY_COLUMN.get(
            column, IDS if column.endswith("_id") else DESCRIPTIONS
        )

    rows = [
        {
            name: rng.choice(get_candidate_values(name.lower()))
            for name in table_spec.columns
        }
        for _ in range(n_rows)
    ]
    return rows + rng.sample(rows, n_rows // 5)


def _add_duplicate_units(rng: Random, rows: Rows) -> Rows:
    """Append near-duplicates of two units by copying most of their rows under several new IDs."""
    key = next(iter(rows[0]))
    originals = [row for row in rows if row[key] in ("003", "004")]
    copies = [row | {key: f"{row[key]}-{n}"} for n in range(4) for row in originals]
    id_only_rows = [
        dict.fromkeys(rows[0]) | {"id": f"00{u}-{n}"} for u in (3, 4) for n in range(4)
    ]
    return rows + (
        id_only_rows if key == "id" else [row for row in copies if rng.random() < 0.8]
    )


def _sample_and_mutate_rows(rng: Random, table_spec: TableSpec, rows: Rows) -> Rows:
    """Sample two thirds of the rows and randomly replace some values in the last column."""
    last_col = table_spec.columns[-1]
    sampled = rng.sample(rows, len(rows) * 2 // 3)
    return [
        row | {last_col: rng.choice([row, row, rng.choice(rows)])[last_col]}
        for row in sampled
    ]


def _generate_export_file(rng: Random, table_spec: TableSpec, rows: Rows) -> bytes:
    columns = list(table_spec.columns)
    corruption_type = rng.randrange(40)
    if corruption_type == 0:
        return rng.choice([b"", b"\n", b"<html>\nnot found\n</html>\n", b"id|\n \n\n"])
    if corruption_type == 1:
        columns[0] = rng.choice([columns[0].upper(), f" {columns[0]}"])
    if corruption_type in (2, 3, 4):
        columns = rng.sample([*columns, "extra", columns[0]], len(columns) + 2)

    line_ending = rng.choice(["\n", "\n", "\r\n", "\r"])
    text = (
        rng.choice(["", "\ufeff"])
        + "|".join(columns)
        + rng.choice(["|", "|", "| ", ""])
    )
    for row in rows:
        record = "".join(f"{row.get(column) or ''}|" for column in columns)
        if rng.random() < 0.02:
            record = rng.choice(
                [record + "more|", record + "a|b|", record[:-1], "short|", ""]
            )
        for _ in range(rng.choice([0, 0, 1, 3])):
            offset = rng.randint(0, len(record))
            record = record[:offset] + rng.choice(LINE_BREAKS) + record[offset:]
        text += line_ending + record + rng.choice(["", "", " \x1f\N{EM SPACE}"])
    return text.encode() + (b"\xe9\n" if corruption_type == 5 else b"\n")


def _generate_export_tables(rng: Random) -> dict[str, pa.Table]:
    downloads = []
    for dataset in [*list(MANIFESTS)[:-1], "unlisted"]:
        start_times = sorted(
            rng.sample([datetime(2025, month, 1) for month in range(5, 12)], 4)
        )

        def add_downloads(
            file_name: str, start: datetime, data: bytes, dataset: str = dataset
        ) -> None:
            fetched_at = start + timedelta(minutes=rng.choice([0, 0, 30, 61, 90]))
            n_attempts = rng.choice([0, 1, 1, 1, 2])
            downloads.extend([(dataset, file_name, fetched_at, data)] * n_attempts)

        for table_spec in RULE_EXPORT.tables:
            rows = _generate_rows(
                rng, table_spec, 30 if table_spec.name.endswith("cost") else 10
            )
            for start in start_times:
                sampled = _sample_and_mutate_rows(rng, table_spec, rows)
                add_downloads(
                    table_spec.file_name,
                    start,
                    _generate_export_file(rng, table_spec, sampled),
                )
        for start in start_times:
            add_downloads(
                "Last_update.csv",
                start,
                rng.choice(VERSION_FILES * 3 + BROKEN_VERSION_FILES),
            )
        add_downloads("abilities.csv", start_times[0], b"note\nfirst|\nsecond\n")

    rng.shuffle(downloads)
    files, lines = [], []
    for file_id, (*metadata, data) in enumerate(downloads):
        files.append((file_id, *metadata))
        first_line_no, step = rng.choice([(1, 1), (0, 300), (-2000, 700)])
        for index, line in enumerate(data.split(b"\n")[:-1]):
            lines.append((file_id, first_line_no + index * step, line))
    rng.shuffle(lines)
    datasets = [(name, None, manifest) for name, manifest in MANIFESTS.items()]
    return {
        "datasets": build_arrow_table(DATASETS_SCHEMA, datasets),
        "export_files": build_arrow_table(FILES_SCHEMA, files),
        "export_lines": build_arrow_table(LINES_SCHEMA, lines),
    }
