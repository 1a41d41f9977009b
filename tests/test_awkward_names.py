"""Tests for folder-based jobs with path-unsafe dataset names and bytes that readers strip.

All datasets and files are synthetic.
"""

from __future__ import annotations

import json
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from rulepress.queries import available
from rulepress.session import run_concurrently
from rulepress.sources.archive import SCHEMAS
from rulepress.spec import RULE_EXPORT
from tests.support import build_arrow_table, assert_same_rows

VALID_DATASETS = ("", "_beta", "x._COPYING_", "\N{CYRILLIC SMALL LETTER YA}" * 45)
TWO_MARKS = "two byte order marks"
QUOTED_BREAK = "quoted line break"
DATASETS = (*VALID_DATASETS, TWO_MARKS, QUOTED_BREAK)
TABLES = (
    "abilities",
    "datasheets_abilities",
    "factions",
    "detachments",
    "enhancements",
)
DOCUMENT_QUERIES = [
    f"build_{kind}_documents" for kind in ("faction", "detachment", "enhancement")
]


def build_dataset_files(dataset: str) -> dict[str, str]:
    """Build a version file and, for each table, a single-record file with every field set to 7."""
    version = '"a\r\nb"' if dataset == QUOTED_BREAK else "new"
    files = {RULE_EXPORT.version_file: f"last_update|\r\n{version}|\r\n"}
    bom_prefix = "\ufeff" * (2 if dataset == TWO_MARKS else 1)
    for table_spec in map(RULE_EXPORT.table, TABLES):
        header = "|".join(table_spec.columns)
        record = "7|" * len(table_spec.columns)
        files[table_spec.file_name] = f"{bom_prefix}{header}|\r\n{record}\r\n"
    return files


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    manifest = json.dumps({"source_version": "a\r\nb"})
    downloads = [
        (dataset, *file)
        for dataset in DATASETS
        for file in build_dataset_files(dataset).items()
    ]
    tables = {
        "datasets": [(dataset, None, manifest) for dataset in DATASETS],
        "export_files": [
            (file_id, dataset, file_name, datetime(2025, 1, 1))
            for file_id, (dataset, file_name, _) in enumerate(downloads)
        ],
        "export_lines": [
            (file_id, line_no, line)
            for file_id, (*_, text) in enumerate(downloads)
            for line_no, line in enumerate(text.encode().split(b"\n")[:-1])
        ],
    }
    output_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in tables.items():
        pq.write_table(
            build_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict[str, list]:
    names = (
        *("resume_sync", "run_sync", "convert_datasets", "load_catalog", "read_export"),
        *("parse_delimited", "load_report", "changed_datasets", *DOCUMENT_QUERIES),
    )
    queries = available()

    def run_query(name: str) -> list:
        return queries[name](spark, data_dir).collect()

    return dict(
        zip(
            names,
            run_concurrently(spark, *(partial(run_query, name) for name in names)),
        )
    )


def test_folder_reader_matches_archive_parser(results):
    assert len(results["read_export"]) == len(DATASETS) * (len(TABLES) + 1)
    assert_same_rows(results["read_export"], results["parse_delimited"])


def test_catalog_contains_tables_reported_as_loaded(results):
    loaded = [row[:2] for row in results["load_report"] if row.status == "loaded"]
    assert_same_rows(
        loaded,
        [(name, table) for name in (*VALID_DATASETS, QUOTED_BREAK) for table in TABLES],
    )
    assert_same_rows([row[:2] for row in results["load_catalog"]], loaded)


def test_sync_skips_only_unchanged_datasets(results):
    assert {row.dataset for row in results["changed_datasets"]} == {
        *VALID_DATASETS,
        TWO_MARKS,
    }
    expected = dict.fromkeys(VALID_DATASETS, "synced") | {
        TWO_MARKS: "failed",
        QUOTED_BREAK: "skipped",
    }
    assert {row.dataset: row.outcome for row in results["run_sync"]} == expected


@pytest.mark.parametrize(
    "query", ["resume_sync", "convert_datasets", *DOCUMENT_QUERIES]
)
def test_preserves_document_keys(results, query):
    datasets = (
        VALID_DATASETS if query == "resume_sync" else (*VALID_DATASETS, QUOTED_BREAK)
    )
    keys = [(row.dataset, row.id) for row in results[query]]
    assert_same_rows(keys, [(dataset, "7") for dataset in datasets])
