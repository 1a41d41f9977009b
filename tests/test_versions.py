"""Tests for version files and manifests, using synthetic and often deliberately malformed input."""

from __future__ import annotations

import csv
import io
import json
from random import Random
from unittest.mock import Mock

from rulepress.plans import versions
from rulepress.sources.archive import FILES_SCHEMA, Archive
from tests.support import assert_same_rows, create_lines_df, table


def assert_versions_match_csv(spark, texts: list[str]) -> None:
    def parse_expected_version(text: str) -> str | None:
        rows = list(csv.reader(io.StringIO(text, newline=""), delimiter="|"))
        return rows[1][0].strip() if len(rows) > 1 and rows[1] else None

    files_df = table(
        spark,
        FILES_SCHEMA,
        [(file_id, "d", "f", None) for file_id in range(len(texts))],
    )
    lines_df = create_lines_df(
        spark, {file_id: text.encode() for file_id, text in enumerate(texts)}
    )
    versions_df = versions.file_versions(
        Archive(files_df.select("dataset"), files_df, lines_df)
    )
    assert_same_rows(
        versions_df.select("file_id", "version"),
        enumerate(map(parse_expected_version, texts)),
    )


def test_version_parsing_matches_csv_reader(spark):
    rng = Random(0)
    tokens = ['"', '"', "|", "\n", "\n", "\r", "\r\n", "v", "1", " ", "\v", "\u3000"]
    texts = [
        "".join(rng.choices(tokens, k=rng.randrange(12))) + "\n" for _ in range(3000)
    ]
    assert_versions_match_csv(spark, ["", *texts])


def test_quoted_fields_may_span_any_number_of_lines(spark):
    many_lines = "x\n" * 1500
    texts = [
        f'"{many_lines}"|\nv1|\n',
        f'h|\n"{many_lines}"|\n',
        f"h|\nv2|\n{many_lines}",
    ]
    assert_versions_match_csv(
        spark, texts + [f'"{"x\n" * n}"\nv3\n' for n in (62, 63, 64)]
    )


def test_unterminated_header_quote_stops_parsing_early(spark, monkeypatch):
    version_spy = Mock(wraps=versions.announced_version)
    monkeypatch.setattr(versions, "announced_version", version_spy)
    assert_versions_match_csv(spark, ['"' + "x\n" * 50_000])
    assert version_spy.call_count <= 2


def test_manifest_parsing_matches_json_loads(spark):
    rng = Random(0)
    members = ['"source_version": "v"', '"source_version": 1', '"source_version": ""']
    members += [
        '"source_version": null',
        '"last_sync_run": "\\u00e9\\n"',
        '"Source_version": "w"',
    ]
    members += [
        '"last_sync_run": ["x"]',
        '"other": {"source_version": "n"}',
        "'a': 1",
        '"a": 01',
    ]
    members += ['"source_version": {"a": 1, "a": 2}', '"source_version": true']
    suffixes = ["}"] * 8 + ["}\n", "", ",}", "} x", "}]", "}, {}", "}, {}]", "}{}"]
    texts = [None, "", " ", "null", "[]", "[{}]", '"text"', "1", "\ufeff{}"] + [
        "{"
        + ",\n".join(rng.choices(members, k=rng.randrange(4)))
        + rng.choice(suffixes)
        for _ in range(1500)
    ]

    def parse_expected_state(text: str | None) -> tuple[str, str, str]:
        try:
            parsed = json.loads(text or "")
        except ValueError:
            parsed = None
        status = (
            "absent" if text is None else "ok" if isinstance(parsed, dict) else "broken"
        )
        string_fields = (
            {k: v for k, v in parsed.items() if isinstance(v, str)}
            if status == "ok"
            else {}
        )
        version = string_fields.get("source_version", versions.NEVER_SYNCED)
        return version, string_fields.get("last_sync_run", ""), status

    manifests_df = table(
        spark, "dataset string, manifest string", [(text, text) for text in texts]
    )
    assert_same_rows(
        versions.load_sync_state(manifests_df),
        [(t, *parse_expected_state(t)) for t in texts],
    )


def test_dataset_is_unchanged_only_when_non_empty_versions_match(spark):
    schema = "dataset string, version string"
    source_df = table(
        spark, schema, [("same", "2"), ("older", "1"), ("none", ""), ("bad", None)]
    )
    stored_df = table(
        spark, schema, [("same", "2"), ("older", "2"), ("none", ""), ("bad", "2")]
    )
    assert_same_rows(
        versions.changed_datasets(source_df, stored_df).select("dataset", "reason"),
        [("older", "different"), ("none", "unknown"), ("bad", "unreadable")],
    )
