"""End-to-end sync tests on folders of synthetic exports."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from rulepress import cli
from rulepress.plans import history, master, publishing, sync
from rulepress.sources.archive import FILES_SCHEMA, Archive
from rulepress.sources.documents import OutputFolder
from rulepress.sources.folders import restore_folders
from rulepress.storage.ranges import FileRanges
from rulepress.storage.scratch import get_shared_folder
from tests.support import assert_same_rows, create_lines_df, table, write_files

FIRST_RUN = datetime(2026, 1, 1)
SECOND_RUN = datetime(2026, 1, 2, 3, 4, 5)

ABILITIES = (
    "id|name|description|faction_id|\n1|Shield|Blo\ncks|F2|\n1|Shield|Blocks|F1|\n"
)
LINKS = (
    "datasheet_id|line|ability_id|model|name|description|type|parameter|\n"
    "D1|1|1||||Core||\nD1|2|||Rally|Heals|Datasheet||\n"
)
DATASHEETS = (
    "id|name|faction_id|source_id|role|loadout|transport|leader_footer|damaged_w|"
    "damaged_description|link|\nD1|Pikers|F1||Line|||||||\n"
)
EXPECTED_DOCUMENTS = [
    ("1", "Shield", "Blocks", "Core", ["F1", "F2"]),
    ("111000001", "Rally", "Heals", "Datasheet", []),
]


def build_export_files(dataset: str, version: str | None = "v1") -> dict[str, str]:
    files = {
        "Abilities": ABILITIES,
        "Datasheets_abilities": LINKS,
        "Datasheets": DATASHEETS,
    }
    if version is not None:
        files["Last_update"] = f"last_update|\n{version}"
    return {f"{dataset}/{name}.csv": text for name, text in files.items()}


def read_output_files(output_dir: Path, dataset: str) -> dict[Path, bytes]:
    paths = (output_dir / f"dataset={dataset}").rglob("*")
    return {path: path.read_bytes() for path in paths if path.is_file()}


def named(spark, *datasets: str):
    return table(spark, "dataset string", zip(datasets))


def test_incremental_sync_rewrites_only_changed_datasets(spark, tmp_path):
    output_dir = tmp_path / "out"
    files = (
        build_export_files("same")
        | build_export_files("moves")
        | build_export_files("breaks")
        | build_export_files("unversioned", None)
    )
    folders = write_files(
        tmp_path / "in", files | build_export_files("unreadable", "")
    ), str(output_dir)
    datasets_df = named(spark, "same", "moves", "breaks", "unversioned", "unreadable")
    sync.run_sync(datasets_df, *folders, FIRST_RUN)
    outputs_before = {
        name: read_output_files(output_dir, name) for name in ("same", "breaks")
    }

    changes = {
        "moves/Abilities.csv": ABILITIES.replace("1|S", "2|S"),
        "breaks/Abilities.csv": "id|\n1|",
    }
    write_files(
        tmp_path / "in",
        build_export_files("moves", "v0")
        | build_export_files("breaks", "v2")
        | changes,
    )
    assert_same_rows(
        sync.run_sync(datasets_df, *folders, SECOND_RUN),
        [
            ("same", "v1", "skipped", None, "v1", str(FIRST_RUN)),
            ("moves", "v0", "synced", 1, "v0", str(SECOND_RUN)),
            ("breaks", "v2", "failed", None, "v1", str(FIRST_RUN)),
            ("unversioned", "", "synced", 2, "", str(SECOND_RUN)),
            ("unreadable", None, "failed", None, "0000-00-00 00:00:00", ""),
        ],
    )
    assert {
        name: read_output_files(output_dir, name) for name in outputs_before
    } == outputs_before
    updated_df = sync.read_ability_documents(spark, str(output_dir)).filter(
        "dataset = 'moves'"
    )
    assert_same_rows(updated_df, [("moves", *EXPECTED_DOCUMENTS[1])])
    manifest = json.loads((output_dir / "dataset=moves" / "manifest.json").read_text())
    assert manifest == {"source_version": "v0", "last_sync_run": str(SECOND_RUN)}

    report_df = (
        sync.get_load_report_table(spark, str(output_dir))
        .read()
        .filter("table_name = 'abilities'")
    )
    statuses = dict(report_df.select("dataset", "status").collect())
    assert (statuses["same"], statuses["breaks"]) == ("loaded", "bad_schema")


def test_failed_write_does_not_commit_sync_state(spark, tmp_path, monkeypatch):
    def failing_publish(*_):
        raise OSError("disk full")

    monkeypatch.setattr(OutputFolder, "publish", failing_publish)
    folders = write_files(tmp_path / "in", build_export_files("game")), str(
        tmp_path / "out"
    )
    with pytest.raises(OSError, match="disk full"):
        sync.run_sync(named(spark, "game"), *folders, FIRST_RUN)
    assert not list((tmp_path / "out").rglob("manifest.json"))


def test_restart_completes_interrupted_sync(spark, tmp_path):
    output_dir = tmp_path / "out"
    folders = write_files(
        tmp_path / "in", build_export_files("done") | build_export_files("torn")
    ), str(output_dir)
    datasets_df = named(spark, "done", "torn")
    published_df = sync.publish_changes(datasets_df, *folders)
    completed_df = published_df.filter("dataset = 'done'")
    sync.commit_sync_state(
        completed_df, OutputFolder(spark, str(output_dir)), FIRST_RUN
    )
    # Simulate a truncated part file left by an interrupted write.
    write_files(
        output_dir,
        {"dataset=torn/documents=abilities/part-99999.json": '{"id": "1", "na'},
    )

    report_df = sync.run_sync(datasets_df, *folders, FIRST_RUN)
    assert_same_rows(
        report_df.select("dataset", "outcome", "stored_version", "last_sync_run"),
        [
            ("done", "skipped", "v1", str(FIRST_RUN)),
            ("torn", "synced", "v1", str(FIRST_RUN)),
        ],
    )
    expected = [
        (dataset, *document)
        for dataset in ("done", "torn")
        for document in EXPECTED_DOCUMENTS
    ]
    assert_same_rows(sync.read_ability_documents(spark, str(output_dir)), expected)


def test_convert_ignores_versions_and_reports_failures(spark, tmp_path):
    manifest = {"dataset=game/manifest.json": '{"source_version": "v1"}'}
    folders = write_files(tmp_path / "in", build_export_files("game")), write_files(
        tmp_path / "out", manifest
    )
    assert (
        cli.main(["convert", *folders, "--dataset", "game", "--dataset", "absent"]) == 1
    )

    expected_in_file_order = [("game", "1", "Shield", "Blocks", "Core", ["F2", "F1"])]
    assert_same_rows(
        sync.read_ability_documents(spark, folders[1]), expected_in_file_order
    )
    assert_same_rows(
        sync.get_conversion_report_table(spark, folders[1]).read(),
        [("game", "converted", 1), ("absent", "failed", None)],
    )
    assert [path.read_text() for path in tmp_path.rglob("manifest.json")] == [
        *manifest.values()
    ]


def test_publish_scopes_ids_by_dataset(spark, tmp_path):
    unmatched_links = {
        "second/Datasheets_abilities.csv": LINKS.replace("D1|1|1|", "D1|1|9|")
    }
    input_dir = write_files(
        tmp_path / "in",
        build_export_files("first") | build_export_files("second") | unmatched_links,
    )
    cli.main(["publish", input_dir, str(tmp_path / "out")])

    schema = "dataset string, name string, ability_ids array<string>"
    assert_same_rows(
        OutputFolder(spark, str(tmp_path / "out")).documents("units", schema),
        [("first", "Pikers", ["1", "111000001"]), ("second", "Pikers", ["111000001"])],
    )


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "load_sync_state" in capsys.readouterr().out
    assert (
        cli.main(
            ["query", "load_sync_state", odd_dir, "--output", str(tmp_path / "state")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "state")).count() == 10


def test_archived_snapshots_produce_change_feed(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", build_export_files("game"))
    archive_dir = str(tmp_path / "archive")
    cli.main(["archive", input_dir, archive_dir])
    write_files(tmp_path / "in", {"game/Abilities.csv": ABILITIES.replace("F1", "F3")})
    cli.main(["archive", input_dir, archive_dir])

    change_feed_df = history.export_change_feed(Archive.read(spark, archive_dir))
    assert_same_rows(
        change_feed_df.selectExpr("dataset", "table_name", "fields[3]", "delta"),
        [("game", "abilities", "F1", -1), ("game", "abilities", "F3", 1)],
    )


def test_load_accepts_custom_spec_and_does_not_overwrite_by_default(spark, tmp_path):
    spec = '{"tables": {"Parts": "name"}, "sep": ";"}'
    write_files(
        tmp_path, {"spec.json": spec, "in/shop/Parts.csv": "id;name;\n1;Bo\nlt;\n"}
    )
    command = [
        "load",
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        "--spec",
        f"{tmp_path}/spec.json",
    ]
    assert cli.main(command) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/parts.parquet"), [("shop", 1, "Bolt")]
    )
    report_df = sync.get_load_report_table(spark, f"{tmp_path}/out").read()
    assert_same_rows(report_df, [("shop", "parts", "loaded", 1, [])])
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command)


def test_special_dataset_names_round_trip_and_are_skipped_on_rerun(spark, tmp_path):
    path_safe_names = [
        "_beta",
        ".hidden",
        "x._COPYING_",
        "\u044f" * 45,
        "a%20b c",
        "#" * 200,
    ]
    path_unsafe_names = ["", "..", "a/b", "\u044f" * 200, "sha256-" + "0" * 64]
    names = [*path_safe_names, *path_unsafe_names, "__HIVE_DEFAULT_PARTITION__"]
    contents = {
        path[1:]: (text.rstrip() + "\n").encode()
        for path, text in build_export_files("").items()
    }
    files = list(
        enumerate((name, file_name) for name in names for file_name in contents)
    )
    archive = Archive(
        named(spark, *names),
        table(spark, FILES_SCHEMA, [(file_id, *file, None) for file_id, file in files]),
        create_lines_df(
            spark, {file_id: contents[file_name] for file_id, (_, file_name) in files}
        ),
    )
    folders = str(tmp_path / "in"), str(tmp_path / "out")
    restore_folders(archive, folders[0])
    assert {path.name for path in (tmp_path / "in").iterdir()} > set(path_safe_names)

    assert cli.main(["sync", *folders]) == 0
    expected = [(name, *document) for name in names for document in EXPECTED_DOCUMENTS]
    assert_same_rows(sync.read_ability_documents(spark, folders[1]), expected)
    rerun_df = sync.run_sync(archive.datasets, *folders, SECOND_RUN)
    assert_same_rows(
        rerun_df.select("dataset", "outcome"), [(name, "skipped") for name in names]
    )


def test_sync_reads_exact_bytes_and_does_not_open_skipped_exports(
    spark, tmp_path, monkeypatch
):
    files = (
        build_export_files("quoted", '"a\r\nb"')
        | build_export_files("one_mark")
        | build_export_files("two_marks")
    )
    files["one_mark/Abilities.csv"] = "\ufeff" + ABILITIES
    files["two_marks/Abilities.csv"] = "\ufeff\ufeff" + ABILITIES
    manifest = {
        "dataset=quoted/manifest.json": json.dumps({"source_version": "a\r\nb"})
    }
    folders = write_files(tmp_path / "in", files), write_files(
        tmp_path / "out", manifest
    )

    read_paths = set()
    original_read = FileRanges._read

    def spy_read(ranges: FileRanges, as_lines: bool):
        read_paths.update(row.path for row in ranges.ranges.collect())
        return original_read(ranges, as_lines)

    monkeypatch.setattr(FileRanges, "_read", spy_read)
    report_df = sync.run_sync(
        named(spark, "quoted", "one_mark", "two_marks"), *folders, FIRST_RUN
    )
    outcomes = dict(report_df.select("dataset", "outcome").collect())
    assert outcomes == {
        "quoted": "skipped",
        "one_mark": "synced",
        "two_marks": "failed",
    }
    assert set(files) - read_paths == set(build_export_files("quoted", None))


def test_units_and_abilities_reuse_same_entity_master(spark, tmp_path, monkeypatch):
    steps = ("linked_abilities", "generated_abilities")
    for step in steps:
        monkeypatch.setattr(master, step, Mock(wraps=getattr(master, step)))
    folders = write_files(tmp_path / "in", build_export_files("game")), str(
        tmp_path / "out"
    )
    publishing.sync_all_documents(named(spark, "game"), *folders, FIRST_RUN)

    assert_same_rows(
        sync.read_ability_documents(spark, folders[1]).drop("dataset"),
        EXPECTED_DOCUMENTS,
    )
    schema = "dataset string, id string, ability_ids array<string>"
    units_df = OutputFolder(spark, folders[1]).documents("units", schema)
    assert_same_rows(units_df, [("game", "D1", ["1", "111000001"])])
    assert [getattr(master, step).call_count for step in steps] == [1, 1]


def test_publish_skips_unchanged_preserves_output_on_failure_and_cleans_scratch(
    spark, tmp_path
):
    def list_staged_tables() -> set[Path]:
        return set(
            Path(get_shared_folder(spark).removeprefix("file:")).glob("rulepress-*/*")
        )

    def build_full_export(dataset: str) -> dict[str, str]:
        tables = {
            "Factions": "id|name|link|\nF1|Free Towns||\n",
            "Detachments": "id|faction_id|name|\nT1|F1|Vanguard|\n",
            "Enhancements": "id|name|cost|detachment_id|description|\nE1|Banner|5|T1||\n",
            "Datasheets_keywords": "datasheet_id|keyword|model|is_faction_keyword|\nD1|Foot|||\n",
        }
        return build_export_files(dataset) | {
            f"{dataset}/{name}.csv": text for name, text in tables.items()
        }

    output_dir = tmp_path / "out"
    staged_before = list_staged_tables()
    folders = write_files(
        tmp_path / "in", build_full_export("same") | build_full_export("breaks")
    ), str(output_dir)
    assert cli.main(["publish", *folders]) == 0
    assert list_staged_tables() == staged_before
    unit_paths = {
        path
        for path in read_output_files(output_dir, "breaks")
        if "documents=units" in path.parts
    }

    # Deliberately corrupt the file with invalid UTF-8.
    corrupt_files = {"breaks/Datasheets_wargear.csv": b"\xff"}
    write_files(tmp_path / "in", build_export_files("breaks", "v2") | corrupt_files)
    report_df = publishing.sync_all_documents(
        named(spark, "same", "breaks"), *folders, SECOND_RUN
    )
    assert_same_rows(
        report_df.select("dataset", "kind", "outcome"),
        [("same", kind, "skipped") for kind in publishing.DOCUMENT_KINDS]
        + [
            ("breaks", kind, "published")
            for kind in publishing.DOCUMENT_KINDS
            if kind != "units"
        ]
        + [("breaks", "units", "failed")],
    )
    assert unit_paths and unit_paths <= set(read_output_files(output_dir, "breaks"))
    assert (
        '"v1"'
        in (output_dir / "dataset=breaks" / publishing.PUBLICATION_MANIFEST).read_text()
    )
    unreadable_df = (
        sync.get_load_report_table(spark, str(output_dir))
        .read()
        .filter("status = 'unreadable'")
    )
    assert_same_rows(
        unreadable_df.select("dataset", "table_name"),
        [("breaks", "datasheets_wargear")],
    )
