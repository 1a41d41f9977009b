"""Tests for landing folders, catalog loading and JSON output. All files are synthetic."""

from __future__ import annotations

import json
import re
from random import Random

import pytest
from pyspark.sql.functions import length

from rulepress.plans import catalog
from rulepress.sources import documents as sink
from rulepress.sources.archive import FILES_SCHEMA, Archive
from rulepress.sources.documents import (
    OutputFolder,
    read_json_documents,
    write_json_documents,
)
from rulepress.sources.folders import LandingFolder, restore_folders
from rulepress.spec import ExportSpec
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_lines_df,
    settings,
    table,
    write_files,
)

SPEC = ExportSpec.of({"Parts": "id Name", "Notes": "text"}, sep=";")


def test_restore_preserves_bytes_and_splits_large_files_into_parts(spark, tmp_path):
    names = {
        1: ("plain", "empty.csv"),
        2: ("_a b+c/%20*", ".odd"),
        3: ("plain", "long.csv"),
    }
    contents = {
        1: b"",
        2: b"not utf-8 \xff\n\n",
        3: b"".join(b"%d|\n" % n for n in range(30_000)),
    }
    files_df = table(
        spark, FILES_SCHEMA, [(file_id, *name, None) for file_id, name in names.items()]
    )
    archive = Archive(
        files_df.select("dataset"), files_df, create_lines_df(spark, contents, step=7)
    )
    restore_folders(archive, str(tmp_path))

    assert len(list((tmp_path / "plain" / "long.csv").iterdir())) > 1
    landed = LandingFolder(spark, str(tmp_path)).archive()
    bytes_by_id = brute_force.assemble_file_bytes(landed.lines.collect())
    file_rows = landed.files.select("file_id", "dataset", "file_name").collect()
    actual = {
        (dataset, name): bytes_by_id.get(file_id, b"")
        for file_id, dataset, name in file_rows
    }
    assert actual == {names[file_id]: contents[file_id] for file_id in names}


def test_preserves_record_order_across_input_splits(spark, tmp_path):
    body = "".join(f"{n}|first\r\nsecond|\r\n" for n in range(5000))
    root = write_files(
        tmp_path / "in put", {"game/Long.csv": "\ufeffid|text|\r\n" + body}
    )
    landed = LandingFolder(spark, root, block_bytes=301).archive()
    expected = [(n + 1, ["id", "text"], [str(n), "firstsecond"]) for n in range(5000)]
    assert landed.ranges.ranges.count() > 2
    for text_df in (landed.text(), landed.lines):
        assert_same_rows(catalog.read_export(text_df).drop("file_id"), expected)


@pytest.mark.parametrize("block_bytes", [1, 3])
def test_preserves_bytes_across_range_boundaries(spark, tmp_path, block_bytes):
    rng = Random(block_bytes)
    chunks = [
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"x",
        b"\xff",
        "\ufeff".encode(),
        b"long" * 200,
    ]
    files = {f"{n}": b"".join(rng.choices(chunks, k=n)) + b"\n" for n in range(60)}
    files |= {"blank": b"\n" * 1000, "unended": b"a\nb"}
    write_files(tmp_path / "game", files)
    landed = LandingFolder(spark, str(tmp_path), block_bytes=block_bytes).archive()
    bytes_by_id = brute_force.assemble_file_bytes(landed.lines.collect())
    actual = {
        file.file_name: bytes_by_id[file.file_id] for file in landed.files.collect()
    }
    assert actual == files | {"unended": b"a\nb\n"}


def test_preserves_line_order_when_splits_share_a_partition(spark, tmp_path):
    write_files(
        tmp_path, {"Long.csv": "id|\n" + "".join(f"{n}\nx|\n" for n in range(5000))}
    )
    conf = {
        "spark.sql.files.maxPartitionBytes": "100",
        "spark.sql.files.maxPartitionNum": "1",
    }
    with settings(spark, conf):
        actual_df = catalog.read_export_file(spark, str(tmp_path / "Long.csv"))
        assert_same_rows(actual_df, [(f"{n}x",) for n in range(5000)])


def test_raises_on_file_id_collision(spark, tmp_path):
    root = write_files(tmp_path, {"game/A.csv": "", "game/B.csv": ""})
    with pytest.raises(Exception, match="game/A.csv and game/B.csv share an id"):
        LandingFolder(spark, root, file_id=length).archive()


def test_read_export_file_infers_column_names_from_header(spark, tmp_path):
    valid_csv = "id|a.b|id|\n007|<b>x\ny</b>|8|\n2|"
    write_files(
        tmp_path, {"any.csv": valid_csv, "bad.csv": b"id|\n\xff|", "none.csv": ""}
    )
    actual_df = catalog.read_export_file(spark, str(tmp_path / "any.csv"))
    assert actual_df.dtypes == [("id", "string"), ("a.b", "string")]
    assert_same_rows(actual_df, [("007", "xy"), ("2", "")])
    for name in ("bad.csv", "none.csv", "*.csv"):
        with pytest.raises(ValueError, match=r"\.csv"):
            catalog.read_export_file(spark, str(tmp_path / name))


def test_reports_invalid_files_and_loads_valid_files(spark, tmp_path):
    root = write_files(
        tmp_path / "in",
        {
            "good/Parts.csv": "extra;Name;id;id;\nx;<b>Bo\nlt</b>;007;8;\n",
            "good/Notes.csv": "text;\n&amp;amp;;\n",
            "good/old/Notes.csv": "text;\nnested, so not an export;\n",
            "bad/Parts.csv": "id;name;\n1;wrong case;\n",
            "bad/Notes.csv": b"text;\nfine;\n\xff;\n",
            "thin/Parts.csv": "id;Name;\n\n",
            "thin/Notes.csv": "",
            "stray.txt": "not in any dataset",
            "unlisted/Notes.csv": "text;\nignored;\n",
        },
    )
    datasets_df = table(spark, "dataset string", zip(["good", "bad", "thin", "absent"]))
    checked_files = catalog.CheckedFiles(
        LandingFolder(spark, root).archive(datasets_df), SPEC
    )
    assert_same_rows(
        checked_files.report().drop("file_id"),
        [
            ("good", "parts", "loaded", 1, []),
            ("good", "notes", "loaded", 1, []),
            ("bad", "parts", "bad_schema", 0, ["Name"]),
            ("bad", "notes", "unreadable", 0, []),
            ("thin", "parts", "empty", 0, []),
            ("thin", "notes", "empty", 0, []),
            ("absent", "parts", "missing", 0, []),
            ("absent", "notes", "missing", 0, []),
        ],
    )

    catalog.store_catalog(checked_files.catalog(), str(tmp_path / "out"))
    reopened_catalog = catalog.open_catalog(spark, str(tmp_path / "out"), SPEC)
    for parts_df in (spark.table("parts"), reopened_catalog["parts"]):
        assert parts_df.columns == ["dataset", "record_no", "id", "Name"]
        assert_same_rows(parts_df, [("good", 1, "007", "Bolt")])


def test_stores_large_tables_with_partition_pruning_and_no_staging(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(catalog, "MAX_COPIED_BYTES", 0)
    parts_csv = "id;Name;\n" + "".join(f"{n};split\nname;\n" for n in range(300))
    files = {"game/Parts.csv": parts_csv, "game/Notes.csv": "text;\nnote;\n"}
    landed = LandingFolder(
        spark, write_files(tmp_path / "in", files), block_bytes=101
    ).archive()
    loaded_catalog = catalog.CheckedFiles(landed, SPEC).catalog()

    plan = loaded_catalog["parts"]._jdf.queryExecution().sparkPlan().toString()
    text_scans = [
        line for line in plan.splitlines() if "FileScan" in line and "text#" in line
    ]
    assert text_scans
    assert all(
        re.search(r"PartitionFilters: \[[^]]*= parts", scan) for scan in text_scans
    )

    monkeypatch.setattr(
        catalog, "stage", lambda *_: pytest.fail("the records were copied")
    )
    stored_catalog = catalog.store_catalog(loaded_catalog, str(tmp_path / "out"))
    assert_same_rows(
        stored_catalog["parts"],
        [("game", n + 1, str(n), "splitname") for n in range(300)],
    )
    assert_same_rows(stored_catalog["notes"], [("game", 1, "note")])


def test_json_writer_preserves_nulls_and_key_order_and_overwrites_output(
    spark, tmp_path
):
    schema = "z string, a array<string>"
    write_json_documents(table(spark, schema, [("old", [])] * 5), str(tmp_path))
    documents_df = table(
        spark, schema, [(None, ["007", ' "\xe9\n\N{LINE SEPARATOR}']), ("", None)]
    )
    assert write_json_documents(documents_df, str(tmp_path)) == 2
    assert_same_rows(read_json_documents(spark, str(tmp_path), schema), documents_df)
    lines = [
        line
        for part in tmp_path.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    assert [list(json.loads(line)) for line in lines] == [["z", "a"]] * 2


def test_json_writer_rejects_directory_with_unrelated_files(spark, tmp_path):
    write_files(tmp_path, {"notes.txt": "keep me"})
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_json_documents(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_publish_overwrites_only_selected_datasets_even_when_empty(spark, tmp_path):
    schema = "dataset string, id string"
    output = OutputFolder(spark, str(tmp_path))
    assert output.documents("units", schema).count() == 0
    initial_df = table(
        spark, schema, [("01", "old"), ("emptied", "old"), ("kept", "old")]
    )
    output.publish("units", initial_df, initial_df)
    output.publish("factions", initial_df, initial_df)

    updated_df = table(spark, schema, [("01", "new"), ("kept", "not asked for")])
    counts_df = output.publish(
        "units", updated_df, initial_df.filter("dataset != 'kept'")
    )
    assert_same_rows(counts_df, [("01", 1), ("emptied", 0)])
    assert_same_rows(
        output.documents("units", schema), [("01", "new"), ("kept", "old")]
    )
    assert_same_rows(output.documents("factions", schema), initial_df)


def test_only_large_datasets_use_per_partition_commit(spark, tmp_path, monkeypatch):
    committed = set()
    original_replacing = sink._replacing

    def track_committed_datasets(df, kind: str):
        committed.update(row.dataset for row in df.collect())
        return original_replacing(df, kind)

    monkeypatch.setattr(sink, "_replacing", track_committed_datasets)
    monkeypatch.setattr(sink, "MAX_DOCUMENTS_IN_ONE_FILE", 2, raising=False)
    schema = "dataset string, id string, path string"
    output = OutputFolder(spark, str(tmp_path))

    def publish_and_verify(**sizes: int) -> None:
        rows = [
            (name, str(n), None)
            for name, size in sizes.items()
            for n in range(size, 0, -1)
        ]
        committed.clear()
        duplicated_datasets_df = table(spark, "dataset string", zip([*sizes, *sizes]))
        output.publish("units", table(spark, schema, rows), duplicated_datasets_df)
        assert_same_rows(output.documents("units", schema), rows)

    publish_and_verify(small=1, emptied=2, grows=1, shrinks=5, vanishes=5)
    assert committed == {"shrinks", "vanishes"}
    publish_and_verify(small=2, emptied=0, grows=5, shrinks=1, vanishes=0)
    assert committed == {"grows", "shrinks", "vanishes"}
    contents = [
        part.read_text()
        for part in (tmp_path / "dataset=small/documents=units").iterdir()
    ]
    assert contents == ['{"id":"1","path":null}\n{"id":"2","path":null}\n']


def test_executors_discover_published_documents_and_reject_truncated_json(
    spark, tmp_path
):
    schema = "dataset string, id string"
    rows = [(name, "007") for name in ("a+b c", "100%", "a%20b", "x/y=z", "\u044f", "")]
    output = OutputFolder(spark, str(tmp_path / "out"))
    assert output.documents("units", schema).count() == 0
    output.publish("units", table(spark, schema, rows), table(spark, schema, rows))
    actual_df = output.documents("units", schema)
    assert_same_rows(actual_df, rows)
    assert not [path for path in actual_df.inputFiles() if "documents=units" in path]

    # Simulate a truncated file left by an interrupted write.
    write_files(
        tmp_path / "out", {"dataset=torn/documents=units/part-1.json": '{"id": "1'}
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        output.documents("units", schema).collect()


def test_inventory_counts_documents_and_array_elements(spark, tmp_path):
    schema = "dataset string, id string, tags array<string>, parts array<struct<ids: array<int>>>"
    rows = [("", "[1, 2]", ["a", None], [([1, 2, 3],)]), ("", "x", None, [])]
    datasets_df = table(spark, "dataset string", zip(["", "emptied", "never"]))
    output = OutputFolder(spark, str(tmp_path))
    output.publish(
        "units", table(spark, schema, rows), datasets_df.filter("dataset != 'never'")
    )
    counts_df = output.inventory(datasets_df, ["units", "factions"])
    assert_same_rows(counts_df, [("", "units", 2, 3), ("emptied", "units", 0, 0)])
