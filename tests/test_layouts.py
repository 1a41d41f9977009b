"""Tests for per-dataset layouts. All files are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

from datetime import datetime

from rulepress import cli
from rulepress.plans.layouts import LAYOUT_SCHEMA, LayoutRegistry, load_layouts
from rulepress.sources.archive import FILES_SCHEMA, Archive
from tests.support import assert_same_rows, create_lines_df, table, write_files

DOWNLOADS = [
    ("shop", "Parts.csv", b"no|records|\n \x1c\n"),
    ("shop", "Parts.csv", b"not|text|\n\xff|1|\n"),
    ("shop", "Parts.csv", b"id||name|id|\r1|x|Nut|2|\n"),
    ("shop", "Parts.csv", b"name|added||id|\n<b>Bo\nlt</b>|a|y|007|\nBolt|a|y|007|\n"),
    ("yard", "Parts.csv", b"Id|size|\n1|9|\n"),
    ("yard", "Parts.csv", b"id|size|\n1|9|\n"),
    ("yard", "Notes.csv", b"text|\nfine|\n"),
    ("yard", "Notes.csv", b""),
    ("yard", "Never.csv", b"header|\n"),
    ("yard", "Last_update.csv", b"last_update|\nv1|\n"),
    ("yard", "readme.txt", b"a|\nb|\n"),
    ("unlisted", "Parts.csv", b"id|\n1|\n"),
]


def test_infers_dataset_layout_from_first_download_with_records(spark, tmp_path):
    files = [
        (file_id, *file[:2], datetime(2025, 1, 1))
        for file_id, file in enumerate(DOWNLOADS)
    ]
    archive = Archive(
        table(spark, "dataset string", [("shop",), ("yard",)]),
        table(spark, FILES_SCHEMA, files),
        create_lines_df(
            spark, {file_id: file[2] for file_id, file in enumerate(DOWNLOADS)}
        ),
    )
    registry = LayoutRegistry(spark, str(tmp_path))
    registry.write(table(spark, LAYOUT_SCHEMA, [("shop", "Declared.csv", ["id"])]))
    registry.learn(archive)

    bolt_fields = (3, "loaded", ["id", "", "name"], [], ["007", "y", "Bolt"])
    assert_same_rows(
        load_layouts(archive, registry.read(), str(tmp_path)).records_and_failures(),
        [
            ("shop", "Parts.csv", 1, *bolt_fields),
            ("shop", "Parts.csv", 2, *bolt_fields),
            ("shop", "Declared.csv", 0, None, "missing", ["id"], [], None),
            ("yard", "Parts.csv", 0, 5, "bad_schema", ["Id", "size"], ["Id"], None),
            ("yard", "Notes.csv", 0, 7, "empty", ["text"], [], None),
        ],
    )


def test_subsequent_load_preserves_registered_layouts_and_registers_new_tables(
    spark, tmp_path
):
    root = write_files(tmp_path / "in", {"shop/Parts.csv": "id|name|\n1|Nut|\n"})
    command = ["load-layouts", root, str(tmp_path / "out")]
    assert cli.main(command) == 0
    new_files = {
        "shop/Parts.csv": "name|size|id|\nBolt|9|2|\n",
        "yard/Parts.csv": "size|\n7|\n",
    }
    write_files(tmp_path / "in", new_files)
    assert cli.main(command) == 0
    first_path, second_path = map(
        str, sorted(tmp_path.glob("out/load-*/records.parquet"))
    )
    assert_same_rows(
        spark.read.parquet(first_path), [("shop", "Parts.csv", 1, ["1", "Nut"])]
    )
    assert_same_rows(
        spark.read.parquet(second_path),
        [("shop", "Parts.csv", 1, ["2", "Bolt"]), ("yard", "Parts.csv", 1, ["7"])],
    )
