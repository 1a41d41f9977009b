"""Tests for archiving landed files. All files are synthetic, and some are deliberately binary."""

from __future__ import annotations

from datetime import datetime
from hashlib import sha256
from pathlib import Path

from rulepress.plans.archiving import archive_landed_files, list_archived_files
from rulepress.sources.folders import LandingFolder
from tests.support import assert_same_rows, create_lines_df, write_files

RUN_TIMESTAMPS = [datetime(2026, 1, day) for day in (1, 2, 3)]


def land_and_archive(
    spark, base_dir: Path, run_index: int, files: dict[str, bytes], **options
) -> None:
    root = write_files(base_dir / f"landing-{run_index}", files)
    landed = LandingFolder(spark, root, **options).archive()
    archive_landed_files(landed, str(base_dir / "archive"), RUN_TIMESTAMPS[run_index])


def copies(run_index: int, files: dict[str, bytes]) -> list[tuple]:
    return [
        (
            *path.split("/"),
            RUN_TIMESTAMPS[run_index],
            len(data),
            sha256(data).hexdigest(),
        )
        for path, data in files.items()
    ]


def test_preserves_bytes_and_rearchives_only_changed_files(spark, tmp_path):
    unchanged = {
        "game/empty": b"",
        "game/raw": b"\xef\xbb\xbfa\r\n\xff\r",
        "game/long": b"12|\n" * 900,
    }
    before = {
        "game/end": b"a\nb",
        "game/order": b"a\nb\n",
        "game/blank": b"",
        "game/gone": b"x\n",
    }
    after = {
        "game/end": b"a\nb\n",
        "game/order": b"b\na\n",
        "game/blank": b"\n",
        "new/end": b"a",
    }
    reverted = {"game/order": before["game/order"], "game/blank": b""}

    land_and_archive(spark, tmp_path, 0, unchanged | before)
    initial_parts = {
        path: path.read_bytes() for path in (tmp_path / "archive").rglob("part-*")
    }
    land_and_archive(spark, tmp_path, 1, unchanged | after, block_bytes=7)
    for _ in range(2):
        land_and_archive(spark, tmp_path, 2, unchanged | after | reverted)

    expected = copies(0, unchanged | before) + copies(1, after) + copies(2, reverted)
    assert_same_rows(list_archived_files(spark, str(tmp_path / "archive")), expected)
    assert (
        initial_parts
        and {path: path.read_bytes() for path in initial_parts} == initial_parts
    )


def test_treats_parts_as_one_file_and_ignores_interrupted_run_output(spark, tmp_path):
    orphaned_lines_df = create_lines_df(spark, {1: b"of a run that stopped\n"})
    orphaned_lines_df.write.parquet(str(tmp_path / "archive" / "export_lines.parquet"))
    single_file = {"game/Long.csv": b"a\nbb\nccc\n"}
    part_files = {"game/Long.csv/part-2": b"a\nbb\n", "game/Long.csv/part-10": b"ccc\n"}
    land_and_archive(spark, tmp_path, 0, single_file)
    land_and_archive(spark, tmp_path, 1, part_files)
    assert_same_rows(
        list_archived_files(spark, str(tmp_path / "archive")), copies(0, single_file)
    )
