"""Test record repair on synthetic files, most of which are deliberately malformed."""

from __future__ import annotations

from random import Random

import pytest

from rulepress.operators import records
from rulepress.operators.blocks import BlockedFiles
from rulepress.operators.gathering import gather_blocks
from rulepress.plans.catalog import read_export
from rulepress.plans.quality import quarantine_damaged_records
from tests import brute_force
from tests.odd_tables import LINE_BREAKS
from tests.support import assert_same_rows, create_lines_df

RECORD_COLUMNS = ("file_id", "record_no", "record", "n_lines", "n_pipes")

# (file content, expected width, expected rows). Data loss in the last four cases is intentional.
CASES = [
    ("a|b|\n1|x|\n2|y|\n", 2, [["1", "x"], ["2", "y"]]),
    ("a|b|\n1|foo\nbar|\n2|y|\n", 2, [["1", "foobar"], ["2", "y"]]),
    ("a|b|\n1|\nx|\n", 2, [["1", "x"]]),
    ("a|b|\n1|x\n|\n", 2, [["1", "x"]]),
    ("a|b|\n\n1|x|\n\n\n2|y|\n\n", 2, [["1", "x"], ["2", "y"]]),
    ("a|b\n1|x|\n2|y|\n", 2, [["1", "x"], ["2", "y"]]),
    ("a|b|\r\n1|x|  \r\n", 2, [["1", "x"]]),
    ("a|b|\n1||\n|y|\n", 2, [["1", ""], ["", "y"]]),
    ('a|b|\n1|"6 range|\n', 2, [["1", '"6 range']]),
    ("a|b|\n1|p\fq|\n", 2, [["1", "pq"]]),
    ("a|b|c|\n1|x|y|\n2|z\n", 3, [["1", "x", "y"], ["2", "z", ""]]),
    ("a|b|\n", 2, []),
    ("a|b|\n1|x|p|q|\n2|y|\n", 2, [["1", "x"], ["2", "y"]]),
    ("a|b|\n1|x|\n2|y|\n3|p|q|\n", 3, [["1", "x"], ["3", "p"]]),
    ("a|b|c|\n1|x|\n2|y|z|\n3|p|q|\n", 3, [["1", "x", "2"], ["3", "p", "q"]]),
    ("a|b\n1|x\n2|y\n", 1, [["1", "x2"]]),
]


def generate_random_files(n_files: int, seed: int) -> dict[int, bytes]:
    rng = Random(seed)
    chars = "x\xe9 \x1f\N{EM SPACE}\N{BYTE ORDER MARK}"
    tokens = ["|"] * 8 + ["|\n", "\n"] * 4 + [*chars, *LINE_BREAKS]
    texts = (
        "".join(rng.choices(tokens, k=rng.randrange(150))) + "\n"
        for _ in range(n_files)
    )
    suffixes = [b""] * 19 + [b"\xc3\n"]
    return {
        file_id: text.encode() + rng.choice(suffixes)
        for file_id, text in enumerate(texts)
    }


def test_known_cases(spark):
    lines = create_lines_df(
        spark, {i: raw.encode() for i, (raw, _, _) in enumerate(CASES)}
    )
    widths = records.infer_record_width(lines).select("file_id", "width")
    assert_same_rows(widths, [(i, width) for i, (_, width, _) in enumerate(CASES)])
    assert_same_rows(
        read_export(lines).select("file_id", "record_no", "fields"),
        [
            (i, j, row)
            for i, (_, _, rows) in enumerate(CASES)
            for j, row in enumerate(rows, 1)
        ],
    )


@pytest.mark.parametrize(
    ("block_rows", "fan_in", "step"),
    [(1024, 1024, 1), (1, 1024, 1), (2, 3, 1), (5, 2, 1), (1024, 16, 700)],
)
def test_repair_is_independent_of_block_size_and_tree_depth(
    spark, block_rows, fan_in, step
):
    files = generate_random_files(300, seed=block_rows + fan_in)
    lines = create_lines_df(spark, files, step)
    repaired = records.repair_split_records(lines, block_rows=block_rows, fan_in=fan_in)
    assert_same_rows(
        repaired.select(*RECORD_COLUMNS), brute_force.repair_records(files)
    )


def test_repair_with_header_width(spark, as_if_large):
    files = generate_random_files(300, seed=1)
    lines = create_lines_df(spark, files)
    repaired = records.repair_split_records(
        lines, width=records.header_width(), block_rows=3
    )
    expected = brute_force.repair_records(files, trust_header=True)
    assert_same_rows(repaired.select(*RECORD_COLUMNS), expected)


def test_computes_layouts_and_counts_without_assembling_records(spark):
    files = generate_random_files(300, seed=2)
    parsed = {
        file_id: f
        for file_id, data in files.items()
        if (f := brute_force.parse_file(data))
    }
    lines = create_lines_df(spark, files)
    assert_same_rows(
        records.infer_record_width(lines).join(records.file_headers(lines), "file_id"),
        [
            (file_id, f.header_pipes, f.width, f.n_lines, f.names, bool(f.records))
            for file_id, f in parsed.items()
        ],
    )

    blocked_files = BlockedFiles(lines, block_rows=2)
    layouts = blocked_files.layouts.filter("is_utf8")
    counts = blocked_files.scan(layouts).record_counts()
    assert_same_rows(
        counts.join(layouts.select("file_id", "has_records"), "file_id"),
        [(file_id, len(f.records), bool(f.records)) for file_id, f in parsed.items()],
    )


def test_repairs_file_that_never_resynchronizes(spark):
    """One line with an extra field raises the inferred width, merging the other lines in pairs.

    Record boundaries in each block therefore depend on the parity of the preceding line count.
    """
    data = b"a|b|\n" + b"".join(b"%d|x|\n" % n for n in range(20_001)) + b"wide|x|y|\n"
    repaired = records.repair_split_records(
        create_lines_df(spark, {1: data}), block_rows=101, fan_in=16
    )
    assert_same_rows(
        repaired.select(*RECORD_COLUMNS), brute_force.repair_records({1: data})
    )


def test_recovers_valid_records_with_embedded_line_breaks(spark):
    rng = Random(3)
    rows = [[rng.choice(["", "a b", "7"]) for _ in range(4)] for _ in range(2000)]

    def insert_line_breaks(record: str) -> str:
        return "".join(rng.choice([""] * 30 + LINE_BREAKS) + char for char in record)

    data = "a|b|c|d|\n" + "".join(
        insert_line_breaks("|".join(row) + "|") + "\n" for row in rows
    )
    parsed = read_export(create_lines_df(spark, {1: data.encode()}))
    assert_same_rows(parsed.select("record_no", "fields"), enumerate(rows, 1))


def test_very_wide_records(spark):
    record = b"x|" * 5000
    files = {1: b"\n".join([record, record, record[:3333], record[3333:], b""])}
    repaired = records.repair_split_records(create_lines_df(spark, files))
    assert_same_rows(
        repaired.select(*RECORD_COLUMNS), brute_force.repair_records(files)
    )


@pytest.mark.parametrize("sep", ["%", "\\"])
def test_custom_delimiters(spark, sep):
    files = generate_random_files(100, seed=4)
    lines = create_lines_df(
        spark, {i: data.replace(b"|", sep.encode()) for i, data in files.items()}
    )
    repaired = records.repair_split_records(lines, sep, block_rows=4).select(
        *RECORD_COLUMNS
    )
    expected = brute_force.repair_records(files)
    assert_same_rows(
        repaired, [(*row[:2], row[2].replace("|", sep), *row[3:]) for row in expected]
    )


@pytest.mark.parametrize("sep", ["", "||", "x", "\n"])
def test_rejects_invalid_delimiters(spark, sep):
    with pytest.raises(ValueError, match="delimiter"):
        records.infer_record_width(create_lines_df(spark, {}), sep)


def test_parse_delimited_preserves_raw_fields(spark):
    lines = create_lines_df(spark, {1: "\ufeffa||a|b\n <i>\xe9| ||\n".encode()})
    parsed = records.parse_delimited(records.repair_split_records(lines, width=3))
    assert_same_rows(
        parsed, [(1, 1, ["a", "", "a", "b"], [" <i>\xe9", " ", None, None])]
    )


def test_quarantine_separates_valid_and_malformed_records(spark, tmp_path):
    lines = create_lines_df(spark, {1: b"a|b|\n1|x\n|\n2|\n3|y|\n\n4|p|q|r|\n5|z\n"})
    valid_path = str(tmp_path / "sound")
    quarantined = quarantine_damaged_records(
        lines, valid_path, str(tmp_path / "damaged")
    )
    assert_same_rows(spark.read.parquet(valid_path), [(1, 1, "1|x|")])
    assert_same_rows(
        quarantined.select("record", "reason"),
        [("2|3|y|", "merged"), ("4|p|q|r|", "extra_fields"), ("5|z", "incomplete")],
    )


def test_sparse_line_numbers_do_not_inflate_block_count(spark):
    files = {1: b"a|\n" * 25_000}
    dense, sparse = (
        gather_blocks(create_lines_df(spark, files, step), 1024) for step in (1, 10**6)
    )
    assert sparse.count() <= dense.count() + 2 < 30
    assert "".join(row.text for row in sparse.collect()).encode() == files[1]


def test_plan_splits_each_block_only_once(spark):
    repaired = records.repair_split_records(
        create_lines_df(spark, {1: b"a|\n1|\n2|\n"}), block_rows=1
    )
    plan = repaired._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate posexplode(regexp_extract_all") == 1
