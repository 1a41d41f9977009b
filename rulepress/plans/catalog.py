"""Validate downloaded files against their declared table schemas and load the valid ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    lit,
    size,
    transform,
    when,
)

from rulepress.functions.arrays import empty_string_array, or_empty
from rulepress.functions.delimited import select_fields, split_fields
from rulepress.functions.text import scrub, scrub_columns
from rulepress.operators.blocks import BlockedFiles, ScannedBlocks
from rulepress.operators.records import parse_delimited, repair_split_records
from rulepress.operators.sizing import stage_with_size
from rulepress.session import run_concurrently
from rulepress.sources.archive import Archive
from rulepress.sources.folders import LandingArchive, read_blocks
from rulepress.sources.tables import table_path
from rulepress.spec import RULE_EXPORT, ExportSpec
from rulepress.storage.scratch import stage, store

LOADED = "loaded"

_FILE_COLUMNS = ("file_id", "dataset", "table_name", "fetched_at")
NEEDED_TO_LOAD = ("positions", "width", "extent")

# Staging all records once is faster than parsing per table, but writes another copy of the text.
# Above this size, the copy is skipped to save scratch space.
MAX_COPIED_BYTES = 4 << 30


def read_export(lines: DataFrame, sep: str = "|") -> DataFrame:
    """Parse files of any schema into repaired, cleaned ``(file_id, record_no, names, fields)``."""
    parsed = parse_delimited(repair_split_records(lines, sep), sep)
    return parsed.withColumn("fields", scrub_array("fields"))


def read_export_file(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Read one file of any schema and size into cleaned string columns named by its header."""
    files = BlockedFiles(read_blocks(spark, path), sep)
    layout = files.layouts.first()
    if layout is None or not layout.is_utf8:
        raise ValueError(f"{path} is empty or not valid UTF-8")
    fields = split_fields(col("record"), sep).alias("fields")
    records = files.scan(files.layouts.select("file_id", "width", "extent")).records()
    return scrub_columns(records.select(fields).select(*named_fields(layout.names)))


def named_fields(names: Sequence[str]) -> list[Column]:
    """Expand the ``fields`` array into named columns, keeping the first of any duplicate name."""
    return [
        get("fields", names.index(name)).alias(name) for name in dict.fromkeys(names)
    ]


def scrub_array(array_col: str) -> Column:
    """Clean every element of the given array column."""
    return transform(array_col, lambda value: scrub(value))


@dataclass(frozen=True)
class Catalog:
    """The records of loaded files, with all tables in a single DataFrame.

    ``raw`` has ``dataset``, ``table_name``, ``record_no``, any other file metadata, and
    ``fields``, the raw values of the declared columns. Each view below cleans them as its last
    step, so only the columns a job reads are cleaned. ``is_by_table`` indicates that the data is
    partitioned by table, so reading one table does not scan the others.
    """

    raw: DataFrame
    spec: ExportSpec
    is_by_table: bool = False

    def __getitem__(self, name: str) -> DataFrame:
        """Return one table with its declared columns."""
        columns = self.spec.table(name).columns
        metadata_cols = (
            column
            for column in self.raw.columns
            if column not in ("table_name", "fields")
        )
        table = self.raw.filter(col("table_name") == name).select(
            *metadata_cols, *named_fields(columns)
        )
        return scrub_columns(table, columns)

    def records(self) -> DataFrame:
        """Return all records, with cleaned values in the ``fields`` array."""
        return self.raw.withColumn("fields", scrub_array("fields"))

    def cells(self) -> DataFrame:
        """Unpivot the declared columns into ``column_name``, ``raw_value`` and ``value``."""
        names = self.spec.columns_of(col("table_name")).alias("column_name")
        pairs = inline(arrays_zip(names, col("fields").alias("raw_value")))
        cells = self.raw.select("dataset", "table_name", pairs)
        return cells.withColumn("value", scrub("raw_value"))

    def only(self, *names: str) -> Catalog:
        """Filter the catalog to the given tables. Files of other tables are not parsed."""
        raw = self.raw.filter(col("table_name").isin(*names))
        return replace(self, raw=raw, spec=self.spec.only(*names))

    def staged(self) -> Catalog:
        """Stage the catalog partitioned by table, for jobs that read several tables or re-read one."""
        return replace(self, raw=stage(self.raw, "table_name"), is_by_table=True)


def validate_files(
    files: DataFrame, blocks: BlockedFiles, required_cols: Column
) -> tuple[DataFrame, int]:
    """Stage ``files`` with ``status``, ``missing_columns`` and the ``NEEDED_TO_LOAD`` columns.

    ``required_cols`` gives, for each file, the array of column names its header must contain.
    Returns the staged DataFrame and its in-memory size in bytes.
    """
    missing_cols = array_except(required_cols, "names")
    status = (
        when(~col("is_utf8"), "unreadable")
        .when(~coalesce("has_records", lit(False)), "empty")
        .when(size(missing_cols) > 0, "bad_schema")
        .otherwise(LOADED)
    )
    reported_missing = when(status == "bad_schema", missing_cols).otherwise(
        empty_string_array()
    )
    positions = transform(required_cols, lambda name: array_position("names", name) - 1)
    return stage_with_size(
        files.join(blocks.layouts, "file_id", "left").select(
            *files.columns,
            status.alias("status"),
            reported_missing.alias("missing_columns"),
            positions.cast("array<int>").alias("positions"),
            "width",
            "extent",
        )
    )


class CheckedFiles:
    """The downloads of listed datasets and declared tables, each with a validation status.

    ``files`` adds ``table_name``, ``status`` and ``missing_columns`` to the archive's columns.
    The status is ``unreadable`` (not UTF-8), ``empty`` (no records), ``bad_schema`` (a declared
    column is not in the header) or ``loaded``. An invalid file never affects other files.

    If ``tables_to_load`` is given, other tables are validated and counted but excluded from the
    catalog.
    """

    def __init__(
        self,
        archive: Archive,
        spec: ExportSpec = RULE_EXPORT,
        tables_to_load: Sequence[str] = (),
    ):
        self.spec = spec
        self._to_load = tables_to_load
        self.datasets = archive.datasets
        archive = archive.named(*spec.file_names).trimmed()
        declared_files = archive.files.withColumn(
            "table_name", spec.table_of(col("file_name"))
        )
        self._blocks = _get_table_blocks(archive, spec, tables_to_load)

        columns = spec.columns_of(col("table_name"))
        self._layouts, self._layout_bytes = validate_files(
            declared_files, self._blocks, columns
        )
        self.files = self._layouts.drop(*NEEDED_TO_LOAD)

    def loaded(self) -> DataFrame:
        """Return ``(file_id, dataset, table_name, fetched_at)`` for each valid file."""
        return self.files.filter(col("status") == LOADED).select(*_FILE_COLUMNS)

    def catalog(self, files: DataFrame | None = None) -> Catalog:
        """Load all valid files, or a subset of :meth:`loaded` whose columns are passed through."""
        if files is None:
            scanned = self._all_scanned
            metadata_cols = _FILE_COLUMNS
        else:
            layouts = files.join(
                self._layouts.select("file_id", *NEEDED_TO_LOAD), "file_id"
            )
            scanned = self._blocks.scan(layouts)
            metadata_cols = files.columns
        fields = select_fields(col("record"), col("positions"), self.spec.sep).alias(
            "fields"
        )
        raw = scanned.records().select(*metadata_cols, "record_no", fields)
        catalog = Catalog(raw, self.spec, is_by_table=bool(self._blocks.stored_by))
        return catalog.only(*self._to_load) if self._to_load else catalog

    def report(self) -> DataFrame:
        """Return the status of each listed dataset and declared table; ``missing`` if no file.

        Intended for an archive with one download per file, such as :meth:`Archive.current`.
        """
        expected = self.datasets.select(
            "dataset", explode(lit(self.spec.names)).alias("table_name")
        )
        actual = self.files.join(self._all_scanned.record_counts(), "file_id", "left")
        return expected.join(actual, ["dataset", "table_name"], "left").select(
            "dataset",
            "table_name",
            "file_id",
            coalesce("status", lit("missing")).alias("status"),
            coalesce("n_records", lit(0)).alias("n_rows"),
            or_empty("missing_columns"),
        )

    def datasets_with(self, *tables: str, undamaged: Sequence[str] = ()) -> DataFrame:
        """Return the datasets in which all of the given tables load successfully.

        The ``undamaged`` tables may be missing or empty, but not ``unreadable`` or ``bad_schema``.
        """
        table = col("table_name")
        status = col("status")
        is_loaded = table.isin(*tables) & (status == LOADED)
        is_malformed = table.isin(list(undamaged)) & status.isin(
            "unreadable", "bad_schema"
        )
        n_loaded = size(collect_set(when(is_loaded, table)))
        is_ready = ((n_loaded == len(tables)) & ~bool_or(is_malformed)).alias(
            "is_ready"
        )
        return (
            self.files.groupBy("dataset")
            .agg(is_ready)
            .filter("is_ready")
            .select("dataset")
        )

    @cached_property
    def _all_scanned(self) -> ScannedBlocks:
        valid_files = self._layouts.filter(col("status") == LOADED)
        return self._blocks.scan(
            valid_files.select(*_FILE_COLUMNS, *NEEDED_TO_LOAD), self._layout_bytes
        )


def _get_table_blocks(
    archive: Archive, spec: ExportSpec, tables_to_load: Sequence[str]
) -> BlockedFiles:
    """Split the archive's text into blocks.

    A landing archive retains text only for ``tables_to_load``. If all tables are loaded and it
    exceeds ``MAX_COPIED_BYTES``, its blocks are partitioned by table.
    """
    text = archive.text()
    table = spec.table_of(col("file_name"))
    is_landing = isinstance(archive, LandingArchive)
    if is_landing and tables_to_load:
        return BlockedFiles(text, spec.sep, keeps_text=table.isin(*tables_to_load))
    if not is_landing or archive.ranges.n_bytes <= MAX_COPIED_BYTES:
        return BlockedFiles(text, spec.sep)
    return BlockedFiles(
        text.withColumn("table_name", table), spec.sep, stored_by=["table_name"]
    )


def load_current_catalog(archive: Archive, spec: ExportSpec = RULE_EXPORT) -> Catalog:
    """Load the declared tables from each dataset's current files, skipping invalid files."""
    return CheckedFiles(archive.current(), spec).catalog()


def load_report(archive: Archive, spec: ExportSpec = RULE_EXPORT) -> DataFrame:
    """Report the load status of the current file for every dataset and declared table."""
    return CheckedFiles(archive.current(), spec).report()


def store_catalog(
    catalog: Catalog, folder: str, mode: str = "errorifexists"
) -> dict[str, DataFrame]:
    """Write each cleaned table under ``folder`` and register a temp view with its name.

    A large landing archive is written directly from its blocks, with no intermediate copy.
    """
    partitioned = catalog if catalog.is_by_table else catalog.staged()

    def write_table(name: str) -> DataFrame:
        df = partitioned[name].drop("file_id", "fetched_at")
        table = store(df, table_path(folder, name), mode=mode)
        table.createOrReplaceTempView(name)
        return table

    writes = (partial(write_table, name) for name in catalog.spec.names)
    return dict(
        zip(catalog.spec.names, run_concurrently(catalog.raw.sparkSession, *writes))
    )


def open_catalog(
    spark: SparkSession, folder: str, spec: ExportSpec = RULE_EXPORT
) -> dict[str, DataFrame]:
    """Read the tables written by :func:`store_catalog`, so multiple jobs can reuse one load."""
    return {name: spark.read.parquet(table_path(folder, name)) for name in spec.names}
