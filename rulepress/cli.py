"""Turn pipe-delimited rule exports into clean tables and JSON documents."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

from rulepress import queries
from rulepress.plans import archiving, catalog, layouts, publishing, sync
from rulepress.session import build_session
from rulepress.sources.folders import LandingFolder
from rulepress.spec import RULE_EXPORT, ExportSpec
from rulepress.storage.scratch import scratch_scope

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if any dataset failed, otherwise 0."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rulepress").setLevel(logging.INFO)
    if arguments.command is _list_queries:
        return _list_queries(arguments)
    with scratch_scope(build_session()):
        return arguments.command(arguments)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rulepress", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable[[Namespace], int]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    def add_folder_command(
        name: str, command: Callable[[Namespace], int]
    ) -> ArgumentParser:
        subparser = add_command(name, command)
        subparser.add_argument(
            "input", help="holds one folder of export files per dataset"
        )
        subparser.add_argument("output", help="receives the results")
        subparser.add_argument(
            "--dataset",
            action="append",
            help="may be repeated; by default every folder of input",
        )
        return subparser

    def add_table_command(
        name: str, command: Callable[[Namespace], int]
    ) -> ArgumentParser:
        subparser = add_folder_command(name, command)
        subparser.add_argument(
            "--spec",
            type=lambda path: ExportSpec.from_json(Path(path).read_text()),
            default=RULE_EXPORT,
            help="a JSON file that declares the tables and the delimiter of these datasets",
        )
        return subparser

    add_table_command("sync", _sync)
    add_table_command("convert", _convert)
    publish_parser = add_table_command("publish", _publish)
    publish_parser.add_argument(
        "--force", action="store_true", help="publish unchanged datasets too"
    )
    load_parser = add_table_command("load", _load)
    load_parser.add_argument(
        "--replace", action="store_true", help="replace an earlier load's tables"
    )
    add_table_command("load-layouts", _load_layouts)
    add_folder_command("archive", _archive)

    add_command("list", _list_queries)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=queries.available(), metavar="name")
    query_parser.add_argument("data_dir", help="holds the Parquet tables")
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def _sync(arguments: Namespace) -> int:
    """Refresh the ability documents of the datasets whose source version has changed."""
    return _show_outcomes(
        sync.run_sync(
            *_get_datasets_and_paths(arguments), datetime.now(), arguments.spec
        )
    )


def _convert(arguments: Namespace) -> int:
    """Rewrite every dataset's linked catalog abilities, without a version check."""
    return _show_outcomes(
        sync.convert_datasets(*_get_datasets_and_paths(arguments), arguments.spec)
    )


def _publish(arguments: Namespace) -> int:
    """Refresh all six kinds of documents of the datasets whose source version has changed."""
    options = datetime.now(), arguments.spec, arguments.force
    return _show_outcomes(
        publishing.sync_all_documents(*_get_datasets_and_paths(arguments), *options)
    )


def _load(arguments: Namespace) -> int:
    """Store the declared tables of every dataset as cleaned Parquet, and list what did not load."""
    spark, spec = build_session(), arguments.spec
    landing = LandingFolder(spark, arguments.input)
    checked_files = catalog.CheckedFiles(
        landing.archive(_discover_datasets(arguments), spec.file_names), spec
    )
    mode = "overwrite" if arguments.replace else "errorifexists"
    catalog.store_catalog(checked_files.catalog(), arguments.output, mode)
    report = checked_files.report().drop("file_id")
    sync.get_load_report_table(spark, arguments.output).write(report)
    return _show_problems(report)


def _load_layouts(arguments: Namespace) -> int:
    """Load every dataset with its own tables and columns, as its files first had them."""
    spark, spec = build_session(), arguments.spec
    landed_files = LandingFolder(spark, arguments.input).archive(
        _discover_datasets(arguments)
    )
    registry = layouts.LayoutRegistry(spark, arguments.output)
    registry.learn(landed_files, spec)
    selected_layouts = registry.read().join(
        landed_files.datasets, "dataset", "left_semi"
    )
    output_dir = f"{arguments.output}/load-{datetime.now():%Y%m%d-%H%M%S}"
    result = layouts.load_layouts(landed_files, selected_layouts, output_dir, spec.sep)
    print(f"Stored the records and the report in {output_dir}")
    return _show_problems(result.report.drop("file_id", "column_names"))


def _archive(arguments: Namespace) -> int:
    """Add the new and changed files to an archive of downloads, which the queries can read."""
    landed_files = LandingFolder(build_session(), arguments.input).archive(
        _discover_datasets(arguments)
    )
    archiving.archive_landed_files(landed_files, arguments.output, datetime.now())
    return 0


def _list_queries(_: Namespace) -> int:
    """List the queries."""
    for name, query in queries.available().items():
        print(f"{name:32}{query.__doc__}")
    return 0


def _run_query(arguments: Namespace) -> int:
    """Run one query on a folder of Parquet tables."""
    result = queries.available()[arguments.name](build_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(MAX_DISPLAY_ROWS)
    return 0


def _discover_datasets(arguments: Namespace) -> DataFrame:
    spark = build_session()
    if arguments.dataset:
        return spark.createDataFrame(zip(set(arguments.dataset)), "dataset string")
    return LandingFolder(spark, arguments.input).datasets()


def _get_datasets_and_paths(arguments: Namespace) -> tuple[DataFrame, str, str]:
    return _discover_datasets(arguments), arguments.input, arguments.output


def _show_problems(report: DataFrame) -> int:
    problems = report.filter(report["status"] != catalog.LOADED)
    problems.orderBy(report["status"] == "missing", "dataset").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    return 0


def _show_outcomes(report: DataFrame) -> int:
    is_failed = report["outcome"] == "failed"
    report.orderBy(is_failed.desc(), "dataset").show(MAX_DISPLAY_ROWS, truncate=False)
    return 0 if report.filter(is_failed).isEmpty() else 1
