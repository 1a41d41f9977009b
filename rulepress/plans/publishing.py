"""Publish all document kinds for all datasets from a single load of the exports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, isnotnull, isnull, lit, when

from rulepress.operators.relational import union_entities
from rulepress.plans import documents, sync
from rulepress.plans.catalog import Catalog, CheckedFiles
from rulepress.plans.master import PreparedMaster, build_entity_master, prepare_master
from rulepress.plans.sync import ABILITY_DOCUMENTS, ABILITY_TABLES
from rulepress.plans.versions import load_sync_state
from rulepress.session import run_concurrently
from rulepress.sources.documents import OutputFolder
from rulepress.sources.folders import LandingFolder
from rulepress.sources.tables import TableProvider
from rulepress.spec import RULE_EXPORT, ExportSpec
from rulepress.storage.scratch import stage, stage_result

DATASET_SCOPE = ("dataset",)

# Use a separate manifest so an abilities-only sync cannot mark a full publication as complete.
PUBLICATION_MANIFEST = "publication.json"

# Large tables read by several document kinds, excluding those read through the ability master.
_SHARED_TABLES = ("datasheets_keywords",)


class DocumentKind(NamedTuple):
    """The builder and table dependencies of a document kind.

    Documents are replaced only if all required tables (``needs``) load and no optional table
    (``adds``) is corrupt. ``build`` takes the tables, plus their prepared ability master if
    ``uses_master`` is set.
    """

    build: Callable[..., DataFrame]
    needs: tuple[str, ...]
    adds: tuple[str, ...] = ()
    uses_master: bool = False


def _build_ability_documents(
    catalog: TableProvider, master: PreparedMaster
) -> DataFrame:
    return build_entity_master(
        *(catalog[name] for name in ABILITY_TABLES), DATASET_SCOPE, master
    )


def _build_keyword_documents(catalog: TableProvider) -> DataFrame:
    keywords = catalog["datasheets_keywords"]
    return documents.keyword_documents(catalog["datasheets"], keywords, DATASET_SCOPE)


def _build_unit_documents(catalog: TableProvider, master: PreparedMaster) -> DataFrame:
    return documents.unit_documents(catalog, DATASET_SCOPE, master)


_UNIT_OPTIONAL_TABLES = (
    *ABILITY_TABLES,
    *(table for table, _ in documents.UNIT_DETAILS.values()),
    *("datasheets_keywords", "datasheets_leader", "factions"),
)

DOCUMENT_KINDS = {
    "units": DocumentKind(
        _build_unit_documents, ("datasheets",), _UNIT_OPTIONAL_TABLES, uses_master=True
    ),
    ABILITY_DOCUMENTS: DocumentKind(
        _build_ability_documents, ABILITY_TABLES, uses_master=True
    ),
    "keywords": DocumentKind(
        _build_keyword_documents, ("datasheets", "datasheets_keywords")
    ),
    "factions": DocumentKind(
        documents.faction_documents,
        ("factions",),
        ("detachments", "abilities", "datasheets"),
    ),
    "detachments": DocumentKind(
        documents.detachment_documents,
        ("detachments",),
        ("factions", *documents.DETACHMENT_RULES.values()),
    ),
    "enhancements": DocumentKind(
        documents.enhancement_documents,
        ("enhancements",),
        ("detachments", "datasheets", "datasheets_enhancements"),
    ),
}


def sync_all_documents(
    datasets: DataFrame,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    spec: ExportSpec = RULE_EXPORT,
    force: bool = False,
) -> DataFrame:
    """Run :func:`publish_all_documents` for datasets whose source changed, or all if forced.

    Other datasets are ``skipped`` without reading their exports. A dataset with an unreadable
    version file fails unless ``force`` is set. A version is committed only after every document
    kind is published, so datasets with failures are retried on the next run.
    """
    spark = datasets.sparkSession
    landing = LandingFolder(spark, input_dir)
    output = OutputFolder(spark, output_dir, PUBLICATION_MANIFEST)

    def run_sync() -> DataFrame:
        versions = sync.check_versions(datasets, landing, output, spec)
        has_version = isnotnull("source_version")
        pending = (
            versions if force else versions.filter(isnotnull("reason") & has_version)
        )
        checked = CheckedFiles(landing.archive(pending, spec.file_names), spec)
        publish_results = stage(publish_all_documents(checked, output))
        failed = publish_results.filter("outcome = 'failed'")
        succeeded = pending.filter(has_version).join(failed, "dataset", "left_anti")
        sync.commit_sync_state(succeeded, output, run_time)

        default_outcome = when(isnull("reason"), "skipped").otherwise("failed")
        outcome = coalesce("outcome", default_outcome).alias("outcome")
        return (
            versions.withColumn("kind", explode(lit(_get_document_kinds(spec))))
            .join(publish_results, ["dataset", "kind"], "left")
            .select("dataset", "source_version", "kind", outcome, "n_documents")
        )

    return stage_result(spark, run_sync)


def publish_all_documents(checked: CheckedFiles, output: OutputFolder) -> DataFrame:
    """Overwrite all document kinds and return ``(dataset, kind, outcome, n_documents)``.

    If a kind's table dependencies are not met, its outcome is ``failed`` instead of ``published``
    and the dataset keeps its existing documents of that kind. The load report records the cause.
    """
    spark = checked.datasets.sparkSession
    datasets = checked.datasets.select("dataset")
    kind_names = _get_document_kinds(checked.spec)
    catalog = _stage_shared_tables(checked.catalog().staged())
    master = None
    if any(DOCUMENT_KINDS[name].uses_master for name in kind_names):
        master = prepare_master(
            *(catalog[name] for name in ABILITY_TABLES), DATASET_SCOPE
        )

    def publish(name: str) -> DataFrame:
        kind = DOCUMENT_KINDS[name]
        ready_datasets = checked.datasets_with(*kind.needs, undamaged=kind.adds)
        documents_df = (
            kind.build(catalog, master) if kind.uses_master else kind.build(catalog)
        )
        counts = output.publish(name, documents_df, ready_datasets)
        outcome = when(isnull("n_documents"), "failed").otherwise("published")
        return datasets.join(counts, "dataset", "left").select(
            "dataset", lit(name).alias("kind"), outcome.alias("outcome"), "n_documents"
        )

    *outcomes, _ = run_concurrently(
        spark,
        *(partial(publish, name) for name in kind_names),
        lambda: sync.get_load_report_table(spark, output.root).write(checked.report()),
    )
    return union_entities(*outcomes)


def read_publication_state(datasets: DataFrame, output_dir: str) -> DataFrame:
    """Read the current publication state per dataset and document kind from the output files.

    ``n_documents`` and ``n_list_items`` are null for a kind that was never published.
    ``stored_version`` and ``last_sync_run`` come from the last run that published every kind.
    """
    spark = datasets.sparkSession
    kinds = list(DOCUMENT_KINDS)
    output = OutputFolder(spark, output_dir, PUBLICATION_MANIFEST)

    def read_state() -> DataFrame:
        counts, manifests = run_concurrently(
            spark,
            lambda: output.inventory(datasets, kinds),
            lambda: output.manifests(datasets),
        )
        state = load_sync_state(manifests).withColumn("kind", explode(lit(kinds)))
        return state.join(counts, ["dataset", "kind"], "left").select(
            *counts.columns, col("version").alias("stored_version"), "last_sync_run"
        )

    return stage_result(spark, read_state)


def _stage_shared_tables(catalog: Catalog) -> TableProvider:
    """Return the catalog's tables, staging the shared ones so they are cleaned only once."""

    def prepare_table(name: str) -> DataFrame:
        table = catalog[name].select("dataset", *catalog.spec.table(name).columns)
        return stage(table) if name in _SHARED_TABLES else table

    jobs = (partial(prepare_table, name) for name in catalog.spec.names)
    return dict(
        zip(catalog.spec.names, run_concurrently(catalog.raw.sparkSession, *jobs))
    )


def _get_document_kinds(spec: ExportSpec) -> list[str]:
    """Return the document kinds whose required and optional tables are all declared in ``spec``."""
    declared = set(spec.names)
    names = [
        name
        for name, kind in DOCUMENT_KINDS.items()
        if declared >= {*kind.needs, *kind.adds}
    ]
    if not names:
        raise ValueError("the spec declares the tables of no kind of document")
    return names
