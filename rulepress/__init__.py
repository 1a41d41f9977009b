"""Turn messy delimited rule exports into clean tables and JSON documents with Spark."""

from rulepress.functions.text import scrub, scrub_columns
from rulepress.plans.catalog import (
    CheckedFiles,
    open_catalog,
    read_export_file,
    store_catalog,
)
from rulepress.plans.master import build_entity_master
from rulepress.plans.publishing import publish_all_documents, sync_all_documents
from rulepress.plans.sync import convert_datasets, run_sync
from rulepress.session import build_session
from rulepress.sources.archive import Archive
from rulepress.sources.documents import OutputFolder, write_json_documents
from rulepress.sources.folders import LandingFolder
from rulepress.spec import RULE_EXPORT, ExportSpec

__all__ = [
    "RULE_EXPORT",
    "Archive",
    "CheckedFiles",
    "ExportSpec",
    "LandingFolder",
    "OutputFolder",
    "build_entity_master",
    "build_session",
    "convert_datasets",
    "open_catalog",
    "publish_all_documents",
    "read_export_file",
    "run_sync",
    "scrub",
    "scrub_columns",
    "store_catalog",
    "sync_all_documents",
    "write_json_documents",
]
