"""DuckDB SQL equivalents of the queries in :mod:`rulepress.queries.syncing`."""

from rulepress.queries.publishing_sql import LIST_ITEM_VIEWS, PUBLICATION_VIEWS
from rulepress.queries.views_sql import (
    EXPORT_VIEWS,
    STATE_VIEWS,
    VERSION_VIEWS,
    build_export_views,
)

READ_SOURCE_VERSIONS = f"{VERSION_VIEWS} SELECT * FROM source_versions"

LOAD_SYNC_STATE = f"{VERSION_VIEWS} SELECT * FROM sync_state"

CHANGED_DATASETS = f"{VERSION_VIEWS} SELECT * FROM changed"

COMMIT_SYNC_STATE = f"""{VERSION_VIEWS}
SELECT dataset, coalesce(source_version, version) AS version,
    if(source_version IS NULL, last_sync_run, '2026-01-01 00:00:00') AS last_sync_run,
    source_version IS NOT NULL AS updated
FROM sync_state LEFT JOIN changed USING (dataset)
"""

RUN_SYNC = f"""{VERSION_VIEWS}
SELECT dataset, v.version AS source_version,
    CASE WHEN is_synced THEN 'synced' WHEN reason IS NULL THEN 'skipped' ELSE 'failed' END
        AS outcome,
    if(outcome = 'synced', coalesce(n, 0), NULL) AS n_documents,
    if(outcome = 'synced', v.version, s.version) AS stored_version,
    if(outcome = 'synced', '2026-01-01 00:00:00', s.last_sync_run) AS last_sync_run
FROM source_versions v JOIN sync_state s USING (dataset)
LEFT JOIN (SELECT dataset, reason FROM changed) USING (dataset)
LEFT JOIN (SELECT dataset, true AS is_synced FROM synced) USING (dataset)
LEFT JOIN (SELECT dataset, count(*) AS n FROM masters GROUP BY ALL) USING (dataset)
"""


def _build_sync_run_query(state_view: str, files: str, run_time: str) -> str:
    """Build a query for the stored state after syncing ``files``, starting from ``state_view``."""
    return f"""
SELECT b.run_no + 1 AS run_no, dataset, kind, version AS source_version,
    CASE WHEN nullif(version, '') = b.stored_version THEN 'skipped'
        WHEN version IS NULL THEN 'failed' ELSE p.outcome END AS result,
    if(result = 'published', p.n_documents, b.n_documents) AS n_documents,
    if(result = 'published', coalesce(n_items, 0), b.n_list_items) AS n_list_items,
    if(result = 'published' AND is_complete, version, b.stored_version) AS stored_version,
    if(result = 'published' AND is_complete, '{run_time}', b.last_sync_run) AS last_sync_run
FROM {state_view} b JOIN (
    {build_export_views(files)}, {STATE_VIEWS}, {PUBLICATION_VIEWS}, {LIST_ITEM_VIEWS}
    SELECT *, bool_and(outcome = 'published') OVER (PARTITION BY dataset) AS is_complete
    FROM publication JOIN source_versions USING (dataset)
    LEFT JOIN (SELECT dataset, kind, count(*) AS n_items FROM list_items GROUP BY ALL)
        USING (dataset, kind)) p USING (dataset, kind)"""


_EARLIER_FILES = (
    "(SELECT * FROM export_files WHERE fetched_at <= TIMESTAMP '2025-09-01')"
)
_RUN_COLUMNS = "run_no, dataset, kind, source_version, outcome"

SYNC_ALL_DOCUMENTS = f"""
WITH at_first AS (
    {VERSION_VIEWS}, {PUBLICATION_VIEWS}
    SELECT 0 AS run_no, dataset, kind, NULL::BIGINT AS n_documents, NULL::BIGINT AS n_list_items,
        version AS stored_version, last_sync_run
    FROM sync_state, further_tables),
first_run({_RUN_COLUMNS}) AS ({_build_sync_run_query("at_first", _EARLIER_FILES, "2025-09-01 00:00:00")}),
next_run({_RUN_COLUMNS}) AS ({_build_sync_run_query("first_run", "export_files", "2026-01-01 00:00:00")})
SELECT * FROM first_run UNION ALL SELECT * FROM next_run
"""

ARCHIVE_LANDED_FILES = """
WITH contents AS (
    SELECT file_id, unhex(string_agg(hex(content) || '0A', '' ORDER BY line_no)) AS content
    FROM export_lines GROUP BY ALL),
runs(archived_at, sees_all) AS (
    VALUES (TIMESTAMP '2025-09-01', false), (TIMESTAMP '2026-01-01', true)),
landed AS (
    SELECT dataset, file_name, archived_at, coalesce(content, ''::BLOB) AS bytes
    FROM export_files JOIN runs ON sees_all OR fetched_at <= archived_at
    LEFT JOIN contents USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY dataset, file_name, archived_at ORDER BY fetched_at DESC, file_id DESC) = 1)
SELECT dataset, file_name, archived_at, octet_length(bytes) AS n_bytes, sha256(bytes) AS sha256
FROM landed
QUALIFY bytes IS DISTINCT FROM lag(bytes) OVER (
    PARTITION BY dataset, file_name ORDER BY archived_at)
"""

RESUME_SYNC = f"{VERSION_VIEWS} SELECT * FROM masters SEMI JOIN synced USING (dataset)"

CONVERT_DATASETS = f"""{EXPORT_VIEWS}
SELECT a.dataset, id, a.name, a.description, type, faction_ids
FROM (SELECT dataset, id, name, description, list(faction_id ORDER BY record_no) AS faction_ids
    FROM loaded_abilities GROUP BY ALL) a
JOIN loaded_datasheets_abilities l ON a.dataset = l.dataset AND id = ability_id
QUALIFY row_number() OVER (PARTITION BY a.dataset, id ORDER BY a.name, a.description, type) = 1
"""
