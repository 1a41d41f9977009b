"""DuckDB SQL that reproduces the final results of :mod:`rulepress.queries.streams`."""

from rulepress.queries.views_sql import (
    EXPORT_VIEWS,
    FIELD_VIEWS,
    VERSION_VIEWS,
    build_record_views,
    has_terminator,
)

_ARRIVALS = """(
    SELECT *, fetched_at < max(fetched_at) OVER (PARTITION BY dataset, file_name ORDER BY file_id)
        AS is_late
    FROM export_files)"""

_VALID_UTF8_ROWS = "(SELECT * FROM export_lines WHERE try(decode(content)) IS NOT NULL)"

STREAM_EXPORT_INGEST = f"{EXPORT_VIEWS} SELECT * FROM good_rows"

STREAM_CURRENT_FILES = f"""
SELECT dataset, file_name, last(file_id ORDER BY fetched_at, file_id) AS file_id,
    max(fetched_at) AS fetched_at, count(*) AS n_downloads, count(*) FILTER (is_late) AS n_late
FROM {_ARRIVALS} GROUP BY dataset, file_name
"""

STREAM_VERSION_CHANGES = f"""{VERSION_VIEWS}
SELECT file_id, dataset, fetched_at,
    lag(v.version, 1, s.version) OVER (PARTITION BY dataset ORDER BY file_id) AS previous_version,
    v.version
FROM {_ARRIVALS} JOIN file_versions v USING (file_id) JOIN sync_state s USING (dataset)
WHERE file_name = 'Last_update.csv' AND NOT is_late
QUALIFY v.version = '' OR v.version <> previous_version
"""

STREAM_FETCH_SESSIONS = f"""{EXPORT_VIEWS},
gaps AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY dataset ORDER BY fetched_at) AS gap
    FROM export_files),
sessions AS (
    SELECT dataset, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
        count(*) AS n_downloads, list(file_name) AS brought
    FROM (SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (
            PARTITION BY dataset ORDER BY fetched_at) AS nth FROM gaps)
    GROUP BY dataset, nth)
SELECT * EXCLUDE (brought),
    (SELECT coalesce(list(table_name ORDER BY table_name), []) FROM declared
        WHERE NOT list_contains(brought, file_name)) AS missing_tables
FROM sessions
"""

STREAM_REPAIR_RECORDS = f"""{build_record_views(width="len(names)", rows=_VALID_UTF8_ROWS)}
SELECT file_id, record_no, record
FROM records JOIN (SELECT file_id, len(names) AS width FROM layouts) USING (file_id)
WHERE n_pipes > width OR (n_pipes = width AND {has_terminator("record")})
"""

STREAM_ENTITY_MASTER = f"""{FIELD_VIEWS}
SELECT * FROM catalog_rows
JOIN (SELECT ability_id AS id, count(*) AS n_links FROM links GROUP BY ALL) USING (id)
"""
