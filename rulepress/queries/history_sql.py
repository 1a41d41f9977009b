"""DuckDB SQL equivalents of the queries in :mod:`rulepress.queries.history`."""

from rulepress.queries.views_sql import (
    EXPORT_VIEWS,
    build_export_views,
    build_record_views,
)

_DOWNLOAD_WINDOW = (
    "WINDOW in_order AS (PARTITION BY dataset, file_name ORDER BY fetched_at, file_id)"
)


def _list_intersection(left: str, right: str) -> str:
    predicate = f"list_position({left}, name) = nth AND list_contains({right}, name)"
    return f"[name FOR name, nth IN {left} IF {predicate}]"


def _list_difference(left: str, right: str) -> str:
    left_only = f"[name FOR name IN {left} IF NOT list_contains({right}, name)]"
    return f"list_sort(list_distinct({left_only}))"


HEADER_DRIFT = f"""{build_record_views()},
headers AS (
    SELECT file_id, dataset, file_name, names, lag(file_id) OVER in_order AS previous_file_id,
        lag(names) OVER in_order AS old_names
    FROM export_files JOIN layouts USING (file_id) {_DOWNLOAD_WINDOW})
SELECT file_id, dataset, file_name, previous_file_id, {_list_difference("names", "old_names")} AS added,
    {_list_difference("old_names", "names")} AS removed,
    {_list_intersection("names", "old_names")} <> {_list_intersection("old_names", "names")} AS reordered
FROM headers WHERE names <> old_names
"""

UNCHANGED_FILES = f"""
WITH contents AS (
    SELECT file_id, list(content ORDER BY line_no) AS lines,
        sum(octet_length(content) + 1)::BIGINT AS size
    FROM export_lines GROUP BY ALL)
SELECT file_id, dataset, file_name, coalesce(size, 0) AS n_bytes,
    lag(file_id) OVER in_order AS previous_file_id,
    previous_file_id IS NOT NULL AND lines IS NOT DISTINCT FROM lag(lines) OVER in_order
        AS unchanged
FROM export_files LEFT JOIN contents USING (file_id) {_DOWNLOAD_WINDOW}
"""

EXPORT_CHANGE_FEED = f"""{EXPORT_VIEWS}
SELECT f.dataset, f.table_name, f.file_id, previous_file_id, fields,
    sum(if(r.file_id = f.file_id, 1, -1))::BIGINT AS delta
FROM (SELECT *, unnest([file_id, previous_file_id]) AS compared FROM good_files WHERE nth > 1) f
JOIN good_rows r ON r.file_id = compared
GROUP BY ALL HAVING delta <> 0
"""

ABILITY_HISTORY = f"""{EXPORT_VIEWS},
downloads AS (SELECT * FROM good_files WHERE table_name = 'abilities'),
wordings AS (
    SELECT d.dataset, fields[1] AS id, nth, d.fetched_at, min(fields[2:3]) AS wording
    FROM downloads d JOIN good_rows USING (file_id) WHERE fields[1] <> '' GROUP BY ALL),
runs AS (
    SELECT dataset, id, wording, min(fetched_at) AS valid_from, max(nth) + 1 AS nth
    FROM (SELECT *, nth - row_number() OVER (PARTITION BY dataset, id, wording ORDER BY nth) AS run
        FROM wordings)
    GROUP BY dataset, id, wording, run)
SELECT dataset, id, row_number() OVER (PARTITION BY dataset, id ORDER BY nth) AS revision,
    wording[1] AS name, wording[2] AS description, valid_from, fetched_at AS valid_to
FROM runs LEFT JOIN downloads USING (dataset, nth)
"""

POINTS_CHANGES = rf"""{EXPORT_VIEWS},
prices AS (
    SELECT file_id, fields[1] AS datasheet_id, fields[3] AS description,
        min(try_cast(regexp_extract(fields[4], '^\+?(\d{{1,9}})( pts)?$', 1) AS INTEGER)) AS points
    FROM good_rows WHERE table_name = 'datasheets_models_cost' AND fields[1] <> '' GROUP BY ALL)
SELECT dataset, f.file_id, fetched_at, n.datasheet_id, n.description, o.points AS old_points,
    n.points AS new_points, (n.points - o.points) / nullif(o.points, 0) AS relative_change
FROM good_files f JOIN prices n ON n.file_id = f.file_id
JOIN prices o ON o.file_id = previous_file_id
    AND o.datasheet_id = n.datasheet_id AND o.description = n.description
WHERE o.points <> n.points
"""

ENTITY_MASTER_AS_OF = f"""
{build_export_views("(SELECT * FROM export_files WHERE fetched_at <= TIMESTAMP '2025-09-01')")}
SELECT * FROM masters
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(o.{column} <> n.{column}, '{column}', '')"
    for column in ("name", "description", "type", "faction_ids")
)

ENTITY_MASTER_CHANGES = f"""
SELECT dataset, id, if(o.id IS NULL, 'added', if(n.id IS NULL, 'removed', 'changed')) AS change,
    [each FOR each IN [{_CHANGED_COLUMNS}] IF each <> ''] AS changed_columns,
    o.name AS old_name, n.name AS new_name
FROM ({ENTITY_MASTER_AS_OF}) o FULL JOIN ({EXPORT_VIEWS} SELECT * FROM masters) n
    USING (dataset, id)
WHERE change <> 'changed' OR len(changed_columns) > 0
"""

UPSERT_DATASHEETS = f"""{EXPORT_VIEWS}
SELECT dataset, fields[1] AS id, fields[2] AS name, fields[3] AS faction_id, fields[5] AS role,
    file_id, min(fetched_at) OVER (PARTITION BY dataset, fields[1]) AS first_seen,
    fetched_at AS last_seen, NOT is_newest AS withdrawn
FROM good_rows JOIN (SELECT file_id, nth, is_newest FROM good_files) USING (file_id)
WHERE table_name = 'datasheets' AND fields[1] <> ''
QUALIFY row_number() OVER (PARTITION BY dataset, fields[1] ORDER BY nth DESC, fields) = 1
"""

STABLE_GENERATED_IDS = f"""{EXPORT_VIEWS},
definitions AS (
    SELECT dataset, fields[5] AS name, fields[6] AS description, fields[7] AS type,
        min(nth) AS first_nth, arg_min(file_id, nth) AS first_file_id, bool_or(is_newest) AS active
    FROM good_rows JOIN (SELECT file_id, nth, is_newest FROM good_files) USING (file_id)
    WHERE table_name = 'datasheets_abilities' AND fields[3] = '' GROUP BY ALL)
SELECT dataset,
    (111000000 + row_number() OVER (
        PARTITION BY dataset ORDER BY first_nth, name, description, type))::VARCHAR AS id,
    name, description, type, first_file_id, active
FROM definitions
"""
