"""DuckDB SQL equivalents of the queries in :mod:`rulepress.queries.loading`."""

from rulepress.queries.views_sql import (
    EXPORT_VIEWS,
    build_record_views,
    scrub_text,
    has_terminator,
    strip_terminator,
)

INFER_RECORD_WIDTH = (
    f"{build_record_views()} SELECT file_id, header_pipes, width, n_lines FROM layouts"
)

_RECORDS = "SELECT file_id, record_no, record, n_lines, n_pipes FROM records"

REPAIR_SPLIT_RECORDS = f"{build_record_views()} {_RECORDS}"

REPAIR_WITH_HEADER_WIDTH = f"{build_record_views(width='len(names)')} {_RECORDS}"

STRIP_RECORD_TERMINATOR = f"""{build_record_views()}
SELECT file_id, record_no, {strip_terminator("record")} AS record FROM records
"""

PARSE_DELIMITED = f"{build_record_views()} SELECT * FROM parsed"

QUARANTINE_DAMAGED_RECORDS = f"""{build_record_views()}
SELECT file_id, record_no,
    CASE WHEN n_pipes <= len(names) THEN 'incomplete'
        WHEN n_lines_with_pipes > 1 THEN 'merged' ELSE 'extra_fields' END AS reason,
    record, n_pipes, len(names) AS expected_pipes
FROM records JOIN (SELECT file_id, names FROM layouts) USING (file_id)
WHERE n_pipes <> len(names) OR NOT {has_terminator("record")}
"""

READ_EXPORT = f"""{build_record_views()}
SELECT file_id, record_no, names, [{scrub_text("field")} FOR field IN fields] AS fields
FROM parsed SEMI JOIN export_files USING (file_id)
"""

LOAD_REPORT = f"""{EXPORT_VIEWS}
SELECT dataset, table_name, file_id, coalesce(status, 'missing') AS status,
    if(status = 'loaded', n_records, 0) AS n_rows,
    if(status = 'bad_schema', absent, []) AS missing_columns
FROM (SELECT dataset, unnest((SELECT list(table_name) FROM declared)) AS table_name FROM datasets)
LEFT JOIN (SELECT * FROM checked SEMI JOIN current_files USING (file_id))
    USING (dataset, table_name)
"""

LOAD_CATALOG = f"{EXPORT_VIEWS} SELECT * FROM loaded"

LOAD_DATASET_LAYOUTS = f"""{EXPORT_VIEWS},
own_layouts AS (
    SELECT dataset, file_name,
        [name FOR name, nth IN names IF list_position(names, name) = nth] AS column_names
    FROM export_files JOIN datasets USING (dataset) JOIN layouts USING (file_id)
    WHERE ends_with(file_name, '.csv') AND file_name <> 'Last_update.csv'
        AND file_id IN (SELECT file_id FROM records)
    QUALIFY row_number() OVER (PARTITION BY dataset, file_name ORDER BY fetched_at, file_id) = 1),
verdicts AS (
    SELECT dataset, file_name, file_id, column_names,
        [name FOR name IN column_names IF NOT list_contains(names, name)] AS absent,
        CASE WHEN NOT is_utf8 THEN 'unreadable'
            WHEN file_id NOT IN (SELECT file_id FROM records) THEN 'empty'
            WHEN len(absent) > 0 THEN 'bad_schema' ELSE 'loaded' END AS status
    FROM own_layouts JOIN current_files USING (dataset, file_name)
    LEFT JOIN texts USING (file_id) LEFT JOIN layouts USING (file_id))
SELECT dataset, file_name, record_no, file_id, status, column_names, absent AS missing_columns,
    [{scrub_text("fields[list_position(names, name)]")} FOR name IN column_names] AS fields
FROM verdicts JOIN parsed USING (file_id) WHERE status = 'loaded'
UNION ALL
SELECT dataset, file_name, 0, file_id, status, column_names,
    if(status = 'bad_schema', absent, []), NULL
FROM verdicts WHERE status <> 'loaded'
"""
