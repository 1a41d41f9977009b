"""DuckDB SQL equivalents of the queries in :mod:`rulepress.queries.quality`."""

from rulepress.queries.views_sql import (
    EXPORT_VIEWS,
    FIELD_VIEWS,
    TEXT_RULES,
    build_record_views,
    apply_text_rules,
)
from rulepress.spec import FOREIGN_KEYS

CHECK_REFERENCES = f"""{EXPORT_VIEWS},
keys(column_name, parent) AS (VALUES {", ".join(map(str, FOREIGN_KEYS.items()))}),
ids AS (
    SELECT DISTINCT dataset, table_name AS parent, value, true AS found
    FROM cells WHERE column_name = 'id'),
parents AS (SELECT DISTINCT dataset, table_name AS parent, 0 AS zero_if_loaded FROM loaded)
SELECT dataset, table_name, column_name, count(*) AS n_rows,
    count(*) FILTER (value = '') AS n_empty,
    zero_if_loaded + count(*) FILTER (value <> '' AND found IS NULL) AS n_dangling,
    zero_if_loaded + count(DISTINCT value) FILTER (value <> '' AND found IS NULL) AS n_dangling_ids
FROM cells JOIN keys USING (column_name)
LEFT JOIN ids USING (dataset, parent, value) LEFT JOIN parents USING (dataset, parent)
GROUP BY dataset, table_name, column_name, zero_if_loaded
"""

CHECK_KEYS = f"""{EXPORT_VIEWS},
ids AS (
    SELECT dataset, table_name, columns, fields[1] AS id, count(*) AS n_rows,
        list(DISTINCT fields) AS variants
    FROM loaded JOIN declared USING (table_name) WHERE columns[1] = 'id' GROUP BY ALL)
SELECT dataset, table_name, id, n_rows, len(variants) AS n_variants,
    [name FOR name, nth IN columns IF list_unique([one[nth] FOR one IN variants]) > 1]
        AS differing_columns
FROM ids WHERE id = '' OR n_rows > 1
"""

COLUMN_PROFILE = rf"""{EXPORT_VIEWS},
counted AS (
    SELECT *, count(nullif(value, '')) OVER (
        PARTITION BY dataset, table_name, column_name, value) AS n_equal
    FROM cells)
SELECT dataset, table_name, column_name, count(*) AS n_rows,
    count(*) FILTER (value = '') AS n_empty, count(DISTINCT nullif(value, '')) AS n_distinct,
    count(*) FILTER (regexp_full_match(value, '-?\d+')) AS n_numeric,
    max(length(value)) AS max_length,
    first(nullif(value, '') ORDER BY n_equal DESC, value) AS top_value, max(n_equal) AS top_count
FROM counted GROUP BY ALL
"""

LEFTOVER_ENTITIES = f"""{EXPORT_VIEWS}
SELECT table_name, column_name, entity, count(*) AS n_occurrences,
    count(DISTINCT (dataset, record_no)) AS n_rows, count(DISTINCT dataset) AS n_datasets
FROM (SELECT *, unnest(regexp_extract_all(value,
        '&([[:alpha:]][[:alnum:]]*|#[[:digit:]]+|#[xX][[:xdigit:]]+);')) AS entity FROM cells)
GROUP BY ALL
"""

SHARED_ABILITIES = f"""{EXPORT_VIEWS}
SELECT name, description, count(DISTINCT dataset) AS n_datasets,
    count(DISTINCT [dataset, id]) AS n_entries, min(dataset) AS first_dataset,
    min([dataset, id])[2] AS first_id
FROM loaded_abilities WHERE id <> '' AND name <> '' GROUP BY ALL HAVING n_datasets > 1
"""


def _build_matches_view(pattern: str, before_rule: str) -> str:
    """Build the ``found`` CTE: regex matches in ability rows just before ``before_rule`` runs."""
    preceding_rules = list(TEXT_RULES)[: list(TEXT_RULES).index(before_rule)]
    return f"""
WITH found AS (
    SELECT row_no, column_name,
        unnest(regexp_extract_all({apply_text_rules("value", *preceding_rules)}, '{pattern}')) AS item
    FROM (SELECT row_number() OVER () AS row_no, * FROM datasheets_abilities)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no)))))"""


DELETED_CHARACTERS = f"""{_build_matches_view("[[:^ascii:]]", before_rule="drop_non_ascii")}
SELECT column_name, unicode(item) AS code_point, count(*) AS n_occurrences,
    count(DISTINCT row_no) AS n_rows
FROM found GROUP BY ALL
"""

PROSE_LOST_TO_TAGS = f"""{_build_matches_view("<[^>]+>", before_rule="strip_tags")}
SELECT column_name, item AS passage, count(*) AS n_occurrences, count(DISTINCT row_no) AS n_rows
FROM found WHERE NOT regexp_matches(item, '^<(/?[[:alpha:]]|[!?])') GROUP BY ALL
"""

_RECORD_COUNTS = """
SELECT file_id, width, len(names) AS header_width, count(record) AS n
FROM (SELECT file_id, width, names FROM layouts) LEFT JOIN records USING (file_id) GROUP BY ALL"""

RECORDS_LOST_TO_WIDTH = f"""
SELECT file_id, width, header_width, inferred.n AS n_records, by_header.n AS n_records_by_header
FROM ({build_record_views()} {_RECORD_COUNTS}) inferred
JOIN ({build_record_views(width="len(names)")} {_RECORD_COUNTS}) by_header
    USING (file_id, width, header_width)
WHERE width <> header_width
"""

ABILITY_TYPE_CONFLICTS = f"""{FIELD_VIEWS}
SELECT ability_id, sum(n)::BIGINT AS n_links, list(type ORDER BY type) AS types,
    first(type ORDER BY n DESC, type) AS main_type, max(n) / sum(n) AS main_share
FROM (SELECT ability_id, type, count(*) AS n FROM links GROUP BY ALL)
GROUP BY ability_id HAVING count(*) > 1
"""

ABILITY_WORDING_VARIANTS = f"""{FIELD_VIEWS},
wordings AS (
    SELECT *, first(description) OVER (
        PARTITION BY name_key ORDER BY n_rows DESC, description) AS usual
    FROM (SELECT lower(name) AS name_key, description, count(*) AS n_rows
        FROM inline WHERE name <> '' GROUP BY ALL)
    QUALIFY count(*) OVER (PARTITION BY name_key) > 1)
SELECT name_key, description, n_rows, description = usual AS is_usual,
    CASE WHEN is_usual THEN 0 WHEN abs(length(description) - length(usual)) <= 50
        THEN nullif(least(levenshtein(description, usual), 51), 51) END AS distance
FROM wordings
"""
