"""DuckDB SQL equivalents of the queries in :mod:`rulepress.queries.insights` with exact results."""

from rulepress.queries.views_sql import FIELD_VIEWS

SIMILAR_UNITS = f"""{FIELD_VIEWS},
features AS (
    SELECT id, kind, value, count(*) OVER (PARTITION BY id) AS size
    FROM (
        SELECT datasheet_id AS id, 'keyword' AS kind, lower(keyword) AS value
        FROM clean_datasheets_keywords
        UNION SELECT datasheet_id, 'weapon', lower(name) FROM clean_datasheets_wargear
        UNION SELECT datasheet_id, 'link', lower(ability_id) FROM links
        UNION SELECT datasheet_id, 'inline', lower(name) FROM inline)
    SEMI JOIN units USING (id) WHERE value <> '')
SELECT a.id AS id_a, b.id AS id_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM features a JOIN features b USING (kind, value) WHERE a.id < b.id
GROUP BY a.id, b.id, a.size, b.size HAVING similarity >= 0.8
"""

FREQUENT_KEYWORD_SETS = f"""{FIELD_VIEWS},
tags AS (
    SELECT DISTINCT datasheet_id, lower(keyword) AS keyword,
        count(DISTINCT datasheet_id) OVER () AS n_all
    FROM clean_datasheets_keywords WHERE datasheet_id <> '' AND keyword <> ''),
holders(datasheet_id, keywords, n_all) AS (
    SELECT datasheet_id, [keyword], n_all FROM tags
    UNION ALL
    SELECT datasheet_id, list_append(keywords, keyword) AS longer, n_all
    FROM holders JOIN tags USING (datasheet_id, n_all) WHERE keyword > keywords[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) * 100 >= greatest(n_all, 300))
SELECT keywords, count(*) AS n_datasheets, count(*) / n_all AS support
FROM holders WHERE len(keywords) > 1 GROUP BY keywords, n_all
"""

APPROX_FREQUENT_ABILITIES = f"""{FIELD_VIEWS}
SELECT ability_id, count(*) AS approx_links, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM links GROUP BY ability_id QUALIFY approx_links * 100 >= n_total
"""
