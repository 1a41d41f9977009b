"""DuckDB SQL equivalents of the queries in :mod:`rulepress.queries.abilities`."""

from rulepress.queries.views_sql import FIELD_VIEWS

BUILD_ENTITY_MASTER = f"{FIELD_VIEWS} SELECT * FROM master"

BUILD_ENTITY_MASTER_AS_WRITTEN = f"""{FIELD_VIEWS}
SELECT id, m.name, m.description, type, faction_ids
FROM memberships m JOIN clean_datasheets_abilities ON ability_id = id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY m.name, m.description, type) = 1
"""

RESOLVE_UNIT_ABILITIES = f"{FIELD_VIEWS} SELECT * FROM resolved"

MASTER_LOSS_REPORT = f"""{FIELD_VIEWS}
SELECT 'unlinked' AS reason, id, count(*) AS n_rows
FROM clean_abilities ANTI JOIN catalog_rows USING (id) GROUP BY id
UNION ALL
SELECT 'dangling', ability_id, count(*)
FROM links ANTI JOIN clean_abilities ON ability_id = id GROUP BY ability_id
UNION ALL
SELECT 'other_wording', id, count(*) FROM clean_abilities a JOIN catalog_rows c USING (id)
WHERE (a.name, a.description) <> (c.name, c.description) GROUP BY id
UNION ALL
SELECT 'id_clash', id, len(datasheet_ids) FROM generated_rows SEMI JOIN catalog_rows USING (id)
"""

COLLECT_MEMBERSHIPS = f"{FIELD_VIEWS} SELECT * FROM memberships"

GROUP_INLINE_DEFINITIONS = f"{FIELD_VIEWS} SELECT * FROM generated_rows"

ATTACH_LINK_ATTRIBUTES = f"""{FIELD_VIEWS}
SELECT id, m.name, faction_ids, datasheet_id, type, parameter
FROM memberships m JOIN links ON ability_id = id
"""

SELECT_CONTRACT = """
SELECT ability_id, name, description, type, parameter, datasheet_id FROM datasheets_abilities
"""

INLINE_ROWS = f"{FIELD_VIEWS} SELECT name, type, description, datasheet_id FROM inline"

LINKED_ROWS = (
    f"{FIELD_VIEWS} SELECT ability_id, type, parameter, datasheet_id FROM links"
)

ASSIGN_SURROGATE_IDS = (
    f"{FIELD_VIEWS} SELECT id, name, description, type FROM generated_rows"
)

WITH_EMPTY_ARRAY = f"{FIELD_VIEWS} SELECT * EXCLUDE (datasheet_ids) FROM generated_rows"

UNION_ENTITIES = f"""{FIELD_VIEWS}
SELECT id, m.name, m.description, type, faction_ids FROM memberships m JOIN links ON ability_id = id
UNION ALL
SELECT * EXCLUDE (datasheet_ids) FROM generated_rows
"""

DEDUPE_BY_KEY = f"""{FIELD_VIEWS}
SELECT *, count(*) OVER (PARTITION BY id) AS n_rows FROM clean_abilities a
QUALIFY row_number() OVER (PARTITION BY id ORDER BY a) = 1
"""

ABILITY_SEARCH_INDEX = f"""{FIELD_VIEWS},
terms AS (
    SELECT id, part, unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) AS term
    FROM master UNPIVOT (text FOR part IN (name, description)))
SELECT term, id, count_if(part = 'name')::INTEGER AS n_in_name,
    count_if(part = 'description')::INTEGER AS n_in_description,
    count(*) OVER (PARTITION BY term) AS n_abilities
FROM terms GROUP BY term, id
"""

KEYWORD_MENTIONS = f"""{FIELD_VIEWS},
phrases AS (
    SELECT keyword_key, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS nth
    FROM (SELECT DISTINCT keyword_key, regexp_extract_all(keyword_key, '[a-z0-9]+') AS words
        FROM unit_keywords)),
prose AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS nth
    FROM (SELECT id, regexp_extract_all(lower(description), '[a-z0-9]+') AS words FROM master)),
mentions AS (
    SELECT id, keyword_key FROM prose JOIN phrases USING (word)
    GROUP BY id, keyword_key, n_words, prose.nth - phrases.nth HAVING count(*) = n_words)
SELECT id, keyword_key, count(*)::INTEGER AS n_mentions FROM mentions GROUP BY ALL
"""
