"""DuckDB SQL equivalents of the queries in :mod:`rulepress.queries.publishing`."""

from rulepress.queries.views_sql import EXPORT_VIEWS, FIELD_VIEWS


def _dedupe_by_id(table: str) -> str:
    return f"""(SELECT * FROM loaded_{table} WHERE id <> ''
        QUALIFY row_number() OVER (PARTITION BY dataset, id ORDER BY fields) = 1)"""


def _sorted_set(expr: str, from_clause: str) -> str:
    return f"(SELECT coalesce(list_sort(list(DISTINCT {expr})), []) FROM {from_clause})"


def _child_ids(table: str, parent_column: str) -> str:
    condition = f"c.dataset = p.dataset AND c.{parent_column} = p.id AND c.id <> ''"
    return _sorted_set("c.id", f"loaded_{table} c WHERE {condition}")


def _struct(fields: str) -> str:
    return (
        "struct_pack("
        + ", ".join(f'"{name}" := c."{name}"' for name in fields.split())
        + ")"
    )


def _detachment_rules(table: str, fields: str) -> str:
    from_clause = f"{_dedupe_by_id(table)} c WHERE c.dataset = p.dataset AND c.detachment_id = p.id"
    return _sorted_set(_struct(fields), from_clause)


def _unit_values(column: str, table: str, join_key: str = "datasheet_id") -> str:
    return _sorted_set(column, f"{table} WHERE {join_key} = p.id AND {column} <> ''")


def _unit_details(table: str, fields: str) -> str:
    return rf"""(
        SELECT coalesce(list(entry ORDER BY
            try_cast(regexp_extract(entry.line, '^\d{{1,9}}$') AS INTEGER) NULLS LAST, entry), [])
        FROM (SELECT DISTINCT datasheet_id, {_struct(fields)} AS entry FROM clean_{table} c)
        WHERE datasheet_id = p.id)"""


WRITE_JSON_DOCUMENTS = "SELECT *, count(*) OVER () AS n_written FROM datasheets"

BUILD_FACTION_DOCUMENTS = f"""{EXPORT_VIEWS}
SELECT dataset, id, name, link, {_child_ids("detachments", "faction_id")} AS detachment_ids,
    {_child_ids("abilities", "faction_id")} AS ability_ids,
    len({_child_ids("datasheets", "faction_id")}) AS n_datasheets
FROM {_dedupe_by_id("factions")} p
"""

BUILD_DETACHMENT_DOCUMENTS = f"""{EXPORT_VIEWS}
SELECT p.dataset, p.id, p.name, faction_id, f.name AS faction_name,
    {_detachment_rules("detachment_abilities", "id name description")} AS abilities,
    {_detachment_rules("stratagems", "id name type cp_cost turn phase description")} AS stratagems,
    {_detachment_rules("enhancements", "id name cost description")} AS enhancements
FROM {_dedupe_by_id("detachments")} p
LEFT JOIN {_dedupe_by_id("factions")} f ON f.dataset = p.dataset AND f.id = faction_id
"""

_ELIGIBLE_UNITS = """loaded_datasheets_enhancements c
    JOIN loaded_datasheets u ON u.dataset = c.dataset AND u.id = datasheet_id
    WHERE c.dataset = p.dataset AND enhancement_id = p.id AND datasheet_id <> ''"""

BUILD_ENHANCEMENT_DOCUMENTS = f"""{EXPORT_VIEWS}
SELECT p.dataset, p.id, p.name, cost, description, detachment_id, d.name AS detachment_name,
    faction_id, {_sorted_set("datasheet_id", _ELIGIBLE_UNITS)} AS datasheet_ids
FROM {_dedupe_by_id("enhancements")} p
LEFT JOIN {_dedupe_by_id("detachments")} d ON d.dataset = p.dataset AND d.id = detachment_id
"""

BUILD_KEYWORD_DOCUMENTS = f"""{FIELD_VIEWS},
usual AS (
    SELECT keyword_key, keyword FROM unit_keywords GROUP BY keyword_key, keyword
    QUALIFY row_number() OVER (
        PARTITION BY keyword_key ORDER BY count(DISTINCT datasheet_id) DESC, keyword) = 1)
SELECT keyword_key, usual.keyword,
    bool_or(lower(is_faction_keyword) = 'true') AS is_faction_keyword,
    count(DISTINCT datasheet_id) AS n_datasheets,
    list_sort(list_distinct(list(nullif(faction_id, '')))) AS faction_ids
FROM unit_keywords JOIN usual USING (keyword_key) GROUP BY ALL
"""

_MODEL_FIELDS = "line name m t sv inv_sv w ld oc base_size"
_WARGEAR_FIELDS = "line line_in_wargear name description range type a bs_ws s ap d"

BUILD_UNIT_DOCUMENTS = f"""{FIELD_VIEWS}
SELECT id, name, faction_id,
    (SELECT min(f.name) FROM clean_factions f WHERE f.id = faction_id AND f.id <> '')
        AS faction_name,
    role, loadout,
    {_unit_values("keyword", "clean_datasheets_keywords")} AS keywords,
    {_unit_values("master_id", "resolved")} AS ability_ids,
    {_unit_values("attached_id", "clean_datasheets_leader", "leader_id")} AS leads,
    {_unit_details("datasheets_models", _MODEL_FIELDS)} AS models,
    {_unit_details("datasheets_wargear", _WARGEAR_FIELDS)} AS wargear,
    {_unit_details("datasheets_models_cost", "line description cost")} AS costs
FROM units p
"""

# CTEs to append after the export views. The final CTE is ``publication``.
PUBLICATION_VIEWS = """
further_tables(kind, table_names) AS (VALUES
    ('units', ['abilities', 'datasheets_abilities', 'datasheets_keywords', 'datasheets_leader',
        'datasheets_models', 'datasheets_models_cost', 'datasheets_wargear', 'factions']),
    ('abilities', []),
    ('keywords', []),
    ('factions', ['abilities', 'datasheets', 'detachments']),
    ('detachments', ['detachment_abilities', 'enhancements', 'factions', 'stratagems']),
    ('enhancements', ['datasheets', 'datasheets_enhancements', 'detachments'])),
damaged AS (
    SELECT dataset, kind FROM checked SEMI JOIN current_files USING (file_id)
    JOIN further_tables ON list_contains(table_names, table_name)
    WHERE status IN ('unreadable', 'bad_schema')),
document_keys AS (
    SELECT dataset, if(table_name = 'datasheets', 'units', table_name) AS kind, fields[1] AS key
    FROM loaded WHERE table_name IN ('datasheets', 'factions', 'detachments', 'enhancements')
    UNION SELECT dataset, 'abilities', id FROM ready LEFT JOIN masters USING (dataset)
    UNION SELECT k.dataset, 'keywords', if(u.id <> '', lower(keyword), '')
    FROM loaded_datasheets_keywords k
    LEFT JOIN loaded_datasheets u ON u.dataset = k.dataset AND u.id = datasheet_id
    WHERE k.dataset IN (SELECT dataset FROM loaded_datasheets)),
publication AS (
    SELECT dataset, kind, if(n_documents IS NULL, 'failed', 'published') AS outcome, n_documents
    FROM (SELECT dataset, kind FROM datasets, further_tables)
    LEFT JOIN (SELECT dataset, kind, count(nullif(key, '')) AS n_documents
        FROM document_keys ANTI JOIN damaged USING (dataset, kind) GROUP BY ALL)
        USING (dataset, kind))
"""

_UNIT_DETAIL_ITEMS = " UNION ".join(
    f"SELECT dataset, 'units', datasheet_id, ['{table}', {', '.join(fields.split())}] "
    f"FROM loaded_datasheets_{table}"
    for table, fields in {
        "models": _MODEL_FIELDS,
        "wargear": _WARGEAR_FIELDS,
        "models_cost": "line description cost",
    }.items()
)
_DETACHMENT_ITEMS = " UNION ".join(
    f"SELECT dataset, 'detachments', detachment_id, ['{table}', id] FROM {_dedupe_by_id(table)}"
    for table in ("detachment_abilities", "stratagems", "enhancements")
)

# CTEs to append after the publication views. ``list_items`` has one row per document list element.
LIST_ITEM_VIEWS = f"""
catalog_ids AS (SELECT DISTINCT dataset, id FROM master_candidates WHERE preference = 1),
inline_ids AS (
    SELECT dataset, datasheet_id, (111000000 + dense_rank() OVER (
        PARTITION BY dataset ORDER BY name, description, type))::VARCHAR AS id
    FROM loaded_datasheets_abilities WHERE ability_id = ''),
unit_factions AS (SELECT dataset, id AS datasheet_id, faction_id FROM {_dedupe_by_id("datasheets")}),
candidate_items(dataset, kind, key, item) AS (
    SELECT dataset, 'abilities', id, [generate_subscripts(faction_ids, 1)::VARCHAR] FROM masters
    UNION SELECT dataset, 'factions', faction_id, ['detachment', id]
    FROM loaded_detachments WHERE id <> ''
    UNION SELECT dataset, 'factions', faction_id, [id] FROM loaded_abilities WHERE id <> ''
    UNION SELECT dataset, 'enhancements', enhancement_id, [datasheet_id]
    FROM loaded_datasheets_enhancements JOIN unit_factions USING (dataset, datasheet_id)
    UNION SELECT dataset, 'keywords', lower(keyword), [faction_id]
    FROM loaded_datasheets_keywords JOIN unit_factions USING (dataset, datasheet_id)
    WHERE faction_id <> ''
    UNION SELECT dataset, 'units', datasheet_id, ['keyword', keyword]
    FROM loaded_datasheets_keywords WHERE keyword <> ''
    UNION SELECT dataset, 'units', leader_id, ['leads', attached_id]
    FROM loaded_datasheets_leader WHERE attached_id <> ''
    UNION SELECT l.dataset, 'units', datasheet_id, [id]
    FROM loaded_datasheets_abilities l JOIN catalog_ids c
        ON c.dataset = l.dataset AND id = ability_id
    UNION SELECT dataset, 'units', datasheet_id, [id]
    FROM inline_ids ANTI JOIN catalog_ids USING (dataset, id)
    UNION {_UNIT_DETAIL_ITEMS}
    UNION {_DETACHMENT_ITEMS}),
list_items AS (
    SELECT * FROM candidate_items SEMI JOIN document_keys USING (dataset, kind, key)
    WHERE key <> '')
"""

PUBLISH_ALL_DOCUMENTS = f"{EXPORT_VIEWS}, {PUBLICATION_VIEWS} SELECT * FROM publication"

_RULE_KINDS = {
    "stratagem": "stratagems",
    "enhancement": "enhancements",
    "detachment_ability": "detachment_abilities",
}
_OPTIONS = " UNION ALL ".join(
    f"""SELECT r.dataset, datasheet_id, detachment_id, '{kind}' AS kind, id
    FROM loaded_datasheets_{table} b JOIN loaded_{table} r
        ON r.dataset = b.dataset AND id = {kind}_id AND id <> ''"""
    for kind, table in _RULE_KINDS.items()
)
_OPTION_LISTS = ", ".join(
    f"list_sort(list_distinct(list(if(kind = '{kind}', id, NULL)))) AS {kind}_ids"
    for kind in _RULE_KINDS
)

UNIT_DETACHMENT_OPTIONS = f"""{EXPORT_VIEWS}
SELECT dataset, datasheet_id, detachment_id, {_OPTION_LISTS}
FROM ({_OPTIONS}) o
SEMI JOIN loaded_datasheets u ON u.dataset = o.dataset AND u.id = datasheet_id AND u.id <> ''
GROUP BY ALL
"""

SOURCE_ERRATA = rf"""{EXPORT_VIEWS},
books AS (
    SELECT *, coalesce(
        try_strptime(regexp_extract(errata_date, '^\d{{4}}-\d\d-\d\d'), '%Y-%m-%d'),
        try_strptime(regexp_extract(errata_date, '^\d\d\.\d\d\.\d{{4}}'), '%d.%m.%Y')) AS moment,
        if(year(moment) > 0, moment::DATE, NULL) AS day
    FROM {_dedupe_by_id("source")})
SELECT dataset, id, name, version, day AS errata_date,
    coalesce(day = max(day) OVER (PARTITION BY dataset), false) AS is_newest,
    len({_child_ids("datasheets", "source_id")}) AS n_datasheets
FROM books p
"""
