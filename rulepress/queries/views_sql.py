"""Common table expressions (CTEs) shared by the queries' DuckDB reference statements.

They reimplement the rules sequentially, without regard to scale, and share no code with the
Spark jobs apart from the list of declared tables.
"""

from __future__ import annotations

from rulepress.spec import RULE_EXPORT

WHITE_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
PADDING = rf"[{WHITE_SPACE}\x1F]"

# Text cleaning rules in execution order, each a list of (pattern, replacement) pairs.
TEXT_RULES = {
    "decode_entities": [
        ("&amp;", "&"),
        ("&nbsp;", " "),
        ("&quot;", '"'),
        ("&apos;|&#39;", "''"),
    ],
    "breaks_to_newlines": [(f"(?i)<br[{WHITE_SPACE}]*/?>", "\n")],
    "strip_tags": [("<[^>]+>", "")],
    "normalize_punctuation": [
        (r"[\x{2018}-\x{201B}]", "''"),
        (r"[\x{201C}-\x{201F}]", '"'),
        (r"[\x{2013}\x{2014}\x{2212}\x{B7}]", "-"),
        (r"\x{A0}", " "),
        (r"\x{2026}", "..."),
        (r"\x{2022}", "*"),
        (r"\x{D7}", "x"),
        (r"\x{F7}", "/"),
    ],
    "drop_non_ascii": [("[[:^ascii:]]", "")],
    "normalize_newlines": [(r"\r\n?", "\n")],
    "trim_around_newlines": [(r"[ \t]*\n[ \t]*", "\n")],
    "collapse_blank_lines": [(r"\n\n+", "\n\n")],
    "trim_text": [(f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", "")],
}


def apply_text_rules(expr: str, *rules: str) -> str:
    """Build a SQL expression that applies the named text rules to ``expr``."""
    for rule in rules:
        for pattern, replacement in TEXT_RULES[rule]:
            expr = f"regexp_replace({expr}, '{pattern}', '{replacement}', 'g')"
    return expr


def scrub_text(expr: str, *rules: str) -> str:
    """Build a SQL expression that fills nulls with '' and applies text rules (all by default)."""
    return apply_text_rules(f"coalesce({expr}, '')", *(rules or TEXT_RULES))


def strip_terminator(record: str) -> str:
    return rf"regexp_replace(regexp_replace({record}, '{PADDING}+$', ''), '\|$', '')"


def has_terminator(text: str) -> str:
    return rf"regexp_matches({text}, '\|{PADDING}*$')"


def count_pipes(text: str) -> str:
    return f"(len(string_split({text}, '|')) - 1)"


_FIELD_TABLES = (
    "factions abilities datasheets datasheets_abilities datasheets_keywords datasheets_models "
    "datasheets_wargear datasheets_models_cost datasheets_leader"
).split()

_CLEAN_TABLES = ",\n".join(
    f"clean_{name} AS (SELECT {scrub_text('COLUMNS(*)')} FROM {name})"
    for name in _FIELD_TABLES
)

# CTEs over the field tables: cleaned tables, units, prices and the ability master.
FIELD_VIEWS = rf"""
WITH RECURSIVE {_CLEAN_TABLES},
links AS (SELECT * FROM clean_datasheets_abilities WHERE ability_id <> ''),
inline AS (SELECT * FROM clean_datasheets_abilities WHERE ability_id = ''),
units AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS n_rows
    FROM clean_datasheets d WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY d) = 1),
prices AS (
    SELECT DISTINCT *,
        try_cast(regexp_extract(cost, '^\+?(\d{{1,9}})( pts)?$', 1) AS INTEGER) AS points,
        starts_with(cost, '+') AS is_addon
    FROM clean_datasheets_models_cost WHERE datasheet_id <> ''),
base_prices AS (
    SELECT * FROM prices WHERE points IS NOT NULL AND NOT is_addon
    QUALIFY row_number() OVER (
        PARTITION BY datasheet_id ORDER BY points, line, description, cost) = 1),
priced_units AS (
    SELECT units.*, points FROM units LEFT JOIN base_prices ON datasheet_id = id),
memberships AS (
    SELECT id, name, description, list(faction_id ORDER BY faction_id) AS faction_ids
    FROM clean_abilities GROUP BY ALL),
catalog_rows AS (
    SELECT id, m.name, m.description, type, faction_ids
    FROM memberships m JOIN links ON ability_id = id
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY m.name, m.description, type) = 1),
generated_rows AS (
    SELECT (111000000 + row_number() OVER (ORDER BY name, description, type))::VARCHAR AS id,
        name, description, type, list(datasheet_id ORDER BY datasheet_id) AS datasheet_ids,
        []::VARCHAR[] AS faction_ids
    FROM inline GROUP BY name, description, type),
kept_generated_rows AS (
    SELECT * EXCLUDE (datasheet_ids) FROM generated_rows ANTI JOIN catalog_rows USING (id)),
master AS (SELECT * FROM catalog_rows UNION ALL SELECT * FROM kept_generated_rows),
resolved AS (
    SELECT datasheet_id, line, if(id IS NULL, 'unknown', 'catalog') AS origin, id AS master_id,
        c.name, c.description, links.type, parameter
    FROM links LEFT JOIN catalog_rows c ON ability_id = id
    UNION ALL
    SELECT datasheet_id, line, 'inline', id, name, description, type, parameter
    FROM inline LEFT JOIN kept_generated_rows USING (name, description, type)),
unit_keywords AS (
    SELECT k.*, lower(keyword) AS keyword_key, faction_id
    FROM clean_datasheets_keywords k JOIN units ON datasheet_id = id WHERE keyword <> '')
"""


def build_record_views(width: str = "width", rows: str = "export_lines") -> str:
    """Build the export CTEs ``texts``, ``layouts``, ``pieces``, ``records`` and ``parsed``."""
    return rf"""
WITH texts AS (
    SELECT file_id, count(line) = count(*) AS is_utf8,
        regexp_replace(string_agg(line || chr(10), '' ORDER BY line_no), '^\x{{FEFF}}', '') AS text
    FROM (SELECT file_id, line_no, try(decode(content)) AS line FROM {rows}) GROUP BY file_id),
split_texts AS (
    SELECT file_id,
        regexp_split_to_array(text, '\r\n|[\n-\r\x1C-\x1E\x{{85}}\x{{2028}}\x{{2029}}]') AS parts
    FROM texts WHERE is_utf8),
layouts AS (
    SELECT file_id, parts[2:-2] AS body, len(parts) - 1 AS n_lines,
        string_split({strip_terminator("parts[1]")}, '|') AS names,
        {count_pipes("parts[1]")} AS header_pipes,
        [[{count_pipes("line")}, {has_terminator("line")}::BIGINT] FOR line IN body] AS counts,
        header_pipes + list_contains(counts, [header_pipes + 1, 1])::INTEGER AS width
    FROM split_texts),
states AS (
    -- The delimiters of the open record before each line; -1 where no record is open.
    SELECT file_id, body, list_reduce(counts, lambda seen, line: list_append(seen,
        if(greatest(seen[-1], 0) + line[1] + line[2] > {width},
            -1, greatest(seen[-1], 0) + line[1])), [-1::BIGINT])[:-2] AS open_before
    FROM layouts),
numbered_lines AS (
    SELECT *, count_if(state = -1) OVER (PARTITION BY file_id ORDER BY nth) AS record_no
    FROM (SELECT file_id, unnest(body) AS line, unnest(open_before) AS state,
            generate_subscripts(body, 1) AS nth FROM states)),
pieces AS (
    SELECT file_id, record_no::BIGINT AS record_no, string_agg(line, '' ORDER BY nth) AS record,
        count(*) AS n_lines, sum({count_pipes("line")})::INTEGER AS n_pipes,
        count_if(contains(line, '|')) AS n_lines_with_pipes
    FROM numbered_lines GROUP BY ALL),
records AS (SELECT * FROM pieces WHERE NOT regexp_full_match(record, '{PADDING}*')),
parsed AS (
    SELECT file_id, record_no, names,
        list_resize([nullif(field, '') FOR field IN string_split({strip_terminator("record")}, '|')],
            len(names)) AS fields
    FROM records JOIN (SELECT file_id, names FROM layouts) USING (file_id))
"""


_DECLARED_TABLES = ", ".join(
    f"('{table.name}', '{table.file_name}', {list(table.columns)})"
    for table in RULE_EXPORT.tables
)

_LOADED_TABLES = ",\n".join(
    f"loaded_{table.name} AS (SELECT dataset, record_no, fields, "
    + ", ".join(
        f'fields[{index}] AS "{column}"'
        for index, column in enumerate(table.columns, 1)
    )
    + f" FROM loaded WHERE table_name = '{table.name}')"
    for table in RULE_EXPORT.tables
)


def build_export_views(files: str = "export_files") -> str:
    """Extend :func:`build_record_views` with file checks, loaded tables and per-dataset masters."""
    return f"""{build_record_views()},
declared(table_name, file_name, columns) AS (VALUES {_DECLARED_TABLES}),
current_files AS (
    SELECT * FROM {files} QUALIFY row_number() OVER (
        PARTITION BY dataset, file_name ORDER BY fetched_at DESC, file_id DESC) = 1),
checked AS (
    SELECT file_id, dataset, table_name, fetched_at, columns, n_records,
        [name FOR name IN columns IF NOT list_contains(names, name)] AS absent,
        CASE WHEN NOT is_utf8 THEN 'unreadable' WHEN n_records IS NULL THEN 'empty'
            WHEN len(absent) > 0 THEN 'bad_schema' ELSE 'loaded' END AS status
    FROM export_files JOIN datasets USING (dataset) JOIN declared USING (file_name)
    LEFT JOIN texts USING (file_id) LEFT JOIN layouts USING (file_id)
    LEFT JOIN (SELECT file_id, count(*) AS n_records FROM records GROUP BY ALL) USING (file_id)),
good_files AS (
    SELECT *, lag(file_id) OVER in_order AS previous_file_id, row_number() OVER in_order AS nth,
        lead(file_id) OVER in_order IS NULL AS is_newest
    FROM checked WHERE status = 'loaded'
    WINDOW in_order AS (PARTITION BY dataset, table_name ORDER BY fetched_at, file_id)),
good_rows AS (
    SELECT file_id, record_no, dataset, table_name, fetched_at,
        [{scrub_text("fields[list_position(names, name)]")} FOR name IN columns] AS fields
    FROM good_files JOIN parsed USING (file_id)),
loaded AS (
    SELECT dataset, table_name, record_no, fields
    FROM good_rows SEMI JOIN current_files USING (file_id)),
cells AS (
    SELECT dataset, table_name, record_no, unnest(columns) AS column_name, unnest(fields) AS value
    FROM loaded JOIN declared USING (table_name)),
{_LOADED_TABLES},
ready AS (
    SELECT dataset FROM loaded_abilities INTERSECT SELECT dataset FROM loaded_datasheets_abilities),
master_candidates AS (
    SELECT a.dataset, id, a.name, a.description, type, faction_ids, 1 AS preference
    FROM (SELECT dataset, id, name, description, list(faction_id ORDER BY faction_id) AS faction_ids
        FROM loaded_abilities WHERE id <> '' GROUP BY ALL) a
    JOIN loaded_datasheets_abilities l ON a.dataset = l.dataset AND id = ability_id
    UNION ALL
    SELECT dataset, (111000000 + dense_rank() OVER (
            PARTITION BY dataset ORDER BY name, description, type))::VARCHAR,
        name, description, type, [], 2
    FROM loaded_datasheets_abilities SEMI JOIN ready USING (dataset) WHERE ability_id = ''),
masters AS (
    SELECT * EXCLUDE (preference) FROM master_candidates QUALIFY row_number() OVER (
        PARTITION BY dataset, id ORDER BY preference, name, description, type) = 1)
"""


EXPORT_VIEWS = build_export_views()

_CSV_FIELD = r'(?:"(?:[^"]|"")*"(?:[^"|\r\n][^|\r\n]*)?|[^"|\r\n][^|\r\n]*|)'

# CTEs appended to the export views: the version in each file and each dataset's sync state.
STATE_VIEWS = rf"""
second_rows AS (
    SELECT file_id,
        regexp_extract(text, '(?s)^{_CSV_FIELD}(?:\|{_CSV_FIELD})*(?:\r\n|\r|\n)(.*)', 1) AS rest,
        regexp_extract(rest, '^(?:"((?:[^"]|"")*)"?)?([^|\r\n]*)', ['quoted', 'plain']) AS field
    FROM texts WHERE is_utf8),
file_versions AS (
    SELECT file_id,
        {apply_text_rules('''replace(field.quoted, '""', '"') || field.plain''', "trim_text")} AS version
    FROM second_rows WHERE regexp_matches(rest, '^[^\r\n]')),
source_versions AS (
    SELECT d.dataset, if(f.file_id IS NULL, '', version) AS version
    FROM datasets d
    LEFT JOIN current_files f ON f.dataset = d.dataset AND file_name = 'Last_update.csv'
    LEFT JOIN file_versions USING (file_id)),
manifests AS (
    SELECT dataset, manifest, if(try(json_type(manifest)) = 'OBJECT', manifest, NULL) AS object
    FROM datasets),
manifest_strings AS (
    SELECT dataset, e.key, arg_max_null(if(e.type = 'VARCHAR', e.value ->> '$', NULL), e.id) AS text
    FROM manifests, json_each(object) e GROUP BY ALL),
sync_state AS (
    SELECT m.dataset, coalesce(v.text, '0000-00-00 00:00:00') AS version,
        coalesce(r.text, '') AS last_sync_run,
        if(manifest IS NULL, 'absent', if(object IS NULL, 'broken', 'ok')) AS manifest_status
    FROM manifests m
    LEFT JOIN manifest_strings v ON v.dataset = m.dataset AND v.key = 'source_version'
    LEFT JOIN manifest_strings r ON r.dataset = m.dataset AND r.key = 'last_sync_run'),
changed AS (
    SELECT dataset, v.version AS source_version, s.version AS stored_version,
        if(v.version IS NULL, 'unreadable', if(v.version = '', 'unknown', 'different')) AS reason
    FROM source_versions v JOIN sync_state s USING (dataset)
    WHERE nullif(v.version, '') IS DISTINCT FROM s.version),
synced AS (SELECT dataset FROM changed JOIN ready USING (dataset) WHERE reason <> 'unreadable')
"""

VERSION_VIEWS = f"{EXPORT_VIEWS}, {STATE_VIEWS}"
