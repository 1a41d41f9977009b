"""DuckDB SQL equivalents of the queries in :mod:`rulepress.queries.units`."""

from rulepress.queries.views_sql import EXPORT_VIEWS, FIELD_VIEWS, apply_text_rules

_STATISTICS = ("m", "t", "sv", "inv_sv", "w", "ld", "oc")
_DIGITS = r"\d{1,4}"


def _parse_statistic(column: str) -> str:
    return rf"""try_cast(regexp_extract(p.{column}, '^(\d{{1,9}})[+*"]*$', 1) AS INTEGER)"""


def _extract_integer(column: str, pattern: str, group: int = 1) -> str:
    normalized = f"lower(replace(\"{column}\", ' ', ''))"
    return f"try_cast(regexp_extract({normalized}, '^{pattern}$', {group}) AS INTEGER)"


def _dice_mean(column: str) -> str:
    dice_pattern = rf"({_DIGITS})?d({_DIGITS})(?:\+({_DIGITS}))?"
    count, faces, bonus = (
        _extract_integer(column, dice_pattern, group) for group in (1, 2, 3)
    )
    expected_value = f"coalesce({count}, 1) * ({faces} + 1) / 2 + coalesce({bonus}, 0)"
    return f"coalesce({_extract_integer(column, f'({_DIGITS})')}, {expected_value})"


DEDUPE_DATASHEETS = f"{FIELD_VIEWS} SELECT * FROM units"

_PARSED_STATISTICS = ", ".join(
    f"{_parse_statistic(name)} AS {name}" for name in _STATISTICS
)
_PARSE_FAILURES = ", ".join(
    f"if({_parse_statistic(name)} IS NULL AND p.{name} NOT IN ('', '-'), '{name}', '')"
    for name in _STATISTICS
)

TYPED_MODEL_PROFILES = f"""{FIELD_VIEWS}
SELECT datasheet_id, line, name, {_PARSED_STATISTICS},
    [failed FOR failed IN [{_PARSE_FAILURES}] IF failed <> ''] AS unparsed
FROM (SELECT DISTINCT * FROM clean_datasheets_models) p
"""

TYPED_WEAPON_PROFILES = f"""{FIELD_VIEWS}
SELECT datasheet_id, line, line_in_wargear, name,
    lower(replace("range", ' ', '')) = 'melee' AS is_melee,
    {_extract_integer("range", f'({_DIGITS})"?')} AS range_inches,
    {_extract_integer("bs_ws", f"({_DIGITS})[+]?")} AS skill,
    {_extract_integer("s", f"({_DIGITS})")} AS strength,
    {_extract_integer("ap", f"(-?{_DIGITS})")} AS piercing,
    {_dice_mean("a")} AS mean_attacks, {_dice_mean("d")} AS mean_damage
FROM (SELECT DISTINCT * FROM clean_datasheets_wargear)
"""

WEAPON_TRAIT_INDEX = f"""{FIELD_VIEWS}
SELECT lower({apply_text_rules("piece", "trim_text")}) AS trait, count(DISTINCT profile) AS n_profiles,
    count(DISTINCT profile) FILTER (lower(type) = 'melee') AS n_melee_profiles,
    count(DISTINCT datasheet_id) AS n_datasheets
FROM (SELECT datasheet_id, type, [datasheet_id, line, line_in_wargear] AS profile,
        unnest(string_split(description, ',')) AS piece
    FROM clean_datasheets_wargear WHERE datasheet_id <> '')
WHERE trait <> '' GROUP BY ALL
"""

UNIT_COST_OPTIONS = rf"""{FIELD_VIEWS}
SELECT p.* EXCLUDE (runs),
    if(regexp_matches(description, '\d{{10}}'), NULL,
        list_sum([try_cast(run AS BIGINT) FOR run IN runs]))::BIGINT AS n_models,
    p.points / nullif(n_models, 0) AS points_per_model, b.points IS NOT NULL AS is_base
FROM (SELECT *, regexp_extract_all(description, '\d+') AS runs FROM prices) p
LEFT JOIN base_prices b USING (datasheet_id, line, description, cost)
"""

COST_ROLLUP = f"""{FIELD_VIEWS}
SELECT if(faction_id IS NULL, 'all', if(role IS NULL, 'faction', 'role')) AS level, faction_id,
    role, count(*) AS n_units, count(points) AS n_priced, min(points) AS min_points,
    max(points) AS max_points, avg(points) AS mean_points
FROM priced_units GROUP BY ROLLUP (faction_id, role) HAVING count(*) > 0
"""

LEADER_ATTACHMENTS = f"""{FIELD_VIEWS}
SELECT DISTINCT leader_id, attached_id, l.name AS leader_name, a.name AS attached_name,
    l.faction_id = a.faction_id AND l.faction_id <> '' AS same_faction,
    [attached_id, leader_id] IN (SELECT [leader_id, attached_id] FROM clean_datasheets_leader)
        AS mutual,
    l.points::BIGINT + a.points AS min_points
FROM clean_datasheets_leader
JOIN priced_units l ON l.id = leader_id JOIN priced_units a ON a.id = attached_id
WHERE leader_id <> attached_id
"""

TOP_ABILITIES_PER_FACTION = f"""{FIELD_VIEWS},
counts AS (
    SELECT faction_id, master_id, count(DISTINCT id) AS n_units
    FROM resolved JOIN units ON id = datasheet_id
    WHERE master_id IS NOT NULL AND faction_id <> '' GROUP BY ALL)
SELECT faction_id,
    row_number() OVER (PARTITION BY faction_id ORDER BY n_units DESC, master_id) AS place,
    master_id, name, n_units, n_units / n_all AS share
FROM counts JOIN master ON id = master_id
JOIN (SELECT faction_id, count(*) AS n_all FROM units GROUP BY ALL) USING (faction_id)
QUALIFY place <= 10
"""

UNIT_SIZE_LIMITS = f"""{EXPORT_VIEWS},
sizes AS (
    SELECT DISTINCT dataset, datasheet_id, line, description,
        regexp_extract(description, '^({_DIGITS})(?:-({_DIGITS}))? ', ['n', 'm']) AS found,
        try_cast(found['n'] AS INTEGER) AS n, coalesce(try_cast(found['m'] AS INTEGER), n) AS m
    FROM loaded_datasheets_unit_composition WHERE datasheet_id <> '')
SELECT dataset, datasheet_id, (sum(n) FILTER (m >= n))::BIGINT AS min_models,
    (sum(m) FILTER (m >= n))::BIGINT AS max_models, count(*) AS n_lines,
    count(*) - count(*) FILTER (m >= n) AS n_unreadable
FROM sizes GROUP BY ALL
"""
