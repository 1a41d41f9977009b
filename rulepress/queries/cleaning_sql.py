"""DuckDB SQL equivalents of the queries in :mod:`rulepress.queries.cleaning`."""

from rulepress.queries.views_sql import TEXT_RULES, scrub_text, apply_text_rules

_MARKUP_RULES = list(TEXT_RULES)[:3]
_TYPOGRAPHY_RULES = list(TEXT_RULES)[3:]
_KEEP_UNICODE_RULES = [rule for rule in TEXT_RULES if rule != "drop_non_ascii"]


def _build_description_query(expression: str) -> str:
    return f"SELECT datasheet_id, line, {expression} AS description FROM datasheets_abilities"


SCRUB_COLUMNS = f"SELECT {scrub_text('COLUMNS(*)')} FROM datasheets_abilities"

SCRUB_KEEP_UNICODE = f"""
SELECT id, {scrub_text("name", *_KEEP_UNICODE_RULES)} AS name,
    {scrub_text("description", *_KEEP_UNICODE_RULES)} AS description, faction_id
FROM abilities
"""

STRIP_MARKUP = (
    f"SELECT page_id, {scrub_text('html', *_MARKUP_RULES)} AS text FROM pages"
)

NORMALIZE_TYPOGRAPHY = _build_description_query(
    scrub_text("description", *_TYPOGRAPHY_RULES)
)
FILL_NULL_TEXT = _build_description_query("coalesce(description, '')")
DECODE_ENTITIES = _build_description_query(
    apply_text_rules("description", "decode_entities")
)
BREAKS_TO_NEWLINES = _build_description_query(
    apply_text_rules("description", "breaks_to_newlines")
)
STRIP_TAGS = _build_description_query(apply_text_rules("description", "strip_tags"))
NORMALIZE_PUNCTUATION = _build_description_query(
    apply_text_rules("description", "normalize_punctuation")
)
DROP_NON_ASCII = _build_description_query(
    apply_text_rules("description", "drop_non_ascii")
)
NORMALIZE_NEWLINES = _build_description_query(
    apply_text_rules("description", "normalize_newlines")
)
TRIM_AROUND_NEWLINES = _build_description_query(
    apply_text_rules("description", "trim_around_newlines")
)
COLLAPSE_BLANK_LINES = _build_description_query(
    apply_text_rules("description", "collapse_blank_lines")
)
TRIM_TEXT = _build_description_query(apply_text_rules("description", "trim_text"))
