"""Parse numbers and dates from cleaned rule text. Unparseable values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    when,
)

from rulepress.functions.text import null_if_empty

_DICE_PATTERN = r"\A(\d{1,4})?d(\d{1,4})(?:\+(\d{1,4}))?\z"
_MODEL_RANGE_PATTERN = r"\A(\d{1,4})(?:-(\d{1,4}))? "


def _extract_int(text: Column | str, pattern: str, group: int = 1) -> Column:
    # Only cast valid input: a failed ``try_cast`` throws and catches an exception, which is slow.
    return null_if_empty(regexp_extract(text, pattern, group)).cast("int")


def parse_line_number(text: Column | str) -> Column:
    """Parse a ``line`` value as the row's position within its unit."""
    return _extract_int(text, r"\A(\d{1,9})\z")


def model_statistic(text: Column | str) -> Column:
    """Extract the integer from a profile value such as ``6"``, ``3+`` or ``5*``."""
    return _extract_int(text, r'\A(\d{1,9})[+*"]*\z')


def normalize_weapon_value(text: Column | str) -> Column:
    """Lowercase a weapon value and remove spaces before parsing."""
    return lower(replace(text, lit(" ")))


def weapon_number(text: Column | str, suffix: str = "", signed: bool = False) -> Column:
    """Parse a weapon value of up to four digits with an optional ``suffix`` character."""
    sign_pattern = "-?" if signed else ""
    suffix_pattern = f"[{suffix}]?" if suffix else ""
    return _extract_int(
        normalize_weapon_value(text), rf"\A({sign_pattern}\d{{1,4}}){suffix_pattern}\z"
    )


def dice_mean(text: Column | str) -> Column:
    """Return the expected value of a number or a dice expression such as ``D3`` or ``2D6 + 3``."""
    n_dice, n_faces, bonus = (
        _extract_int(normalize_weapon_value(text), _DICE_PATTERN, group)
        for group in (1, 2, 3)
    )
    expected_roll = coalesce(n_dice, lit(1)) * (n_faces + 1) / 2 + coalesce(
        bonus, lit(0)
    )
    return coalesce(weapon_number(text).cast("double"), expected_roll)


def points(cost: Column | str) -> Column:
    """Parse a points cost such as ``85``, ``85 pts`` or ``+10``."""
    return _extract_int(cost, r"\A\+?(\d{1,9})(?: pts)?\z")


def model_count(description: Column | str) -> Column:
    """The sum of all numbers in a text such as ``1 Warden and 4 Pikers``."""
    numbers = regexp_extract_all(description, lit(r"\d+"), 0)
    initial_value = when(size(numbers) > 0, lit(0).cast("bigint"))
    return aggregate(
        numbers,
        initial_value,
        lambda acc, x: acc + when(length(x) <= 9, x.try_cast("bigint")),
    )


def model_range(description: Column | str) -> Column:
    """Parse a prefix such as ``5 Pikers`` or ``4-9 Pikers`` into ``struct<least, most>``."""
    min_count = _extract_int(description, _MODEL_RANGE_PATTERN, 1)
    max_count = coalesce(_extract_int(description, _MODEL_RANGE_PATTERN, 2), min_count)
    return when(
        max_count >= min_count,
        struct(min_count.alias("least"), max_count.alias("most")),
    )


def leading_date(text: Column | str) -> Column:
    """Parse a leading date in ``yyyy-MM-dd`` or ``dd.MM.yyyy`` format."""
    iso_text = regexp_replace(text, r"\A(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1")
    return regexp_extract(iso_text, r"\A(?!0000)\d{4}-\d\d-\d\d", 0).try_cast("date")
