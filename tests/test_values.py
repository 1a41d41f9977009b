from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from rulepress.functions import values
from tests.support import evaluate_column_function

CASES = {
    "model_statistic": (
        values.model_statistic,
        {'6"': 6, "3+": 3, '5*+"': 5, "007": 7}
        | dict.fromkeys(["-", "3 +", "1234567890", "4\n"]),
    ),
    "range": (
        partial(values.weapon_number, suffix='"'),
        {'2 4"': 24, "12": 12, '1""': None, "12345": None},
    ),
    "piercing": (
        partial(values.weapon_number, signed=True),
        {"- 1": -1, "-0": 0, "+1": None, "-": None},
    ),
    "dice_mean": (
        values.dice_mean,
        {
            "2D6 + 3": 10.0,
            "d3": 2.0,
            "4": 4.0,
            "0D6": 0.0,
            "D6+": None,
            "D6-1": None,
            "": None,
        },
    ),
    "points": (
        values.points,
        {"85": 85, "+10 pts": 10, "85 PTS": None, "85pts": None, "-": None},
    ),
    "model_count": (
        values.model_count,
        {"1 Warden, 4 Pikers": 5, "some": None, "1 and 0123456789": None},
    ),
    "model_range": (
        values.model_range,
        {"4-9 Pikers": (4, 9), "5 x": (5, 5), "9-4 x": None, "5": None},
    ),
    "leading_date": (
        values.leading_date,
        {
            "2024-02-29 10:00": date(2024, 2, 29),
            "01.03.2025x": date(2025, 3, 1),
            "2025-02-29": None,
            "0000-00-00": None,
            "1.3.2025": None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_parses_valid_values_and_returns_null_for_invalid(spark, name):
    parser, expected = CASES[name]
    assert (
        dict(zip(expected, evaluate_column_function(spark, parser, expected)))
        == expected
    )
