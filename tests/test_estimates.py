from __future__ import annotations

import pytest

from rulepress.queries import insights
from rulepress.queries.views_sql import EXPORT_VIEWS, FIELD_VIEWS
from tests.support import run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        f"""{EXPORT_VIEWS}
        SELECT table_name, column_name, count(nullif(value, '')), count(DISTINCT nullif(value, ''))
        FROM cells GROUP BY ALL""",
    )
    estimates = sorted(insights.approx_column_distincts(spark, data_dir).collect())
    for estimate, exact in zip(estimates, sorted(rows), strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate.approx_distinct == pytest.approx(exact[3], rel=0.02)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        f"""{FIELD_VIEWS}
        SELECT role, list(points ORDER BY points) FROM priced_units WHERE points IS NOT NULL
        GROUP BY role""",
    )
    prices_by_role = dict(rows)
    quantiles = insights.approx_cost_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == [
        (role, percentile)
        for role in sorted(prices_by_role)
        for percentile in (10, 50, 90, 99)
    ]
    for role, percentile, n_units, points in quantiles:
        assert n_units == len(prices_by_role[role])
        ranks = [
            rank
            for rank, price in enumerate(prices_by_role[role], 1)
            if price == points
        ]
        assert any(abs(rank - n_units * percentile / 100) <= 1 for rank in ranks)
