"""Run every query on sample, edge-case and empty tables, comparing to reference SQL if present."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import DataFrame

from rulepress.operators import blocks
from rulepress.operators.gathering import gather_blocks
from rulepress.plans import catalog
from rulepress.queries import available
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, settings

QUERIES = available()

# The edge-case scenario also exercises the large-data code paths, such as multiple blocks per
# file, with non-default session settings.
SCENARIOS = {
    "sample_dir": {},
    "odd_dir": LARGE_DATA_SETTINGS
    | {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
    "empty_dir": {},
}


def check(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    reference_sql = getattr(
        import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    result = query(spark, data_dir)
    if reference_sql:
        assert_matches_sql(result, data_dir, reference_sql)
    else:
        result.collect()
    assert_scalable_plan(result)


def assert_scalable_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan


def install_plan_checks(spark, patch: pytest.MonkeyPatch) -> None:
    """Check the plan of every written or checkpointed DataFrame, not just the final result."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(method):
        def wrapper(df: DataFrame):
            assert_scalable_plan(df)
            return method(df)

        return wrapper

    patch.setattr(
        dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
    )
    patch.setattr(
        dataframe_cls, "checkpoint", with_plan_check(dataframe_cls.checkpoint)
    )


@pytest.fixture(scope="module", params=SCENARIOS)
def outcomes(request, spark):
    """Check the selected queries and return their futures, keyed by query name.

    The checks run concurrently because they spend most of their time waiting on query planning.
    """
    data_dir = request.getfixturevalue(request.param)
    tests = (item for item in request.session.items if "outcomes" in item.fixturenames)
    selected_params = (test.callspec.params for test in tests)
    names = [
        params["name"]
        for params in selected_params
        if params["outcomes"] == request.param
    ]
    scenario = settings(spark, SCENARIOS[request.param])
    with scenario, pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        install_plan_checks(spark, patch)
        if request.param == "odd_dir":
            patch.setattr(
                blocks, "gather_blocks", lambda lines, _: gather_blocks(lines, 3)
            )
            patch.setattr(catalog, "MAX_COPIED_BYTES", 0)
        return {name: pool.submit(check, spark, name, data_dir) for name in names}


@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name):
    outcomes[name].result()
