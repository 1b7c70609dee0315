"""Compare queries with their equivalent SQL on sample and edge-case data, and test empty input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadtally.catalog import all_queries, equivalent_sql, has_sql
from tests.comparison import assert_matches_sql, physical_plan
from tests.settings import STRESS_SETTINGS

QUERIES = all_queries()
CASES = [
    (name, folder)
    for folder in ("odd_dir", "sample_dir", "empty_dir")
    for name in QUERIES
    if has_sql(name) or folder == "empty_dir"
]

# These queries report column-level statistics, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {"sensor_column_profile": 41, "sensor_correlations": 91}

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def check(spark, name: str, folder: str, data_dir: str) -> None:
    session = spark.newSession()
    if folder == "odd_dir":
        for key, value in STRESS_SETTINGS.items():
            session.conf.set(key, value)
    result = QUERIES[name](session, data_dir)
    plan = physical_plan(result)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    if folder == "empty_dir":
        assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    else:
        assert assert_matches_sql(result, equivalent_sql(name), data_dir) > 0


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since a small query leaves most cores idle."""
    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["folder"]): pool.submit(
            check, spark, **case, data_dir=request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query(checks, name, folder):
    checks[name, folder].result()
