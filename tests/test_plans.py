"""Tests that each plan with a reference SQL query returns the same results as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from portal_lake.plans.registry import PLANS
from portal_lake.plans.sql import list_sql_plans, build_statement
from tests.helpers import LARGE_SCALE_CONF, assert_matches_sql, configured


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(
    request, spark, data_root, awkward_dir, empty_dir
) -> Iterator[dict[str, Future]]:
    """Run the selected plan comparisons concurrently, since each job is too small to saturate the cores."""
    data_dir, settings = {
        "sample": (data_root / "sf0.01", {}),
        "awkward": (awkward_dir, LARGE_SCALE_CONF),
        "empty": (empty_dir, {}),
    }[request.param]

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            PLANS[name](spark, str(data_dir)), build_statement(name), data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    plan_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    with configured(spark, settings), ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in plan_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_plans())
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()
