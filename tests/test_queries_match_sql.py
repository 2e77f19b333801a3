"""Compare each exact query with its reference SQL on sample, edge-case (with small tasks) and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from hazecast.plans import sql
from hazecast.plans.registry import named_queries
from tests.support import SMALL_TASK_CONF, assert_same_rows, configured, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark) -> dict[str, Future]:
    """Run the selected queries concurrently, because a single query on so few rows leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query_and_reference(name: str) -> tuple:
        return named_queries()[name](spark, data_dir).toArrow(), run_sql(
            data_dir, sql.load_statement(name)
        )

    with configured(
        spark, SMALL_TASK_CONF if request.param == "awkward" else {}
    ), ThreadPoolExecutor(6) as pool:
        return {
            case["name"]: pool.submit(run_query_and_reference, case["name"])
            for case in cases
            if case["outcomes"] == request.param
        }


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(name, outcomes):
    actual, expected = outcomes[name].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
