"""Tests that each named query with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from spinlog.queries import get_named_queries, get_sql_definition
from tests.support import assert_same_table, run_sql

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if get_sql_definition(query)
}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield a future per selected test case. Small queries mostly wait on the scheduler, so a few run concurrently."""

    def run_query(name, folder):
        return QUERIES[name](spark, folders[folder]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(name, folder, results, folders):
    assert_same_table(
        results[name, folder].result(),
        run_sql(get_sql_definition(QUERIES[name]), folders[folder]),
    )


@pytest.mark.parametrize(
    "expected",
    [[(1, 0.5)], [(1, 0.5)] * 3, [(1, 0.5), (1, 0.5001)], [(1, 0.5), (None, 0.5)]],
)
def test_assert_same_table_detects_differences(expected):
    with pytest.raises(AssertionError):
        assert_same_table(
            pa.table({"id": [1, 1], "share": [0.5, 0.5]}), (["id", "share"], expected)
        )
