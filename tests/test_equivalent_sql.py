"""Check that every query with a SQL equivalent matches it on realistic, edge-case and empty tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from comove.catalog import get_all_queries, get_equivalent_sql
from tests.support import assert_same_rows, run_equivalent_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_equivalent_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each selected test case. Queries run concurrently because small tables leave most cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
        if case["tables"] != "sample_dir" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(results, request, name, tables):
    assert_same_rows(
        results[name, tables].result(),
        run_equivalent_sql(request.getfixturevalue(tables), name),
    )


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0
