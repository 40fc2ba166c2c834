"""Tests comparing every query that can be expressed in SQL with its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from reelwise.cli import discover_queries
from tests.helpers import assert_matches_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir, empty_dir):
    """Yield futures for the selected cases, run concurrently because a single small query leaves most cores idle."""
    input_dirs = {"sample": data_dir, "edge_cases": awkward_dir, "empty": empty_dir}

    def compare_with_sql(name: str, tables: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, input_dirs[tables]),
            SQL_STATEMENTS[name],
            input_dirs[tables],
        )

    executor = ThreadPoolExecutor(5)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    yield {
        (case["name"], case["tables"]): executor.submit(compare_with_sql, **case)
        for case in cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "edge_cases", "empty"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
