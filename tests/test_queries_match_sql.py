"""Tests that each exact query matches the schema and rows of its DuckDB reference SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from holdfast.errors import NotEnoughHistoryError
from holdfast.plans.catalog import named_queries
from tests.builders import cluster_conditions
from tests.comparison import assert_matches_sql, open_duckdb

QUERIES = named_queries()
QUERIES_REQUIRING_HISTORY = {"fold_summary", "rolling_fold_sets"}


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module", params=["small", "odd", "empty"])
def comparisons(request, spark):
    """Compare selected queries concurrently on one dataset; return completed futures by name."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def check_query(name: str) -> None:
        if request.param == "empty" and name in QUERIES_REQUIRING_HISTORY:
            with pytest.raises(NotEnoughHistoryError):
                QUERIES[name](spark, data_dir)
        else:
            df = QUERIES[name](spark, data_dir)
            assert_matches_sql(df, open_duckdb(data_dir), get_reference_sql(name))

    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    context = cluster_conditions(spark) if request.param == "odd" else nullcontext()
    with context, ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
