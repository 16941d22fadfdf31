"""Run every named query on edge-case, empty and typical data, and compare it with its SQL."""

import math

import pytest

from tablewash.cli import get_named_queries
from tablewash.queries.sql import load_statements
from tests.support import assert_same_rows, connect_duckdb, started_queries

QUERIES = get_named_queries()
STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    with started_queries(request, QUERIES, spark, data_dir) as futures:
        yield futures


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), connect_duckdb(data_dir), STATEMENTS[name])


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_reference_sql_returns_finite_values(results, name):
    values = (
        value for row in results[name].result().to_pylist() for value in row.values()
    )
    assert all(math.isfinite(value) for value in values if isinstance(value, float))
