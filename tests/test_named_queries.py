"""Test that named queries match their reference SQL and handle empty tables."""

import importlib
import importlib.util

import pytest

from flightlens.plans.catalog import named_queries
from tests.support import assert_same_rows, run_sql

QUERIES = named_queries()


def get_sql_statement(query_name: str) -> str | None:
    module = f"{QUERIES[query_name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), query_name.upper(), None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_statement(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    actual = QUERIES[name](spark, data_dir).toArrow()
    expected = run_sql(get_sql_statement(name), data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_statement(name)])
def test_reference_sql_returns_rows_for_edge_case_tables(odd_dir, name):
    assert run_sql(get_sql_statement(name), odd_dir).num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
