"""Verify that each query with a reference SQL statement returns exactly the same result as that statement."""

import inspect

import pytest

from gatehouse.queries import (
    deliveries,
    deliveries_sql,
    files,
    files_sql,
    gates,
    gates_sql,
    market,
    market_sql,
    quality,
    quality_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

MODULES = {
    gates: gates_sql,
    runs: runs_sql,
    files: files_sql,
    quality: quality_sql,
    deliveries: deliveries_sql,
    market: market_sql,
    streams: streams_sql,
}
parametrize_queries = pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for module, sql_module in MODULES.items()
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
        and not name.startswith("_")
        and hasattr(sql_module, name.upper())
    ],
)


@parametrize_queries
def test_matches_sql_on_sample_data(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)


@parametrize_queries
def test_matches_sql_on_edge_case_data_without_broadcast_joins(
    spark, awkward_dir, as_if_large, query, statement
):
    assert_matches_sql(query(spark, awkward_dir), statement, awkward_dir)
