"""Tests that every query with reference SQL returns the same rows as that SQL does in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from stationcast.plans.registry import all_queries
from tests.support import assert_same_rows, run_sql


def get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if get_reference_sql(query)
]


def assert_query_matches_sql(spark, query, data_dir):
    expected = run_sql(data_dir, get_reference_sql(query))
    assert_same_rows(query(spark, data_dir).toArrow(), expected)
    return expected.num_rows


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_sample_tables(spark, query, sample_dir):
    assert assert_query_matches_sql(spark, query, sample_dir) > 0


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_edge_case_tables_without_broadcast_joins(
    spark, query, awkward_dir, set_option
):
    """Also exercise the salted joins and multi-partition execution used for large tables."""
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert assert_query_matches_sql(spark, query, awkward_dir) > 0


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_empty_tables(spark, query, empty_dir):
    assert_query_matches_sql(spark, query, empty_dir)
