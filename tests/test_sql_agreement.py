"""Tests that each query with a reference SQL statement returns the same result as that SQL."""

import inspect

import pytest

from tagtally.cli import discover_queries
from tests.support import assert_matches_sql, make_game, write_tables

QUERIES = discover_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

ROWS_FOR_ONE_GAME = {
    "approx_state_growth": 1,
    "approx_tag_count_quantiles": 1,
    "approx_tag_reach": 1,
    "cluster_developers": 1,
    "game_tag_topics": 1,
    "stream_heavy_pairs": 1,
    "studio_networks": 1,
    "tag_hierarchy": 1,
    "topic_tag_weights": 20,
}


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL.keys()))
def test_query_without_sql_returns_no_rows_and_same_schema_on_empty_input(
    spark, empty_dir, awkward_dir, name
):
    empty_df = QUERIES[name](spark, empty_dir)
    assert empty_df.collect() == []
    assert empty_df.dtypes == QUERIES[name](spark, awkward_dir).dtypes


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL.keys()))
def test_query_without_sql_handles_single_game_catalog(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, games=[make_game(1, ["Solo"], ["Oak"], ["Oak"])])
    assert QUERIES[name](spark, data_dir).count() == ROWS_FOR_ONE_GAME.get(name, 0)
