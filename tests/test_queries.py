"""Tests that compare each exact-result query with its reference DuckDB SQL on the sample tables."""

import pytest

from blotter.queries import sql
from blotter.queries.catalog import QUERIES
from tests.compare import assert_same_rows, run_duckdb_query

SQL_STATEMENTS = sql.load_statements()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_duckdb_reference(spark, data_dir, capsys, name):
    result = QUERIES[name](spark, data_dir)
    columns, expected = run_duckdb_query(SQL_STATEMENTS[name], data_dir)
    assert expected, "an empty result would prove nothing"
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)

    result.explain()
    plan = capsys.readouterr().out
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def test_groups_are_not_split_after_union_of_shuffle_joins(
    spark, data_dir, as_if_large
):
    name = "incremental_enrichment_refresh"
    _, expected = run_duckdb_query(SQL_STATEMENTS[name], data_dir)
    assert_same_rows(QUERIES[name](spark, data_dir).collect(), expected)


def test_zone_join_does_not_shuffle_incidents(spark, data_dir, capsys):
    QUERIES["zone_spatial_join"](spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan
    assert (
        "ReadSchema: struct<report_number:string,longitude:double,latitude:double>"
        in plan
    )


def test_filters_are_pushed_down_to_scan(spark, data_dir, capsys):
    QUERIES["facet_filter"](spark, data_dir).explain("formatted")
    pushed = next(
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    )
    assert "In(offense_sub_category" in pushed
    assert "IsNotNull(precinct)" in pushed
    assert "GreaterThanOrEqual(offense_date,2024-01-01" in pushed
