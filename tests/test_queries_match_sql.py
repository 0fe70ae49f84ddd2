"""Check that each query with a SQL equivalent matches DuckDB's result for that SQL."""

import pytest

from meterhouse.operators import joins
from meterhouse.queries import all_queries, get_equivalent_sql
from tests.support import assert_same_table, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_equivalent_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(spark, data_dir, name):
    query = QUERIES_WITH_SQL[name]
    assert_same_table(
        query(spark, data_dir), run_sql(data_dir, get_equivalent_sql(query))
    )


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize("name", ["fare_outliers_by_route", "impute_distance_by_route"])
def test_query_matches_sql_with_broadcast_disabled(
    spark, data_dir, nothing_is_small, name
):
    test_query_matches_its_sql(spark, data_dir, name)
