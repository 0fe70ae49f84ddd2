from pathlib import Path

import pytest
from meterhouse.operators.dimensional import resolve_dimension_keys
from meterhouse.queries import read_sql
from meterhouse.schemas import PERIOD_COLUMNS
from meterhouse.streaming.queries import stream_star_schema_load
from tests.support import (
    assert_same_table,
    column,
    raw_trips,
    rows,
    run_sql,
)

LABELS = ["vendor_name", "payment_description"]


def expected_rows(data_dir, query_name):
    return run_sql(data_dir, read_sql("meterhouse.plans", query_name))


def assert_keys_unique_and_ordered_by_period(fact_df, previous_max_key=0):
    keys = [key for *_, key in rows(fact_df, *PERIOD_COLUMNS, "trip_key")]
    assert keys == sorted(set(keys)) and keys[0] > previous_max_key


def read_resolved_fact(warehouse):
    return resolve_dimension_keys(
        warehouse.fact_trips.read(), warehouse.dimensions.read()
    )


def test_streaming_star_schema_load_includes_all_valid_trips(spark, data_dir):
    fact_df = stream_star_schema_load(spark, data_dir)
    assert_same_table(
        fact_df.drop("trip_key"),
        expected_rows(data_dir, "unkeyed_fact_rows").drop_columns(LABELS),
    )
    assert_keys_unique_and_ordered_by_period(fact_df)
