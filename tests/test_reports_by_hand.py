"""Test reports on small inline datasets against results calculated by hand from the report definitions."""

from datetime import date

import pytest

from meterhouse.queries import all_queries
from meterhouse.schemas import (
    FACT_TRIPS_SCHEMA,
    RAW_TRIPS_SCHEMA,
    RAW_ZONES_SCHEMA,
    TRIP_FILES_SCHEMA,
)
from meterhouse.snapshot import DIMENSION_TABLES
from tests.support import INF, NAN, rows, trip, write_file

TABLE_SCHEMAS = {
    "trip_files": TRIP_FILES_SCHEMA,
    "raw_trips": RAW_TRIPS_SCHEMA,
    "stored_fact": FACT_TRIPS_SCHEMA,
    "raw_zones": RAW_ZONES_SCHEMA,
}
TABLE_SCHEMAS |= {
    name: dimension.schema for dimension, name in DIMENSION_TABLES.items()
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        for table_name, schema in TABLE_SCHEMAS.items():
            write_file(
                tmp_path / f"{table_name}.parquet", tables.get(table_name, []), schema
            )
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def test_revenue_growth_is_null_when_comparison_month_is_missing(run):
    totals = {"2015-01": 10.0, "2015-03": 20.0, "2015-12": 5.0, "2016-01": 40.0}
    trips = [
        trip(f"{month}-15 12:00", total_amount=total) for month, total in totals.items()
    ]
    assert rows(
        run("monthly_revenue_growth", trip_files=[*trips, trip(pulocationid=None)])
    ) == [
        (1, date(2015, 1, 1), 1, 10.0, None, None, 10.0),
        (1, date(2015, 3, 1), 1, 20.0, None, None, 30.0),
        (1, date(2015, 12, 1), 1, 5.0, None, None, 35.0),
        (1, date(2016, 1, 1), 1, 40.0, 8.0, 4.0, 40.0),
    ]


def test_revenue_cube_merges_duplicate_labels_and_fills_missing_labels(run):
    vendors = [
        {"vendor_key": key, "vendor_id": key, "vendor_name": name}
        for key, name in enumerate(["A", "A", None])
    ]
    totals = {0: 1.0, 1: 2.0, 2: NAN, 99: None, None: None}
    fact_rows = [
        trip(vendor_key=key, total_amount=total) for key, total in totals.items()
    ]
    cube = rows(
        run("star_revenue_cube", stored_fact=fact_rows, stored_vendor_dim=vendors)
    )
    assert cube[:2] == [
        (0, "2015-01", "(none)", "(none)", 3, None),
        (0, "2015-01", "A", "(none)", 2, 3.0),
    ]
    assert (5, "(all)", "A", "(all)", 2, 3.0) in cube
    assert cube[-1] == (7, "(all)", "(all)", "(all)", 5, 3.0) and len(cube) == 12


def test_charge_totals_check_uses_half_cent_tolerance(run):
    trips = [
        trip(extra=0.5),
        trip(total_amount=12.004),
        trip(tip_amount=NAN),
        trip(extra=1.5),
        trip(fare_amount=INF),
    ]
    assert rows(run("check_charge_totals", trip_files=trips)) == [
        ("trips_2015-01.parquet", 1, 4, 2, 1.5, 2.5)
    ]


def test_null_keys_are_not_counted_as_duplicates(run):
    zones = [{"locationid": key} for key in (1, 1, 1, 2, 2, 3, None, None)]
    raw_rows = [
        trip(),
        trip(fare_amount=1.0),
        trip(pulocationid=1.25),
        trip(pulocationid=NAN),
        trip(pulocationid=NAN),
    ]
    checks = {
        row[:2]: row[2:]
        for row in rows(run("check_unique_keys", raw_zones=zones, raw_trips=raw_rows))
    }
    assert len(checks) == 11 and checks["stored_fact", "trip_key"] == (0, 0, 0, 0, True)
    assert checks["raw_zones", "locationid"] == (8, 2, 2, 3, False)
    assert checks["raw_trips", "trip"] == (5, 2, 1, 1, False)


def test_quality_report_flags_only_values_beyond_thresholds(run):
    fact_rows = [
        trip(
            trip_duration_minutes=180.0,
            trip_distance=100.0,
            total_amount=500.0,
            passenger_count=6,
            vendor_key=99,
        ),
        trip(
            trip_duration_minutes=181.0,
            trip_distance=100.5,
            total_amount=500.125,
            passenger_count=7,
        ),
        trip(trip_duration_minutes=0.0, trip_distance=-0.125),
        trip(trip_duration_minutes=NAN, trip_distance=NAN, total_amount=NAN),
    ]
    assert rows(run("fact_quality_report", stored_fact=fact_rows)) == [
        (3, 4, 1, 1, 1, 1, 1, -0.13, 500.13, 120.33)
    ]


def test_inventory_and_missing_periods_are_sorted_chronologically(run):
    raw_rows = [
        trip(file=month)
        for month in ("2016-01", "2015-10", "2015-02", "2017-03", "2015-10", "2015-09")
    ]
    inventory = [
        tuple(row) for row in run("monthly_inventory", raw_trips=raw_rows).collect()
    ]
    assert inventory == [
        (2015, 2, 1, 6),
        (2015, 9, 1, 6),
        (2015, 10, 2, 6),
        (2016, 1, 1, 6),
        (2017, 3, 1, 6),
    ]
    missing = run(
        "missing_periods",
        raw_trips=raw_rows,
        stored_fact=[trip(file="2015-09"), trip(file="2019-01")],
    ).collect()
    assert list(map(tuple, missing)) == [(2015, 2), (2015, 10), (2016, 1), (2017, 3)]
