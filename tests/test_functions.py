from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterhouse import Period, TripLimits
from meterhouse.functions.labels import VENDOR_NAMES, decode_labels
from meterhouse.functions.numeric import log_bucket, to_code
from meterhouse.functions.times import hour_start, month_label, trip_duration_minutes
from meterhouse.operators.cleaning import filter_valid_trips, with_failed_rules
from meterhouse.operators.staging import stage_trips
from meterhouse.periods import batch_periods, period_range
from meterhouse.summaries import create_small_df
from tests.support import INF, NAN, make_published_trips, raw_trips, rows, trip


def evaluate(spark, expression, values):
    df = create_small_df(spark, [(value,) for value in values], "value double")
    return [result for (result,) in df.select(expression).collect()]


def test_to_code_rounds_half_to_even_and_returns_null_on_int32_overflow(spark):
    values = [0.5, 1.5, 2.5, -2.5, 2147483647.4, 2147483647.6, NAN, INF, None]
    assert evaluate(spark, to_code("value"), values) == [
        0,
        2,
        2,
        -2,
        2147483647,
        None,
        None,
        None,
        None,
    ]


def test_log_bucket_is_non_decreasing(spark):
    values = [-INF, -1e300, -3.0, -1e-300, -0.0, 0.0, 1e-300, 0.01, 3.0, 1e300, INF]
    buckets = evaluate(spark, log_bucket("value", 1024), values)
    assert buckets == sorted(buckets)


def test_decode_labels_distinguishes_unknown_codes_from_null(spark):
    labels = evaluate(spark, decode_labels(F.col("value"), VENDOR_NAMES), [2, 3, None])
    assert labels == ["VeriFone Inc", "Unknown", None]


def test_time_functions_use_wall_clock_time_across_dst_transitions(spark):
    trips_df = make_published_trips(
        spark,
        [
            trip("2015-03-08 02:30", 40.5),
            trip("2015-11-01 00:59:59.999999", 90),
            trip(None),
        ],
    )
    assert rows(
        trips_df.select(trip_duration_minutes(), hour_start(), month_label())
    ) == [
        (40.5, datetime(2015, 3, 8, 2), "2015-03"),
        (90.0, datetime(2015, 11, 1, 0), "2015-11"),
        (None, None, "unknown"),
    ]


def test_validation_rules_at_boundary_values(spark):
    cases = [
        (
            trip(
                trip_distance=100,
                fare_amount=500,
                total_amount=500,
                passenger_count=6,
                minutes=180,
            ),
            "",
        ),
        (trip(trip_distance=0.01, minutes=1, tip_amount=-5, tolls_amount=NAN), ""),
        *[(trip(trip_distance=value), "distance") for value in (0, 100.001, NAN, None)],
        *[(trip(fare_amount=value), "fare") for value in (0, 500.01, INF)],
        *[(trip(total_amount=value), "total") for value in (-1, 500.01)],
        *[
            (trip(passenger_count=value), "passengers")
            for value in (0.9, 6.4, NAN, None)
        ],
        *[(trip(minutes=value), "duration") for value in (-1, 59 / 60, 180 + 1 / 60)],
        (trip(minutes=None), "timestamps"),
        (trip(None, trip_distance=0, total_amount=0), "distance,total,timestamps"),
    ]
    trips_df = make_published_trips(
        spark, [record | {"vendorid": i} for i, (record, _) in enumerate(cases)]
    )
    assert rows(with_failed_rules(trips_df), "vendorid", "failed_rules") == list(
        enumerate(rules for _, rules in cases)
    )
    assert rows(filter_valid_trips(trips_df), "vendorid") == [(0,), (1,)]
    assert rows(
        filter_valid_trips(trips_df, TripLimits(max_distance=50)), "vendorid"
    ) == [(1,)]


def test_staging_rounds_values_at_their_stored_precision(spark):
    records = [
        trip(
            trip_distance=1.005,
            fare_amount=-2.125,
            tip_amount=INF,
            tolls_amount=1e8,
            passenger_count=2.5,
        )
    ]
    columns = (
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "passengers_count",
    )
    assert rows(stage_trips(make_published_trips(spark, records)), *columns) == [
        (Decimal("1.01"), Decimal("-2.13"), None, None, 2)
    ]
    assert rows(stage_trips(raw_trips(spark, records)), *columns) == [
        (Decimal("1.00"), Decimal("-2.13"), None, None, 2)
    ]


def test_staging_nulls_location_id_on_int64_overflow(spark):
    staged_df = stage_trips(
        raw_trips(spark, [trip(pulocationid=2.0**63, dolocationid=-(2.0**63))])
    )
    assert rows(staged_df, "pickup_location", "dropoff_location") == [(None, -(2**63))]


def test_period_range_excludes_end_year():
    assert period_range(2015, 2017, [12, 1]) == [
        (2015, 1),
        (2015, 12),
        (2016, 1),
        (2016, 12),
    ]


@pytest.mark.parametrize("label", ["2015-13", "2015-1", "15-01", "2015-01-01"])
def test_period_parse_rejects_malformed_labels(label):
    with pytest.raises(ValueError, match="YYYY-MM"):
        Period.parse(label)


def test_batch_periods_orders_chronologically_and_isolates_oversized_month():
    row_counts = {
        Period(2015, 4): 1,
        Period(2015, 1): 4,
        Period(2015, 2): 6,
        Period(2015, 3): 50,
    }
    assert [
        [period.month for period in batch] for batch in batch_periods(row_counts, 10)
    ] == [[1, 2], [3], [4]]
