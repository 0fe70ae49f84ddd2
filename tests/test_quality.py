import random
from itertools import pairwise

import numpy as np
import pandas as pd

from meterhouse.quality import queries
from meterhouse.quality.drift import distribution_drift
from meterhouse.quality.outliers import compute_sigma_clipped_bounds
from meterhouse.quality.repairs import (
    impute_distance_by_route,
    write_approx_imputed_trips,
)
from meterhouse.summaries import create_small_df
from tests.support import INF, NAN, assert_same_rows, make_published_trips, rows, trip


def reference_sigma_clip(name, values):
    logs = np.log(values[np.isfinite(values) & (values > 0)])
    initial_count, iterations = len(logs), 0
    while (
        logs.min() < logs.max()
        and (is_outlier := abs(logs - logs.mean()) > 3 * logs.std()).any()
    ):
        logs = logs[~is_outlier]
        iterations = iterations + 1
    return (
        name,
        initial_count,
        len(logs),
        iterations,
        np.exp(logs.mean() - 3 * logs.std()),
        np.exp(logs.mean() + 3 * logs.std()),
    )


def test_sigma_clipped_bounds_match_reference(spark, data_dir):
    trips_pdf = pd.read_parquet(f"{data_dir}/trip_files.parquet")
    trips_pdf["duration"] = (
        trips_pdf.tpep_dropoff_datetime - trips_pdf.tpep_pickup_datetime
    ).dt.total_seconds() / 60
    measures = ("trip_distance", "fare_amount", "total_amount", "duration")
    expected = [
        reference_sigma_clip(name, trips_pdf[name].to_numpy()) for name in measures
    ]
    assert_same_rows(rows(queries.clipped_validity_caps(spark, data_dir)), expected)


def test_sigma_clipping_handles_constant_near_constant_and_all_invalid_columns(spark):
    values = {
        "equal": np.array([7.0] * 99 + [1e9]),
        "close": np.array([1e6 + i / 1000 for i in range(98)] + [1e6 + 5, 1e-9]),
        "absent": np.array([0.0, -1.0, NAN, INF] * 25),
    }
    df = create_small_df(
        spark, zip(*values.values()), "equal double, close double, absent double"
    )
    bounds_df = compute_sigma_clipped_bounds(df, {name: name for name in values})
    assert_same_rows(
        rows(bounds_df),
        [reference_sigma_clip(name, values[name]) for name in ("equal", "close")],
    )


def test_drift_matches_ks_statistic_for_tightly_clustered_values(spark):
    rng = np.random.default_rng(5)
    values_by_file = {
        "a": 7 + rng.normal(0, 1e-7, 300),
        "b": 7 + rng.normal(5e-8, 1e-7, 200),
        "c": 7 + rng.normal(0, 1e-3, 250).round(4),
        "d": 7 + rng.normal(0, 1e-3, 400),
    }
    expected = []
    for (previous_file, previous), (file, current) in pairwise(values_by_file.items()):
        ks_statistic = max(
            abs((current <= x).mean() - (previous <= x).mean())
            for x in [*previous, *current]
        )
        expected.append(
            (file, "miles", previous_file, len(current), len(previous), ks_statistic)
        )
    data = [
        (file, value) for file, values in values_by_file.items() for value in values
    ]
    df = create_small_df(spark, data, "file_name string, reading double")
    assert_same_rows(rows(distribution_drift(df, {"miles": "reading"})), expected)


def test_distance_imputation_falls_back_from_route_to_pickup_to_global(spark):
    valid_cases = [
        (1, 2, 1.0),
        (1, 3, 5.0),
        (1, None, 6.0),
        (None, None, 9.0),
        (None, None, 9.0),
    ]
    invalid_cases = [(1, 2, 0.0), (1, None, NAN), (None, None, None)]

    def impute(cases):
        trips = [
            trip(pulocationid=pickup, dolocationid=dropoff, trip_distance=miles)
            for pickup, dropoff, miles in cases
        ]
        return rows(
            impute_distance_by_route(make_published_trips(spark, trips)),
            "filled_distance",
            "filled_from",
        )

    assert impute(valid_cases + invalid_cases) == [
        (1.0, "route"),
        (5.0, "pickup"),
        (6.0, "all"),
    ]
    assert impute(invalid_cases) == [(None, None)] * 3


def test_approx_imputation_writes_all_rows_and_changes_only_missing_values(
    spark, warehouse
):
    df = create_small_df(
        spark,
        [(1.0, None), (2.0, NAN), (9.0, None), (NAN, None)],
        "fare double, tip double",
    )
    target = warehouse.table("clean", "filled")
    assert rows(write_approx_imputed_trips(df, target, df.columns)) == [
        ("fare", 2.0, 3, 1),
        ("tip", None, 0, 0),
    ]
    assert rows(target.read()) == [(1.0, None), (2.0, None), (2.0, None), (9.0, None)]
