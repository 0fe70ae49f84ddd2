"""Check that approximate queries match exact results within their documented error bounds."""

import math

import pandas as pd
import pytest

from meterhouse.analytics import queries, sketches
from meterhouse.quality.queries import approx_median_imputation
from meterhouse.schemas import TRIP_KEY_COLUMNS, TRIP_MEASURES
from tests.support import make_published_trips, rows, trip, read_valid_trips_pandas

ROUTE_COLUMNS = ["pulocationid", "dolocationid"]


@pytest.fixture(scope="module")
def trips(training_dir):
    return pd.read_parquet(f"{training_dir}/trip_files.parquet").rename(
        columns=str.lower
    )


def group_by_scope(trips):
    return {"(all)": trips} | dict(list(trips.groupby("file_name")))


def test_approximate_medians(spark, training_dir, trips):
    actual = rows(approx_median_imputation(spark, training_dir))
    assert [name for name, *_ in actual] == sorted(TRIP_MEASURES)
    for name, fill_value, non_null_count, imputed_count in actual:
        values = trips[name].dropna()
        assert (non_null_count, imputed_count) == (
            len(values),
            len(trips) - len(values),
        )
        assert max((values < fill_value).mean(), (values > fill_value).mean()) <= 0.501


def test_percentile_sketches(spark, training_dir):
    expected = group_by_scope(read_valid_trips_pandas(training_dir))
    actual = rows(queries.approx_monthly_percentiles(spark, training_dir))
    assert len(actual) == 3 * len(expected)
    for scope, measure, count, *estimates in actual:
        values = expected[scope][measure]
        assert (
            count == len(values)
            and values.min()
            <= estimates[0]
            <= estimates[1]
            <= estimates[2]
            <= values.max()
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (values < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (values > estimate).sum() <= (1.01 - quantile) * count + 1


def test_distinct_count_sketches(spark, training_dir, trips):
    expected = group_by_scope(trips)
    actual = rows(queries.approx_distinct_routes(spark, training_dir))
    assert len(actual) == len(expected)
    for scope, count, *estimates in actual:
        assert count == len(expected[scope])
        for columns, estimate in zip(
            (ROUTE_COLUMNS, list(TRIP_KEY_COLUMNS)), estimates
        ):
            assert estimate == pytest.approx(
                len(expected[scope][columns].dropna().drop_duplicates()),
                rel=0.05,
                abs=2,
            )


def test_estimates_distinct_counts_from_incrementally_upserted_sketches(
    spark, warehouse
):
    def upsert_sketches(*pickups):
        trips = make_published_trips(
            spark, [trip(file=period, pulocationid=zone) for period, zone in pickups]
        )
        return sketches.upsert_summaries(
            warehouse.table("gold", "summaries"), sketches.summarize_distinct(trips)
        )

    upsert_sketches(("2015-01", 1), ("2015-01", 2), ("2015-02", 8), ("2015-02", 9))
    summaries = upsert_sketches(("2015-02", 2), ("2015-03", None), ("2016-01", 3))
    assert rows(
        sketches.estimate_distinct(summaries.where("file_name LIKE '%2015%'")),
        "scope",
        "distinct_routes",
    ) == [
        ("(all)", 2),
        ("trips_2015-01.parquet", 2),
        ("trips_2015-02.parquet", 1),
        ("trips_2015-03.parquet", 0),
    ]


def test_heavy_hitter_routes(spark, training_dir, trips):
    counts = trips.groupby(ROUTE_COLUMNS).size()
    total = counts.sum()
    actual = {
        (pickup, dropoff): stats
        for pickup, dropoff, *stats in rows(
            queries.approx_heavy_routes(spark, training_dir)
        )
    }
    assert (
        set(counts[counts >= 0.002 * total].index)
        <= set(actual)
        <= set(counts[counts >= 0.001 * total].index)
    )
    for route, (estimate, total_trips) in actual.items():
        assert total_trips == total and abs(estimate - counts[route]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    routes_df = spark.range(200_000).selectExpr(
        "if(id % 500 = 0, -1, id) AS pulocationid", "7L AS dolocationid"
    )
    [(pickup, dropoff, estimate, total)] = rows(
        sketches.find_frequent_routes(routes_df)
    )
    assert (pickup, dropoff, total) == (-1, 7, 200_000) and abs(estimate - 400) <= 200


def test_stratified_sample(spark, training_dir, trips):
    sample = queries.stratified_trip_sample(spark, training_dir).toPandas()

    def count_by_stratum(df):
        return (
            df.fillna({"vendorid": -1})
            .groupby(["file_name", "vendorid"])
            .size()
            .to_dict()
        )

    assert count_by_stratum(sample) == {
        stratum: math.ceil(size / 100)
        for stratum, size in count_by_stratum(trips).items()
    }
    assert sample.weight.sum() == pytest.approx(len(trips))
    for get_feature in (
        lambda df: df.pulocationid,
        lambda df: df.tpep_pickup_datetime.dt.day,
    ):
        errors = (
            sample.weight.groupby(get_feature(sample))
            .sum()
            .sub(get_feature(trips).value_counts(), fill_value=0)
        )
        assert errors.abs().max() / len(trips) <= 3 / math.sqrt(len(sample))
