from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterhouse.learning import queries
from meterhouse.learning.anomalies import score_trips
from meterhouse.learning.durations import predict_later_durations
from meterhouse.learning.payments import predict_payment_types
from meterhouse.learning.segments import INITIAL_CENTROIDS, trip_segments
from meterhouse.learning.survival import score_passengers
from meterhouse.learning.tariffs import fare_regression
from meterhouse.snapshot import Snapshot
from meterhouse.summaries import create_small_df
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    column,
    make_published_trips,
    rows,
    trip,
    read_valid_trips_pandas,
    valid_trips,
)

CUTOFF = date(2017, 1, 1)


def test_fare_regression_matches_least_squares(spark, data_dir):
    expected = []
    for vendor, group in (
        read_valid_trips_pandas(data_dir).query("RatecodeID == 1").groupby("VendorID")
    ):
        features = np.column_stack(
            [np.ones(len(group)), group.trip_distance, group.duration]
        )
        coefs = np.linalg.lstsq(features, group.fare_amount, rcond=None)[0]
        if len(group) >= 100:
            expected.append(
                (
                    vendor,
                    len(group),
                    *coefs,
                    np.sqrt(np.mean((features @ coefs - group.fare_amount) ** 2)),
                )
            )
    assert_same_rows(rows(queries.fare_regression(spark, data_dir)), expected)


def test_fare_regression_returns_null_coefficients_for_collinear_features(spark):
    collinear_trips = [
        trip(minutes=3 * i, trip_distance=0.7 * i, vendorid=1) for i in range(1, 30)
    ]
    constant_distance_trips = [
        trip(minutes=i, trip_distance=0.1, vendorid=2) for i in range(1, 30)
    ]
    result_df = fare_regression(
        valid_trips(spark, collinear_trips + constant_distance_trips), min_trips=10
    )
    assert rows(result_df) == [
        (vendor, 29, None, None, None, None) for vendor in (1, 2)
    ]


def test_trip_segments_match_reference_kmeans(spark, data_dir):
    trips_pdf = read_valid_trips_pandas(data_dir)
    points, centroids = np.log(
        trips_pdf[["trip_distance", "duration"]].to_numpy()
    ), np.log(INITIAL_CENTROIDS)
    for _ in range(10):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[assignments == i].mean(axis=0) for i in range(4)])
    expected = [
        (
            i + 1,
            (assignments == i).sum(),
            *np.exp(centroids[i]),
            trips_pdf.total_amount[assignments == i].mean(),
        )
        for i in range(4)
    ]
    assert_same_rows(rows(queries.trip_segments(spark, data_dir)), expected)


def test_kmeans_assigns_ties_to_first_cluster_and_keeps_empty_cluster_centroid(spark):
    segments_df = trip_segments(
        valid_trips(spark, [trip()]), [(1, 6), (1, 6)], iterations=1
    )
    assert_same_rows(
        rows(segments_df), [(1, 1, 2.0, 10.0, 12.5), (2, 0, 1.0, 6.0, None)]
    )


def test_duration_model_beats_median_baseline_on_holdout(spark, training_dir):
    trips_pdf = read_valid_trips_pandas(training_dir)
    is_train = trips_pdf.tpep_pickup_datetime < "2017-01-01"
    predictions_pdf = queries.trip_duration_model(spark, training_dir).toPandas()
    assert (
        len(predictions_pdf) == (~is_train).sum()
        and predictions_pdf.predicted_mins.between(1, 180).all()
    )
    baseline_mae = (
        (predictions_pdf.actual_mins - trips_pdf.duration[is_train].median())
        .abs()
        .mean()
    )
    assert (
        predictions_pdf.actual_mins - predictions_pdf.predicted_mins
    ).abs().mean() <= 0.35 * baseline_mae


def test_duration_model_trains_only_on_trips_before_cutoff(spark):
    holdout_trips = [
        trip("2017-01-01 00:00", 170, pulocationid=None),
        trip("2018-06-02 03:00", 170, trip_distance=1e-9),
    ]

    def predict(trips):
        return column(
            predict_later_durations(valid_trips(spark, trips), CUTOFF), "predicted_mins"
        )

    assert predict([trip("2016-12-31 23:59:59", 10), *holdout_trips]) == pytest.approx(
        [10, 10]
    )
    assert predict(holdout_trips) == [None, None]


def test_payment_model_meets_accuracy_threshold_on_holdout(spark, training_dir):
    trips_pdf = read_valid_trips_pandas(training_dir)
    result_pdf = queries.payment_type_model(spark, training_dir).toPandas()
    assert result_pdf.role.value_counts().to_dict() == {
        "test": (
            trips_pdf.payment_type.isin([1, 2])
            & (trips_pdf.tpep_pickup_datetime >= "2017-01-01")
        ).sum(),
        "fill": (trips_pdf.payment_type.fillna(0) == 0).sum(),
    }
    test_pdf = result_pdf[result_pdf.role == "test"]
    assert (
        result_pdf.card_probability.between(0, 1).all()
        and (test_pdf.predicted_type == test_pdf.payment_type).mean() >= 0.95
    )


@pytest.mark.parametrize(
    ("past", "probability"),
    [
        ([], 1 / 2),
        ([trip(payment_type=2)] * 3, 1 / 5),
        ([trip(payment_type=2, minutes=minutes) for minutes in (5, 6, 7)], 1 / 5),
    ],
    ids=["no trips", "copies of one cash trip", "three cash trips"],
)
def test_payment_model_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, past, probability
):
    trips_to_score = [
        trip(payment_type=None, tip_amount=NAN, tolls_amount=INF),
        trip("2017-05-05 10:00", tip_amount=None),
    ]
    predictions_df = predict_payment_types(
        valid_trips(spark, past + trips_to_score), CUTOFF
    )
    assert column(predictions_df, "card_probability") == pytest.approx(
        [probability] * 2
    )


def test_duration_model_weights_trips_by_duplicate_count(spark):
    train_trips = [trip(minutes=10)] * 3 + [trip(minutes=160)]
    predictions_df = predict_later_durations(
        valid_trips(spark, [*train_trips, trip("2017-01-07 12:00")]), CUTOFF
    )
    assert column(predictions_df, "predicted_mins") == pytest.approx([20])


def test_deduplication_makes_models_robust_to_heavily_duplicated_outlier(
    spark, training_dir
):
    trips_df = Snapshot(spark, training_dir).valid_trips()
    slow_untipped_card_trip = trip(minutes=170, tip_amount=0.0, payment_type=1)
    contaminated_df = trips_df.unionByName(
        valid_trips(spark, [slow_untipped_card_trip] * (trips_df.count() // 2))
    )

    def compute_duration_mae(df):
        predictions_df = predict_later_durations(df, CUTOFF, copies_count=False)
        return predictions_df.selectExpr(
            "avg(abs(actual_mins - predicted_mins))"
        ).first()[0]

    test_df = predict_payment_types(contaminated_df, CUTOFF, copies_count=False).where(
        "role = 'test'"
    )
    accuracy = test_df.selectExpr("avg(int(predicted_type = payment_type))").first()[0]
    mae_ratio = compute_duration_mae(contaminated_df) / compute_duration_mae(trips_df)
    assert accuracy >= 0.95 and mae_ratio < 1.02, (accuracy, mae_ratio)


def test_survival_model_meets_auc_threshold(spark, training_dir):
    predictions_pdf = queries.passenger_survival_model(spark, training_dir).toPandas()
    assert (
        len(predictions_pdf)
        == Snapshot(spark, training_dir).read("passenger_list").count()
    )
    assert predictions_pdf.survival_probability.between(0, 1).all()
    labelled_pdf = predictions_pdf.dropna()
    ranks = labelled_pdf.survival_probability.rank()
    num_survivors = (labelled_pdf.survived == 1).sum()
    u_statistic = (
        ranks[labelled_pdf.survived == 1].sum()
        - num_survivors * (num_survivors + 1) / 2
    )
    assert u_statistic / num_survivors / (len(labelled_pdf) - num_survivors) >= 0.68


def test_survival_model_uses_large_values_and_treats_infinity_as_missing(spark):
    # Synthetic passenger data: only passengers with a fare of 1e6 survive.
    labelled = [(i, i % 2, 30.0, (20_000.0, 1e6)[i % 2], 0, 1, 0) for i in range(200)]
    unlabelled = [(1000, None, age, 1e6, 0, 1, 0) for age in (30.0, INF, -INF, NAN)]
    schema = "PassengerId long, Survived long, Age double, Fare double, Parch long, Pclass long, SibSp long"
    scores = rows(
        score_passengers(create_small_df(spark, labelled + unlabelled, schema), folds=2)
    )
    assert all(round(score) == survived for _, survived, score in scores[:200])
    assert len({score for _, _, score in scores[200:]}) == 1


def test_passenger_label_does_not_leak_into_own_score(spark, data_dir):
    passengers_df = Snapshot(spark, data_dir).read("passenger_list")

    def score_with_label(label):
        label_col = F.when(F.col("PassengerId") == 1, label).otherwise(
            F.col("Survived")
        )
        return [
            score
            for _, _, score in rows(
                score_passengers(
                    passengers_df.withColumn("Survived", label_col), folds=2
                )
            )
        ]

    scores_0 = score_with_label(0)
    scores_1 = score_with_label(1)
    assert scores_0[0] == pytest.approx(
        scores_1[0], abs=1e-9
    ) and scores_0 != pytest.approx(scores_1, abs=1e-9)


@pytest.mark.parametrize("copies_of_an_odd_trip", [0, 12_000])
def test_score_trips_flags_multivariate_outliers(
    spark, training_dir, copies_of_an_odd_trip
):
    injected_trips = [
        *[trip(vendorid=99, minutes=170)] * copies_of_an_odd_trip,
        trip(vendorid=100),
        trip(vendorid=101, fare_amount=90.0, total_amount=92.0),
        trip(vendorid=102, minutes=170),
        trip(vendorid=103, total_amount=400.0, trip_distance=None),
        trip(None, vendorid=104, trip_distance=NAN),
        trip(
            vendorid=105,
            ratecodeid=2,
            minutes=45,
            trip_distance=16.0,
            fare_amount=48.0,
            total_amount=58.0,
        ),
    ]
    trips_df = (
        Snapshot(spark, training_dir)
        .trips()
        .unionByName(make_published_trips(spark, injected_trips))
    )
    scored_df = score_trips(trips_df, copies_count=not copies_of_an_odd_trip)
    results = rows(scored_df, "vendorid", "is_anomalous", "oddest_measure")
    results_by_vendor = {
        vendor: result for vendor, *result in results if vendor in range(100, 106)
    }

    assert [is_anomalous for is_anomalous, _ in results_by_vendor.values()] == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]
    assert (results_by_vendor[102][1], results_by_vendor[103][1]) == (
        "trip_duration_minutes",
        "total_amount",
    )
    assert (
        np.mean([is_anomalous for vendor, is_anomalous, _ in results if vendor != 99])
        < 0.05
    )


@pytest.mark.parametrize("flat_fare_trips", [45, 60])
def test_rare_rate_code_is_scored_against_its_own_baseline(
    spark, training_dir, flat_fare_trips
):
    flat_fare = {"ratecodeid": 2, "fare_amount": 52.0, "total_amount": 58.0}
    records = [
        trip(minutes=25 + i % 30, trip_distance=5.0 + i % 15, **flat_fare)
        for i in range(flat_fare_trips)
    ]
    trips_df = (
        Snapshot(spark, training_dir)
        .trips()
        .where("ratecodeid = 1")
        .unionByName(make_published_trips(spark, records))
    )
    assert (
        column(score_trips(trips_df).where("ratecodeid = 2"), "is_anomalous")
        == [False] * flat_fare_trips
    )
