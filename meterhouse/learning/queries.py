"""Entry points that fit and apply each model on the snapshot in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.learning import (
    anomalies,
    durations,
    payments,
    segments,
    survival,
    tariffs,
)
from meterhouse.schemas import TRIP_KEY_COLUMNS
from meterhouse.snapshot import Snapshot

TRAINING_CUTOFF = date(2017, 1, 1)


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's effective tariff, to check that meters charge consistently."""
    return tariffs.fare_regression(Snapshot(spark, data_dir).valid_trips())


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips into four segments by distance and duration."""
    return segments.trip_segments(Snapshot(spark, data_dir).valid_trips())


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on trips before the cutoff and predict the durations of the remaining trips."""
    return durations.predict_later_durations(
        Snapshot(spark, data_dir).valid_trips(), cutoff
    )


def payment_type_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a card versus cash classifier and impute missing payment types."""
    return payments.predict_payment_types(
        Snapshot(spark, data_dir).valid_trips(), cutoff
    )


def passenger_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each passenger's out-of-fold survival probability."""
    return survival.score_passengers(Snapshot(spark, data_dir).read("passenger_list"))


def anomalous_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every published trip from its duration, distance and charges."""
    return anomalies.score_trips(Snapshot(spark, data_dir).trips()).select(
        "file_name",
        *TRIP_KEY_COLUMNS,
        *anomalies.MEASURES,
        "anomaly_score",
        "is_anomalous",
        "oddest_measure",
    )
