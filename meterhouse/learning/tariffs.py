"""Estimation of each vendor's tariff from observed fares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.labels import STANDARD_RATE
from meterhouse.schemas import DURATION_COLUMN

# Distance and duration are treated as collinear when their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fare_regression(valid_trips: DataFrame, min_trips: int = 100) -> DataFrame:
    """Fit each vendor's ``base_fare``, ``per_mile`` and ``per_minute`` by least squares on standard-rate trips.

    A single aggregation computes the means and covariances for the closed-form solution.
    The estimates are null if distance and duration are collinear or either is constant.
    """
    miles = "trip_distance"
    minutes = DURATION_COLUMN
    fare = "fare_amount"
    var_miles = F.var_pop(miles)
    var_minutes = F.var_pop(minutes)
    cov_miles_minutes = F.covar_pop(miles, minutes)
    cov_miles_fare = F.covar_pop(miles, fare)
    cov_minutes_fare = F.covar_pop(minutes, fare)

    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    is_full_rank = (
        (F.min(miles) < F.max(miles))
        & (F.min(minutes) < F.max(minutes))
        & (determinant > var_miles * var_minutes * _COLLINEARITY_TOLERANCE)
    )
    per_mile = F.when(
        is_full_rank,
        (cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes)
        / determinant,
    )
    per_minute = F.when(
        is_full_rank,
        (cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes)
        / determinant,
    )
    residual_variance = (
        F.var_pop(fare) - per_mile * cov_miles_fare - per_minute * cov_minutes_fare
    )

    return (
        valid_trips.filter(
            (F.col("ratecodeid") == STANDARD_RATE) & F.isnotnull("vendorid")
        )
        .groupBy(F.col("vendorid").cast("bigint").alias("vendor_id"))
        .agg(
            F.count("*").alias("trips"),
            (F.avg(fare) - per_mile * F.avg(miles) - per_minute * F.avg(minutes)).alias(
                "base_fare"
            ),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            F.when(
                is_full_rank, F.sqrt(F.greatest(residual_variance, F.lit(0.0)))
            ).alias("rmse"),
        )
        .filter(F.col("trips") >= min_trips)
    )
