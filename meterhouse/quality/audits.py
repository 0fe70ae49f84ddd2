"""Row counts and data quality metrics reported for the tables affected by each load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.numeric import nan_to_null, round_to_hundredths
from meterhouse.functions.validity import DEFAULT_LIMITS, TripLimits
from meterhouse.operators.columns import union_all
from meterhouse.operators.periods import in_periods
from meterhouse.periods import Period
from meterhouse.schemas import DURATION_COLUMN, PERIOD_COLUMNS

EXPECTED_YEARS = range(2015, 2026)


def monthly_inventory(trips: DataFrame, weight: str | None = None) -> DataFrame:
    """Return ``row_count`` by ``year`` and ``month`` in ascending order, with the grand total on every row.

    For pre-aggregated input, ``weight`` names the count column to sum.
    """
    monthly_counts = (
        trips.groupBy(*PERIOD_COLUMNS)
        .agg(F.sum(weight) if weight else F.count("*"))
        .toDF("year", "month", "row_count")
    )
    return monthly_counts.withColumn(
        "total_rows", monthly_counts.select(F.sum("row_count")).scalar()
    ).orderBy("year", "month")


def check_inventory(inventory: DataFrame, years: range = EXPECTED_YEARS) -> DataFrame:
    """Check that a :func:`monthly_inventory` has months, has rows and contains only the expected years."""
    observed = F.col("observed")
    passed = F.when(F.col("check_name") == "years_in_range", observed == 0).otherwise(
        observed > 0
    )
    return (
        inventory.agg(
            F.count("*").alias("has_months"),
            F.zeroifnull(F.sum("row_count")).alias("has_rows"),
            F.count_if(~F.col("year").between(years[0], years[-1])).alias(
                "years_in_range"
            ),
        )
        .unpivot([], None, "check_name", "observed")
        .withColumn("passed", passed)
    )


def raw_quality_report(
    trips: DataFrame, by: Sequence[str] = PERIOD_COLUMNS
) -> DataFrame:
    """Report row count, missing codes, minimum distance and maximum total per period. Supports streaming input."""
    return trips.groupBy(*by).agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.isnull("vendorid")).alias("null_vendors"),
        F.count_if(nan_to_null("payment_type").isNull()).alias("null_payments"),
        round_to_hundredths(F.min(nan_to_null("trip_distance"))).alias("min_distance"),
        round_to_hundredths(F.max(nan_to_null("total_amount"))).alias("max_amount"),
    )


def fact_quality_report(
    fact: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row of null key counts, upper-limit violation counts and summary statistics.

    Each violation column is named after its limit.
    """
    duration, distance, total = map(
        nan_to_null, (DURATION_COLUMN, "trip_distance", "total_amount")
    )
    upper_limits = {
        "mins": (duration, limits.max_minutes),
        "miles": (distance, limits.max_distance),
        "amount": (total, limits.max_total),
        "passengers": (F.col("passenger_count"), limits.max_passengers),
    }
    violation_counts = [
        F.count_if(value > limit).alias(f"over_{limit:g}_{unit}".replace(".", "_"))
        for unit, (value, limit) in upper_limits.items()
    ]
    return fact.agg(
        F.count_if(F.isnull("vendor_key")).alias("null_vendors"),
        F.count_if(F.isnull("payment_key")).alias("null_payments"),
        F.count_if(duration <= 0).alias("invalid_duration"),
        *violation_counts,
        round_to_hundredths(F.min(distance)).alias("min_distance"),
        round_to_hundredths(F.max(total)).alias("max_amount"),
        round_to_hundredths(F.avg(duration)).alias("avg_duration_mins"),
    )


def fact_month_summary(fact: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate trip count, null key counts, revenue, mean duration and any ``extra_aggs`` per period."""
    return fact.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("trips"),
        F.count_if(F.isnull("vendor_key")).alias("null_vendors"),
        F.count_if(F.isnull("payment_key")).alias("null_payments"),
        F.sum(nan_to_null("total_amount")).alias("revenue"),
        F.avg(nan_to_null(DURATION_COLUMN)).alias("avg_duration_mins"),
        *extra_aggs,
    )


def count_rows(
    tables: Mapping[str, DataFrame], period: Period | None = None
) -> DataFrame:
    """Return each table's ``row_count``.

    If ``period`` is given, also return ``period_rows``, which is null for tables without period columns.
    """

    def count_table_rows(name: str, table: DataFrame) -> DataFrame:
        counts = [F.count("*").alias("row_count")]
        if period:
            has_period_columns = set(PERIOD_COLUMNS) <= set(table.columns)
            period_rows = (
                F.count_if(in_periods([period]))
                if has_period_columns
                else F.lit(None).cast("bigint")
            )
            counts.append(period_rows.alias("period_rows"))
        return table.select(F.lit(name).alias("table_name"), *counts)

    return union_all(count_table_rows(name, table) for name, table in tables.items())
