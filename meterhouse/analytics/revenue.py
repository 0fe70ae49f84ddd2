"""Revenue reports by vendor, payment type, zone and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.labels import (
    NO_LABEL,
    PAYMENT_DESCRIPTIONS,
    TOTAL_LABEL,
    decode_labels,
)
from meterhouse.functions.numeric import is_finite, nan_to_null
from meterhouse.functions.times import month_start
from meterhouse.operators.cleaning import filter_trips_with_pickup_location
from meterhouse.operators.dimensional import PAYMENT, VENDOR, resolve_dimension_keys
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.schemas import PERIOD_COLUMNS


def trip_revenue_aggregates() -> tuple[Column, Column]:
    """Return the ``trips`` and ``revenue`` aggregate expressions. Revenue ignores null and NaN totals."""
    return F.count("*").alias("trips"), F.sum(nan_to_null("total_amount")).alias(
        "revenue"
    )


def trip_revenue_rollup_aggregates() -> tuple[Column, Column]:
    """Return the expressions that roll up :func:`trip_revenue_aggregates` to a coarser grain."""
    return F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")


def revenue_by_vendor(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Aggregate trips and ``total_revenue`` by vendor name, excluding trips with no matching vendor key."""
    return (
        fact.groupBy(VENDOR.key)
        .agg(*trip_revenue_aggregates())
        .join(broadcast_if_small(vendors), VENDOR.key)
        .groupBy("vendor_name")
        .agg(*trip_revenue_rollup_aggregates())
        .withColumnRenamed("revenue", "total_revenue")
    )


def revenue_cube(fact: DataFrame, vendors: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by period, vendor and payment type, with all subtotals.

    ``total_level`` is the grouping id, a bitmask of the rolled-up dimensions: period (4), vendor (2) and payment (1).
    The fact table is pre-aggregated so that the cube does not expand every fact row eightfold.
    """
    base_totals = fact.groupBy(*PERIOD_COLUMNS, VENDOR.key, PAYMENT.key).agg(
        *trip_revenue_aggregates()
    )
    cube_columns = ["source_period", "vendor_name", "payment_description"]
    return (
        resolve_dimension_keys(base_totals, {VENDOR: vendors, PAYMENT: payments})
        .withColumn("source_period", F.format_string("%04d-%02d", *PERIOD_COLUMNS))
        .fillna(NO_LABEL, cube_columns)
        .cube(*cube_columns)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            *trip_revenue_rollup_aggregates(),
        )
        .fillna(TOTAL_LABEL, cube_columns)
        .select("total_level", *cube_columns, "trips", "revenue")
    )


def monthly_revenue_growth(valid_trips: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per pickup zone, with month-over-month and year-over-year ratios."""
    by_zone_month = filter_trips_with_pickup_location(valid_trips).groupBy(
        "location_id", month_start().alias("pickup_month")
    )
    year = F.year("pickup_month")
    zone_window = Window.partitionBy("location_id").orderBy(
        year * 12 + F.month("pickup_month")
    )

    def revenue_ratio(months_ago: int) -> Column:
        return F.try_divide(
            "revenue",
            F.sum("revenue").over(zone_window.rangeBetween(-months_ago, -months_ago)),
        )

    return by_zone_month.agg(*trip_revenue_aggregates()).withColumns(
        {
            "month_ratio": revenue_ratio(1),
            "year_ratio": revenue_ratio(12),
            "ytd_revenue": F.sum("revenue").over(
                Window.partitionBy("location_id", year).orderBy("pickup_month")
            ),
        }
    )


def payment_mix_and_tips(valid_trips: DataFrame) -> DataFrame:
    """Compute monthly trip share, revenue and tip rate (tips per dollar of fare) by payment type."""
    tip = F.col("tip_amount")
    has_valid_tip = is_finite(tip) & (tip >= 0)
    description = F.coalesce(
        decode_labels(F.col("payment_type"), PAYMENT_DESCRIPTIONS), F.lit(NO_LABEL)
    )
    tip_rate = F.try_divide(
        F.sum(F.when(has_valid_tip, tip)),
        F.sum(F.when(has_valid_tip, F.col("fare_amount"))),
    )
    trip_share = F.col("trips") / F.sum("trips").over(
        Window.partitionBy("pickup_month")
    )
    return (
        valid_trips.groupBy(
            month_start().alias("pickup_month"),
            description.alias("payment_description"),
        )
        .agg(*trip_revenue_aggregates(), tip_rate.alias("tip_rate"))
        .select(
            "pickup_month",
            "payment_description",
            "trips",
            trip_share.alias("trip_share"),
            "revenue",
            "tip_rate",
        )
    )
