"""Trip volume and duration reports by route, an ordered pair of pickup and dropoff zones."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.analytics.revenue import (
    trip_revenue_rollup_aggregates,
    trip_revenue_aggregates,
)
from meterhouse.functions.labels import NO_LABEL
from meterhouse.functions.times import month_start
from meterhouse.operators.cleaning import (
    ROUTE_COLUMNS,
    filter_trips_with_route,
    rename_route_columns,
)
from meterhouse.operators.quantiles import MEDIAN, exact_quantiles
from meterhouse.operators.staging import label_locations
from meterhouse.schemas import DURATION_COLUMN


def top_routes_by_month(
    valid_trips: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` routes by trip count, with zone names. Break ties by ascending location ids."""
    rank_window = Window.partitionBy("pickup_month").orderBy(
        F.desc("trips"), *ROUTE_COLUMNS
    )
    top_routes = (
        filter_trips_with_route(valid_trips)
        .groupBy(month_start().alias("pickup_month"), *ROUTE_COLUMNS)
        .agg(*trip_revenue_aggregates())
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
    )
    return _join_zone_attribute(top_routes, zones, "zone_name", "zone").select(
        "pickup_month",
        "route_rank",
        *ROUTE_COLUMNS,
        "pickup_zone",
        "dropoff_zone",
        "trips",
        "revenue",
    )


def borough_flow_matrix(valid_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trips, revenue, mean distance and share of the origin's trips for each pair of boroughs."""
    total_miles = F.sum("trip_distance").alias("miles")
    route_totals = (
        rename_route_columns(valid_trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(*trip_revenue_aggregates(), total_miles)
    )
    borough_columns = ["pickup_borough", "dropoff_borough"]
    return (
        _join_zone_attribute(route_totals, zones, "borough", "borough")
        .fillna(NO_LABEL, borough_columns)
        .groupBy(*borough_columns)
        .agg(
            *trip_revenue_rollup_aggregates(),
            (F.sum("miles") / F.sum("trips")).alias("avg_distance"),
        )
        .withColumn(
            "origin_share",
            F.col("trips") / F.sum("trips").over(Window.partitionBy("pickup_borough")),
        )
    )


def route_duration_percentiles(valid_trips: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 trip duration for each route, without interpolation."""
    percentiles = {
        "p50_mins": MEDIAN,
        "p90_mins": Fraction(9, 10),
        "p99_mins": Fraction(99, 100),
    }
    route_quantiles = exact_quantiles(
        filter_trips_with_route(valid_trips),
        ROUTE_COLUMNS,
        DURATION_COLUMN,
        percentiles,
    )
    return route_quantiles.withColumnRenamed("value_count", "trips")


def _join_zone_attribute(
    routes: DataFrame, zones: DataFrame, attribute: str, suffix: str
) -> DataFrame:
    for endpoint in ("pickup", "dropoff"):
        routes = label_locations(
            routes, f"{endpoint}_location", zones, {f"{endpoint}_{suffix}": attribute}
        )
    return routes
