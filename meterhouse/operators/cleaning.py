"""Cleaning transformations for trips in the raw or the published schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.times import trip_duration_minutes
from meterhouse.functions.validity import (
    DEFAULT_LIMITS,
    TripLimits,
    rule_violations,
    is_valid_trip,
)
from meterhouse.schemas import DURATION_COLUMN

ROUTE_COLUMNS = ("pickup_location", "dropoff_location")


def filter_valid_trips(
    trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Keep trips that pass every cleaning rule and add ``trip_duration_minutes``. Does not deduplicate."""
    return trips.filter(is_valid_trip(limits)).withColumn(
        DURATION_COLUMN, trip_duration_minutes()
    )


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    for name in columns:
        df = df.filter(F.isnotnull(name))
    return df


def with_failed_rules(
    trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add ``failed_rules``, a comma-separated list of the rules a trip violates (empty for a valid trip)."""
    failed_rules = [
        F.when(is_violated, rule)
        for rule, is_violated in rule_violations(limits).items()
    ]
    return trips.withColumn("failed_rules", F.concat_ws(",", *failed_rules))


def rename_route_columns(trips: DataFrame) -> DataFrame:
    """Rename the two location columns to ``pickup_location`` and ``dropoff_location``."""
    return trips.withColumnsRenamed(
        dict(zip(("pulocationid", "dolocationid"), ROUTE_COLUMNS))
    )


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Keep trips where both locations are non-null, renamed to ``pickup_location`` and ``dropoff_location``."""
    return filter_not_null(rename_route_columns(trips), ROUTE_COLUMNS)


def filter_trips_with_pickup_location(trips: DataFrame) -> DataFrame:
    """Keep trips with a non-null pickup location, renamed to ``location_id``."""
    return filter_not_null(
        trips.withColumnRenamed("pulocationid", "location_id"), ["location_id"]
    )
