"""Staging transforms that cast and rename trip and zone columns, plus zone lookup joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.times import trip_duration_minutes
from meterhouse.operators.cleaning import ROUTE_COLUMNS
from meterhouse.operators.columns import (
    conform_to_schema,
    normalize_column_names,
    rename_columns,
)
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.schemas import (
    DROPOFF_TIME_COLUMN,
    DURATION_COLUMN,
    PICKUP_TIME_COLUMN,
    STAGED_TRIP_VALUES_SCHEMA,
)

_STAGED_TRIP_NAMES = {
    "vendorid": "vendor_id",
    PICKUP_TIME_COLUMN: "pickup_ts",
    DROPOFF_TIME_COLUMN: "dropoff_ts",
    "passenger_count": "passengers_count",
    "pulocationid": "pickup_location",
    "dolocationid": "dropoff_location",
    "ratecodeid": "rate_code_id",
}

# The name column is "Zone" in the published lookup and "_zone" in the raw layer.
_STAGED_ZONE_NAMES = {
    "locationid": "location_id",
    "zone": "zone_name",
    "_zone": "zone_name",
}


def stage_trips(trips_df: DataFrame) -> DataFrame:
    """Stage raw or published trips with integer codes, two-place decimals and a duration column.

    No rows are dropped; values that cannot be cast become null.
    """
    renamed_df = rename_columns(normalize_column_names(trips_df), _STAGED_TRIP_NAMES)
    staged_df = conform_to_schema(renamed_df, STAGED_TRIP_VALUES_SCHEMA)
    return staged_df.withColumn(
        DURATION_COLUMN, trip_duration_minutes("pickup_ts", "dropoff_ts")
    )


def stage_zones(zones_df: DataFrame) -> DataFrame:
    """Stage every zone lookup row as ``location_id``, ``borough``, ``zone_name`` and ``service_zone``."""
    renamed_df = rename_columns(normalize_column_names(zones_df), _STAGED_ZONE_NAMES)
    location_id = F.col("location_id").try_cast("bigint").alias("location_id")
    return renamed_df.select(location_id, "borough", "zone_name", "service_zone")


def join_trip_zones(trips_df: DataFrame, staged_zones_df: DataFrame) -> DataFrame:
    """Add ``pickup_location_name`` and ``dropoff_location_name`` using two inner joins.

    Trips with an unmatched location are dropped, and duplicate lookup keys produce duplicate trips. Use
    :func:`label_locations` when each trip must appear exactly once.
    """
    joined_df = trips_df
    for join_key in ROUTE_COLUMNS:
        zone_names_df = staged_zones_df.select(
            F.col("location_id").alias(join_key),
            F.col("zone_name").alias(f"{join_key}_name"),
        )
        joined_df = joined_df.join(broadcast_if_small(zone_names_df), join_key)
    return joined_df.select(
        *trips_df.columns, *(f"{join_key}_name" for join_key in ROUTE_COLUMNS)
    )


def label_locations(
    df: DataFrame, location_column: str, zones_df: DataFrame, labels: Mapping[str, str]
) -> DataFrame:
    """Left join zone attributes on ``location_column`` without dropping or duplicating rows.

    ``labels`` maps each new column to ``borough``, ``zone_name`` or ``service_zone``. The lookup is
    deduplicated by taking the minimum of each attribute per location. Unmatched locations get null labels.
    """
    lookup_df = (
        stage_zones(zones_df)
        .groupBy(F.col("location_id").alias(location_column))
        .agg(*[F.min(attribute).alias(name) for name, attribute in labels.items()])
    )
    return df.join(broadcast_if_small(lookup_df), location_column, "left").select(
        *df.columns, *labels
    )
