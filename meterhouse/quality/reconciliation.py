"""Reconciliation of each warehouse layer against its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.numeric import nan_to_null
from meterhouse.functions.validity import DEFAULT_LIMITS, TripLimits, is_valid_trip
from meterhouse.operators.columns import nans_to_nulls
from meterhouse.operators.periods import count_by_period, filter_periods
from meterhouse.schemas import PERIOD_COLUMNS, RAW_TRIPS_SCHEMA, RAW_ZONES_SCHEMA
from meterhouse.sources.monthly_files import MonthSource
from meterhouse.summaries import create_small_df


def matched_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the rows common to both raw-schema inputs per period, matching duplicates one-to-one.

    Both sides are counted in one aggregation, so duplicates are combined before the only large shuffle.
    """
    match_count = F.least(F.count_if("is_new"), F.count_if(~F.col("is_new")))
    return (
        nans_to_nulls(_union_old_and_new(stored, incoming))
        .groupBy(*RAW_TRIPS_SCHEMA.names)
        .agg(match_count.alias("shared"))
        .groupBy(*PERIOD_COLUMNS)
        .agg(F.sum("shared").alias("matched_rows"))
    )


def reconcile_files_with_raw(files: MonthSource, raw: DataFrame) -> DataFrame:
    """Count matched and unmatched rows between the source files and the raw table, per period.

    Only periods present on both sides are compared row by row; the others are just counted.
    """
    file_counts = files.row_counts()
    raw_counts = count_by_period(raw)
    common_periods = file_counts.keys() & raw_counts
    matches = matched_rows(
        files.read(common_periods), filter_periods(raw, common_periods)
    )
    row_counts = create_small_df(
        raw.sparkSession,
        [
            (*period, file_counts.get(period, 0), raw_counts.get(period, 0))
            for period in sorted(file_counts | raw_counts)
        ],
        "source_year int, source_month int, file_rows bigint, raw_rows bigint",
    )
    match_count = F.zeroifnull("matched_rows")
    only_in_file = F.col("file_rows") - match_count
    only_in_raw = F.col("raw_rows") - match_count
    return row_counts.join(matches, list(PERIOD_COLUMNS), "left").withColumns(
        {
            "matched_rows": match_count,
            "only_in_file": only_in_file,
            "only_in_raw": only_in_raw,
            "identical": (only_in_file == 0) & (only_in_raw == 0),
        }
    )


def reconcile_raw_with_fact(
    raw: DataFrame, fact: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compare the count and revenue of valid raw trips with the fact table, per period.

    Incremental loads skip months that already have fact rows, so a ``status`` of ``short``
    or ``surplus`` means that the month must be rebuilt.
    """
    expected = (
        raw.withColumn(
            "valid_total", F.when(is_valid_trip(limits), F.col("total_amount"))
        )
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count("valid_total").alias("valid_rows"),
            F.sum("valid_total").alias("valid_revenue"),
        )
    )
    actual = fact.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("fact_rows"),
        F.sum(nan_to_null("total_amount")).alias("fact_revenue"),
    )
    metric_columns = (
        "raw_rows",
        "valid_rows",
        "fact_rows",
        "valid_revenue",
        "fact_revenue",
    )
    valid_rows = F.col("valid_rows")
    fact_rows = F.col("fact_rows")
    status = (
        F.when(F.col("raw_rows") == 0, "no_source")
        .when(fact_rows == valid_rows, "equal")
        .when(fact_rows == 0, "not_loaded")
        .when(fact_rows < valid_rows, "short")
        .otherwise("surplus")
    )
    return (
        expected.join(actual, list(PERIOD_COLUMNS), "full")
        .select(
            *PERIOD_COLUMNS,
            *[F.zeroifnull(name).alias(name) for name in metric_columns],
        )
        .withColumn("status", status)
    )


def zone_lookup_changes(
    old_zones: DataFrame, new_zones: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return locations added, removed or changed in a new raw zone lookup version, with affected trip counts."""
    is_new = F.col("is_new")
    in_old = F.col("in_old")
    in_new = F.col("in_new")
    changes = (
        _union_old_and_new(old_zones, new_zones)
        .filter(F.isnotnull("locationid"))
        .groupBy(*RAW_ZONES_SCHEMA.names)
        .agg(F.bool_or(~is_new).alias("in_old"), F.bool_or(is_new).alias("in_new"))
        .groupBy(F.col("locationid").alias("location_id"))
        .agg(
            F.when(~F.bool_or(in_old), "added")
            .when(~F.bool_or(in_new), "removed")
            .when(F.bool_or(in_old != in_new), "changed")
            .alias("change_type"),
            F.min(F.when(in_old, F.col("_zone"))).alias("old_zone"),
            F.min(F.when(in_new, F.col("_zone"))).alias("new_zone"),
        )
        .filter(F.isnotnull("change_type"))
    )
    location_ids = F.array("pulocationid", F.nullif("dolocationid", "pulocationid"))
    trip_counts = (
        trips.select(F.explode(location_ids).alias("location_id"))
        .groupBy("location_id")
        .count()
    )
    return changes.join(trip_counts, "location_id", "left").select(
        *changes.columns, F.zeroifnull("count").alias("affected_trips")
    )


def _union_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
