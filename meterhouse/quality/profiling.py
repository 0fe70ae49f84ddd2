"""Source data profiling: column statistics, schema changes and reporting gaps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.numeric import finite_or_null
from meterhouse.functions.times import calendar_date
from meterhouse.operators.columns import (
    quoted_col,
    nans_to_nulls,
    normalize_column_names,
    unpivot_measures,
)


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and null or NaN count, using a single scan."""
    total_count = F.count("*")

    def profile_column(position: int, name: str, data_type: str) -> Column:
        non_null_count = F.count(quoted_col(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(data_type).alias("data_type"),
            total_count.alias("total_rows"),
            (total_count - non_null_count).alias("missing_rows"),
            non_null_count.alias("present_rows"),
        )

    profiles = [
        profile_column(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    ]
    return (
        nans_to_nulls(df)
        .agg(F.array(*profiles).alias("columns"))
        .select(F.inline("columns"))
    )


def compare_schemas(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare the schemas of two DataFrames, matching columns by normalised name.

    ``change`` is the first match among ``added``, ``removed``, ``retyped``, ``respelled`` and
    ``unchanged``. The missing-value ratios reveal columns that still exist but are no longer populated.
    """

    def profile_schema(df: DataFrame, prefix: str) -> DataFrame:
        return profile_table(normalize_column_names(df)).select(
            "column_name",
            F.element_at(F.lit(df.columns), F.col("column_position")).alias(
                f"{prefix}_spelling"
            ),
            F.col("data_type").alias(f"{prefix}_type"),
            F.try_divide("missing_rows", "total_rows").alias(f"{prefix}_missing_share"),
        )

    change = (
        F.when(F.isnull("old_type"), "added")
        .when(F.isnull("new_type"), "removed")
        .when(F.col("old_type") != F.col("new_type"), "retyped")
        .when(F.col("old_spelling") != F.col("new_spelling"), "respelled")
        .otherwise("unchanged")
    )
    return (
        profile_schema(old_df, "old")
        .join(profile_schema(new_df, "new"), "column_name", "full")
        .withColumn("change", change)
    )


def profile_numeric_columns(
    df: DataFrame, by: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's completeness, exact distinct count, min, max, mean and standard deviation per group.

    Null, NaN and infinite values count as missing, and the statistics ignore them.
    """
    values = unpivot_measures(
        df, [by], {name: finite_or_null(name) for name in columns}, "column_name"
    )
    min_value = F.min("value")
    max_value = F.max("value")
    # Merging partial aggregates can leave floating-point error where the true standard deviation is exactly zero.
    stddev = F.when((F.count("value") > 1) & (min_value == max_value), 0.0).otherwise(
        F.stddev_samp("value")
    )
    return values.groupBy(by, "column_name").agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.isnull("value")).alias("missing_rows"),
        F.count_distinct("value").alias("distinct_values"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        F.avg("value").alias("mean_value"),
        stddev.alias("stddev_value"),
    )


def vendor_reporting_gaps(
    trips: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find each vendor's runs of days with no pickups, between two active days in the inclusive date range."""
    day = F.col("day")
    active_days = (
        trips.select(
            F.col("vendorid").cast("bigint").alias("vendor_id"),
            calendar_date().alias("day"),
        )
        .filter(F.isnotnull("vendor_id") & day.between(start_date, end_date))
        .groupBy("vendor_id", "day")
        .count()
    )
    next_active_day = F.lead(day).over(Window.partitionBy("vendor_id").orderBy(day))
    return active_days.select(
        "vendor_id",
        F.date_add(day, 1).alias("gap_start"),
        F.date_sub(next_active_day, 1).alias("gap_end"),
        (F.datediff(next_active_day, day) - 1).alias("gap_days"),
        F.col("count").alias("trips_before"),
    ).filter(F.col("gap_days") > 0)
