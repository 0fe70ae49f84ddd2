"""Add, filter and count rows by source file period."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.columns import conform_to_schema
from meterhouse.periods import PERIOD_PATTERN, Period
from meterhouse.schemas import PERIOD_COLUMNS, PUBLISHED_TRIPS_SCHEMA, RAW_TRIPS_SCHEMA


def file_month_label() -> Column:
    """Extract ``YYYY-MM`` from ``file_name``, or an empty string if there is no match."""
    return F.regexp_extract("file_name", PERIOD_PATTERN, 0)


def add_source_period(df: DataFrame, period: Period | None = None) -> DataFrame:
    """Add the period columns from ``period`` if given, otherwise from ``file_name`` (null if it has no ``YYYY-MM``)."""
    if period:
        return df.withColumns(dict(zip(PERIOD_COLUMNS, map(F.lit, period))))
    # explode() prevents the optimizer from inlining the regex into every filter on the period.
    first_day = F.explode(F.array(file_month_label().try_cast("date")))
    dated_df = df.withColumn("_first_day", first_day)
    return dated_df.withColumns(
        dict(zip(PERIOD_COLUMNS, (F.year("_first_day"), F.month("_first_day"))))
    ).drop("_first_day")


def to_raw_trips(published_df: DataFrame, period: Period | None = None) -> DataFrame:
    """Convert published trips to the raw table schema, dropping rows with an unknown period."""
    return conform_to_schema(
        add_source_period(published_df, period).filter(F.isnotnull("source_year")),
        RAW_TRIPS_SCHEMA,
    )


def to_published_trips(raw_df: DataFrame) -> DataFrame:
    """Convert raw trips to the schema used by reports, with integer codes and the period encoded in ``file_name``."""
    labelled_df = raw_df.withColumn(
        "file_name", F.format_string("trips_%04d-%02d.parquet", *PERIOD_COLUMNS)
    )
    return conform_to_schema(labelled_df, PUBLISHED_TRIPS_SCHEMA)


def in_periods(periods: Iterable[Period]) -> Column:
    """Build a predicate for the given periods that supports partition and row group pruning."""
    clauses = []
    for year, year_periods in groupby(sorted(periods), key=lambda period: period.year):
        months = ", ".join(f"{period.month:d}" for period in year_periods)
        clauses.append(f"(source_year = {year:d} AND source_month IN ({months}))")
    return F.expr(" OR ".join(clauses) or "false")


def filter_periods(df: DataFrame, periods: Iterable[Period]) -> DataFrame:
    """Return the rows in the given periods."""
    return df.filter(in_periods(periods))


def count_by_period(df: DataFrame) -> dict[Period, int]:
    """Return the row count of each non-empty period."""
    return {
        Period(year, month): row_count
        for year, month, row_count in df.groupBy(*PERIOD_COLUMNS).count().collect()
    }


def count_by_file(published_df: DataFrame) -> DataFrame:
    """Return the ``file_name``, row ``count`` and period of each file whose name contains a period."""
    return add_source_period(published_df.groupBy("file_name").count()).filter(
        F.isnotnull("source_year")
    )


def missing_periods(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the periods present in ``source_df`` but not in ``target_df``, in ascending order."""
    # An outer join runs after the distinct; an anti join would be pushed below it and process every source row.
    target_periods_df = (
        target_df.select(*PERIOD_COLUMNS)
        .distinct()
        .withColumn("is_present", F.lit(True))
    )
    joined_df = (
        source_df.select(*PERIOD_COLUMNS)
        .distinct()
        .join(target_periods_df, list(PERIOD_COLUMNS), "left")
    )
    return (
        joined_df.filter(F.isnull("is_present"))
        .select(*PERIOD_COLUMNS)
        .orderBy(*PERIOD_COLUMNS)
    )
