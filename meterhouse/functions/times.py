"""Wall-clock arithmetic that ignores the session time zone.

Spark's ``timestamp_diff``, ``date_trunc`` and ``date_format`` first convert a ``timestamp_ntz`` to the
session time zone, which shifts values that fall in a DST transition. These functions avoid that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.schemas import DROPOFF_TIME_COLUMN, PICKUP_TIME_COLUMN


def trip_duration_minutes(
    start_col: str = PICKUP_TIME_COLUMN, end_col: str = DROPOFF_TIME_COLUMN
) -> Column:
    """Return the fractional minutes from ``start_col`` to ``end_col``, negative if the end is earlier."""
    elapsed = F.col(end_col) - F.col(start_col)
    # Casting an interval to bigint gives whole seconds, so multiply by a million to get microseconds.
    # That overflows beyond 106 days, in which case we fall back to the slower decimal cast.
    microseconds = F.try_multiply(elapsed, F.lit(1_000_000)).cast("bigint")
    return F.coalesce(
        microseconds / 60_000_000, elapsed.cast("decimal(18,6)").cast("double") / 60
    )


def is_duration_between(
    min_minutes: float,
    max_minutes: float,
    start_col: str = PICKUP_TIME_COLUMN,
    end_col: str = DROPOFF_TIME_COLUMN,
) -> Column:
    """Return whether the duration is within the inclusive bounds, or null if either timestamp is null.

    A filter evaluates every occurrence of an expression. Comparing against the midpoint of the range
    performs the expensive timestamp subtraction once, whereas ``between`` would perform it twice.
    """
    midpoint = F.make_dt_interval(secs=F.lit((max_minutes + min_minutes) * 30))
    half_width = F.make_dt_interval(secs=F.lit((max_minutes - min_minutes) * 30))
    return F.abs(F.col(end_col) - F.col(start_col) - midpoint) <= half_width


def calendar_date(time_col: str = PICKUP_TIME_COLUMN) -> Column:
    """Return the date part of a wall-clock timestamp."""
    return F.col(time_col).cast("date")


def month_start(time_col: str = PICKUP_TIME_COLUMN) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(calendar_date(time_col), "month")


def month_label(time_col: str = PICKUP_TIME_COLUMN) -> Column:
    """Format the timestamp as a ``YYYY-MM`` partition value, or ``unknown`` if it is null."""
    return F.coalesce(
        F.date_format(calendar_date(time_col), "yyyy-MM"), F.lit("unknown")
    )


def hour_start(time_col: str = PICKUP_TIME_COLUMN) -> Column:
    """Truncate the timestamp to the hour."""
    return calendar_date(time_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time_col)
    )


def iso_weekday(time_col: str = PICKUP_TIME_COLUMN) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(calendar_date(time_col)) + 1


def epoch_minutes(time_col: str = PICKUP_TIME_COLUMN) -> Column:
    """Return the number of whole wall-clock minutes since the Unix epoch."""
    hours = F.unix_date(calendar_date(time_col)).cast("long") * 24 + F.hour(time_col)
    return hours * 60 + F.minute(time_col)


def from_nanoseconds(nanoseconds: Column) -> Column:
    """Convert epoch nanoseconds to a ``timestamp_ntz``, rounding down to the microsecond."""
    microseconds = F.call_function("div", nanoseconds, F.lit(1000)) - (
        nanoseconds % 1000 < 0
    ).cast("int")
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01'")
        + F.expr("INTERVAL 1 MICROSECOND") * microseconds
    )
