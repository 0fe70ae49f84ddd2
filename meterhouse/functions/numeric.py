"""Numeric conversions that return null for invalid values instead of failing the job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Fine enough to distinguish whole seconds up to three hours, and whole cents up to 160 dollars.
LOG_BUCKET_RESOLUTION = 16_384


def is_floating(kind: DataType) -> bool:
    """Return whether the data type is floating point and can therefore hold NaN."""
    return isinstance(kind, (FloatType, DoubleType))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), F.col(value) if isinstance(value, str) else value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range from ``low`` to ``high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def round_to_hundredths(value: Column) -> Column:
    """Round to two decimal places, half away from zero. 32-bit floats are widened to double first."""
    return F.round(value.cast("double"), 2)


def to_code(value: Column | str) -> Column:
    """Cast a numeric code to int, rounding half to even. Return null for NaN or 32-bit overflow."""
    return F.rint(nan_to_null(value)).try_cast("int")


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast with SQL warehouse semantics, but return null for NaN and values that do not fit the target type.

    Casts to integers round half to even, whereas Spark's built-in cast truncates. Decimals round half
    away from zero. Timestamps convert to ``timestamp_ntz`` in UTC rather than the session time zone.
    """
    if isinstance(source_type, TimestampType) and isinstance(
        target_type, TimestampNTZType
    ):
        return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr(
            "INTERVAL 1 MICROSECOND"
        ) * F.unix_micros(value)
    if is_floating(source_type):
        value = nan_to_null(value)
        if isinstance(target_type, IntegralType):
            value = F.rint(value)
        if isinstance(target_type, LongType):
            # Spark's overflow check accepts exactly 2**63 and casts it to the maximum 64-bit integer.
            value = F.nullif(value, F.lit(2.0**63))
    if source_type == target_type:
        return value
    converted = value.try_cast(target_type.simpleString())
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        # Tools that store nullable integer columns as floats write values such as "2.0".
        return F.coalesce(
            converted,
            F.bround(value.try_cast("decimal(38,18)")).try_cast(
                target_type.simpleString()
            ),
        )
    return (
        nan_to_null(converted)
        if isinstance(source_type, StringType) and is_floating(target_type)
        else converted
    )


def log_bucket(value: Column | str, resolution: int = LOG_BUCKET_RESOLUTION) -> Column:
    """Return the value's bucket index on a log scale with ``resolution`` buckets per factor of e.

    The index is monotonically non-decreasing, so it splits any column into ordered ranges without
    sampling the data.
    """
    return F.signum(value) * F.rint(F.log1p(F.abs(value)) * resolution)
