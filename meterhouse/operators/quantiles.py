"""Exact quantiles for arbitrarily large groups.

Spark's exact percentile functions hold every distinct value of a group in one task's memory. This
module uses iterative histogram refinement instead: it counts values in narrow buckets and keeps the
bucket containing each target position. Meter readings have low precision, so that bucket nearly always
has one distinct value and a single scan is enough. Otherwise, further scans subdivide only that bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.numeric import log_bucket
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.scratch import checkpoint

MEDIAN = Fraction(1, 2)

_SUBDIVISIONS = 4_096


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
    weight: str | None = None,
) -> DataFrame:
    """Return the ``keys``, ``value_count`` and one column per quantile for each group that has values.

    Quantile q of n values is the value at zero-based position floor(q * n) in ascending order. There is
    no interpolation, so an even count gives the upper median. Null and NaN values are ignored, but null
    keys are grouped like any other. ``weight`` names an optional column of frequency weights.
    """
    if not all(0 <= quantile < 1 for quantile in quantiles.values()):
        raise ValueError("quantiles must lie in [0, 1)")
    values_df = (
        df.select(
            F.struct(*keys).alias("group"),
            F.col(value_column).cast("double").alias("value"),
            (F.col(weight) if weight else F.lit(1)).alias("weight"),
        )
        .filter(F.isnotnull("value") & ~F.isnan("value"))
        .withColumn("band", log_bucket("value"))
    )

    is_converged = F.col("low") == F.col("high")
    searches_df = checkpoint(_init_quantile_searches(values_df, quantiles))
    while pending_count := searches_df.filter(~is_converged).count():
        narrowed_df = _narrow_quantile_searches(
            values_df,
            broadcast_if_small(searches_df.filter(~is_converged), pending_count),
        )
        searches_df = checkpoint(
            searches_df.filter(is_converged).unionByName(narrowed_df)
        )

    quantile_columns = [
        F.max(F.when(F.col("quantile") == name, F.col("low"))).alias(name)
        for name in quantiles
    ]
    return (
        searches_df.groupBy("group", "value_count")
        .agg(*quantile_columns)
        .select("group.*", "value_count", *quantiles)
    )


def _init_quantile_searches(
    values_df: DataFrame, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return the initial bucket bounds (``low``, ``high``) and in-bucket ``position`` for each group and quantile."""
    positions = [
        F.struct(
            F.lit(name).alias("quantile"),
            F.expr(
                f"value_count * {quantile.numerator} DIV {quantile.denominator}"
            ).alias("position"),
        )
        for name, quantile in quantiles.items()
    ]
    histogram_df = (
        _build_histogram(values_df, ["group"], F.col("band"))
        .withColumnRenamed("range", "band")
        .withColumn("value_count", F.sum("rows").over(Window.partitionBy("group")))
        .select("*", F.inline(F.array(*positions)))
    )
    return _select_quantile_ranges(histogram_df)


def _narrow_quantile_searches(
    values_df: DataFrame, searches_df: DataFrame
) -> DataFrame:
    """Split each search range into equal-width buckets and keep the one containing the target position."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    candidates_df = values_df.join(searches_df, ["group", "band"]).filter(
        value.between(low, high)
    )
    bucket = F.floor((value - low) / (high - low) * _SUBDIVISIONS)
    search_keys = ["group", "band", "value_count", "quantile", "position"]
    return _select_quantile_ranges(_build_histogram(candidates_df, search_keys, bucket))


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        values_df.groupBy(*keys, bucket.alias("range"))
        .agg(
            F.sum("weight").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("rows_below", F.sum("rows").over(cumulative_window) - F.col("rows"))
    )


def _select_quantile_ranges(histogram_df: DataFrame) -> DataFrame:
    position = F.col("position") - F.col("rows_below")
    return histogram_df.filter((position >= 0) & (position < F.col("rows"))).select(
        "group",
        "band",
        "value_count",
        "quantile",
        position.alias("position"),
        "low",
        "high",
    )
