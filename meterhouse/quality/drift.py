"""Distribution drift between consecutive monthly files."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.numeric import log_bucket
from meterhouse.operators.columns import unpivot_measures
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.scratch import checkpoint
from meterhouse.summaries import create_small_df

_COMPARISON_COLUMNS = (
    "file_name",
    "measure",
    "previous_file",
    "trips",
    "previous_trips",
)


def distribution_drift(trips: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive files for each measure.

    This is the maximum absolute difference between the two empirical CDFs. The first scan counts values
    in narrow buckets, which gives the difference at each bucket's upper bound. A second scan, run only
    if needed, examines the few buckets that could contain a larger difference. ``measures`` maps a name
    to a column without nulls.
    """
    values = (
        unpivot_measures(trips, ["file_name"], measures)
        .withColumnRenamed("file_name", "counted_file")
        .withColumn("band", log_bucket("value"))
    )
    counts = checkpoint(
        values.groupBy("counted_file", "measure", "band").agg(
            F.count("*").alias("count"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    file_pairs = _pair_consecutive_files(
        counts.filter(F.col("measure") == next(iter(measures)))
    )
    buckets = checkpoint(
        _select_candidate_buckets(counts.join(file_pairs, "counted_file"))
    )

    cdf_diffs = buckets.select(*_COMPARISON_COLUMNS, "gap")
    buckets_to_refine = buckets.filter("is_doubtful")
    if bucket_count := buckets_to_refine.count():
        cdf_diffs = cdf_diffs.unionByName(
            _cdf_differences_in_buckets(values, buckets_to_refine, bucket_count)
        )
    return cdf_diffs.groupBy(*_COMPARISON_COLUMNS).agg(
        F.max(F.abs("gap")).alias("drift")
    )


def _pair_consecutive_files(counts: DataFrame) -> DataFrame:
    """Pair each file with the previous one, including both row counts.

    Each pair appears twice, once with each of its files as the join key ``counted_file``.
    """
    row_counts = sorted(counts.groupBy("counted_file").sum("count").collect())
    pairs = [
        (counted_file, file, previous_file, rows, previous_rows)
        for (previous_file, previous_rows), (file, rows) in pairwise(row_counts)
        for counted_file in (file, previous_file)
    ]
    schema = "counted_file string, file_name string, previous_file string, trips bigint, previous_trips bigint"
    return broadcast_if_small(
        create_small_df(counts.sparkSession, pairs, schema), len(pairs)
    )


def _select_candidate_buckets(counts: DataFrame) -> DataFrame:
    """Select, per comparison, the buckets that end at the largest CDF difference or could contain a larger one."""
    comparison_window = Window.partitionBy("file_name", "measure")
    cumulative_window = comparison_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, 0
    )
    new_cumulative = F.sum("new").over(cumulative_window)
    old_cumulative = F.sum("old").over(cumulative_window)
    new_below = new_cumulative - F.col("new")
    old_below = old_cumulative - F.col("old")
    # Within a bucket, the CDF difference is largest if all of one file's values sort before the other's.
    max_possible_diff = F.greatest(
        _cdf_difference(new_cumulative, old_below),
        -_cdf_difference(new_below, old_cumulative),
    )
    return (
        counts.groupBy(*_COMPARISON_COLUMNS, "band")
        .agg(
            *_count_per_file(F.col("count")),
            (F.min("low") < F.max("high")).alias("has_several_values"),
        )
        .withColumns(
            {
                "new_below": new_below,
                "old_below": old_below,
                "gap": _cdf_difference(new_cumulative, old_cumulative),
                "bound": max_possible_diff,
            }
        )
        .withColumn("greatest_gap", F.max(F.abs("gap")).over(comparison_window))
        .withColumn(
            "is_doubtful", F.expr("has_several_values AND bound > greatest_gap")
        )
        .filter("is_doubtful OR abs(gap) = greatest_gap")
    )


def _cdf_differences_in_buckets(
    values: DataFrame, buckets: DataFrame, bucket_count: int
) -> DataFrame:
    """Compute the CDF difference at every distinct value in the given buckets."""
    file_buckets = buckets.withColumn(
        "counted_file", F.explode(F.array("file_name", "previous_file"))
    )
    cumulative_window = Window.partitionBy("file_name", "measure", "band").orderBy(
        "value"
    )
    cdf_diff = _cdf_difference(
        F.col("new_below") + F.sum("new").over(cumulative_window),
        F.col("old_below") + F.sum("old").over(cumulative_window),
    )
    return (
        values.join(
            broadcast_if_small(file_buckets, 2 * bucket_count),
            ["counted_file", "measure", "band"],
        )
        .groupBy(*_COMPARISON_COLUMNS, "band", "new_below", "old_below", "value")
        .agg(*_count_per_file(F.lit(1)))
        .select(*_COMPARISON_COLUMNS, cdf_diff.alias("gap"))
    )


def _count_per_file(weight: Column) -> tuple[Column, Column]:
    """Build the row count aggregates for the current file (``new``) and the previous file (``old``)."""
    is_new = F.col("counted_file") == F.col("file_name")
    return F.sum(F.when(is_new, weight).otherwise(0)).alias("new"), F.sum(
        F.when(is_new, 0).otherwise(weight)
    ).alias("old")


def _cdf_difference(new_rows: Column, old_rows: Column) -> Column:
    return new_rows / F.col("trips") - old_rows / F.col("previous_trips")
