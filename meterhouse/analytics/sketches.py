"""Approximate aggregations using sketches: small, fixed-size, mergeable summaries.

Sketches are computed once per file and stored. Any range of files can then be queried by filtering the
stored summaries, without rescanning the trips.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.labels import TOTAL_LABEL
from meterhouse.operators.cleaning import ROUTE_COLUMNS, filter_trips_with_route
from meterhouse.schemas import DURATION_COLUMN, TRIP_KEY_COLUMNS
from meterhouse.scratch import checkpoint
from meterhouse.sources.tables import Table

SKETCHED_MEASURES = {
    "trip_distance": "trip_distance",
    "total_amount": "total_amount",
    "duration": DURATION_COLUMN,
}
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Gives a rank error of about 0.15% at roughly 50 kB per sketch.
_QUANTILE_SKETCH_SIZE = 2_000

# 2**15 registers give a standard error of about 0.6% at 32 kB per sketch.
_DISTINCT_SKETCH_BITS = 15


def upsert_summaries(table: Table, summaries: DataFrame) -> DataFrame:
    """Upsert ``summaries`` into ``table`` by ``file_name`` and return the full table."""
    if table.exists():
        summaries = checkpoint(summaries)
        summaries = (
            table.read()
            .join(summaries, "file_name", "left_anti")
            .unionByName(summaries)
        )
    table.replace(summaries)
    return table.read()


def summarize_distributions(
    valid_trips: DataFrame, measures: Mapping[str, str] = SKETCHED_MEASURES
) -> DataFrame:
    """Return one row per file with its exact ``trips`` count and a KLL quantile sketch of each measure."""
    sketches = [
        F.kll_sketch_agg_double(
            F.col(column).cast("double"), _QUANTILE_SKETCH_SIZE
        ).alias(name)
        for name, column in measures.items()
    ]
    return valid_trips.groupBy("file_name").agg(F.count("*").alias("trips"), *sketches)


def estimate_percentiles(
    summaries: DataFrame, percentiles: Mapping[str, float] = PERCENTILES
) -> DataFrame:
    """Estimate each measure's percentiles per file and across all files in ``summaries``."""
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name)
        for name, rank in percentiles.items()
    ]
    return (
        _explode_file_and_total_scopes(summaries)
        .unpivot(["scope", "trips"], None, "measure", "sketch")
        .groupBy("scope", "measure")
        .agg(
            F.sum("trips").alias("trips"),
            F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("scope", "measure", "trips", *estimates)
    )


def summarize_distinct(trips: DataFrame) -> DataFrame:
    """Return one row per file with its exact ``row_count`` and HyperLogLog sketches of its routes and trips."""
    return trips.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        _distinct_sketch(("pulocationid", "dolocationid")).alias("routes"),
        _distinct_sketch(TRIP_KEY_COLUMNS).alias("trips"),
    )


def estimate_distinct(summaries: DataFrame) -> DataFrame:
    """Estimate distinct route and trip counts per file and across all files in ``summaries``."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"distinct_{name}")
        for name in ("routes", "trips")
    ]
    return (
        _explode_file_and_total_scopes(summaries)
        .groupBy("scope")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all routes with at least ``min_share`` of the trips that have a route, and none below half that share.

    Each task holds one frequent-items sketch, regardless of route cardinality. It is sized to limit the
    error to a fifth of ``min_share``, and the filter threshold lies midway between the two bounds.
    """
    share_threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    location_ids = F.split("item", ">")
    return (
        filter_trips_with_route(trips)
        .select(F.concat_ws(">", *ROUTE_COLUMNS).alias("route"))
        .agg(
            F.expr(f"approx_top_k(route, {top_k}, {max_items_tracked})").alias("top"),
            F.count("*").alias("total_trips"),
        )
        .select(F.inline("top"), "total_trips")
        .filter(F.col("count") >= F.col("total_trips") * share_threshold)
        .select(
            *[
                location_ids[index].cast("bigint").alias(column)
                for index, column in enumerate(ROUTE_COLUMNS)
            ],
            F.col("count").alias("estimated_trips"),
            "total_trips",
        )
    )


def _distinct_sketch(columns: Sequence[str]) -> Column:
    """Build a HyperLogLog sketch of the value combinations in ``columns``, skipping those that contain a null."""
    all_not_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    return F.hll_sketch_agg(
        F.when(all_not_null, F.xxhash64(*columns)), _DISTINCT_SKETCH_BITS
    )


def _explode_file_and_total_scopes(summaries: DataFrame) -> DataFrame:
    return summaries.withColumn(
        "scope", F.explode(F.array("file_name", F.lit(TOTAL_LABEL)))
    ).drop("file_name")
