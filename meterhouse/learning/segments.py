"""Trip segmentation using k-means on log distance and log duration."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterhouse.schemas import DURATION_COLUMN
from meterhouse.scratch import checkpoint
from meterhouse.summaries import create_small_df

# (miles, minutes) for short, medium, long and very long trips.
INITIAL_CENTROIDS = ((1, 6), (3, 13), (7, 23), (17, 47))

Point = tuple[float, float]


def trip_segments(
    valid_trips: DataFrame,
    initial_centroids: Sequence[Point] = INITIAL_CENTROIDS,
    iterations: int = 10,
) -> DataFrame:
    """Return one row per segment with its trip count, centroid in miles and minutes, and mean total amount.

    Fixed initial centroids, which MLlib's k-means does not support, keep segment labels stable across runs.
    Trips are scanned once and aggregated into weighted distinct points. An empty cluster keeps its centroid.
    """
    if len(initial_centroids) < 2 or iterations < 1:
        raise ValueError("clustering needs at least two centres and one iteration")
    points = checkpoint(
        valid_trips.groupBy("trip_distance", DURATION_COLUMN)
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .select(
            F.log("trip_distance").alias("x"),
            F.log(DURATION_COLUMN).alias("y"),
            "trips",
            "revenue",
        )
    )
    centroids = [
        (math.log(miles), math.log(minutes)) for miles, minutes in initial_centroids
    ]
    for _ in range(iterations):
        clusters = _compute_cluster_stats(points, centroids)
        centroids = [
            (cluster.x, cluster.y) if cluster else centroid
            for cluster, centroid in zip(clusters, centroids)
        ]

    rows = [
        (
            segment,
            cluster.trips if cluster else 0,
            math.exp(x),
            math.exp(y),
            cluster.avg_total if cluster else None,
        )
        for segment, (cluster, (x, y)) in enumerate(zip(clusters, centroids), start=1)
    ]
    return create_small_df(
        valid_trips.sparkSession,
        rows,
        "segment int, trips bigint, centre_miles double, centre_mins double, avg_total double",
    )


def _compute_cluster_stats(
    points: DataFrame, centroids: Sequence[Point]
) -> list[Row | None]:
    """Assign points to the nearest centroid (the first on ties) and return each cluster's size and means."""
    distances_sql = ", ".join(
        f"pow(x - ({x!r}D), 2) + pow(y - ({y!r}D), 2)" for x, y in centroids
    )
    clusters = (
        points.withColumn("distances", F.expr(f"array({distances_sql})"))
        .groupBy(F.expr("array_position(distances, array_min(distances)) AS segment"))
        .agg(
            F.expr("sum(trips) AS trips"),
            F.expr("sum(x * trips) / sum(trips) AS x"),
            F.expr("sum(y * trips) / sum(trips) AS y"),
            F.expr("sum(revenue) / sum(trips) AS avg_total"),
        )
    )
    stats_by_segment = {row.segment: row for row in clusters.collect()}
    return [stats_by_segment.get(segment) for segment in range(1, len(centroids) + 1)]
