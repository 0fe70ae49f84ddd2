"""Graph analytics on the zone network. Trips are scanned once and aggregated into one edge per route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.cleaning import ROUTE_COLUMNS, filter_trips_with_route
from meterhouse.operators.graphs import page_rank, detect_communities, shortest_paths
from meterhouse.operators.quantiles import MEDIAN, exact_quantiles
from meterhouse.schemas import DURATION_COLUMN
from meterhouse.scratch import checkpoint


def zone_flow_rank(valid_trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's outbound and inbound trip counts and its PageRank, weighting edges by trip count."""
    return page_rank(_build_route_edges(valid_trips), damping).toDF(
        "location_id", "trips_out", "trips_in", "score"
    )


def fastest_zone_paths(valid_trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest travel time between every pair of connected zones.

    Each route with at least ``min_trips`` trips is an edge, weighted by its median duration.
    ``direct_mins`` is the weight of the direct edge between the two zones, or null if there is none.
    """
    medians = exact_quantiles(
        filter_trips_with_route(valid_trips),
        ROUTE_COLUMNS,
        DURATION_COLUMN,
        {"minutes": MEDIAN},
    )
    edges = (
        medians.filter(F.col("value_count") >= min_trips)
        .select(*ROUTE_COLUMNS, "minutes")
        .toDF("src", "dst", "weight")
    )
    return (
        shortest_paths(edges)
        .join(edges.withColumnRenamed("weight", "direct"), ["src", "dst"], "left")
        .toDF("from_location", "to_location", "best_mins", "direct_mins")
    )


def zone_communities(valid_trips: DataFrame, min_containment: float = 0.5) -> DataFrame:
    """Use community detection to assign each zone to a service district whose trips are mostly internal.

    A district's id is its lowest ``location_id``. ``district_trip_ends`` counts its pickups and dropoffs,
    and ``district_containment`` is the fraction of those from trips that start and end in the district.
    Containment exceeds ``min_containment`` in every district.
    """
    edges = checkpoint(_build_route_edges(valid_trips))
    membership = detect_communities(edges, min_containment)
    community_edges = edges.join(membership.toDF("src", "origin"), "src").join(
        membership.toDF("dst", "destination"), "dst"
    )
    internal_weight = F.when(
        F.col("origin") == F.col("destination"), F.col("weight")
    ).otherwise(0)
    district_traffic = (
        community_edges.select(
            F.explode(F.array("origin", "destination")).alias("community"),
            "weight",
            internal_weight.alias("inside"),
        )
        .groupBy("community")
        .agg(
            F.sum("weight").alias("district_trip_ends"),
            (F.sum("inside") / F.sum("weight")).alias("district_containment"),
        )
    )
    districts = membership.groupBy("community").agg(
        F.min("node").alias("district_id"), F.count("*").alias("district_zones")
    )
    zone_districts = membership.join(districts, "community").join(
        district_traffic, "community"
    )
    return zone_districts.drop("community").withColumnRenamed("node", "location_id")


def _build_route_edges(valid_trips: DataFrame) -> DataFrame:
    return (
        filter_trips_with_route(valid_trips)
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("src", "dst", "weight")
    )
