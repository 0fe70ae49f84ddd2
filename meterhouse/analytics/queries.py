"""Analytics queries that run against the snapshot in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics import network, revenue, routes, sketches
from meterhouse.operators.sampling import stratified_sample
from meterhouse.schemas import TRIP_KEY_COLUMNS
from meterhouse.snapshot import Sandbox, Snapshot


def revenue_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table's trips and revenue by vendor name."""
    snapshot = Snapshot(spark, data_dir)
    return revenue.revenue_by_vendor(
        snapshot.read("stored_fact"), snapshot.read("stored_vendor_dim")
    )


def star_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table's trips and revenue by month, vendor and payment type, with all subtotals."""
    tables = map(
        Snapshot(spark, data_dir).read,
        ("stored_fact", "stored_vendor_dim", "stored_payment_dim"),
    )
    return revenue.revenue_cube(*tables)


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's monthly revenue, month-over-month and year-over-year ratios, and year-to-date total."""
    return revenue.monthly_revenue_growth(Snapshot(spark, data_dir).valid_trips())


def payment_mix_and_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trip share and tip rate of each payment type."""
    return revenue.payment_mix_and_tips(Snapshot(spark, data_dir).valid_trips())


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's ten busiest routes, with zone names and revenue."""
    snapshot = Snapshot(spark, data_dir)
    return routes.top_routes_by_month(
        snapshot.valid_trips(), snapshot.read("raw_zones")
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by pickup and dropoff borough."""
    snapshot = Snapshot(spark, data_dir)
    return routes.borough_flow_matrix(
        snapshot.valid_trips(), snapshot.read("raw_zones")
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 trip duration for each route."""
    return routes.route_duration_percentiles(Snapshot(spark, data_dir).valid_trips())


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank on the trip graph."""
    return network.zone_flow_rank(Snapshot(spark, data_dir).valid_trips())


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times between zones, using routes that meet a minimum trip count."""
    return network.fastest_zone_paths(Snapshot(spark, data_dir).valid_trips())


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into service districts whose trips are mostly internal."""
    return network.zone_communities(Snapshot(spark, data_dir).valid_trips())


def approx_monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert quantile sketches for each file, then use them to estimate per-file and overall percentiles."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.warehouse.table("gold", "distribution_summaries")
    summaries = sketches.upsert_summaries(
        table, sketches.summarize_distributions(sandbox.valid_trips())
    )
    return sketches.estimate_percentiles(summaries)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert HyperLogLog sketches for each file, then estimate distinct routes and trips per file and overall."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.warehouse.table("gold", "distinct_summaries")
    summaries = sketches.upsert_summaries(
        table, sketches.summarize_distinct(sandbox.trips())
    )
    return sketches.estimate_distinct(summaries)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of all trips, with approximate counts."""
    return sketches.find_frequent_routes(Snapshot(spark, data_dir).trips())


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Draw a reproducible, weighted sample stratified by file and vendor, with every stratum represented."""
    trips = (
        Snapshot(spark, data_dir)
        .trips()
        .select("file_name", *TRIP_KEY_COLUMNS, "trip_distance", "total_amount")
    )
    return stratified_sample(trips, ["file_name", "vendorid"], fraction, seed)
