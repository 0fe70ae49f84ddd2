"""Entry points that run the load jobs against the snapshot in ``data_dir``. All writes go to a sandbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators import cleaning, dimensional, staging
from meterhouse.operators.columns import (
    union_with_source_label,
    union_with_schema_merge,
)
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.periods import add_source_period, in_periods
from meterhouse.periods import Period
from meterhouse.plans import (
    fact_rules,
    file_loads,
    ingestion,
    models,
    zone_history,
)
from meterhouse.quality.audits import fact_month_summary
from meterhouse.quality.constraints import check_trip_model
from meterhouse.schemas import (
    DROPOFF_TIME_COLUMN,
    PERIOD_COLUMNS,
    PICKUP_TIME_COLUMN,
    RAW_TRIPS_SCHEMA,
)
from meterhouse.scratch import materialize
from meterhouse.snapshot import LATEST_PERIOD, Sandbox, Snapshot
from meterhouse.sources.jdbc import Transfer
from meterhouse.sources.parquet_files import scan_source_file


def ingest_raw_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly files for 2015 to 2017 into an empty raw table and return the table."""
    sandbox = Sandbox(spark, data_dir)
    ingestion.ingest_months(sandbox.warehouse, sandbox.restore_monthly_files())
    return sandbox.warehouse.raw_trips.read()


def resume_raw_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingesting 2015 to 2017 into the existing raw table and report each month's load action."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_raw_trips()
    return ingestion.ingest_months(
        sandbox.warehouse, sandbox.restore_monthly_files()
    ).drop("time_unit", "reason")


def append_month_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest file, which has a newer schema, to the existing raw table and return the table."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_raw_trips()
    ingestion.append_month(
        sandbox.warehouse, sandbox.path("latest_trips"), LATEST_PERIOD
    )
    return sandbox.warehouse.raw_trips.read()


def merge_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current files into the existing raw table and return its rows with each month's merge action."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_raw_trips()
    actions_df = ingestion.merge_reissued_months(
        sandbox.warehouse, sandbox.monthly_files()
    )
    return (
        sandbox.warehouse.raw_trips.read()
        .join(actions_df, list(PERIOD_COLUMNS))
        .select(*RAW_TRIPS_SCHEMA.names, "action")
    )


def refile_by_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw trips partitioned by pickup month and return row counts by pickup month and source period."""
    sandbox = Sandbox(spark, data_dir)
    return ingestion.repartition_by_pickup_month(
        sandbox.warehouse, sandbox.read("raw_trips")
    )


def union_drifted_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the old and new trip files, merging their schemas to handle schema drift."""
    snapshot = Snapshot(spark, data_dir)
    old_df = add_source_period(snapshot.read_as_stored("trip_files")).drop("file_name")
    new_df = add_source_period(snapshot.read_as_stored("latest_trips"), LATEST_PERIOD)
    trips_df = union_with_schema_merge([new_df, old_df])
    return trips_df.select(
        *trips_df.drop(*PERIOD_COLUMNS).columns,
        *[F.col(name).cast("int") for name in PERIOD_COLUMNS],
    )


def replace_load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all columns of the latest file into a dedicated table and return the table."""
    sandbox = Sandbox(spark, data_dir)
    return file_loads.load_file(
        sandbox.path("latest_trips"), sandbox.warehouse.table("raw", "latest_month")
    )


def rename_and_replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest file with warehouse column names and return the stored table."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.warehouse.table("raw", "latest_month")
    return file_loads.load_file_with_warehouse_names(
        sandbox.path("latest_trips"), target
    )


def load_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw zones table with the new version of the lookup CSV and return the stored table."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_raw_zones()
    return file_loads.load_zone_lookup(sandbox.warehouse, sandbox.restore_zone_file())


def zone_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every version of the zone lookup and join each trip to its zone names as of pickup time."""
    sandbox = Sandbox(spark, data_dir)
    zone_history.add_zone_versions(sandbox.warehouse, sandbox.read("zone_editions"))
    trips_df = cleaning.rename_route_columns(sandbox.trips())
    trip_routes_df = trips_df.select(
        "file_name",
        PICKUP_TIME_COLUMN,
        DROPOFF_TIME_COLUMN,
        "total_amount",
        *cleaning.ROUTE_COLUMNS,
    )
    return zone_history.join_zones_as_of_pickup(
        trip_routes_df, sandbox.warehouse.zone_history.read()
    )


def clean_passenger_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the passenger CSV to a CSV of six median-imputed features and return the exported data."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.warehouse.path("exports", "clean_passengers")
    return file_loads.clean_passenger_list(
        spark, sandbox.restore_passenger_file(), target
    )


def filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw trips that pass every cleaning rule and add a duration column."""
    return cleaning.filter_valid_trips(Snapshot(spark, data_dir).read("raw_trips"))


def lookup_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw trip's keys in the stored dimensions; unmatched codes get a null key."""
    snapshot = Snapshot(spark, data_dir)
    keyed_df = dimensional.lookup_dimension_keys(
        snapshot.read("raw_trips"), snapshot.dimensions()
    )
    return keyed_df.select(
        *[dimension.key for dimension in dimensional.DIMENSIONS],
        PICKUP_TIME_COLUMN,
        DROPOFF_TIME_COLUMN,
        "total_amount",
        *PERIOD_COLUMNS,
    )


def enforce_fact_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid fact rows, null out orphaned foreign keys, and return the fact and quarantine rows."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_star_schema()
    warehouse = sandbox.warehouse
    fact_rules.enforce_fact_rules(warehouse)
    classified_df = fact_rules.classify_fact_rows(
        sandbox.read("stored_fact"), sandbox.dimensions()
    )
    repaired_df = materialize(
        classified_df.filter("outcome = 'repaired'").select("trip_key", "outcome")
    )
    valid_df = (
        warehouse.fact_trips.read()
        .join(broadcast_if_small(repaired_df), "trip_key", "left")
        .fillna({"outcome": "kept"})
    )
    return valid_df.unionByName(
        warehouse.quarantined_facts.read().withColumn("outcome", F.lit("removed"))
    )


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and rename the raw trip columns and add a duration column."""
    return staging.stage_trips(Snapshot(spark, data_dir).read("raw_trips"))


def build_layered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the bronze and silver models; return the trips with their zone names."""
    sandbox = Sandbox(spark, data_dir)
    return models.build_layered_models(
        sandbox.warehouse, sandbox.trips(), sandbox.read("raw_zones")
    ).trips_with_zones


def check_layered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six data tests on the staged and zone-joined trips and return the failing row counts."""
    snapshot = Snapshot(spark, data_dir)
    staged_trips_df = staging.stage_trips(snapshot.trips())
    staged_zones_df = staging.stage_zones(snapshot.read("raw_zones"))
    model_dfs = {
        "staged": staged_trips_df,
        "joined": models.trips_with_zones(staged_trips_df, staged_zones_df),
    }
    return union_with_source_label(
        {name: check_trip_model(df, staged_zones_df) for name, df in model_dfs.items()},
        "model",
    )
