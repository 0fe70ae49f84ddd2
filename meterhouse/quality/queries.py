"""Data quality queries that run against the snapshot in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.times import trip_duration_minutes
from meterhouse.operators import periods
from meterhouse.operators.columns import union_with_source_label
from meterhouse.operators.imputation import impute_median
from meterhouse.periods import Period
from meterhouse.quality import (
    audits,
    constraints,
    drift,
    outliers,
    profiling,
    reconciliation,
    rejections,
    repairs,
)
from meterhouse.quality.constraints import UniqueKey
from meterhouse.schemas import (
    DROPOFF_TIME_COLUMN,
    DURATION_COLUMN,
    PERIOD_COLUMNS,
    PICKUP_TIME_COLUMN,
    TRIP_KEY_COLUMNS,
    TRIP_MEASURES,
)
from meterhouse.snapshot import DIMENSION_TABLES, Sandbox, Snapshot
from meterhouse.sources.csv_files import parse_zone_lookup


def profile_trip_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns, types and missing values of the latest monthly file."""
    return profiling.profile_table(Snapshot(spark, data_dir).read("latest_trips"))


def compare_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest file's schema and missing-value ratios with those of the existing trip files."""
    return profiling.compare_schemas(
        *map(Snapshot(spark, data_dir).read_as_stored, ("trip_files", "latest_trips"))
    )


def monthly_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw table's months with their row counts and the grand total."""
    return audits.monthly_inventory(Snapshot(spark, data_dir).read("raw_trips"))


def check_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw table and the source files have months and rows, all in the expected years."""
    snapshot = Snapshot(spark, data_dir)
    inventories = {
        "raw": audits.monthly_inventory(snapshot.read("raw_trips")),
        "files": audits.monthly_inventory(
            periods.count_by_file(snapshot.trips()), weight="count"
        ),
    }
    return union_with_source_label(
        {
            name: audits.check_inventory(inventory)
            for name, inventory in inventories.items()
        },
        "source",
    )


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each raw month for missing codes and extreme values."""
    return audits.raw_quality_report(Snapshot(spark, data_dir).read("raw_trips"))


def fact_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the fact table for null keys, limit violations and extreme values."""
    return audits.fact_quality_report(Snapshot(spark, data_dir).read("stored_fact"))


def layer_row_counts(
    spark: SparkSession, data_dir: str, period: Period = Period(2018, 10)
) -> DataFrame:
    """Count the rows of every raw and clean table, overall and in one period."""
    snapshot = Snapshot(spark, data_dir)
    table_names = ["raw_trips", "stored_fact", *DIMENSION_TABLES.values()]
    return audits.count_rows(
        {name: snapshot.read(name) for name in table_names}, period
    )


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw months that have no rows in the fact table yet."""
    snapshot = Snapshot(spark, data_dir)
    return periods.missing_periods(
        snapshot.read("raw_trips"), snapshot.read("stored_fact")
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness in the star schema, and count duplicate zones and raw trips."""
    snapshot = Snapshot(spark, data_dir)
    keys = [
        UniqueKey("stored_fact", "trip_key", snapshot.read("stored_fact"), ["trip_key"])
    ]
    for dimension, table in snapshot.dimensions().items():
        for column in (dimension.key, dimension.natural_id):
            keys.append(UniqueKey(DIMENSION_TABLES[dimension], column, table, [column]))
    keys.append(
        UniqueKey("raw_zones", "locationid", snapshot.read("raw_zones"), ["locationid"])
    )
    keys.append(
        UniqueKey("raw_trips", "trip", snapshot.read("raw_trips"), TRIP_KEY_COLUMNS)
    )
    return constraints.check_unique_keys(keys)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fact keys with no matching dimension row, and trip locations with no matching zone."""
    snapshot = Snapshot(spark, data_dir)
    orphans = {
        "stored_fact": constraints.find_orphan_fact_keys(
            snapshot.read("stored_fact"), snapshot.dimensions()
        ),
        "trip_files": constraints.find_unmatched_locations(
            snapshot.read("trip_files"),
            snapshot.read("raw_zones"),
            ["PULocationID", "DOLocationID"],
        ),
    }
    return union_with_source_label(orphans, "table_name")


def check_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw passenger counts, vendors and payment types outside their accepted values."""
    return constraints.check_code_values(Snapshot(spark, data_dir).read("raw_trips"))


def check_charge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each file and vendor, the trips whose charges do not add up to their total."""
    return constraints.check_charge_totals(Snapshot(spark, data_dir).trips())


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw trips by the cleaning rules and return the quarantined trips with their failed rules."""
    sandbox = Sandbox(spark, data_dir)
    return rejections.quarantine_invalid_trips(
        sandbox.warehouse, sandbox.read("raw_trips")
    ).quarantined


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid trips and the trips rejected by each cleaning rule, per file."""
    return rejections.rejection_summary(Snapshot(spark, data_dir).trips())


def reconcile_files_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw month with its source file row by row to detect missing, duplicate and stale rows."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.reconcile_files_with_raw(
        snapshot.monthly_files(), snapshot.read("raw_trips")
    )


def reconcile_raw_with_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's valid raw trips and revenue with the fact table."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.reconcile_raw_with_fact(
        snapshot.read("raw_trips"), snapshot.read("stored_fact")
    )


def zone_lookup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zones changed in the new lookup version, with the number of trips affected by each."""
    snapshot = Snapshot(spark, data_dir)
    new_zones = parse_zone_lookup(snapshot.read("zone_csv"))
    return reconciliation.zone_lookup_changes(
        snapshot.read("raw_zones"), new_zones, snapshot.trips()
    )


def monthly_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of every monthly file."""
    columns = ["congestion_surcharge", "airport_fee", *TRIP_MEASURES]
    return profiling.profile_numeric_columns(
        Snapshot(spark, data_dir).trips(), "file_name", columns
    )


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the distance, fare and duration distributions between consecutive files."""
    measures = {
        "trip_distance": "trip_distance",
        "fare_amount": "fare_amount",
        "duration": DURATION_COLUMN,
    }
    return drift.distribution_drift(Snapshot(spark, data_dir).valid_trips(), measures)


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of days from 2015 to 2017 on which a vendor reported no trips."""
    return profiling.vendor_reporting_gaps(
        Snapshot(spark, data_dir).trips(), date(2015, 1, 1), date(2017, 12, 31)
    )


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips whose fare is an outlier for their route."""
    return outliers.fare_outliers_by_route(Snapshot(spark, data_dir).valid_trips())


def clipped_validity_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive cleaning limits by sigma clipping, as a cross-check on the fixed limits."""
    trips = (
        Snapshot(spark, data_dir)
        .trips()
        .withColumn("duration", trip_duration_minutes())
    )
    measures = ("trip_distance", "fare_amount", "total_amount", "duration")
    return outliers.compute_sigma_clipped_bounds(
        trips, {name: name for name in measures}
    )


def impute_trip_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing trip measures with exact medians, and count the imputed values."""
    trips = (
        Snapshot(spark, data_dir)
        .trips()
        .select("file_name", PICKUP_TIME_COLUMN, *TRIP_MEASURES)
    )
    return impute_median(trips, TRIP_MEASURES, counter="filled_values")


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips with missing values imputed by approximate medians, and return a summary per column."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.warehouse.table("clean", "filled_trips")
    return repairs.write_approx_imputed_trips(sandbox.read("trip_files"), target)


def impute_distance_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid distances with the median distance of the same route."""
    return repairs.impute_distance_by_route(Snapshot(spark, data_dir).trips())
