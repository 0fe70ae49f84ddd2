"""Run the library against a snapshot: a read-only directory of named Parquet tables.

Reports read a snapshot directly. Jobs that write run in a :class:`Sandbox`, so that a load can be
tested on real data without modifying it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.cleaning import filter_valid_trips
from meterhouse.operators.columns import normalize_column_names
from meterhouse.operators.dimensional import DIMENSIONS, Dimension
from meterhouse.operators.periods import file_month_label
from meterhouse.periods import Period
from meterhouse.schemas import (
    FACT_TRIPS_SCHEMA,
    RAW_TRIPS_SCHEMA,
    RAW_ZONES_SCHEMA,
    TRIP_FILES_SCHEMA,
)
from meterhouse.scratch import create_scratch_dir
from meterhouse.session import is_local_mode
from meterhouse.sources.csv_files import export_csv
from meterhouse.sources.jdbc import URL_SETTING, JdbcTable
from meterhouse.sources.monthly_files import BundledFiles
from meterhouse.sources.tables import ROWS_PER_FILE, Table, scan_parquet
from meterhouse.warehouse import Warehouse

# Period of the source file stored as ``latest_trips``.
LATEST_PERIOD = Period(2025, 1)

DIMENSION_TABLES = {
    dimension: f"stored_{dimension.name}_dim" for dimension in DIMENSIONS
}

# Tables not listed here have their schema inferred from their files.
_SCHEMAS = {
    "trip_files": TRIP_FILES_SCHEMA,
    "raw_trips": RAW_TRIPS_SCHEMA,
    "raw_zones": RAW_ZONES_SCHEMA,
    "stored_fact": FACT_TRIPS_SCHEMA,
    **{name: dimension.schema for dimension, name in DIMENSION_TABLES.items()},
}


class Snapshot:
    """Read access to the tables at ``<folder>/<name>.parquet``, which are listed in ``docs/queries.md``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table, which may be a single file or a directory."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> Table:
        """Return a :class:`Table` for jobs that take one as their source."""
        return Table(self.spark, self.path(name), _SCHEMAS.get(name))

    def read(self, name: str) -> DataFrame:
        """Read a table, using its declared schema if it has one."""
        return self.table(name).read()

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table using its file schema instead of the declared one."""
        return scan_parquet(self.spark, self.path(name))

    def trips(self) -> DataFrame:
        """Read the published trips with lowercase column names."""
        return normalize_column_names(self.read("trip_files"))

    def monthly_files(self) -> BundledFiles:
        """Return the published files as a source that can be counted and read by month."""
        return BundledFiles(self.read("trip_files"))

    def valid_trips(self) -> DataFrame:
        """Return the published trips that pass the cleaning rules, with a duration column."""
        return filter_valid_trips(self.trips())

    def dimensions(self) -> dict[Dimension, DataFrame]:
        """Read the four stored dimension tables."""
        return {
            dimension: self.read(name) for dimension, name in DIMENSION_TABLES.items()
        }


class Sandbox(Snapshot):
    """A snapshot with an initially empty ``warehouse`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        root = create_scratch_dir(spark, "sandbox")
        self.warehouse = Warehouse(
            spark, str(root), catalog_prefix=root.name.replace("-", "_") + "_"
        )

    def database_table(self, schema: str, name: str) -> JdbcTable:
        """Return a reference to a table in the configured SQL database.

        If none is configured, local mode falls back to an embedded Derby database in the sandbox. Only the
        driver process can access it, so a cluster must configure an external database.
        """
        database_dir = self.warehouse.path("database")
        is_local = is_local_mode(self.spark) and database_dir.startswith("file:")
        if self.spark.conf.get(URL_SETTING, None) or not is_local:
            return JdbcTable.from_settings(self.spark, schema, name)
        return JdbcTable.embedded(
            self.spark, database_dir.removeprefix("file:"), schema, name
        )

    def restore_raw_trips(self) -> None:
        """Copy the snapshot's raw trips into the warehouse."""
        self.warehouse.raw_trips.replace(self.read("raw_trips"))

    def restore_raw_zones(self) -> None:
        """Copy the snapshot's zone lookup into the warehouse."""
        self.warehouse.raw_zones.replace(self.read("raw_zones"))

    def restore_dimensions(self) -> None:
        """Copy the snapshot's dimensions into the warehouse."""
        self.warehouse.dimensions.replace(self.dimensions())

    def restore_star_schema(self) -> None:
        """Copy the snapshot's dimensions and fact table into the warehouse."""
        self.restore_dimensions()
        self.warehouse.fact_trips.replace(self.read("stored_fact"))

    def restore_monthly_files(self) -> str:
        """Write ``trip_files`` as Parquet partitioned by month, and return the path template."""
        output_dir = self.warehouse.path("published", "trips")
        trips_df = (
            self.read("trip_files")
            .withColumn("month", file_month_label())
            .drop("file_name")
        )
        trips_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
            "month"
        ).parquet(output_dir)
        return output_dir + "/month={year:04d}-{month:02d}"

    def restore_zone_file(self) -> str:
        """Write the lines in ``zone_csv`` to a single CSV file, and return the output path."""
        path = self.warehouse.path("published", "zones")
        # The lookup has one line per zone and does not grow with trip volume, so a single task can write it.
        self.read("zone_csv").repartition(1).sortWithinPartitions("line_no").select(
            "line_text"
        ).write.text(path)
        return path

    def restore_passenger_file(self) -> str:
        """Export ``passenger_list`` to its original CSV format, and return the output path."""
        path = self.warehouse.path("published", "passengers")
        export_csv(self.read("passenger_list"), path)
        return path
