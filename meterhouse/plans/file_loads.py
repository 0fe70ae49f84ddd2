"""Full-refresh loads that overwrite a table from a single source file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.columns import (
    conform_to_schema,
    nans_to_nulls,
    normalize_column_names,
    rename_columns,
)
from meterhouse.operators.imputation import impute_median
from meterhouse.quality.profiling import profile_table
from meterhouse.schemas import PASSENGER_FEATURES_SCHEMA
from meterhouse.scratch import materialize
from meterhouse.sources.csv_files import export_csv, scan_csv, scan_zone_lookup
from meterhouse.sources.parquet_files import scan_source_file
from meterhouse.sources.tables import Table
from meterhouse.summaries import materialize_and_log
from meterhouse.warehouse import Warehouse


def load_file(path: str, target: Table, batch_rows: int = 100_000) -> DataFrame:
    """Overwrite ``target`` with all columns of a Parquet file, logging their types and the row count.

    NaN is stored as null, and each output file has at most ``batch_rows`` rows. Returns the stored table.
    """
    source_df = scan_source_file(target.spark, path)
    materialize_and_log("file column", profile_table(source_df))
    target.replace(nans_to_nulls(source_df), rows_per_file=batch_rows)
    return target.read()


def load_file_with_warehouse_names(
    path: str, target: Table, batch_rows: int = 500_000
) -> DataFrame:
    """Load a file like :func:`load_file`, but normalize column names to snake_case."""
    renamed_df = rename_columns(
        normalize_column_names(scan_source_file(target.spark, path))
    )
    target.replace(nans_to_nulls(renamed_df), rows_per_file=batch_rows)
    return target.read()


def load_zone_lookup(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the raw zones table from the zone lookup CSV and return the stored table."""
    warehouse.raw_zones.replace(scan_zone_lookup(warehouse.spark, path))
    return warehouse.raw_zones.read()


def clean_passenger_list(
    spark: SparkSession, source: str, target: str, multiline: bool | None = None
) -> DataFrame:
    """Export the six numeric features of a passenger CSV as CSV, imputing missing values with the median.

    The source is parsed once; ``multiline`` is passed to :func:`scan_csv`. Returns the export as read back.
    """
    features_df = materialize(
        conform_to_schema(
            scan_csv(spark, source, multiline=multiline), PASSENGER_FEATURES_SCHEMA
        )
    )
    return export_csv(impute_median(features_df, features_df.columns), target)
