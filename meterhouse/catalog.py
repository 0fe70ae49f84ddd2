"""Making the warehouse's tables readable by name in Spark SQL."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from meterhouse.errors import LoadError
from meterhouse.sources.storage import StoragePath
from meterhouse.warehouse import Warehouse

MODEL_LAYERS = ("bronze", "silver", "gold")
LAYERS = ("raw", "clean", *MODEL_LAYERS)


def database_name(warehouse: Warehouse, layer: str) -> str:
    """Return the layer's database name, quoted for use in SQL."""
    return _quote_identifier(warehouse.catalog_prefix + layer)


def qualified_name(warehouse: Warehouse, layer: str, name: str) -> str:
    """Return ``database.table``, quoted for use in SQL."""
    return f"{database_name(warehouse, layer)}.{_quote_identifier(name)}"


def create_or_replace_view(
    warehouse: Warehouse, layer: str, name: str, query: str
) -> None:
    """Create or replace a view from a SQL query. If the query fails analysis, the existing entry is preserved."""
    spark = warehouse.spark
    full_name = qualified_name(warehouse, layer, name)
    if _prepare_catalog_entry(warehouse, layer, name) == "TABLE":
        spark.sql(f"DESCRIBE QUERY {query}")
        spark.sql(f"DROP TABLE {full_name}")
    spark.sql(f"CREATE OR REPLACE VIEW {full_name} AS {query}")


def overwrite_external_table(
    warehouse: Warehouse, layer: str, name: str, df: DataFrame
) -> None:
    """Overwrite a table and register it as external so that the catalog never manages its files."""
    spark = warehouse.spark
    full_name = qualified_name(warehouse, layer, name)
    existing_type = _prepare_catalog_entry(warehouse, layer, name)
    warehouse.table(layer, name).replace(df)
    if existing_type:
        spark.sql(f"DROP {existing_type} {full_name}")
    spark.catalog.createTable(
        full_name, _location(warehouse, layer, name), "parquet", df.schema.toNullable()
    )


def register_stored_tables(warehouse: Warehouse) -> None:
    """Register every stored table as ``layer.table``, skipping models that are already in the catalog.

    The entries are views over the table directories, so they pick up later loads without a partition
    repair. Only a table that has no files yet has to be registered again after its first load.
    """
    spark = warehouse.spark
    dimensions_dir = StoragePath.of(spark, warehouse.dimensions.path)
    parent_dirs = [
        (layer, StoragePath.of(spark, warehouse.path(layer))) for layer in LAYERS
    ] + [("clean", dimensions_dir)]
    for layer, parent_dir in parent_dirs:
        for name in parent_dir.children():
            is_registered_model = layer in MODEL_LAYERS and spark.catalog.tableExists(
                qualified_name(warehouse, layer, name)
            )
            if not is_registered_model and str(parent_dir / name) != str(
                dimensions_dir
            ):
                _register_folder(warehouse, layer, parent_dir / name)


def _register_folder(warehouse: Warehouse, layer: str, table_dir: StoragePath) -> None:
    try:
        create_or_replace_view(
            warehouse,
            layer,
            table_dir.name,
            f"SELECT * FROM parquet.{_quote_identifier(str(table_dir))}",
        )
    except AnalysisException as error:
        if "UNABLE_TO_INFER_SCHEMA" not in str(error):
            raise
        schemas_by_path = {
            table.path: table.schema
            for table in (warehouse.raw_trips, warehouse.fact_trips)
        }
        if schema := schemas_by_path.get(warehouse.path(layer, table_dir.name)):
            null_columns = ", ".join(
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            )
            create_or_replace_view(
                warehouse, layer, table_dir.name, f"SELECT {null_columns} LIMIT 0"
            )


def _prepare_catalog_entry(warehouse: Warehouse, layer: str, name: str) -> str | None:
    """Create the layer's database if needed and return the existing entry's type: TABLE, VIEW or None if absent."""
    spark = warehouse.spark
    full_name = qualified_name(warehouse, layer, name)
    location = _location(warehouse, layer).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database_name(warehouse, layer)} LOCATION '{location}'"
    )
    if not spark.catalog.tableExists(full_name):
        return None
    table_type = spark.catalog.getTable(full_name).tableType
    if table_type == "MANAGED":
        raise LoadError(
            f"{full_name} is a managed table; replacing it would delete its files"
        )
    return "VIEW" if table_type == "VIEW" else "TABLE"


def _location(warehouse: Warehouse, *parts: str) -> str:
    return str(StoragePath.of(warehouse.spark, warehouse.path(*parts)))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
