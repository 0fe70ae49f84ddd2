"""Store the four dimension tables in one directory so that they are updated atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.concurrency import run_concurrently
from meterhouse.operators.dimensional import DIMENSIONS, Dimension, DimensionTables
from meterhouse.sources.publishing import LoadMode, StagedFolder
from meterhouse.sources.storage import StoragePath
from meterhouse.summaries import create_small_df


class DimensionStore:
    """A directory with one Parquet table per dimension."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._folder = StagedFolder(StoragePath.of(spark, path))

    def exists(self) -> bool:
        """Return whether the dimension tables have been written."""
        return self._folder.current_edition().exists()

    def recover(self) -> DimensionStore:
        """Complete any interrupted publish, so that subsequent reads use stable paths until the next publish."""
        self._folder.publish_pending()
        return self

    def read(self) -> dict[Dimension, DataFrame]:
        """Read all four tables, returning empty DataFrames before the first load."""
        version_dir = self._folder.current_edition()
        if not version_dir.exists():
            return {
                dimension: create_small_df(self.spark, [], dimension.schema)
                for dimension in DIMENSIONS
            }
        return {
            dimension: self.spark.read.schema(dimension.schema).parquet(
                str(version_dir / dimension.table)
            )
            for dimension in DIMENSIONS
        }

    def replace(self, tables: DimensionTables) -> None:
        """Write and publish a new version of all four tables."""

        def write(version_dir: StoragePath) -> None:
            def write_table(dimension: Dimension) -> None:
                tables[dimension].hint("rebalance").write.parquet(
                    str(version_dir / dimension.table)
                )

            run_concurrently(self.spark, write_table, DIMENSIONS)

        self._folder.load(LoadMode.REPLACE, write)
