"""Parquet tables whose loads can be safely interrupted and retried.

A table is a plain directory of Parquet files with Hive-style partitions, so any tool can read it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.errors import LayoutError, MissingTableError
from meterhouse.sources.publishing import LoadMode, StagedFolder, list_partition_dirs
from meterhouse.sources.storage import StoragePath

SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"

# Spark splits scans by byte size and duplicate rows compress to almost nothing, so also cap the rows per file.
ROWS_PER_FILE = 5_000_000

_WRITERS_PER_PARTITION = 8


def with_file_position(df: DataFrame) -> DataFrame:
    """Add source file path and row index columns to a Parquet scan.

    Together they distinguish duplicate trips and are stable across input splits and task retries.
    """
    return df.withColumns(
        {
            SOURCE_FILE: F.col("_metadata.file_path"),
            SOURCE_ROW: F.col("_metadata.row_index"),
        }
    )


def scan_parquet(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet file or directory using its inferred schema, optionally selecting only ``columns``."""
    df = Table(spark, path).read()
    return df.select(*columns) if columns else df


class Table:
    """A reference to a Parquet table, which may not exist yet.

    If ``schema`` is given, loads must match its column names and types. Otherwise the table takes the
    schema of the latest overwrite. Partition values must be numbers or strings that need no escaping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        if partition_by and schema is None:
            raise ValueError("a partitioned table needs a declared schema")
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._folder = StagedFolder(StoragePath.of(spark, path), len(partition_by))

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self._folder.target.exists() or self._folder.pending_rows() is not None

    def read(self, file_position: bool = False) -> DataFrame:
        """Read all committed rows, including those from a load that was interrupted during publishing.

        ``file_position`` adds the columns from :func:`with_file_position`.
        """
        pending = self._folder.pending_rows()
        if pending and (
            pending.mode is LoadMode.REPLACE or not self._folder.target.exists()
        ):
            return self._scan(pending.folder, file_position)
        if not self._folder.target.exists():
            raise MissingTableError(f"there is no table at {self.path}; load it first")
        published_df = self._scan(self._folder.target, file_position)
        if pending is None:
            return published_df
        if pending.mode is LoadMode.REPLACE_PARTITIONS:
            stale_partitions = list_partition_dirs(
                pending.folder, len(self.partition_by)
            )
            path_segments = [
                F.concat_ws("=", F.lit(name), name) for name in self.partition_by
            ]
            published_df = published_df.filter(
                ~F.concat_ws("/", *path_segments).isin(stale_partitions)
            )
        return published_df.unionByName(self._scan(pending.folder, file_position))

    def create_if_absent(self) -> Table:
        """Create an empty table and its parent layer directory if they do not exist."""
        if self.schema is None:
            raise ValueError("an empty table needs a declared schema")
        self._folder.publish_pending()
        self._folder.target.make_folder()
        return self

    def partitions(self) -> list[tuple[str, ...]]:
        """Return the values of each partition as strings, after publishing any interrupted load."""
        self._folder.publish_pending()
        partition_dirs = list_partition_dirs(
            self._folder.target, len(self.partition_by)
        )
        return [
            tuple(segment.partition("=")[2] for segment in partition_dir.split("/"))
            for partition_dir in partition_dirs
        ]

    def read_partitions(self, partitions: Iterable[tuple[str, ...]]) -> DataFrame:
        """Read the given partitions, ignoring any that do not exist. Files in other partitions are never listed."""
        existing_partitions = sorted(set(self.partitions()).intersection(partitions))
        partition_dirs = [
            str(self._folder.target / self._partition_folder(values))
            for values in existing_partitions
        ]
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", str(self._folder.target))
            .parquet(*partition_dirs)
        )

    def has_load(self, load_id: str) -> bool:
        """Return whether a load with this ID has been committed."""
        return self._folder.has_load(load_id)

    def limit_own_editions(self, retained_versions: int | None) -> None:
        """Set the retention limit, in loads, for files that this instance writes and later overwrites."""
        self._folder.kept_editions = retained_versions

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid every task writing a small file to every partition.

        Each partition is spread over a few tasks, which adaptive query execution can split further.
        """
        salted_df = df.withColumn(
            "_writer", F.spark_partition_id() % _WRITERS_PER_PARTITION
        )
        return salted_df.hint("rebalance", *self.partition_by, "_writer").drop(
            "_writer"
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows without rewriting existing data. Idempotent for a given ``load_id``."""
        if self.schema is None:
            raise ValueError("a table that is appended to needs a declared schema")
        self._load(LoadMode.APPEND, df, load_id)

    def replace(
        self,
        df: DataFrame,
        load_id: str | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        """Overwrite the entire table. ``df`` may read from the table itself."""
        self._load(LoadMode.REPLACE, df, load_id, rows_per_file=rows_per_file)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Sequence[Any]] = (),
        load_id: str | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``partitions``.

        If ``rows_per_file`` is 0, each task writes one file per partition regardless of size.
        """
        if not self.partition_by:
            raise ValueError(f"the table at {self.path} has no partitions")
        self._load(LoadMode.REPLACE_PARTITIONS, df, load_id, partitions, rows_per_file)

    def _load(
        self,
        mode: LoadMode,
        df: DataFrame,
        load_id: str | None,
        partitions: Iterable[Sequence[Any]] = (),
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        writer = self._in_table_layout(df).write.option(
            "maxRecordsPerFile", rows_per_file
        )

        def write_to_staging(staging_dir: StoragePath) -> None:
            writer.partitionBy(*self.partition_by).parquet(str(staging_dir))
            for values in partitions:
                (staging_dir / self._partition_folder(values)).make_folder()

        self._folder.load(mode, write_to_staging, load_id)

    def _partition_folder(self, values: Sequence[Any]) -> str:
        return "/".join(
            f"{name}={value}"
            for name, value in zip(self.partition_by, values, strict=True)
        )

    def _in_table_layout(self, df: DataFrame) -> DataFrame:
        if self.schema is None:
            return df
        expected = {
            (field.name, field.dataType.simpleString()) for field in self.schema
        }
        actual = set(df.dtypes)
        if actual != expected:
            raise LayoutError(
                f"rows for {self.path} lack {sorted(expected - actual)} and bring {sorted(actual - expected)}"
            )
        return df.select(*self.schema.names)

    def _scan(self, location: StoragePath, file_position: bool) -> DataFrame:
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        df = reader.parquet(str(location))
        return with_file_position(df) if file_position else df
