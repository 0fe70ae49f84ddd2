"""Streaming ingestion of files from an input directory.

The stream contains file paths rather than rows. Spark's Parquet source applies one schema to all files, so
a single corrupt file or schema change would block the stream permanently.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.concurrency import run_concurrently
from meterhouse.errors import LayoutError, UnreadableFileError
from meterhouse.operators.columns import (
    conform_to_schema,
    build_conform_expressions,
    normalize_column_names,
    union_all,
)
from meterhouse.schemas import RAW_TRIPS_SCHEMA
from meterhouse.sources.parquet_files import (
    FileSchema,
    SchemaReader,
    damage_in,
    summarize_error,
)
from meterhouse.sources.tables import with_file_position

# A backlog is processed in micro-batches of roughly this size, each checkpointed separately.
BYTES_PER_BATCH = 256 * 1024**3

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_PARTITIONS_AND_FILE = re.compile(r"(/[^/=]+=[^/]*)*/[^/]*$")


def read_file_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new non-empty file in a directory, oldest first."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**rate_limit)
        .load(path)
        .select("path")
    )


class FileBatch:
    """The files in one micro-batch, each read with its own schema and conformed to the target ``schema``.

    Columns stored in the raw layer are required; any other missing column is filled with nulls.
    """

    def __init__(
        self, spark: SparkSession, files: Sequence[str], schema: StructType
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._files = files
        self._groups: dict[tuple[FileSchema, str], list[str]] = {}

    def __bool__(self) -> bool:
        return any(self._groups.values())

    def open(self) -> dict[str, str]:
        """Read and validate the footer schemas. Return a mapping of skipped files to error messages."""
        reader, skipped_files = SchemaReader(self._spark), {}

        def add_to_schema_group(file: str) -> None:
            try:
                self._groups.setdefault(
                    (reader.layout_of(file), _PARTITIONS_AND_FILE.sub("", file)), []
                ).append(file)
            except UnreadableFileError as error:
                skipped_files[file] = str(error)

        run_concurrently(self._spark, add_to_schema_group, self._files)
        required_schema = StructType(
            [
                field
                for field in self._schema
                if field.name.lower() in RAW_TRIPS_SCHEMA.names
            ]
        )
        for (file_schema, base_path), files in self._groups.items():
            try:
                conform_to_schema(
                    file_schema.scan(self._spark, files[:1], basePath=base_path),
                    required_schema,
                )
                self._scan(file_schema, base_path, files[:1])
            except (LayoutError, AnalysisException) as error:
                skipped_files |= dict.fromkeys(files, summarize_error(error))
                files.clear()
        return skipped_files

    def drop_damaged(self) -> dict[str, str]:
        """Fully scan each file and exclude corrupt ones from the batch. Return their error messages by path."""
        skipped_files = {}
        for (file_schema, base_path), files in self._groups.items():
            file_dfs = [self._scan(file_schema, base_path, [file]) for file in files]
            reasons = run_concurrently(self._spark, damage_in, file_dfs)
            skipped_files |= {
                file: reason for file, reason in zip(files, reasons) if reason
            }
            files[:] = [file for file in files if file not in skipped_files]
        return skipped_files

    def read(self) -> DataFrame:
        """Read the batch with lowercase column names, adding the source file and row index.

        If the schema includes ``file_name``, missing values default to the source file's name.
        """
        return union_all(
            self._scan(*group_key, sorted(files))
            for group_key, files in self._groups.items()
            if files
        )

    def _scan(
        self, file_schema: FileSchema, base_path: str, files: Sequence[str]
    ) -> DataFrame:
        source_df = file_schema.scan(self._spark, files, basePath=base_path)
        df = with_file_position(
            source_df.select(
                build_conform_expressions(
                    source_df.schema, self._schema, fill_absent=True
                )
            )
        )
        if "file_name" in self._schema.names:
            df = df.withColumn(
                "file_name", F.coalesce("file_name", "_metadata.file_name")
            )
        return normalize_column_names(df)
