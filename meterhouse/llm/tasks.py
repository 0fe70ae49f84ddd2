"""Helpers for running Python functions in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from meterhouse.llm.frames import pack_rows, unpack_rows
from meterhouse.scratch import create_scratch_dir

MAX_CHUNK_BYTES = 1 << 20

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

_shipped_to: set[str] = set()


def split_into_chunks(rows: Rows, max_bytes: int = MAX_CHUNK_BYTES) -> Iterator[Rows]:
    """Recursively halve ``rows`` until each chunk holds at most ``max_bytes`` or a single row."""
    if len(rows) <= 1 or rows.nbytes <= max_bytes:
        yield rows
    else:
        middle = len(rows) // 2
        yield from split_into_chunks(rows.slice(0, middle), max_bytes)
        yield from split_into_chunks(rows.slice(middle), max_bytes)


def make_batch_udf(
    spark: SparkSession, func: Callable[[list], list], schema_ddl: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``func``, which maps a list of values to one ``schema_ddl`` tuple per value."""
    ship_library(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    # Yield results per chunk, since the output for a whole batch can be several times the size of its input.
    @F.arrow_udf(schema)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in split_into_chunks(values):
                yield pa.array(func(chunk.to_pylist()), arrow_type)

    # Mark as nondeterministic, or the optimiser inlines the UDF into any filter on its result and runs it twice.
    return apply.asNondeterministic()


def add_computed_columns(
    df: DataFrame, input_col: Column, func: Callable[[list], list], schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed by ``func`` from ``input_col``, without a shuffle."""
    packed = pack_rows(
        df, make_batch_udf(df.sparkSession, func, schema_ddl)(input_col).alias("found")
    )
    return unpack_rows(
        packed,
        {name: F.col("found")[name] for name in packed.schema["found"].dataType.names},
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict[str, Any]]],
    schema_ddl: str,
    max_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty batches. It must yield dicts of the columns in ``schema_ddl``."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            if len(batch)
            for chunk in split_into_chunks(batch, max_bytes)
        )
        for columns in func(chunks):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(apply, schema)


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors. If it was loaded from an archive, Spark has already done so."""
    context = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if context.applicationId in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = (
        create_scratch_dir(spark, "library") / f"{package_dir.name}-modules.zip"
    )
    archive_path.write_bytes(buffer.getvalue())
    context.addPyFile(str(archive_path))
    _shipped_to.add(context.applicationId)
