"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.operators.cleaning import filter_valid_trips
from meterhouse.operators.columns import normalize_column_names
from meterhouse.queries import read_sql
from meterhouse.schemas import RAW_TRIPS_SCHEMA, TRIP_FILES_SCHEMA
from meterhouse.sources.storage import StoragePath

NAN = math.nan
INF = math.inf


def trip(
    pickup_time: str | None = "2015-01-10 12:00",
    minutes: float | None = 10,
    file: str = "2015-01",
    **overrides: Any,
) -> dict:
    """Build a valid trip record for source period ``file`` and apply ``overrides``. Column names are lowercase."""
    pickup = datetime.fromisoformat(pickup_time) if pickup_time else None
    return {
        "file_name": f"trips_{file}.parquet",
        "source_year": int(file[:4]),
        "source_month": int(file[5:]),
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": (
            None if None in (pickup, minutes) else pickup + timedelta(minutes=minutes)
        ),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 12.5,
    } | overrides


def make_arrow_table(
    records: Iterable[dict], schema: pa.Schema | StructType
) -> pa.Table:
    """Build an Arrow table with the given schema, matching fields by lowercase name. Missing values become null."""
    if isinstance(schema, StructType):
        schema = to_arrow_schema(schema)
    return pa.Table.from_pylist(
        [{name: row.get(name.lower()) for name in schema.names} for row in records],
        schema,
    )


def make_df(
    spark: SparkSession, records: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_published_trips(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return normalize_column_names(make_df(spark, trips, TRIP_FILES_SCHEMA))


def valid_trips(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return filter_valid_trips(make_published_trips(spark, trips))


def raw_trips(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return make_df(spark, trips, RAW_TRIPS_SCHEMA)


def write_file(
    path: Path,
    trips: Iterable[dict],
    schema: pa.Schema | StructType = TRIP_FILES_SCHEMA,
) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(trips, schema), path)
    return path


def corrupt_fare_page(file: Path) -> None:
    """Corrupt the first ``fare_amount`` data page of a Parquet file, leaving the footer intact."""
    column_chunk = (
        pq.read_metadata(file)
        .row_group(0)
        .column(pq.read_schema(file).get_field_index("fare_amount"))
    )
    with file.open("r+b") as handle:
        handle.seek(column_chunk.data_page_offset)
        handle.write(b"\xff" * 16)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def column(df: DataFrame, name: str) -> list:
    return [value for (value,) in rows(df, name)]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the snapshot's tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            # Without can_have_nan, DuckDB infers from a file's min/max statistics that it contains no NaN values.
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}', can_have_nan = true)"
            )
        return connection.sql(sql).to_arrow_table()


def read_valid_trips_pandas(data_dir: str) -> pd.DataFrame:
    """Read the snapshot's valid published trips and their ``duration`` using DuckDB instead of Spark."""
    return run_sql(
        data_dir, read_sql("meterhouse.analytics", "valid_trips")
    ).to_pandas()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float error from summation order."""
    actual_table = actual.toArrow()
    assert actual_table.schema.names == expected.schema.names
    assert actual_table.schema.types == expected.schema.types
    assert_same_rows(_sorted_rows(actual_table), _sorted_rows(expected))


def assert_same_rows(actual: Sequence[tuple], expected: Iterable[tuple]) -> None:
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"{row} instead of {expected_row}"


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_before_rename(number: int, within: str = "") -> Iterator[None]:
    """Raise ``Stopped`` before rename ``number`` (zero-based), counting only target paths that contain ``within``."""
    original_move_to = StoragePath.move_to
    counter = iter(range(10**6))

    def rename_or_fail(source: StoragePath, target: StoragePath) -> None:
        if within in str(target) and next(counter) == number:
            raise Stopped
        original_move_to(source, target)

    with mock.patch.object(StoragePath, "move_to", rename_or_fail):
        yield


def _same_value(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(values.to_pylist() for values in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (2, 0) if value is None else (1, 0) if value != value else (0, value)
        for value in row
    )
