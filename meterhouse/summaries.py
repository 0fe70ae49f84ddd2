"""Helpers to create, collect and log small summary DataFrames with one row per month, table or check."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger("meterhouse")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small number of Python rows.

    Converting through Arrow embeds the rows in the query plan, so Spark knows their exact size and
    does not start a Python worker to read them.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_distinct_labels(df: DataFrame, label_col: Column | str) -> list[str]:
    """Collect the sorted distinct labels. The column must have no nulls and at most one value per calendar day."""
    return sorted(value for (value,) in df.select(label_col).distinct().collect())


def materialize_and_log(
    title: str, summary_df: DataFrame, sort: bool = False
) -> DataFrame:
    """Collect a summary, log its rows, and return them as a DataFrame unaffected by later loads.

    ``sort`` orders the rows by their leading columns, which must form a unique key.
    """
    rows = sorted(summary_df.collect()) if sort else summary_df.collect()
    for row in rows:
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
    return create_small_df(summary_df.sparkSession, rows, summary_df.schema)
