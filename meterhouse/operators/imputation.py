"""Median imputation for missing numeric values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.numeric import nan_to_null
from meterhouse.operators.columns import cast_columns, quoted_col, unpivot_measures
from meterhouse.operators.quantiles import MEDIAN, exact_quantiles


class MedianEstimate(NamedTuple):
    """An approximate median, with exact counts of the column's present and missing values."""

    value: float | None
    present_rows: int
    missing_rows: int


def upper_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median (the upper middle value for even counts), or None if it has no values."""
    values = unpivot_measures(df, [], {name: name for name in columns})
    medians = exact_quantiles(values, ["measure"], "value", {"median": MEDIAN})
    return dict.fromkeys(columns) | dict(medians.select("measure", "median").collect())


def approximate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0001
) -> dict[str, MedianEstimate]:
    """Estimate each column's median to within the relative ``rank_error``, in a single scan with fixed memory."""

    def estimate_median(name: str) -> Column:
        value = nan_to_null(quoted_col(name).cast("double"))
        median = F.percentile_approx(value, 0.5, round(1 / rank_error))
        return F.struct(median, F.count(value), F.count_if(value.isNull()))

    estimates = df.agg(*map(estimate_median, columns)).first()
    return {
        name: MedianEstimate(*estimate) for name, estimate in zip(columns, estimates)
    }


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, float | None], counter: str | None = None
) -> DataFrame:
    """Replace null and NaN in each listed column with its fill value, preserving the column's type.

    If ``counter`` is given, add a column of that name with the number of values filled in each row.
    """
    types = {name: df.schema[name].dataType for name in fill_values}
    valid_fills = {name: fill for name, fill in fill_values.items() if fill is not None}
    exprs = {
        name: F.coalesce(quoted_col(name), F.lit(fill).cast(types[name]))
        for name, fill in valid_fills.items()
    }
    if counter:
        exprs[counter] = sum(
            (quoted_col(name).isNull().cast("int") for name in valid_fills), F.lit(0)
        )
    return cast_columns(df, types).withColumns(exprs)


def impute_median(
    df: DataFrame, columns: Sequence[str], counter: str | None = None
) -> DataFrame:
    """Impute each column's missing values with its exact upper median. A column with no values stays null."""
    return fill_missing(df, upper_medians(df, columns), counter)
