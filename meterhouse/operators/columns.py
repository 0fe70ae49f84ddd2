"""Helpers for conforming source files with different columns to a common schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StructType,
)

from meterhouse.errors import LayoutError
from meterhouse.functions.numeric import safe_cast, is_floating, nan_to_null
from meterhouse.schemas import build_schema

# Snake-case warehouse names for the published columns that have no word separators.
WAREHOUSE_NAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source_label(
    dfs: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Like :func:`union_all`, but prepend a column that identifies each row's source DataFrame."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def unpivot_measures(
    df: DataFrame,
    id_columns: Sequence[str],
    measures: Mapping[str, Column | str],
    name_column: str = "measure",
) -> DataFrame:
    """Unpivot measures to long format (``name_column`` and ``value``), so all can be processed in a single scan."""
    values = [
        (quoted_col(value) if isinstance(value, str) else value)
        .cast("double")
        .alias(name)
        for name, value in measures.items()
    ]
    return df.unpivot(list(id_columns), values, name_column, "value")


def normalize_name(name: str) -> str:
    """Lower-case and trim a column name, and replace its inner spaces with underscores."""
    return name.lower().strip().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalise every column name, raising ``LayoutError`` if two names would collide."""
    return df.toDF(
        *_require_unique_names([normalize_name(name) for name in df.columns])
    )


def rename_columns(
    df: DataFrame, new_names: Mapping[str, str] = WAREHOUSE_NAMES
) -> DataFrame:
    """Rename columns, ignoring names that are not in the DataFrame."""
    return df.toDF(
        *_require_unique_names([new_names.get(name, name) for name in df.columns])
    )


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast the listed columns, if present. NaN and values that do not fit the target type become null."""
    fields = [field for field in df.schema if field.name in types]
    return df.withColumns(
        {
            field.name: safe_cast(
                quoted_col(field.name), field.dataType, types[field.name]
            )
            for field in fields
        }
    )


def downcast_floats(df: DataFrame) -> DataFrame:
    """Downcast every floating-point column to 32 bits."""
    return cast_columns(df, dict.fromkeys(_floating_columns(df), FloatType()))


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {name: nan_to_null(quoted_col(name)) for name in _floating_columns(df)}
    )


def build_conform_expressions(
    source: StructType, target: StructType, fill_absent: bool = False
) -> list[Column]:
    """Build the expressions that map the ``source`` schema to ``target``; see :func:`conform_to_schema`."""
    names = _require_unique_names([normalize_name(name) for name in source.names])
    source_fields = dict(zip(names, source))
    missing_columns = [
        name for name in target.names if normalize_name(name) not in source_fields
    ]
    if missing_columns and not fill_absent:
        raise LayoutError(f"missing columns: {', '.join(missing_columns)}")

    def conform_column(name: str, data_type: DataType) -> Column:
        if name in missing_columns:
            return F.lit(None).cast(data_type)
        source_field = source_fields[normalize_name(name)]
        return safe_cast(
            quoted_col(source_field.name), source_field.dataType, data_type
        )

    return [
        conform_column(field.name, field.dataType).alias(field.name) for field in target
    ]


def conform_to_schema(
    df: DataFrame, target: StructType, fill_absent: bool = False
) -> DataFrame:
    """Select the columns of the ``target`` schema, matched by normalised name and cast to its types.

    A missing column raises ``LayoutError``, or is filled with nulls if ``fill_absent`` is set.
    """
    return df.select(build_conform_expressions(df.schema, target, fill_absent))


def union_with_schema_merge(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames whose column names, types and counts differ, merging them into one compact schema.

    Columns are matched by normalised name. A column that is an integer in every input becomes a 64-bit integer,
    and a numeric column that is a float in any input becomes a 32-bit float. Missing columns are filled with nulls.
    """
    types_by_column: dict[str, set[DataType]] = {}
    for df in dfs:
        for field in df.schema:
            types_by_column.setdefault(normalize_name(field.name), set()).add(
                field.dataType
            )
    merged_schema = build_schema(
        **{name: _common_type(name, types) for name, types in types_by_column.items()}
    )
    return union_all(
        conform_to_schema(downcast_floats(df), merged_schema, fill_absent=True)
        for df in dfs
    )


def _common_type(name: str, types: set[DataType]) -> DataType:
    if all(isinstance(data_type, IntegralType) for data_type in types):
        return LongType()
    if all(isinstance(data_type, NumericType) for data_type in types) and any(
        map(is_floating, types)
    ):
        return FloatType()
    if len(types) > 1:
        type_names = ", ".join(sorted(data_type.simpleString() for data_type in types))
        raise LayoutError(
            f"column {name} has types that cannot be combined: {type_names}"
        )
    return next(iter(types))


def _floating_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if is_floating(field.dataType)]


def _require_unique_names(names: list[str]) -> list[str]:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise LayoutError(f"several columns would be named: {', '.join(duplicates)}")
    return names
