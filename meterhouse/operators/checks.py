"""Data quality checks for constraints that Parquet cannot enforce. They report failures and never raise."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.columns import nans_to_nulls, union_all
from meterhouse.operators.joins import broadcast_if_small


class RowCheck(Protocol):
    """A condition that every row of a table should meet."""

    @property
    def name(self) -> str:
        """The check name shown in reports."""

    def flag(self, df: DataFrame) -> DataFrame:
        """Add a boolean column called :attr:`name` that is true for rows that fail the check."""


@dataclass(frozen=True)
class NotNull:
    """Check that the column is not null."""

    column: str

    @property
    def name(self) -> str:
        return f"not_null_{self.column}"

    def flag(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.name, F.isnull(self.column))


@dataclass(frozen=True)
class AcceptedValues:
    """Check that the column is null or one of ``values``."""

    column: str
    values: Collection[Any]

    @property
    def name(self) -> str:
        return f"accepted_values_{self.column}"

    def flag(self, df: DataFrame) -> DataFrame:
        value = F.col(self.column)
        return df.withColumn(self.name, value.isNotNull() & ~value.isin(*self.values))


@dataclass(frozen=True)
class Relationship:
    """Check referential integrity: each non-null value must exist in ``field`` of the ``parent`` table."""

    column: str
    parent: DataFrame
    field: str

    @property
    def name(self) -> str:
        return f"relationships_{self.column}"

    def flag(self, df: DataFrame) -> DataFrame:
        parent_keys = broadcast_if_small(
            self.parent.select(F.col(self.field).alias("_parent")).distinct()
        )
        joined = df.join(parent_keys, F.col(self.column) == F.col("_parent"), "left")
        return joined.withColumn(
            self.name, F.isnotnull(self.column) & F.isnull("_parent")
        ).drop("_parent")


def run_checks(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return ``test_name``, ``checked_rows``, ``failing_rows`` and ``passed`` for each check, in a single scan."""
    names = [check.name for check in checks]
    return (
        _add_failure_flags(df, checks)
        .agg(
            F.count("*").alias("checked_rows"),
            *[F.count_if(name).alias(name) for name in names],
        )
        .unpivot("checked_rows", names, "test_name", "failing_rows")
        .select(
            "test_name",
            "checked_rows",
            "failing_rows",
            (F.col("failing_rows") == 0).alias("passed"),
        )
    )


def failing_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each failing row once, with the names of the checks it failed in ``failed_checks``."""
    failed_checks = F.concat_ws(
        ",", *[F.when(F.col(check.name), check.name) for check in checks]
    )
    return (
        _add_failure_flags(df, checks)
        .filter(failed_checks != "")
        .select(*df.columns, failed_checks.alias("failed_checks"))
    )


def _add_failure_flags(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    for check in checks:
        df = check.flag(df)
    return df


def check_unique(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Check that ``key_columns`` form a unique, non-null key and return a one-row summary.

    ``null_keys`` counts the rows with null or NaN in the key. Among the remaining rows, ``repeated_keys``
    counts the duplicated keys and ``surplus_rows`` counts the rows beyond the first for each key.
    """
    row_count = F.col("count")
    has_null_key = F.array_contains(F.array(*map(F.isnull, key_columns)), True)
    return (
        nans_to_nulls(df.select(*key_columns))
        .groupBy(*key_columns)
        .count()
        .agg(
            F.zeroifnull(F.sum(row_count)).alias("total_rows"),
            F.zeroifnull(F.sum(F.when(has_null_key, row_count))).alias("null_keys"),
            F.count_if(~has_null_key & (row_count > 1)).alias("repeated_keys"),
            F.zeroifnull(F.sum(F.when(~has_null_key, row_count - 1))).alias(
                "surplus_rows"
            ),
        )
        .withColumn("passed", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))
    )


def find_orphan_values(
    child: DataFrame, relationships: Sequence[Relationship]
) -> DataFrame:
    """Return ``column_name``, ``orphan_value`` and ``row_count`` for each foreign key value with no parent row.

    The child table is scanned once and aggregated by value, so only distinct values are joined to the parents.
    """
    value_counts = (
        child.unpivot(
            [],
            [relationship.column for relationship in relationships],
            "column_name",
            "orphan_value",
        )
        .filter(F.isnotnull("orphan_value"))
        .groupBy("column_name", "orphan_value")
        .agg(F.count("*").alias("row_count"))
    )
    parent_keys = union_all(
        relationship.parent.select(
            F.lit(relationship.column).alias("column_name"),
            F.col(relationship.field).alias("orphan_value"),
            F.lit(True).alias("known"),
        )
        for relationship in relationships
    )
    joined = value_counts.join(parent_keys, ["column_name", "orphan_value"], "left")
    return joined.filter(F.isnull("known")).drop("known")


def find_unaccepted_values(
    df: DataFrame, checks: Sequence[AcceptedValues], *extra_aggs: Column
) -> DataFrame:
    """Return ``column_name``, ``bad_value`` and ``row_count`` for each numeric value outside its accepted set.

    ``extra_aggs`` are additional aggregates over the rows with that value. Null and NaN are accepted.
    """
    violations = []
    for check in checks:
        value = F.col(check.column).cast("double")
        bad_value = F.when(~value.isin(*check.values) & ~F.isnan(value), value)
        violations.append(
            F.struct(
                F.lit(check.column).alias("column_name"), bad_value.alias("bad_value")
            )
        )
    return (
        df.select("*", F.inline(F.array(*violations)))
        .filter(F.isnotnull("bad_value"))
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("row_count"), *extra_aggs)
    )
