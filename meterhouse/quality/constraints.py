"""The keys, relationships and code lists that the warehouse's tables should honour."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.labels import PAYMENT_DESCRIPTIONS, VENDOR_NAMES
from meterhouse.functions.numeric import finite_or_null, is_finite
from meterhouse.operators.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    check_unique,
    find_orphan_values,
    run_checks,
    find_unaccepted_values,
)
from meterhouse.operators.columns import union_all
from meterhouse.operators.dimensional import DimensionTables
from meterhouse.schemas import CHARGE_COLUMNS

ACCEPTED_PASSENGER_COUNTS = range(0, 11)

RAW_CODE_CHECKS = (
    AcceptedValues("passenger_count", ACCEPTED_PASSENGER_COUNTS),
    AcceptedValues("vendorid", VENDOR_NAMES.keys()),
    AcceptedValues("payment_type", PAYMENT_DESCRIPTIONS.keys()),
)


class UniqueKey(NamedTuple):
    """Columns that should uniquely identify each row of a table."""

    table_name: str
    key_name: str
    table: DataFrame
    columns: Sequence[str]


def check_unique_keys(keys: Iterable[UniqueKey]) -> DataFrame:
    """Return one row per key with its null and duplicate counts."""
    return union_all(
        check_unique(key.table, key.columns).select(
            F.lit(key.table_name).alias("table_name"),
            F.lit(key.key_name).alias("key_name"),
            "*",
        )
        for key in keys
    )


def find_orphan_fact_keys(fact: DataFrame, dimensions: DimensionTables) -> DataFrame:
    """Return the fact table's surrogate keys that have no matching dimension row, with their row counts."""
    return find_orphan_values(
        fact,
        [Relationship(dim.key, table, dim.key) for dim, table in dimensions.items()],
    )


def find_unmatched_locations(
    trips: DataFrame, zones: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the location IDs in ``columns`` that are missing from the raw zone lookup, with their row counts."""
    return find_orphan_values(
        trips, [Relationship(name, zones, "locationid") for name in columns]
    )


def check_code_values(
    raw: DataFrame, checks: Sequence[AcceptedValues] = RAW_CODE_CHECKS
) -> DataFrame:
    """Return codes outside their accepted values, with the first and last period (YYYYMM) in which they occur."""
    period = F.col("source_year").cast("bigint") * 100 + F.col("source_month")
    return find_unaccepted_values(
        raw,
        checks,
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
    )


def check_charge_totals(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Summarise mismatches between each trip's total and the sum of its charges, per file and vendor.

    Only trips with a finite fare and total are checked, and a missing charge counts as 0. A positive
    ``unexplained_amount`` means that more was billed than the charges account for. Must be run on
    the source files, because the raw layer does not keep every charge column.
    """
    charges = [
        F.zeroifnull(finite_or_null(name))
        for name in CHARGE_COLUMNS
        if name in trips.columns
    ]
    difference = F.col("total_amount") - sum(charges[1:], charges[0])
    mismatch = F.when(F.abs(difference) > tolerance, difference)
    return (
        trips.filter(is_finite("fare_amount") & is_finite("total_amount"))
        .groupBy("file_name", F.col("vendorid").alias("vendor_id"))
        .agg(
            F.count("*").alias("checked_rows"),
            F.count(mismatch).alias("mismatched_rows"),
            F.zeroifnull(F.sum(mismatch)).alias("unexplained_amount"),
            F.max(F.abs(mismatch)).alias("largest_gap"),
        )
    )


def check_trip_model(model: DataFrame, staged_zones: DataFrame) -> DataFrame:
    """Run the six data tests on a staged or zone-joined trip model and return one row per test."""
    checks = [
        NotNull("pickup_ts"),
        NotNull("dropoff_ts"),
        NotNull("pickup_location"),
        NotNull("passengers_count"),
        Relationship("pickup_location", staged_zones, "location_id"),
        AcceptedValues("passengers_count", ACCEPTED_PASSENGER_COUNTS),
    ]
    return run_checks(model, checks)
