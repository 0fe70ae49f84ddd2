"""Quarantine and reporting for trips rejected by the cleaning rules."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterhouse.functions.validity import (
    DEFAULT_LIMITS,
    TripLimits,
    rule_violations,
    is_valid_trip,
)
from meterhouse.operators.cleaning import with_failed_rules
from meterhouse.schemas import PERIOD_COLUMNS, RAW_TRIPS_SCHEMA, build_schema
from meterhouse.warehouse import Warehouse

QUARANTINED_TRIPS_SCHEMA = build_schema(RAW_TRIPS_SCHEMA, failed_rules=StringType())


class TripSplit(NamedTuple):
    """The stored accepted and quarantined trips. Every input row is in exactly one of the two."""

    accepted: DataFrame
    quarantined: DataFrame


def quarantine_invalid_trips(
    warehouse: Warehouse, raw: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> TripSplit:
    """Overwrite ``clean/accepted_trips`` with the valid trips and ``clean/quarantined_trips`` with the rest.

    Each quarantined row lists the rules that it failed.
    """
    accepted = warehouse.table(
        "clean", "accepted_trips", RAW_TRIPS_SCHEMA, PERIOD_COLUMNS
    )
    quarantined = warehouse.table(
        "clean", "quarantined_trips", QUARANTINED_TRIPS_SCHEMA, PERIOD_COLUMNS
    )
    is_valid = is_valid_trip(limits)
    accepted.replace(raw.filter(is_valid))
    quarantined.replace(
        quarantined.gather(
            with_failed_rules(raw.filter(~is_valid.eqNullSafe(True)), limits)
        )
    )
    return TripSplit(
        accepted.read(), quarantined.read().select(*QUARANTINED_TRIPS_SCHEMA.names)
    )


def rejection_summary(
    trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the trips rejected by each rule, per file. A trip counts only towards the first rule it fails."""
    violations = rule_violations(limits)
    first_failed_rule = F.coalesce(
        *[
            F.when(is_violated, index)
            for index, is_violated in enumerate(violations.values())
        ]
    )
    failed_rule_index = F.col("verdict")
    return (
        trips.select("file_name", first_failed_rule.alias("verdict"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("file_rows"),
            *[
                F.count_if(failed_rule_index == index).alias(f"bad_{rule}")
                for index, rule in enumerate(violations)
            ],
            F.count_if(failed_rule_index.isNull()).alias("valid_rows"),
        )
        .withColumn("valid_share", F.col("valid_rows") / F.col("file_rows"))
    )
