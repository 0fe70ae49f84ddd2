"""Repair a fact table loaded under looser validation rules when its raw trips are no longer available."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.errors import MissingTableError
from meterhouse.functions.validity import DEFAULT_LIMITS, TripLimits, is_valid_trip
from meterhouse.operators.dimensional import DimensionTables
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.periods import filter_periods
from meterhouse.periods import ROWS_PER_LOAD, Period, batch_periods
from meterhouse.plans.fact import reserve_trip_keys
from meterhouse.quality.audits import fact_quality_report
from meterhouse.schemas import FACT_TRIPS_SCHEMA, PERIOD_COLUMNS
from meterhouse.summaries import materialize_and_log
from meterhouse.warehouse import Warehouse


def enforce_fact_rules(
    warehouse: Warehouse,
    limits: TripLimits = DEFAULT_LIMITS,
    rows_per_load: int = ROWS_PER_LOAD,
) -> DataFrame:
    """Quarantine invalid trips unchanged, null out orphaned foreign keys in the rest, and audit the fact table.

    Only affected months are rewritten, and removed trip keys are never reused. Trips are appended to the
    quarantine table, skipping keys already present, before they are deleted from the fact table, so an
    interrupted run is safe to retry.
    """
    if not (warehouse.fact_trips.exists() and warehouse.dimensions.exists()):
        raise MissingTableError(
            f"there is no star schema in {warehouse.root}; load it first"
        )
    fact = warehouse.fact_trips.create_if_absent()
    quarantine = warehouse.quarantined_facts.create_if_absent()
    dimensions = warehouse.dimensions.recover().read()
    grouped_by_period = classify_fact_rows(fact.read(), dimensions, limits).groupBy(
        *PERIOD_COLUMNS
    )
    period_stats = grouped_by_period.agg(
        F.count("*"), F.bool_or(F.col("outcome") != "kept")
    ).collect()
    affected_periods = {
        Period(year, month): row_count
        for year, month, row_count, has_changes in period_stats
        if has_changes
    }
    if affected_periods:
        reserve_trip_keys(warehouse, 0)

    is_removed = F.col("outcome") == "removed"
    for batch in batch_periods(affected_periods, rows_per_load):
        classified_df = classify_fact_rows(
            filter_periods(fact.read(), batch), dimensions, limits
        )
        quarantined_keys_df = filter_periods(quarantine.read(), batch).select(
            "trip_key"
        )
        quarantine.append(
            quarantine.gather(
                classified_df.filter(is_removed)
                .drop("outcome")
                .join(quarantined_keys_df, "trip_key", "anti")
            )
        )
        fact.replace_partitions(
            classified_df.filter(~is_removed).drop("outcome"), batch
        )
    return materialize_and_log("fact audit", fact_quality_report(fact.read(), limits))


def classify_fact_rows(
    fact_df: DataFrame, dimensions: DimensionTables, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Null out valid rows' orphaned foreign keys and add ``outcome``: ``removed`` (invalid), ``repaired`` or ``kept``."""
    is_valid = F.coalesce(is_valid_trip(limits), F.lit(False))
    flagged_df = fact_df.withColumn("is_valid", is_valid)
    orphan_conditions = {}
    for dimension, dimension_df in dimensions.items():
        dimension_keys_df = dimension_df.select(
            dimension.key, F.lit(True).alias(f"has_{dimension.name}")
        )
        flagged_df = flagged_df.join(
            broadcast_if_small(dimension_keys_df), dimension.key, "left"
        )
        orphan_conditions[dimension.key] = (
            F.col("is_valid")
            & F.isnotnull(dimension.key)
            & F.isnull(f"has_{dimension.name}")
        )
    outcome = F.when(~F.col("is_valid"), "removed").when(
        reduce(operator.or_, orphan_conditions.values()), "repaired"
    )
    repaired_keys = {
        key: F.when(~is_orphaned, F.col(key))
        for key, is_orphaned in orphan_conditions.items()
    }
    return flagged_df.withColumns(
        {"outcome": outcome.otherwise("kept"), **repaired_keys}
    ).select(*FACT_TRIPS_SCHEMA.names, "outcome")
