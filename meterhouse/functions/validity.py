"""Validation rules that determine which trips are loaded into the fact table."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.times import is_duration_between
from meterhouse.schemas import DROPOFF_TIME_COLUMN, PICKUP_TIME_COLUMN


@dataclass(frozen=True)
class TripLimits:
    """Inclusive bounds for a valid trip. Distance, fare, total and duration must also be positive.

    Tips, tolls and codes are not validated.
    """

    max_distance: float = 100
    max_fare: float = 500
    max_total: float = 500
    min_passengers: float = 1
    max_passengers: float = 6
    min_minutes: float = 1
    max_minutes: float = 180


DEFAULT_LIMITS = TripLimits()


def is_valid_trip(limits: TripLimits = DEFAULT_LIMITS) -> Column:
    """Return true if the trip passes every rule, otherwise false or null. Supports predicate pushdown."""
    return reduce(operator.and_, _build_rule_conditions(limits).values())


def rule_violations(limits: TripLimits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Return a non-null violation flag for each rule, in validation order.

    A missing timestamp violates ``timestamps`` but not ``duration``, as there is no duration to check.
    """
    return {
        rule: F.coalesce(~condition, F.lit(rule != "duration"))
        for rule, condition in _build_rule_conditions(limits).items()
    }


def _build_rule_conditions(limits: TripLimits) -> dict[str, Column]:
    # Spark sorts NaN above every number, so each upper bound also rejects NaN.
    return {
        "distance": _is_positive_up_to("trip_distance", limits.max_distance),
        "fare": _is_positive_up_to("fare_amount", limits.max_fare),
        "total": _is_positive_up_to("total_amount", limits.max_total),
        "passengers": F.col("passenger_count").between(
            limits.min_passengers, limits.max_passengers
        ),
        "timestamps": F.isnotnull(PICKUP_TIME_COLUMN)
        & F.isnotnull(DROPOFF_TIME_COLUMN),
        "duration": (F.col(DROPOFF_TIME_COLUMN) > F.col(PICKUP_TIME_COLUMN))
        & is_duration_between(limits.min_minutes, limits.max_minutes),
    }


def _is_positive_up_to(col_name: str, upper_bound: float) -> Column:
    value = F.col(col_name)
    return (value > 0) & (value <= upper_bound)
