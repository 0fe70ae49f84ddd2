"""Imputation of missing trip measures, as an alternative to dropping the trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.validity import DEFAULT_LIMITS, TripLimits, rule_violations
from meterhouse.operators.cleaning import ROUTE_COLUMNS, rename_route_columns
from meterhouse.operators.imputation import approximate_medians, fill_missing
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.quantiles import MEDIAN, exact_quantiles
from meterhouse.schemas import PICKUP_TIME_COLUMN, TRIP_MEASURES
from meterhouse.scratch import checkpoint
from meterhouse.sources.tables import Table
from meterhouse.summaries import create_small_df

# Grouping levels for distance imputation, in priority order, mapped to their grouping columns.
_IMPUTATION_GROUPS = {"route": ROUTE_COLUMNS, "pickup": ROUTE_COLUMNS[:1], "all": ()}


def impute_distance_by_route(
    trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the imputed distance and grouping level used for each trip with a missing or invalid distance.

    Uses the median valid distance of the trip's ``route``, falling back to that of its ``pickup``
    location and then to that of ``all`` trips.
    """
    trips = rename_route_columns(trips)
    has_invalid_distance = rule_violations(limits)["distance"]
    distances = trips.filter(~has_invalid_distance).select(
        "trip_distance",
        F.inline(F.array(*map(_imputation_group_key, _IMPUTATION_GROUPS))),
    )
    medians = checkpoint(
        exact_quantiles(
            distances, ["donor", *ROUTE_COLUMNS], "trip_distance", {"median": MEDIAN}
        )
    )
    group_count = medians.count()

    imputed = trips.filter(has_invalid_distance)
    for level, join_keys in _IMPUTATION_GROUPS.items():
        level_medians = medians.filter(F.col("donor") == level).select(
            *join_keys, F.col("median").alias(level)
        )
        if join_keys:
            imputed = imputed.join(
                broadcast_if_small(level_medians, group_count), list(join_keys), "left"
            )
        else:
            imputed = imputed.withColumn(level, level_medians.scalar())
    return imputed.select(
        "file_name",
        PICKUP_TIME_COLUMN,
        *ROUTE_COLUMNS,
        F.coalesce(*_IMPUTATION_GROUPS).alias("filled_distance"),
        F.coalesce(
            *[F.when(F.isnotnull(level), level) for level in _IMPUTATION_GROUPS]
        ).alias("filled_from"),
    )


def _imputation_group_key(donor: str) -> Column:
    """Build the grouping key struct for the ``donor`` level, with unused route columns set to null."""
    key_columns = [
        (F.col(name) if name in _IMPUTATION_GROUPS[donor] else F.lit(None)).alias(name)
        for name in ROUTE_COLUMNS
    ]
    return F.struct(F.lit(donor).alias("donor"), *key_columns)


def write_approx_imputed_trips(
    trips: DataFrame, target: Table, columns: Sequence[str] = TRIP_MEASURES
) -> DataFrame:
    """Impute missing values with approximate medians, overwrite ``target`` and return a summary per column."""
    estimates = approximate_medians(trips, columns)
    target.replace(
        fill_missing(
            trips, {name: estimate.value for name, estimate in estimates.items()}
        )
    )
    return create_small_df(
        trips.sparkSession,
        [
            (name, value, present_rows, 0 if value is None else missing_rows)
            for name, (value, present_rows, missing_rows) in estimates.items()
        ],
        "column_name string, fill_value double, present_rows bigint, filled_rows bigint",
    )
