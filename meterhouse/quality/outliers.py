"""Statistical detection of outliers that the fixed cleaning limits miss."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterhouse.functions.numeric import is_finite
from meterhouse.operators.cleaning import ROUTE_COLUMNS, filter_trips_with_route
from meterhouse.operators.columns import unpivot_measures
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.quantiles import exact_quantiles
from meterhouse.schemas import PICKUP_TIME_COLUMN
from meterhouse.scratch import checkpoint
from meterhouse.summaries import create_small_df


def fare_outliers_by_route(
    valid_trips: DataFrame, min_trips: int = 10, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return trips whose fare is more than ``iqr_multiplier`` interquartile ranges outside their route's quartiles.

    Fares are compared in whole cents, and routes with fewer than ``min_trips`` trips are skipped.
    """
    fares = filter_trips_with_route(valid_trips).select(
        *ROUTE_COLUMNS,
        PICKUP_TIME_COLUMN,
        F.floor(F.col("fare_amount") * 100 + 0.5).alias("fare_cents"),
    )
    quartiles = checkpoint(
        exact_quantiles(
            fares,
            ROUTE_COLUMNS,
            "fare_cents",
            {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
        )
        .filter(F.col("value_count") >= min_trips)
        .select(
            *ROUTE_COLUMNS,
            F.col("q1").cast("bigint").alias("q1_cents"),
            F.col("q3").cast("bigint").alias("q3_cents"),
            F.col("value_count").alias("route_trips"),
        )
    )
    q1, q3 = F.col("q1_cents"), F.col("q3_cents")
    margin = (q3 - q1) * iqr_multiplier
    fares_with_quartiles = fares.join(
        broadcast_if_small(quartiles, quartiles.count()), list(ROUTE_COLUMNS)
    )
    return fares_with_quartiles.filter(
        ~F.col("fare_cents").between(q1 - margin, q3 + margin)
    )


@dataclass
class _ClippingState:
    """Sigma-clipping state for one measure. Retained log values lie between ``low`` and ``high``."""

    low: float = -math.inf
    high: float = math.inf
    mean: float = 0.0
    reach: float = 0.0
    start_rows: int = 0
    kept_rows: int = 0
    cuts: int = 0
    settled: bool = False

    def advance(self, moments: Row, sigmas: float) -> None:
        """Update the state from the moments of the retained values, tightening the bounds to exclude outliers."""
        self.start_rows = self.start_rows or moments.rows
        self.kept_rows = moments.rows
        if moments.least == moments.greatest:
            self.mean, self.reach, self.settled = moments.least, 0.0, True
            return
        variance = moments.mean_square - moments.mean_offset**2
        mean_changed = self.mean + moments.mean_offset != self.mean
        self.mean += moments.mean_offset
        if mean_changed and variance < 1e-6 * moments.mean_square:
            # Rounding error dominates the variance this far from the true mean; recompute about the updated mean.
            return
        self.reach = sigmas * math.sqrt(max(variance, 0.0))
        low = self.mean - self.reach
        high = self.mean + self.reach
        self.settled = low <= moments.least and moments.greatest <= high
        if not self.settled:
            self.low, self.high, self.cuts = (
                max(self.low, low),
                min(self.high, high),
                self.cuts + 1,
            )


def compute_sigma_clipped_bounds(
    trips: DataFrame, measures: Mapping[str, str], sigmas: float = 3.0
) -> DataFrame:
    """Compute bounds for each measure by sigma clipping on a log scale until convergence.

    Each iteration drops the positive values whose logarithm is more than ``sigmas`` standard deviations
    from the mean. The trips are scanned once to count each distinct value; the iterations read only
    those counts and process all measures together.
    """
    if sigmas <= 1:
        raise ValueError(
            "trimming at one standard deviation or less could remove every value"
        )
    value = F.col("value")
    counts = checkpoint(
        unpivot_measures(trips, [], measures)
        .filter(is_finite(value) & (value > 0))
        .groupBy("measure", "value")
        .count()
        .select("measure", F.log(value).alias("logarithm"), "count")
    )
    states = {name: _ClippingState() for name in measures}
    while unconverged := {
        name: state for name, state in states.items() if not state.settled
    }:
        moments = _compute_clipped_moments(counts, unconverged)
        for name, measure_state in unconverged.items():
            if name in moments:
                measure_state.advance(moments[name], sigmas)
            else:
                del states[name]

    result_rows = [
        (
            name,
            state.start_rows,
            state.kept_rows,
            state.cuts,
            state.mean - state.reach,
            state.mean + state.reach,
        )
        for name, state in states.items()
    ]
    log_bounds = create_small_df(
        trips.sparkSession,
        result_rows,
        "measure string, start_rows bigint, kept_rows bigint, rounds int, lower_cap double, upper_cap double",
    )
    return log_bounds.withColumns(
        {bound: F.exp(bound) for bound in ("lower_cap", "upper_cap")}
    )


def _compute_clipped_moments(
    counts: DataFrame, states: Mapping[str, _ClippingState]
) -> dict[str, Row]:
    """Compute the count, min, max and first two moments of each measure's retained log values.

    Moments are taken about the mean from the previous iteration.
    """
    bounds = create_small_df(
        counts.sparkSession,
        [(name, state.low, state.high, state.mean) for name, state in states.items()],
        "measure string, low double, high double, mean double",
    )
    log_value = F.col("logarithm")
    weight = F.col("count")
    deviation = log_value - F.col("mean")
    moments = (
        counts.join(broadcast_if_small(bounds, len(states)), "measure")
        .filter(log_value.between(F.col("low"), F.col("high")))
        .groupBy("measure")
        .agg(
            F.sum(weight).alias("rows"),
            F.min(log_value).alias("least"),
            F.max(log_value).alias("greatest"),
            (F.sum(weight * deviation) / F.sum(weight)).alias("mean_offset"),
            (F.sum(weight * deviation * deviation) / F.sum(weight)).alias(
                "mean_square"
            ),
        )
    )
    return {row.measure: row for row in moments.collect()}
