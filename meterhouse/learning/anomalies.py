"""Multivariate anomaly detection on trip duration, distance and charges.

On a log scale, these measures are strongly correlated within a tariff: longer trips take longer and cost
more. A trip's score is its Mahalanobis distance from a Gaussian fitted to its tariff, so a $90 fare for
one mile is an outlier even though each value passes validation on its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.labels import FLAT_AIRPORT_RATE, STANDARD_RATE
from meterhouse.functions.numeric import finite_or_null
from meterhouse.functions.times import trip_duration_minutes
from meterhouse.functions.validity import DEFAULT_LIMITS, TripLimits, is_valid_trip
from meterhouse.learning.training import select_training_trips
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.schemas import DURATION_COLUMN
from meterhouse.scratch import checkpoint
from meterhouse.summaries import create_small_df

MEASURES = (DURATION_COLUMN, "trip_distance", "fare_amount", "total_amount")
TARIFFS = ("standard", "flat", "other")

# The score exceeded by one in 100,000 normally distributed trips, indexed by the number of observed measures.
_ANOMALY_THRESHOLDS = (0.0, 4.42, 4.80, 5.09, 5.34)

# Pseudo-count of trips used to shrink each tariff's Gaussian towards the pooled distribution.
_PRIOR_TRIPS = 2

# Grid cells are about 5% wide. Adding back the within-cell variance also keeps each covariance matrix invertible.
_CELL_WIDTH = 0.05
_CELL_VARIANCE = _CELL_WIDTH**2 / 12

_MEASURE_INDICES = range(len(MEASURES))
_LOG_COLUMNS = tuple(f"_log_{i}" for i in _MEASURE_INDICES)
_MEASURE_INDEX_PAIRS = tuple(combinations_with_replacement(_MEASURE_INDICES, 2))


@dataclass(frozen=True)
class GaussianModel:
    """A multivariate Gaussian over log-transformed trip measures."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> GaussianModel:
        """Build a model from raw moments: the mean of each measure, then the mean of each pairwise product."""
        mean = moments[: len(MEASURES)]
        second_moments = np.zeros((len(MEASURES), len(MEASURES)))
        for (i, j), value in zip(_MEASURE_INDEX_PAIRS, moments[len(MEASURES) :]):
            second_moments[i, j] = second_moments[j, i] = value
        return cls(
            mean,
            second_moments
            - np.outer(mean, mean)
            + np.eye(len(MEASURES)) * _CELL_VARIANCE,
        )

    def precision(self, observed_mask: int) -> list[float]:
        """Return the flattened inverse covariance of the measures in the bitmask, with zeros for the rest."""
        observed_indices = [i for i in _MEASURE_INDICES if observed_mask >> i & 1]
        block = np.ix_(observed_indices, observed_indices)
        inverse = np.zeros_like(self.covariance)
        inverse[block] = np.linalg.inv(self.covariance[block])
        return inverse.ravel().tolist()


def score_trips(
    trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS, copies_count: bool = True
) -> DataFrame:
    """Add a duration, ``anomaly_score``, ``is_anomalous`` and ``oddest_measure`` to every trip.

    The Gaussians are fitted on valid trips, then refitted without outliers so that anomalies cannot inflate
    the covariance. Each trip is scored on its observed measures. The score is null only if all its measures
    are missing or there are no valid trips. If ``copies_count`` is false, the training data is deduplicated.
    """
    trips = trips.withColumn(DURATION_COLUMN, trip_duration_minutes())
    inputs = _with_model_inputs(trips)
    cells = checkpoint(
        _aggregate_to_cells(
            select_training_trips(inputs.filter(is_valid_trip(limits)), copies_count)
        )
    )
    inliers = _add_mahalanobis_scores(cells, _fit_gaussians(cells)).filter(
        ~F.col("is_anomalous")
    )
    return _add_mahalanobis_scores(inputs, _fit_gaussians(inliers)).drop(
        "_tariff", *_LOG_COLUMNS
    )


def _aggregate_to_cells(inputs: DataFrame) -> DataFrame:
    """Bin trips by tariff and log measures, returning the centroid and trip count of each grid cell."""
    bins = [F.rint(F.col(name) / _CELL_WIDTH) for name in _LOG_COLUMNS]
    cells = inputs.groupBy("_tariff", *bins).agg(
        F.count("*").alias("trips"), *[F.avg(name).alias(name) for name in _LOG_COLUMNS]
    )
    return cells.select("_tariff", "trips", *_LOG_COLUMNS)


def _fit_gaussians(cells: DataFrame) -> dict[str, GaussianModel]:
    """Fit a Gaussian per tariff, shrinking towards the pooled moments with a pseudo-count of ``_PRIOR_TRIPS``."""
    terms = [
        *_LOG_COLUMNS,
        *(f"{_LOG_COLUMNS[i]} * {_LOG_COLUMNS[j]}" for i, j in _MEASURE_INDEX_PAIRS),
        "1",
    ]
    sums_df = cells.groupBy("_tariff").agg(
        F.array(*(F.expr(f"sum(double(trips) * {term})") for term in terms))
    )
    sums = {tariff: np.array(values) for tariff, values in sorted(sums_df.collect())}
    if not sums:
        return {}
    pooled_sums = sum(sums.values())
    smoothed_sums = {
        tariff: sums.get(tariff, 0) + _PRIOR_TRIPS * pooled_sums / pooled_sums[-1]
        for tariff in TARIFFS
    }
    return {
        tariff: GaussianModel.from_moments(values[:-1] / values[-1])
        for tariff, values in smoothed_sums.items()
    }


def _add_mahalanobis_scores(
    inputs: DataFrame, models: dict[str, GaussianModel]
) -> DataFrame:
    """Score each row as sqrt(d'Pd), where d is its deviation from the mean and P is the precision matrix.

    The quadratic form has one term per measure, and ``oddest_measure`` names the largest contributor.
    """
    observed_mask_sql = " + ".join(
        f"if(_log_{i} IS NULL, 0, {1 << i})" for i in _MEASURE_INDICES
    )
    deviations = {
        f"_offset_{i}": F.expr(f"coalesce(_log_{i} - _mean[{i}], 0)")
        for i in _MEASURE_INDICES
    }

    def build_term(i: int) -> Column:
        weighted_sum_sql = " + ".join(
            f"_precision[{i * len(MEASURES) + j}] * _offset_{j}"
            for j in _MEASURE_INDICES
        )
        return F.expr(f"_offset_{i} * ({weighted_sum_sql})")

    terms = {f"_term_{i}": build_term(i) for i in _MEASURE_INDICES}
    score = F.sqrt(F.abs(F.expr(" + ".join(terms))))
    top_contributor = F.coalesce(
        *[
            F.when(F.col(term_col) == F.greatest(*terms), name)
            for name, term_col in zip(MEASURES, terms)
        ]
    )
    return (
        inputs.withColumn("_known", F.expr(observed_mask_sql))
        .join(
            _build_parameter_table(inputs.sparkSession, models),
            ["_tariff", "_known"],
            "left",
        )
        .withColumns(deviations)
        .withColumns(terms)
        .select(
            *inputs.columns,
            score.alias("anomaly_score"),
            (score > F.col("_odd_score")).alias("is_anomalous"),
            top_contributor.alias("oddest_measure"),
        )
    )


def _build_parameter_table(
    spark: SparkSession, models: dict[str, GaussianModel]
) -> DataFrame:
    """Build a parameter lookup table with one row per tariff and non-empty subset of observed measures."""
    rows = [
        (
            tariff,
            mask,
            model.mean.tolist(),
            model.precision(mask),
            _ANOMALY_THRESHOLDS[mask.bit_count()],
        )
        for tariff, model in models.items()
        for mask in range(1, 2 ** len(MEASURES))
    ]
    schema = "_tariff string, _known int, _mean array<double>, _precision array<double>, _odd_score double"
    return broadcast_if_small(create_small_df(spark, rows, schema), len(rows))


def _with_model_inputs(trips: DataFrame) -> DataFrame:
    rate = F.coalesce(finite_or_null("ratecodeid"), F.lit(STANDARD_RATE))
    tariff = (
        F.when(rate == STANDARD_RATE, "standard")
        .when(rate == FLAT_AIRPORT_RATE, "flat")
        .otherwise("other")
    )
    log_measures = {
        log_col: _signed_log(finite_or_null(measure))
        for log_col, measure in zip(_LOG_COLUMNS, MEASURES)
    }
    return trips.withColumns({"_tariff": tariff, **log_measures})


def _signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))
