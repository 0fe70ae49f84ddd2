"""Trip duration prediction from distance and hour of the week."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.numeric import clamp
from meterhouse.functions.times import calendar_date, iso_weekday
from meterhouse.functions.validity import DEFAULT_LIMITS, TripLimits
from meterhouse.learning.training import select_training_trips
from meterhouse.operators.cleaning import ROUTE_COLUMNS, rename_route_columns
from meterhouse.schemas import DURATION_COLUMN, PICKUP_TIME_COLUMN
from meterhouse.scratch import checkpoint

# The log distances at which the slope can change: about 0.4, 1, 2.7 and 7.4 miles.
_SPLINE_KNOTS = (-1, 0, 1, 2)

# Regularisation strength as a pseudo-count of trips, so its effect decreases as the training set grows.
_PRIOR_TRIPS = 1.0


@dataclass(frozen=True)
class DurationModel:
    """Piecewise linear regression of log duration on log distance, with hour and weekday effects.

    Fitting in log space predicts the typical rather than the mean duration, which limits the effect of
    outliers such as a meter left running. ``regression`` is None if the training set was empty.
    """

    regression: PipelineModel | None

    @classmethod
    def fit(cls, valid_trips: DataFrame) -> DurationModel:
        """Fit the model on all trips, pre-aggregated by hour of the week and distance bins about 1% wide."""
        log_miles = F.log("trip_distance")
        binned_trips = checkpoint(
            valid_trips.withColumns(_calendar_features())
            .groupBy(
                *_calendar_features(), F.rint(log_miles * 100).alias("distance_band")
            )
            .agg(
                F.avg(log_miles).alias("log_miles"),
                F.avg(F.log(DURATION_COLUMN)).alias("log_minutes"),
                F.count("*").alias("trips"),
            )
        )
        trip_count = binned_trips.agg(F.sum("trips")).first()[0]
        if not trip_count:
            return cls(None)
        categorical_cols = list(_calendar_features())
        hinge_features = _distance_hinge_features()
        one_hot_cols = [f"{name}_indicators" for name in categorical_cols]
        stages = [
            OneHotEncoder(
                inputCols=categorical_cols,
                outputCols=one_hot_cols,
                handleInvalid="keep",
            ),
            VectorAssembler(
                inputCols=["log_miles", *hinge_features, *one_hot_cols],
                outputCol="features",
            ),
            LinearRegression(
                labelCol="log_minutes",
                weightCol="trips",
                solver="normal",
                regParam=_PRIOR_TRIPS / trip_count,
            ),
        ]
        return cls(
            Pipeline(stages=stages).fit(binned_trips.withColumns(hinge_features))
        )

    def predict(
        self, trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS
    ) -> DataFrame:
        """Add ``predicted_mins``, clamped to the valid duration range. Requires a pickup time and a distance."""
        if self.regression is None:
            return trips.withColumn("predicted_mins", F.lit(None).cast("double"))
        features = trips.withColumns(
            {"log_miles": F.log("trip_distance"), **_calendar_features()}
        )
        minutes = clamp(F.exp("prediction"), limits.min_minutes, limits.max_minutes)
        predictions = self.regression.transform(
            features.withColumns(_distance_hinge_features())
        )
        return predictions.select(*trips.columns, minutes.alias("predicted_mins"))


def predict_later_durations(
    valid_trips: DataFrame, cutoff: date, copies_count: bool = True
) -> DataFrame:
    """Train on trips picked up before ``cutoff`` and return actual and predicted minutes for the rest.

    If ``copies_count`` is false, the training data is deduplicated.
    """
    is_before_cutoff = calendar_date() < cutoff
    test_trips = rename_route_columns(valid_trips.filter(~is_before_cutoff)).select(
        PICKUP_TIME_COLUMN,
        *ROUTE_COLUMNS,
        "trip_distance",
        F.col(DURATION_COLUMN).alias("actual_mins"),
    )
    return DurationModel.fit(
        select_training_trips(valid_trips.filter(is_before_cutoff), copies_count)
    ).predict(test_trips)


def _calendar_features() -> dict[str, Column]:
    hour = F.hour(PICKUP_TIME_COLUMN)
    weekday = iso_weekday()
    return {
        "hour": hour,
        "weekday": weekday,
        "weekend_hour": F.when(weekday > 5, hour + 1).otherwise(0),
    }


def _distance_hinge_features() -> dict[str, Column]:
    return {
        f"bend_{i}": F.greatest(F.col("log_miles") - knot, F.lit(0.0))
        for i, knot in enumerate(_SPLINE_KNOTS)
    }
