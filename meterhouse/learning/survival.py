"""Out-of-fold survival prediction for a ship's passenger list."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.concurrency import run_concurrently
from meterhouse.functions.numeric import finite_or_null, log_bucket
from meterhouse.learning.logistic import fit_logistic
from meterhouse.operators.columns import unpivot_measures
from meterhouse.operators.quantiles import MEDIAN, exact_quantiles

_INPUT_COLUMNS = ("Age", "Fare", "Parch", "Pclass", "SibSp")

_CHILD_AGE = 13


def score_passengers(passengers: DataFrame, folds: int = 5) -> DataFrame:
    """Return each passenger's out-of-fold ``survival_probability``.

    Passengers are assigned to folds by a hash of their id. Each fold uses a logistic model and imputation
    medians fitted on the labelled passengers of the other folds. NaN and infinite values are treated
    as missing.
    """
    if folds < 2:
        raise ValueError("scoring out of sample needs at least two folds")
    fold = F.col("fold")
    passengers_with_fold = passengers.withColumn(
        "fold", F.pmod(F.xxhash64("PassengerId"), F.lit(folds))
    )
    labelled = passengers_with_fold.filter(F.col("Survived").isin(0, 1))
    medians = _training_medians(labelled, folds)

    def score_fold(fold_id: int) -> Column:
        features = _build_features(medians[fold_id])
        model = fit_logistic(
            labelled.filter(fold != fold_id), features, F.col("Survived") == 1
        )
        return F.when(fold == fold_id, model.probability(features))

    scores = run_concurrently(passengers.sparkSession, score_fold, range(folds))
    return passengers_with_fold.select(
        F.col("PassengerId").alias("passenger_id"),
        F.col("Survived").alias("survived"),
        F.coalesce(*scores).alias("survival_probability"),
    )


def _training_medians(labelled: DataFrame, folds: int) -> list[dict[str, float]]:
    """For each fold, compute the upper median of every input over the other folds, or 0 if it has no values."""
    counts = (
        unpivot_measures(
            labelled, ["fold"], {name: finite_or_null(name) for name in _INPUT_COLUMNS}
        )
        .groupBy("fold", "measure", "value")
        .count()
        .withColumn("scored_fold", F.explode(F.lit(list(range(folds)))))
        .filter("scored_fold != fold")
    )
    medians = [dict.fromkeys(_INPUT_COLUMNS, 0.0) for _ in range(folds)]
    for row in exact_quantiles(
        counts, ["scored_fold", "measure"], "value", {"median": MEDIAN}, "count"
    ).collect():
        medians[row.scored_fold][row.measure] = row.median
    return medians


def _build_features(medians: Mapping[str, float]) -> dict[str, Column]:
    """Build features from median-imputed inputs. Log bucketing limits outlier influence and reduces cardinality."""
    imputed = {
        name: F.coalesce(finite_or_null(name), F.lit(medians[name]))
        for name in _INPUT_COLUMNS
    }
    return {
        **{f"{name}_band": log_bucket(value, 10) for name, value in imputed.items()},
        "is_child": imputed["Age"] < _CHILD_AGE,
        "is_alone": imputed["Parch"] + imputed["SibSp"] == 0,
    }
