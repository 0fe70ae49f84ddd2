"""Logistic regression models trained with MLlib and scored with native column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.scratch import checkpoint


@dataclass(frozen=True)
class LogisticModel:
    """The intercept and feature weights of a logistic regression, on the log-odds scale."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the positive-class probability, given the features that the model was fitted on."""
        terms = (
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        )
        log_odds = sum(terms, F.lit(self.intercept))
        return 1 / (1 + F.exp(-log_odds))


def fit_logistic(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    reg_param: float = 1e-4,
) -> LogisticModel:
    """Fit a logistic regression of a boolean ``label`` on finite, non-null ``features``.

    Rows with identical features and label are aggregated into one count-weighted row, which leaves the fit
    unchanged. If either class is absent, return an intercept-only model with the Laplace-smoothed base rate.
    """
    weighted_df = checkpoint(
        df.groupBy(
            *[value.cast("double").alias(name) for name, value in features.items()],
            label.cast("double").alias("label"),
        ).agg(F.count("*").alias("weight"))
    )
    label_counts = dict(weighted_df.groupBy("label").sum("weight").collect())
    if len(label_counts) < 2:
        return LogisticModel(
            math.log((label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1))
        )
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, tol=1e-5, family="binomial"
    )
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            weighted_df
        )
    )
    return LogisticModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
