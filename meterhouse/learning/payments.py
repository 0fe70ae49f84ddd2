"""Card versus cash payment classification. The tip is the strongest predictor, since cash tips are not recorded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.labels import CARD_PAYMENT, CASH_PAYMENT, UNLISTED_PAYMENT
from meterhouse.functions.numeric import finite_or_null
from meterhouse.functions.times import calendar_date
from meterhouse.learning.logistic import fit_logistic
from meterhouse.learning.training import select_training_trips
from meterhouse.schemas import DROPOFF_TIME_COLUMN, PICKUP_TIME_COLUMN


def predict_payment_types(
    valid_trips: DataFrame, cutoff: date, copies_count: bool = True
) -> DataFrame:
    """Train on card and cash trips picked up before ``cutoff``, then score holdout and unlabelled trips.

    Role ``test`` marks card and cash trips on or after the cutoff, which are used for evaluation. Role
    ``fill`` marks trips of any date whose payment type is missing or unlisted. If ``copies_count`` is
    false, the training data is deduplicated.
    """
    payment = F.col("payment_type")
    is_labelled = payment.isin(CARD_PAYMENT, CASH_PAYMENT)
    is_before_cutoff = calendar_date() < cutoff
    features = _build_features()
    training_trips = select_training_trips(
        valid_trips.filter(is_labelled & is_before_cutoff), copies_count
    )
    model = fit_logistic(training_trips, features, payment == CARD_PAYMENT)

    role = F.when(is_labelled & ~is_before_cutoff, "test").when(
        payment.isNull() | (payment == UNLISTED_PAYMENT), "fill"
    )
    predicted_type = F.when(F.col("card_probability") >= 0.5, CARD_PAYMENT).otherwise(
        CASH_PAYMENT
    )
    return (
        valid_trips.withColumns(
            {"role": role, "card_probability": model.probability(features)}
        )
        .filter(F.isnotnull("role"))
        .select(
            "role",
            PICKUP_TIME_COLUMN,
            DROPOFF_TIME_COLUMN,
            "total_amount",
            "payment_type",
            "card_probability",
        )
        .withColumn("predicted_type", predicted_type)
    )


def _build_features() -> dict[str, Column]:
    """Build low-cardinality features, so that any number of trips aggregates to a few hundred rows."""
    tip = finite_or_null("tip_amount")
    return {
        "tipped": F.zeroifnull(tip) > 0,
        "tip_unknown": tip.isNull(),
        "paid_tolls": F.zeroifnull(finite_or_null("tolls_amount")) > 0,
        "fare_band": F.rint(F.log1p("fare_amount") * 10),
    }
