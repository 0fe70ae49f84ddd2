"""Training data selection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.schemas import TRIP_COLUMNS


def select_training_trips(trips: DataFrame, keep_duplicates: bool) -> DataFrame:
    """Return the trips to train on, deduplicated unless ``keep_duplicates`` is true.

    Deduplication requires a full shuffle, but prevents a heavily duplicated record from
    dominating the fit.
    """
    return trips if keep_duplicates else trips.dropDuplicates(TRIP_COLUMNS)
