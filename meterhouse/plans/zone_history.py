"""Versioned zone lookup, for point-in-time joins on a trip's pickup time.

Rows with the same ``valid_from`` form one complete version. It is effective from that wall-clock time until
the next version starts, and lookups never fall back to another version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.errors import LoadError
from meterhouse.operators.columns import conform_to_schema
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.schemas import PICKUP_TIME_COLUMN, ZONE_VERSIONS_SCHEMA
from meterhouse.warehouse import Warehouse


def add_zone_versions(warehouse: Warehouse, versions: DataFrame) -> list[str]:
    """Append new versions to the zone history and return their start times.

    Versions that are already stored are skipped. Raises ``LoadError`` if a ``valid_from`` is null, or if a
    version differs from the stored one with the same ``valid_from``.
    """
    history = warehouse.zone_history.create_if_absent()
    versions = conform_to_schema(versions, ZONE_VERSIONS_SCHEMA)
    stored = history.read()
    incoming_starts = _collect_version_starts(versions)
    if None in incoming_starts:
        raise LoadError("every row of a zone edition needs a valid_from")
    existing_starts = set(_collect_version_starts(stored)).intersection(incoming_starts)
    is_existing = F.col("valid_from").cast("string").isin(*existing_starts)
    incoming_overlap = versions.filter(is_existing)
    stored_overlap = stored.filter(is_existing)
    if (
        existing_starts
        and not incoming_overlap.subtract(stored_overlap)
        .union(stored_overlap.subtract(incoming_overlap))
        .isEmpty()
    ):
        raise LoadError(
            f"an edition differs from the one of its time in {history.path}; give it a time of its own"
        )
    if new_starts := [
        start for start in incoming_starts if start not in existing_starts
    ]:
        history.append(versions.filter(~is_existing).hint("rebalance"))
    return new_starts


def zones_as_of(history: DataFrame, timestamp: str) -> DataFrame:
    """Return the lookup as of a wall-clock time such as ``2016-03-01 12:00``; empty before the first version."""
    return history.filter(
        F.col("valid_from")
        == _version_start_as_of(
            _timestamp_ntz_literal(timestamp), _collect_version_starts(history)
        )
    )


def join_zones_as_of_pickup(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Add the borough and zone of ``pickup_location`` and ``dropoff_location`` as of the pickup time.

    ``edition_from`` holds the start of the version used. The row count is preserved: duplicate locations
    within a version are deduplicated by taking the minimum of each label. The version is resolved by a
    binary search expression, so both lookups are equi-joins.
    """
    enriched = trips.withColumn(
        "edition_from",
        _version_start_as_of(
            F.col(PICKUP_TIME_COLUMN), _collect_version_starts(history)
        ),
    )
    columns = enriched.columns
    zone_lookup = history.groupBy("valid_from", "locationid").agg(
        F.min("borough"), F.min("_zone")
    )
    for prefix in ("pickup", "dropoff"):
        join_keys = ["edition_from", f"{prefix}_location"]
        label_columns = [f"{prefix}_borough", f"{prefix}_zone"]
        enriched = enriched.join(
            broadcast_if_small(zone_lookup.toDF(*join_keys, *label_columns)),
            join_keys,
            "left",
        )
        columns += label_columns
    return enriched.select(*columns)


def _collect_version_starts(versions: DataFrame) -> list[str]:
    starts = versions.select("valid_from").distinct().orderBy("valid_from")
    return [
        start
        for (start,) in starts.select(F.col("valid_from").cast("string")).collect()
    ]


def _version_start_as_of(
    timestamp: Column, starts: Sequence[str], default: str | None = None
) -> Column:
    """Binary-search the ascending ``starts`` for the latest at or before ``timestamp``, else return ``default``."""
    if not starts:
        return _timestamp_ntz_literal(default)
    mid = len(starts) // 2
    right_branch = _version_start_as_of(timestamp, starts[mid + 1 :], starts[mid])
    return F.when(
        timestamp >= _timestamp_ntz_literal(starts[mid]), right_branch
    ).otherwise(_version_start_as_of(timestamp, starts[:mid], default))


def _timestamp_ntz_literal(timestamp: str | None) -> Column:
    return F.lit(timestamp).cast("timestamp_ntz")
