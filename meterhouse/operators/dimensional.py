"""Star schema dimensions and mappings between natural keys and surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from meterhouse.functions.labels import (
    PAYMENT_DESCRIPTIONS,
    VENDOR_NAMES,
    decode_labels,
)
from meterhouse.functions.numeric import to_code
from meterhouse.operators.columns import union_all
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.ordering import running_totals
from meterhouse.schemas import build_schema


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table derived from a code column of the raw trips."""

    name: str
    table: str
    raw_code: str
    key: str
    natural_id: str
    reported_id: str
    label: str | None = None
    labels: Mapping[int, str] = field(default_factory=dict, compare=False)

    @property
    def schema(self) -> StructType:
        """The table schema: surrogate key, natural key and optional label."""
        label_field = {self.label: StringType()} if self.label else {}
        return build_schema(
            **{self.key: LongType(), self.natural_id: LongType()}, **label_field
        )


VENDOR = Dimension(
    name="vendor",
    table="dim_vendor",
    raw_code="vendorid",
    key="vendor_key",
    natural_id="vendor_id",
    reported_id="vendor_id",
    label="vendor_name",
    labels=VENDOR_NAMES,
)
PAYMENT = Dimension(
    name="payment",
    table="dim_payment_type",
    raw_code="payment_type",
    key="payment_key",
    natural_id="payment_id",
    reported_id="payment_id",
    label="payment_description",
    labels=PAYMENT_DESCRIPTIONS,
)
PICKUP_LOCATION = Dimension(
    name="pickup",
    table="dim_pickup_location",
    raw_code="pulocationid",
    key="pickup_key",
    natural_id="location_id",
    reported_id="pickup_location_id",
)
DROPOFF_LOCATION = Dimension(
    name="dropoff",
    table="dim_dropoff_location",
    raw_code="dolocationid",
    key="dropoff_key",
    natural_id="location_id",
    reported_id="dropoff_location_id",
)
DIMENSIONS = (VENDOR, PAYMENT, PICKUP_LOCATION, DROPOFF_LOCATION)

DimensionTables = Mapping[Dimension, DataFrame]


def distinct_codes(trips: DataFrame) -> DataFrame:
    """Return the distinct ``dimension`` and ``natural_id`` pairs in the trips, valid or not, in a single scan."""
    codes = [_natural_id(dimension).alias(dimension.name) for dimension in DIMENSIONS]
    return (
        trips.unpivot([], codes, "dimension", "natural_id")
        .distinct()
        .filter(F.isnotnull("natural_id"))
    )


def union_dimension_members(tables: DimensionTables) -> DataFrame:
    """Union all dimension tables as ``dimension``, ``natural_id``, ``surrogate_key`` and ``label``."""
    return union_all(
        table.select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.natural_id).alias("natural_id"),
            F.col(dimension.key).alias("surrogate_key"),
            (
                F.col(dimension.label)
                if dimension.label
                else F.lit(None).cast("string")
            ).alias("label"),
        )
        for dimension, table in tables.items()
    )


def find_new_dimension_members(trips: DataFrame, tables: DimensionTables) -> DataFrame:
    """Return the natural keys in the trips that are not yet in their dimension table."""
    # Use an outer join: an anti join would be pushed below the distinct and run against every trip.
    joined = distinct_codes(trips).join(
        broadcast_if_small(union_dimension_members(tables)),
        ["dimension", "natural_id"],
        "left",
    )
    return joined.filter(F.isnull("surrogate_key")).select("dimension", "natural_id")


def assign_surrogate_keys(
    new_members: DataFrame, max_keys: Mapping[str, int]
) -> DataFrame:
    """Assign new members a ``surrogate_key`` in natural key order, continuing from their dimension's highest key."""
    # Ids are 32-bit, so neither the slice size nor the number of slices can exceed 65,536.
    numbered = running_totals(
        new_members,
        {"number": F.lit(1)},
        order_by=["natural_id"],
        slice_by=F.shiftright("natural_id", 16),
        keys=["dimension"],
    )
    key_offset = F.coalesce(
        *[F.when(F.col("dimension") == name, key) for name, key in max_keys.items()],
        F.lit(0),
    )
    return numbered.select(
        *new_members.columns, (F.col("number") + key_offset).alias("surrogate_key")
    )


def upsert_dimension(
    dimension: Dimension, table: DataFrame, keyed_members: DataFrame
) -> DataFrame:
    """Append a dimension's new members with their decoded labels, leaving existing rows unchanged."""
    columns = [F.col("surrogate_key"), F.col("natural_id")]
    if dimension.label:
        columns.append(decode_labels(F.col("natural_id"), dimension.labels))
    new_rows = keyed_members.filter(F.col("dimension") == dimension.name).select(
        columns
    )
    return table.unionByName(new_rows.toDF(*dimension.schema.names))


def lookup_dimension_keys(trips: DataFrame, tables: DimensionTables) -> DataFrame:
    """Add each dimension's surrogate key to raw trips. A null or unknown code gives a null key."""
    for dimension, table in tables.items():
        key_lookup = table.select(
            F.col(dimension.natural_id).alias("_code"), dimension.key
        )
        trips_with_code = trips.withColumn("_code", _natural_id(dimension))
        trips = trips_with_code.join(
            broadcast_if_small(key_lookup), "_code", "left"
        ).drop("_code")
    return trips


def resolve_dimension_keys(
    fact: DataFrame, tables: DimensionTables, labels: bool = True
) -> DataFrame:
    """Replace each surrogate key with its natural key and, optionally, its label. Unmatched keys give nulls."""
    replacements = {}
    resolved = fact
    for dimension, table in tables.items():
        members = table.withColumnRenamed(dimension.natural_id, dimension.reported_id)
        output_columns = [
            dimension.reported_id,
            *([dimension.label] if labels and dimension.label else []),
        ]
        replacements[dimension.key] = output_columns
        resolved = resolved.join(broadcast_if_small(members), dimension.key, "left")
    return resolved.select(
        *[column for name in fact.columns for column in replacements.get(name, [name])]
    )


def _natural_id(dimension: Dimension) -> Column:
    return to_code(dimension.raw_code).cast("bigint")
