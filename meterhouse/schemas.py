"""Declared layouts of the warehouse's tables.

Times are wall-clock readings of the meter, so they carry no time zone. Distances are miles and
amounts are dollars.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP_TIME_COLUMN = "tpep_pickup_datetime"
DROPOFF_TIME_COLUMN = "tpep_dropoff_datetime"
DURATION_COLUMN = "trip_duration_minutes"

# Year and month of the row's source file, which may differ from those of the trip.
PERIOD_COLUMNS = ("source_year", "source_month")

# Trips have no ID; these columns are the closest approximation of a natural key.
TRIP_KEY_COLUMNS = (
    "vendorid",
    PICKUP_TIME_COLUMN,
    DROPOFF_TIME_COLUMN,
    "pulocationid",
    "dolocationid",
)

TRIP_MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)

# Components of a trip's total amount. Older files lack the more recently added columns.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable ``columns`` in the order given."""
    extra_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType(
        [*(field for schema in base_schemas for field in schema), *extra_fields]
    )


# Schema of the published monthly files, plus each row's source file name.
TRIP_FILES_SCHEMA = build_schema(
    file_name=StringType(),
    VendorID=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=DoubleType(),
    trip_distance=DoubleType(),
    RatecodeID=DoubleType(),
    store_and_fwd_flag=StringType(),
    PULocationID=LongType(),
    DOLocationID=LongType(),
    payment_type=LongType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    congestion_surcharge=DoubleType(),
    airport_fee=DoubleType(),
)

# Source columns retained in the raw layer, downcast to narrower types.
RAW_TRIP_VALUES_SCHEMA = build_schema(
    vendorid=ByteType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=FloatType(),
    trip_distance=FloatType(),
    ratecodeid=FloatType(),
    pulocationid=FloatType(),
    dolocationid=FloatType(),
    payment_type=FloatType(),
    fare_amount=FloatType(),
    tip_amount=FloatType(),
    tolls_amount=FloatType(),
    total_amount=FloatType(),
)

TRIP_COLUMNS = tuple(RAW_TRIP_VALUES_SCHEMA.names)

# The same columns with their original full-width types.
PUBLISHED_TRIP_VALUES_SCHEMA = build_schema(
    **{
        field.name.lower(): field.dataType
        for field in TRIP_FILES_SCHEMA
        if field.name.lower() in TRIP_COLUMNS
    }
)

PUBLISHED_TRIPS_SCHEMA = build_schema(
    PUBLISHED_TRIP_VALUES_SCHEMA, file_name=StringType()
)

PERIOD_SCHEMA = build_schema(source_year=IntegerType(), source_month=IntegerType())

RAW_TRIPS_SCHEMA = build_schema(RAW_TRIP_VALUES_SCHEMA, PERIOD_SCHEMA)

RAW_ZONES_SCHEMA = build_schema(
    locationid=LongType(),
    borough=StringType(),
    _zone=StringType(),
    service_zone=StringType(),
)

ZONE_VERSIONS_SCHEMA = build_schema(RAW_ZONES_SCHEMA, valid_from=TimestampNTZType())

FACT_TRIPS_SCHEMA = build_schema(
    trip_key=LongType(),
    vendor_key=LongType(),
    payment_key=LongType(),
    pickup_key=LongType(),
    dropoff_key=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    trip_duration_minutes=DoubleType(),
    trip_distance=DoubleType(),
    fare_amount=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    total_amount=DoubleType(),
    passenger_count=IntegerType(),
    source_year=IntegerType(),
    source_month=IntegerType(),
)

STAGED_TRIP_VALUES_SCHEMA = build_schema(
    vendor_id=IntegerType(),
    pickup_ts=TimestampNTZType(),
    dropoff_ts=TimestampNTZType(),
    passengers_count=IntegerType(),
    trip_distance=DecimalType(10, 2),
    pickup_location=LongType(),
    dropoff_location=LongType(),
    rate_code_id=IntegerType(),
    payment_type=IntegerType(),
    fare_amount=DecimalType(10, 2),
    tip_amount=DecimalType(10, 2),
    tolls_amount=DecimalType(10, 2),
    total_amount=DecimalType(10, 2),
)

PASSENGER_FEATURES_SCHEMA = build_schema(
    Age=DoubleType(),
    Fare=DoubleType(),
    Parch=LongType(),
    Pclass=LongType(),
    SibSp=LongType(),
    Survived=LongType(),
)
