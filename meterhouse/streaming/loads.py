"""Streaming counterparts of the batch loads. All of them accept arbitrarily late trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from meterhouse.functions.times import calendar_date
from meterhouse.functions.validity import DEFAULT_LIMITS, TripLimits
from meterhouse.operators.checks import NotNull, Relationship, failing_rows
from meterhouse.operators.cleaning import (
    ROUTE_COLUMNS,
    filter_not_null,
    rename_route_columns,
)
from meterhouse.operators.columns import conform_to_schema
from meterhouse.operators.joins import apply_bloom_filter
from meterhouse.operators.periods import to_raw_trips
from meterhouse.operators.staging import join_trip_zones, stage_zones
from meterhouse.plans.dimensions import upsert_dimensions
from meterhouse.plans.fact import build_fact_rows
from meterhouse.quality.audits import raw_quality_report
from meterhouse.schemas import (
    PICKUP_TIME_COLUMN,
    PUBLISHED_TRIP_VALUES_SCHEMA,
    RAW_TRIPS_SCHEMA,
    TRIP_COLUMNS,
    build_schema,
)
from meterhouse.sources.tables import Table
from meterhouse.streaming.jobs import StreamJob, StreamStorage
from meterhouse.warehouse import Warehouse

_FILE_AUDIT_SCHEMA = build_schema(
    file_name=StringType(),
    total_rows=LongType(),
    null_vendors=LongType(),
    null_payments=LongType(),
    min_distance=DoubleType(),
    max_amount=DoubleType(),
)

_ENRICHED_TRIPS_SCHEMA = build_schema(
    file_name=StringType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=DoubleType(),
    total_amount=DoubleType(),
    pickup_location=LongType(),
    dropoff_location=LongType(),
)


class RawIngestion(StreamJob):
    """Append incoming trips to the raw table, partitioned by the period in their file name."""

    name = "raw-ingestion"

    def output_table(self) -> Table:
        return self.warehouse.raw_trips

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        self.table.append(to_raw_trips(batch_df), load_id)


class StarSchemaLoad(StreamJob):
    """Upsert the dimensions from incoming raw trips, then append the valid trips to the fact table."""

    name = "star-schema"
    input_schema = RAW_TRIPS_SCHEMA

    def output_table(self) -> Table:
        return self.warehouse.fact_trips

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        if not self.table.has_load(load_id):
            upsert_dimensions(self.warehouse, batch_df)
            self.table.append(
                build_fact_rows(self.warehouse, batch_df, self.limits), load_id
            )


class RawAudit(StreamJob):
    """Maintain a table of data quality metrics for each source file."""

    name = "raw-audit"

    def output_table(self) -> Table:
        return self.warehouse.table("gold", "file_audit", _FILE_AUDIT_SCHEMA)

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        reports_df = self.table.read().unionByName(
            raw_quality_report(batch_df, by=["file_name"])
        )
        count_aggs = [
            F.sum(name).alias(name)
            for name in ("total_rows", "null_vendors", "null_payments")
        ]
        min_max_aggs = F.min("min_distance").alias("min_distance"), F.max(
            "max_amount"
        ).alias("max_amount")
        self.table.replace(
            reports_df.groupBy("file_name").agg(*count_aggs, *min_max_aggs), load_id
        )


class ZoneEnrichment(StreamJob):
    """Append incoming trips with their zone names, and quarantine those that the zone join would drop.

    Each micro-batch rereads the raw zones table, so a reloaded lookup takes effect immediately.
    """

    name = "zone-enrichment"

    def __init__(
        self,
        warehouse: Warehouse,
        limits: TripLimits = DEFAULT_LIMITS,
        storage: StreamStorage = StreamStorage(),
    ) -> None:
        super().__init__(warehouse, limits, storage)
        schema = build_schema(_ENRICHED_TRIPS_SCHEMA, failed_checks=StringType())
        self.quarantine = warehouse.table(
            "silver", "unenriched_trips", schema
        ).create_if_absent()

    def output_table(self) -> Table:
        schema = build_schema(
            _ENRICHED_TRIPS_SCHEMA,
            pickup_location_name=StringType(),
            dropoff_location_name=StringType(),
        )
        return self.warehouse.table("silver", "enriched_trips", schema)

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        trips_df = conform_to_schema(
            rename_route_columns(batch_df), _ENRICHED_TRIPS_SCHEMA
        )
        zones_df = stage_zones(self.warehouse.raw_zones.read())
        checks = [
            *[NotNull(name) for name in ("passenger_count", *ROUTE_COLUMNS)],
            *[Relationship(name, zones_df, "location_id") for name in ROUTE_COLUMNS],
        ]
        self.table.append(
            join_trip_zones(filter_not_null(trips_df, ["passenger_count"]), zones_df),
            load_id,
        )
        self.quarantine.append(
            failing_rows(trips_df, checks).hint("rebalance"), load_id
        )


class TripDeduplication(StreamJob):
    """Append only the first occurrence of each trip, no matter how late a duplicate arrives.

    Without a watermark every trip must be retained, and ``dropDuplicates`` would keep a second copy of
    them all in the state store. This job deduplicates against the output table instead. Duplicates share
    a pickup time, so each micro-batch reads only the stored dates it has trips for. A Bloom filter on the
    row hash then limits the shuffle to likely duplicates, which are compared exactly.
    """

    name = "deduplication"

    def output_table(self) -> Table:
        schema = build_schema(
            PUBLISHED_TRIP_VALUES_SCHEMA, pickup_date=DateType(), first_day=StringType()
        )
        return self.warehouse.table("silver", "distinct_trips", schema, ["first_day"])

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        incoming_df = conform_to_schema(batch_df, PUBLISHED_TRIP_VALUES_SCHEMA)
        combined_df = incoming_df.withColumn("is_stored", F.lit(False)).unionByName(
            self.possible_copies(incoming_df).withColumn("is_stored", F.lit(True))
        )
        new_trips_df = (
            combined_df.groupBy(*TRIP_COLUMNS)
            .agg(F.bool_or("is_stored").alias("is_stored"))
            .filter(~F.col("is_stored"))
            .select(
                *TRIP_COLUMNS,
                calendar_date().alias("pickup_date"),
                self.storage.partition_of().alias("first_day"),
            )
        )
        # Sorted files let later batches use page statistics to skip irrelevant dates within a partition.
        self.table.append(
            self.table.gather(new_trips_df).sortWithinPartitions(
                "first_day", PICKUP_TIME_COLUMN
            ),
            load_id,
        )

    def possible_copies(self, incoming_df: DataFrame) -> DataFrame:
        """Return stored trips that may duplicate ``incoming_df``: all exact matches and a few false positives."""
        partition_expr = self.storage.partition_of()
        stored_partitions = {value for (value,) in self.table.partitions()}
        incoming_days = (
            incoming_df.select(calendar_date().cast("string"), partition_expr)
            .distinct()
            .collect()
        )
        partition_by_day = {
            day: partition
            for day, partition in incoming_days
            if partition in stored_partitions
        }
        date_filter = F.col("pickup_date").isin(
            [day for day in partition_by_day if day]
        ) | F.isnull("pickup_date")
        stored_df = self.table.read_partitions(
            (partition,) for partition in partition_by_day.values()
        ).filter(date_filter)
        late_df = incoming_df.filter(
            partition_expr.isin(*set(partition_by_day.values()))
        )
        return apply_bloom_filter(
            stored_df.select(*TRIP_COLUMNS), late_df, F.xxhash64(*TRIP_COLUMNS)
        )
