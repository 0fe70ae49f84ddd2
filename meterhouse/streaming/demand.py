"""Streaming demand aggregations by zone. Their size scales with zones and time range, not trip volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from meterhouse.analytics.revenue import (
    trip_revenue_rollup_aggregates,
    trip_revenue_aggregates,
)
from meterhouse.functions.times import hour_start, epoch_minutes, month_start
from meterhouse.functions.validity import DEFAULT_LIMITS, TripLimits
from meterhouse.operators.cleaning import (
    filter_valid_trips,
    filter_trips_with_pickup_location,
)
from meterhouse.operators.columns import union_with_source_label
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.periods import add_source_period
from meterhouse.schemas import PERIOD_COLUMNS, PICKUP_TIME_COLUMN, build_schema
from meterhouse.scratch import checkpoint
from meterhouse.sources.tables import Table
from meterhouse.streaming.jobs import StreamJob, StreamStorage
from meterhouse.summaries import collect_distinct_labels, create_small_df
from meterhouse.warehouse import Warehouse

_ZONE_HOUR_KEYS = ["location_id", "hour_start"]

_HOURLY_DEMAND_SCHEMA = build_schema(
    location_id=LongType(),
    hour_start=TimestampNTZType(),
    trips=LongType(),
    revenue=DoubleType(),
)

_SESSIONS_SCHEMA = build_schema(
    location_id=LongType(),
    first_pickup=TimestampNTZType(),
    last_pickup=TimestampNTZType(),
    trips=LongType(),
    revenue=DoubleType(),
    block=StringType(),
)

# Offset that makes the epoch minute of any timestamp positive while its partition index still fits in 28 bits.
_EPOCH_MINUTES = 24 * 60 << 27
_BLOCK_LEVELS = range(29)

_LATE_TRIPS_SCHEMA = build_schema(
    file_name=StringType(),
    location_id=LongType(),
    hour_start=TimestampNTZType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    total_amount=DoubleType(),
)


class HourlyZoneDemand(StreamJob):
    """Maintain trip counts and revenue by zone and hour, updating past hours when late trips arrive.

    The output table is the job's only state. Each batch is merged into the partitions that contain its
    hours; no other partitions are read or written.
    """

    name = "hourly-demand"

    def output_table(self) -> Table:
        schema = build_schema(_HOURLY_DEMAND_SCHEMA, first_day=StringType())
        return self.warehouse.table("gold", "hourly_zone_demand", schema, ["first_day"])

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        if self.table.has_load(load_id):
            return
        incoming_df = checkpoint(
            filter_trips_with_pickup_location(filter_valid_trips(batch_df, self.limits))
            .groupBy("location_id", hour_start().alias("hour_start"))
            .agg(*trip_revenue_aggregates())
            .withColumn("first_day", self.storage.partition_of("hour_start"))
        )
        existing_df = self.table.read_partitions(
            (day,) for day in collect_distinct_labels(incoming_df, "first_day")
        )
        merged_df = (
            existing_df.unionByName(incoming_df)
            .groupBy(*_ZONE_HOUR_KEYS, "first_day")
            .agg(*trip_revenue_rollup_aggregates())
        )
        self.table.replace_partitions(
            merged_df.hint("rebalance", "first_day"), load_id=load_id
        )


class ZoneBusySpells(StreamJob):
    """Sessionize pickups by zone, starting a new session after a gap longer than ``max_gap_minutes``.

    A late trip can merge two existing sessions, which Spark's session windows support only by rewriting
    the full result on every batch. Instead, time is divided into aligned blocks of 1, 2, 4, ... partition
    lengths, and each session is stored in the smallest block that contains it. Regardless of session
    length, a batch only reads and rewrites the few blocks around its own trips.
    """

    name = "busy-spells"

    def __init__(
        self,
        warehouse: Warehouse,
        limits: TripLimits = DEFAULT_LIMITS,
        storage: StreamStorage = StreamStorage(),
        max_gap_minutes: int = 30,
    ) -> None:
        if max_gap_minutes < 1:
            raise ValueError("the gap between spells must be a minute at least")
        super().__init__(warehouse, limits, storage)
        self.max_gap_minutes = max_gap_minutes

    def output_table(self) -> Table:
        return self.warehouse.table(
            "gold", "zone_busy_spells", _SESSIONS_SCHEMA, ["block"]
        )

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        if self.table.has_load(load_id):
            return
        # Pickups in the same gap-sized time bucket always share a session. Pre-aggregating limits skew:
        # the batch sends at most one row per zone and bucket to the window function below.
        gap_minutes = self.max_gap_minutes
        incoming_df = checkpoint(
            filter_trips_with_pickup_location(filter_valid_trips(batch_df, self.limits))
            .groupBy(
                "location_id", F.floor(epoch_minutes() / gap_minutes).alias("slot")
            )
            .agg(
                F.min(PICKUP_TIME_COLUMN).alias("first_pickup"),
                F.max(PICKUP_TIME_COLUMN).alias("last_pickup"),
                *trip_revenue_aggregates(),
            )
            .drop("slot")
        )
        affected_indexes = F.explode(
            F.sequence(
                self._unit_at("first_pickup", -gap_minutes),
                self._unit_at("last_pickup", gap_minutes),
            )
        )
        candidate_blocks = {
            f"{level}-{index >> level}"
            for index in collect_distinct_labels(incoming_df, affected_indexes)
            for level in _BLOCK_LEVELS
        }
        affected_blocks = [
            (block,)
            for (block,) in self.table.partitions()
            if block in candidate_blocks
        ]
        existing_df = self.table.read_partitions(affected_blocks).drop("block")

        start_index = self._unit_at("first_pickup")
        end_index = self._unit_at("last_pickup")
        level = F.when(start_index == end_index, 0).otherwise(
            F.length(F.bin(start_index.bitwiseXOR(end_index)))
        )
        block = F.concat_ws(
            "-", level, F.call_function("shiftright", start_index, level)
        )
        sessions_df = self._merge(existing_df.unionByName(incoming_df)).withColumn(
            "block", block
        )
        self.table.replace_partitions(
            sessions_df.hint("rebalance", "block"), affected_blocks, load_id
        )

    def _unit_at(self, timestamp_col: str, offset_minutes: int = 0) -> Column:
        """Return the index of the level-0 block containing the timestamp shifted by ``offset_minutes``."""
        return F.floor(
            (epoch_minutes(timestamp_col) + offset_minutes + _EPOCH_MINUTES)
            / (24 * 60 * self.storage.partition_days)
        )

    def _merge(self, sessions_df: DataFrame) -> DataFrame:
        """Merge sessions in the same zone that overlap or are at most ``max_gap_minutes`` apart."""
        zone_window = Window.partitionBy("location_id").orderBy("first_pickup")
        previous_end = F.max("last_pickup").over(
            zone_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.col("first_pickup") - previous_end > F.make_dt_interval(
            mins=F.lit(self.max_gap_minutes)
        )
        return (
            sessions_df.withColumn("follows_gap", is_new_session)
            .withColumn("spell", F.count_if("follows_gap").over(zone_window))
            .groupBy("location_id", "spell")
            .agg(
                F.min("first_pickup").alias("first_pickup"),
                F.max("last_pickup").alias("last_pickup"),
                *trip_revenue_rollup_aggregates(),
            )
            .drop("spell")
        )


class WatermarkedDemand(StreamJob):
    """Publish each zone's hourly window once, ``wait_minutes`` after it ends, and store late trips separately.

    Stream time is the latest pickup time seen so far. It advances after each file, and files within a batch
    are processed in name order, so lateness does not depend on batch size.

    Spark's built-in watermark is unsuitable: it advances per batch, it drops late rows instead of exposing
    them, and a single timestamp years in the future would make every subsequent trip late. Here, a pickup
    dated after its file's month is still counted but does not advance stream time.

    Every valid trip ends up in exactly one of ``table``, ``open_hours`` and ``late_trips``.
    """

    name = "watermarked-demand"

    def __init__(
        self,
        warehouse: Warehouse,
        limits: TripLimits = DEFAULT_LIMITS,
        storage: StreamStorage = StreamStorage(),
        wait_minutes: int = 24 * 60,
    ) -> None:
        if wait_minutes < 0:
            raise ValueError("an hour cannot be published before it has ended")
        super().__init__(warehouse, limits, storage)
        self.wait_minutes = wait_minutes
        # The window containing the latest pickup is always open, so this table also persists the stream time.
        state_schema = build_schema(_HOURLY_DEMAND_SCHEMA, clock_minute=LongType())
        self.open_hours = warehouse.table(
            "gold", "unpublished_demand", state_schema
        ).create_if_absent()
        self.open_hours.limit_own_editions(storage.kept_editions)
        self.late_trips = warehouse.table(
            "gold", "late_trips", _LATE_TRIPS_SCHEMA
        ).create_if_absent()

    def output_table(self) -> Table:
        return self.warehouse.table("gold", "published_demand", _HOURLY_DEMAND_SCHEMA)

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        # open_hours is written last, so a retried batch starts from the same state.
        if self.open_hours.has_load(load_id):
            return
        advances_stream_time = month_start() <= F.make_date(*PERIOD_COLUMNS, F.lit(1))
        trips_df = (
            add_source_period(
                filter_trips_with_pickup_location(
                    filter_valid_trips(batch_df, self.limits)
                )
            )
            .withColumns(
                {
                    "hour_start": hour_start(),
                    "clock_minute": F.when(advances_stream_time, epoch_minutes()),
                }
            )
            .select(*_LATE_TRIPS_SCHEMA.names, "clock_minute")
        )
        max_event_time = F.max("clock_minute").alias("clock_minute")
        file_demand_df = checkpoint(
            trips_df.groupBy("file_name", *_ZONE_HOUR_KEYS).agg(
                *trip_revenue_aggregates(), max_event_time
            )
        )
        state_df = self.open_hours.read()

        stream_time, stream_times = state_df.agg(max_event_time).first()[0], []
        for file_name, file_max_time in sorted(
            file_demand_df.groupBy("file_name").agg(max_event_time).collect()
        ):
            stream_times.append((file_name, stream_time))
            stream_time = max(
                (
                    minute
                    for minute in (stream_time, file_max_time)
                    if minute is not None
                ),
                default=None,
            )
        stream_times_df = broadcast_if_small(
            create_small_df(
                self.warehouse.spark, stream_times, "file_name string, clock long"
            )
        )
        is_late = self._is_closed(F.col("clock"))
        late_df = trips_df.join(stream_times_df, "file_name").filter(is_late)
        self.late_trips.append(
            late_df.select(*_LATE_TRIPS_SCHEMA.names).hint("rebalance"), load_id
        )

        on_time_df = (
            file_demand_df.join(stream_times_df, "file_name")
            .filter(~is_late)
            .select(*state_df.columns)
        )
        hourly_df = checkpoint(
            state_df.unionByName(on_time_df)
            .groupBy(_ZONE_HOUR_KEYS)
            .agg(*trip_revenue_rollup_aggregates(), max_event_time)
        )
        is_closed = self._is_closed(F.lit(stream_time))
        self.table.append(hourly_df.filter(is_closed).drop("clock_minute"), load_id)
        self.open_hours.replace(hourly_df.filter(~is_closed), load_id)

    def ledger(self) -> DataFrame:
        """Return trip counts and revenue by zone, hour and ``status`` (published, open or late)."""
        dfs_by_status = {
            "published": self.table.read(),
            "open": self.open_hours.read().drop("clock_minute"),
            "late": self.late_trips.read()
            .groupBy(_ZONE_HOUR_KEYS)
            .agg(*trip_revenue_aggregates()),
        }
        return union_with_source_label(dfs_by_status, "status")

    def _is_closed(self, stream_time: Column) -> Column:
        """Return whether a row's window ended at least ``wait_minutes`` before ``stream_time`` (false while null)."""
        return F.coalesce(
            epoch_minutes("hour_start") + 60 + self.wait_minutes <= stream_time,
            F.lit(False),
        )
