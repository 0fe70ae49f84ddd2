"""Test streaming jobs across multiple micro-batches, with a failure injected mid-batch."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterhouse.operators.dimensional import resolve_dimension_keys
from meterhouse.queries import get_equivalent_sql
from meterhouse.schemas import (
    PICKUP_TIME_COLUMN,
    PUBLISHED_TRIP_VALUES_SCHEMA,
    RAW_ZONES_SCHEMA,
    TRIP_FILES_SCHEMA,
)
from meterhouse.snapshot import Snapshot
from meterhouse.streaming import queries
from meterhouse.streaming.arrivals import read_file_stream
from meterhouse.streaming.demand import (
    HourlyZoneDemand,
    WatermarkedDemand,
    ZoneBusySpells,
)
from meterhouse.streaming.jobs import StreamStorage
from meterhouse.streaming.loads import (
    RawAudit,
    RawIngestion,
    StarSchemaLoad,
    TripDeduplication,
    ZoneEnrichment,
)
from tests.support import (
    make_arrow_table,
    assert_same_table,
    column,
    corrupt_fare_page,
    list_parquet_files,
    make_df,
    rows,
    run_sql,
    stop_before_rename,
    trip,
    write_file,
)

JOBS = {
    RawIngestion: queries.stream_raw_ingestion,
    RawAudit: queries.stream_raw_audit,
    ZoneEnrichment: queries.stream_zone_enrichment,
    TripDeduplication: queries.stream_deduplicate_trips,
    HourlyZoneDemand: queries.stream_hourly_zone_demand,
    ZoneBusySpells: queries.stream_zone_busy_spells,
}


class StreamHarness:
    def __init__(self, folder, job):
        self.folder = folder
        self.job = job
        self.deliveries = 0
        folder.mkdir()

    def next_file(self):
        self.deliveries += 1
        return self.folder / f"delivery-{self.deliveries}.parquet"

    def deliver(self, *trips, stop_within=None):
        write_file(self.next_file(), trips, self.job.input_schema)
        self.run(stop_within)

    def run(self, stop_within=None):
        file_stream = read_file_stream(self.job.warehouse.spark, str(self.folder))
        if stop_within:
            with stop_before_rename(0, stop_within), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                self.job.catch_up(file_stream)
        self.job.catch_up(file_stream)


@pytest.mark.parametrize("job_class", JOBS)
def test_result_is_independent_of_input_order_batching_and_restarts(
    spark, warehouse, tmp_path, data_dir, job_class
):
    warehouse.raw_zones.replace(Snapshot(spark, data_dir).read("raw_zones"))
    harness = StreamHarness(tmp_path / "inbox", job_class(warehouse))
    trips = pq.read_table(f"{data_dir}/trip_files.parquet")
    shuffled_indices = random.Random(4).sample(range(len(trips)), len(trips))
    for batch_indices, stop_within in [
        (shuffled_indices[::2], "/done/"),
        (shuffled_indices[1::2], "/pending/"),
    ]:
        pq.write_table(trips.take(batch_indices), harness.next_file())
        harness.run(stop_within)

    expected = run_sql(data_dir, get_equivalent_sql(JOBS[job_class]))
    assert_same_table(harness.job.table.read().select(expected.schema.names), expected)


def test_streaming_fact_load_appends_to_partition_and_preserves_keys(
    warehouse, tmp_path
):
    harness = StreamHarness(tmp_path / "inbox", StarSchemaLoad(warehouse))

    def read_fact_rows():
        fact_df = resolve_dimension_keys(
            warehouse.fact_trips.read(), warehouse.dimensions.read()
        )
        return rows(fact_df, "trip_key", "vendor_id")

    harness.deliver(trip(vendorid=2), trip(vendorid=2))
    initial_rows = read_fact_rows()
    harness.deliver(
        trip(vendorid=1),
        trip(vendorid=None),
        trip(vendorid=3, fare_amount=0),
        stop_within="fact_trips/done",
    )
    final_rows = read_fact_rows()
    assert final_rows[:2] == initial_rows and len(dict(final_rows)) == 4
    assert [vendor for _, vendor in final_rows] == [2, 2, 1, None]


def test_source_files_stream_through_raw_table_into_star_schema(
    spark, warehouse, tmp_path
):
    for month in ("2015-01", "2015-02"):
        write_file(
            tmp_path / "inbox" / f"trips_{month}.parquet",
            [trip()],
            TRIP_FILES_SCHEMA[1:],
        )
        RawIngestion(warehouse).catch_up(
            read_file_stream(spark, str(tmp_path / "inbox"))
        )
        StarSchemaLoad(warehouse).catch_up(
            read_file_stream(spark, warehouse.raw_trips.path)
        )
    assert rows(warehouse.fact_trips.read(), "trip_key", "source_month") == [
        (1, 1),
        (2, 2),
    ]


def test_enrichment_uses_reloaded_zone_lookup(spark, warehouse, tmp_path):
    def load_zones(zone_name):
        warehouse.raw_zones.replace(
            make_df(spark, [{"locationid": 1, "_zone": zone_name}], RAW_ZONES_SCHEMA)
        )

    load_zones("Old Pier")
    harness = StreamHarness(tmp_path / "inbox", ZoneEnrichment(warehouse))
    load_zones("New Pier")
    harness.deliver(trip(dolocationid=1))
    assert column(harness.job.table.read(), "pickup_location_name") == ["New Pier"]


def test_unenriched_trips_are_quarantined_exactly_once(
    spark, warehouse, tmp_path, data_dir
):
    warehouse.raw_zones.replace(Snapshot(spark, data_dir).read("raw_zones"))
    job = ZoneEnrichment(warehouse)
    invalid_trips = trip(passenger_count=None, pulocationid=44), trip(
        pulocationid=None, dolocationid=777
    )
    StreamHarness(tmp_path / "inbox", job).deliver(
        trip(), *invalid_trips, stop_within="/unenriched_trips/pending"
    )
    assert job.table.read().count() == 1
    assert column(job.quarantine.read(), "failed_checks") == [
        "not_null_passenger_count",
        "not_null_pickup_location,relationships_dropoff_location",
    ]


def test_late_trip_merges_sessions_across_month_boundary(warehouse, tmp_path):
    harness = StreamHarness(tmp_path / "inbox", ZoneBusySpells(warehouse))
    harness.deliver(trip("2015-01-31 23:20"), trip("2015-02-01 00:20"))
    assert column(harness.job.table.read(), "trips") == [1, 1]
    harness.deliver(
        trip("2015-01-31 23:50"), stop_within="gold/zone_busy_spells/block="
    )
    merged_session = (
        1,
        datetime(2015, 1, 31, 23, 20),
        datetime(2015, 2, 1, 0, 20),
        3,
        37.5,
    )
    assert rows(harness.job.table.read().drop("block")) == [merged_session]


def test_window_is_published_once_and_invalid_timestamp_does_not_advance_watermark(
    warehouse, tmp_path
):
    harness = StreamHarness(
        tmp_path / "inbox", WatermarkedDemand(warehouse, wait_minutes=60)
    )

    def read_window_counts():
        window_rows = rows(harness.job.ledger(), "status", "hour_start", "trips")
        return [
            (status, hour_start.hour, trip_count)
            for status, hour_start, trip_count in window_rows
        ]

    harness.deliver(
        trip("2015-01-10 08:10"), trip("2015-01-10 09:59"), trip("2037-01-01 23:00")
    )
    assert read_window_counts() == [("open", 8, 1), ("open", 9, 1), ("open", 23, 1)]
    harness.deliver(
        trip("2015-01-10 08:20"),
        trip("2015-01-10 10:00"),
        stop_within="/unpublished_demand/pending",
    )
    harness.deliver(
        trip("2015-01-10 08:30"),
        trip("2015-01-10 09:30"),
        stop_within="/unpublished_demand/done",
    )
    harness.deliver(trip("2015-01-10 10:30"))
    assert read_window_counts() == [
        ("late", 8, 1),
        ("open", 9, 2),
        ("open", 10, 2),
        ("open", 23, 1),
        ("published", 8, 2),
    ]


def test_every_valid_trip_is_published_open_or_late(spark, training_dir):
    demand_df = queries.stream_watermarked_demand(spark, training_dir)
    hourly_df = (
        demand_df.groupBy("location_id", "hour_start")
        .sum("trips", "revenue")
        .toDF(*demand_df.columns[1:])
    )
    assert_same_table(
        hourly_df,
        run_sql(training_dir, get_equivalent_sql(queries.stream_hourly_zone_demand)),
    )

    assert_same_table(
        demand_df,
        run_sql(training_dir, get_equivalent_sql(queries.stream_watermarked_demand)),
    )
    assert (
        demand_df.count()
        == demand_df.select("status", "location_id", "hour_start").distinct().count()
    )


@pytest.mark.parametrize("files_per_delivery", [1, 2, 6])
def test_late_trip_detection_is_independent_of_batch_size(
    warehouse, tmp_path, files_per_delivery
):
    rng = random.Random(1)
    harness = StreamHarness(tmp_path / "inbox", WatermarkedDemand(warehouse))
    max_event_time, late_trips = datetime.min, []
    for month in range(1, 7):
        pickups = [
            datetime(2015, month, 28) - timedelta(hours=rng.randrange(900))
            for _ in range(60)
        ]
        late_trips += [
            (f"trips_2015-0{month}.parquet", time)
            for time in pickups
            if time + timedelta(hours=25) <= max_event_time
        ]
        max_event_time = max(max_event_time, *pickups)
        write_file(
            harness.next_file(),
            [trip(str(time), file=f"2015-0{month}") for time in pickups],
        )
        if month % files_per_delivery == 0:
            harness.run()

    assert (
        rows(harness.job.late_trips.read(), "file_name", PICKUP_TIME_COLUMN)
        == sorted(late_trips)
        and len(late_trips) > 20
    )
    open_count = sum(time + timedelta(hours=25) > max_event_time for time in pickups)
    totals = dict(rows(harness.job.ledger().groupBy("status").sum("trips")))
    assert totals == {
        "late": len(late_trips),
        "open": open_count,
        "published": 360 - len(late_trips) - open_count,
    }


def test_ingestion_loads_newer_schemas_and_skips_and_reports_invalid_files(
    warehouse, tmp_path, data_dir
):
    harness = StreamHarness(tmp_path / "inbox", RawIngestion(warehouse))
    latest_trips = pq.read_table(f"{data_dir}/latest_trips.parquet")
    one_trip = make_arrow_table([trip()], TRIP_FILES_SCHEMA[1:])
    nanosecond_trip = one_trip.set_column(
        1, PICKUP_TIME_COLUMN, one_trip[PICKUP_TIME_COLUMN].cast(pa.timestamp("ns"))
    )
    files = {
        "2025-01": latest_trips,
        "2015-01 [a]": one_trip,
        "2015-02": nanosecond_trip,
        "2015-03": one_trip,
    }
    for name, table in {
        **files,
        "2015-04": one_trip.drop_columns("total_amount"),
    }.items():
        pq.write_table(table, harness.folder / f"{name}.parquet")
    # Simulate corrupt input files; the corruption is synthetic.
    corrupt_fare_page(harness.folder / "2015-03.parquet")
    (harness.folder / "2015-05.parquet").write_text("not Parquet at all")
    harness.run(stop_within="/trips/done/")
    harness.deliver(trip(file="2015-06"))

    monthly_counts = rows(
        warehouse.raw_trips.read().groupBy("source_year", "source_month").count()
    )
    assert monthly_counts == [
        (2015, 1, 1),
        (2015, 2, 1),
        (2015, 6, 1),
        (2025, 1, len(latest_trips)),
    ]
    skipped = rows(harness.job.skipped_files.read())
    assert [path[-15:-8] for path, _ in skipped] == ["2015-03", "2015-04", "2015-05"]
    assert "total_amount" in skipped[1][1]


@pytest.mark.parametrize(
    "job_class", [TripDeduplication, HourlyZoneDemand, ZoneBusySpells]
)
def test_batch_does_not_read_or_rewrite_unaffected_partitions(
    warehouse, tmp_path, job_class
):
    harness = StreamHarness(
        tmp_path / "inbox",
        job_class(warehouse, storage=StreamStorage(partition_days=1, kept_editions=1)),
    )
    harness.deliver(*(trip(f"2015-01-{day:02d} 12:00") for day in range(1, 10)))
    original_contents = {
        file: file.read_bytes() for file in list_parquet_files(harness.job.table.path)
    }
    # Corrupt the existing files so that any batch that reads one fails.
    for file in original_contents:
        file.write_text("unreadable")
    for batch in range(6):
        harness.deliver(
            trip(f"2015-01-10 1{batch}:00"), trip(f"2015-01-{11 + batch} 12:00")
        )
    for file, content in original_contents.items():
        assert file.read_text() == "unreadable"
        file.write_bytes(content)

    assert len(original_contents) == 9 and harness.job.table.read().count() == 9 + 2 * 6
    assert (
        len(
            list_parquet_files(warehouse.root)
            - list_parquet_files(harness.job.table.path)
        )
        <= 1
    )


def test_restarted_job_does_not_delete_files_from_previous_run(warehouse, tmp_path):
    storage = StreamStorage(kept_editions=0)
    harness = StreamHarness(
        tmp_path / "inbox", HourlyZoneDemand(warehouse, storage=storage)
    )
    harness.deliver(trip())
    (first_run_file,) = list_parquet_files(warehouse.root)
    harness.job = HourlyZoneDemand(warehouse, storage=storage)
    harness.deliver(trip())
    harness.deliver(trip())
    assert {
        file.name
        for file in list_parquet_files(warehouse.root)
        - list_parquet_files(harness.job.table.path)
    } == {first_run_file.name}


def test_late_trips_are_compared_only_with_candidate_duplicates(
    spark, warehouse, tmp_path
):
    harness = StreamHarness(tmp_path / "inbox", TripDeduplication(warehouse))
    harness.deliver(
        *(trip(total_amount=float(amount), tip_amount=-0.0) for amount in range(500))
    )
    late_df = make_df(
        spark,
        [trip(total_amount=7.0, tip_amount=0.0), trip(total_amount=0.5)],
        PUBLISHED_TRIP_VALUES_SCHEMA,
    )
    assert column(harness.job.possible_copies(late_df), "total_amount") == [7.0]


def test_multi_day_session_is_updated_from_any_partition_it_spans(warehouse, tmp_path):
    harness = StreamHarness(
        tmp_path / "inbox",
        ZoneBusySpells(warehouse, storage=StreamStorage(partition_days=1)),
    )
    times = [
        datetime(1969, 12, 25) + timedelta(minutes=30 * step) for step in range(1000)
    ]
    harness.deliver(*(trip(str(time)) for time in times[:600] + times[601:]))
    harness.deliver(trip(str(times[100])))
    assert column(harness.job.table.read(), "trips") == [399, 601]
    harness.deliver(trip(str(times[600])))
    assert rows(harness.job.table.read(), "first_pickup", "last_pickup", "trips") == [
        (times[0], times[-1], 1001)
    ]
