from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from meterhouse import Period
from meterhouse.errors import ConfigurationError
from meterhouse.operators.periods import count_by_period
from meterhouse.periods import period_range
from meterhouse.plans.ingestion import (
    append_month,
    ingest_months,
    inspect_months,
    merge_reissued_months,
)
from meterhouse.schemas import TRIP_FILES_SCHEMA
from meterhouse.sources.monthly_files import BundledFiles, MonthlyFiles
from tests.support import (
    NAN,
    Stopped,
    make_arrow_table,
    column,
    corrupt_fare_page,
    list_parquet_files,
    make_published_trips,
    raw_trips,
    rows,
    stop_before_rename,
    trip,
    write_file,
)

FILE_SCHEMA = to_arrow_schema(TRIP_FILES_SCHEMA).remove(0)


def make_modified_schema(name, field=None):
    index = FILE_SCHEMA.get_field_index(name)
    return FILE_SCHEMA.set(index, field) if field else FILE_SCHEMA.remove(index)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "new deliveries é 100%"


@pytest.fixture
def template(folder):
    return f"{folder}/{{year}}/trips_{{month:02d}}.parquet"


@pytest.fixture
def publish(folder):
    def write_month(month, trips, schema=FILE_SCHEMA):
        return write_file(folder / "2015" / f"trips_{month:02d}.parquet", trips, schema)

    return write_month


@pytest.fixture
def damaged_months(publish):
    """Write valid files for months 1 and 7 and synthetic corrupt or invalid files for 2-6. Month 8 has no file."""
    files = {
        month: publish(month, [trip(), trip(vendorid=None), trip(vendorid=300)])
        for month in (1, 2, 3, 4, 7)
    }
    files[2].write_bytes(files[2].read_bytes()[:500])
    files[3].write_bytes(b"")
    corrupt_fare_page(files[4])
    publish(5, [trip()], make_modified_schema("total_amount"))
    fare_list_field = pa.field("fare_amount", pa.list_(pa.float64()))
    publish(
        6,
        [trip(fare_amount=[1.0])],
        make_modified_schema("fare_amount", fare_list_field),
    )


def test_ingestion_handles_schema_drift_and_partitions_by_source_month(
    warehouse, template, publish
):
    publish(
        1,
        [trip("2015-02-01 00:00", passenger_count=2.5, fare_amount=NAN, vendorid=300)],
    )
    publish(
        2,
        [trip(passenger_count=3)],
        make_modified_schema(
            "passenger_count", pa.field("Passenger_Count", pa.int64())
        ),
    )
    ingest_months(warehouse, template, 2015, 2016, [1, 2])
    stored_rows = rows(
        warehouse.raw_trips.read(),
        "source_month",
        "passenger_count",
        "fare_amount",
        "vendorid",
    )
    assert stored_rows == [(1, 2.5, None, None), (2, 3.0, 10.0, 1)]


def test_inspect_months_reports_bad_files_with_reason(spark, template, damaged_months):
    report_df = inspect_months(spark, template, period_range(2015, 2016, range(1, 9)))
    assert rows(report_df, "source_month", "status", "row_count", "null_vendors") == [
        (1, "read", 3, 1),
        *[(month, "unreadable", 0, 0) for month in range(2, 7)],
        (7, "read", 3, 1),
        (8, "missing", 0, 0),
    ]
    reasons = dict(rows(report_df, "source_month", "reason"))
    assert (
        "trips_04.parquet" in reasons[4]
        and "total_amount" in reasons[5]
        and reasons[7] is None
    )


def test_ingestion_skips_bad_files_and_preserves_existing_rows(
    spark, warehouse, template, damaged_months
):
    warehouse.raw_trips.append(raw_trips(spark, [trip(file="2015-04")]))
    report_df = ingest_months(warehouse, template, 2015, 2016, range(1, 9))
    assert column(report_df.where("action = 'fresh'"), "source_month") == [1, 7]
    assert count_by_period(warehouse.raw_trips.read()) == {
        (2015, 1): 3,
        (2015, 4): 1,
        (2015, 7): 3,
    }
    reasons = dict(rows(report_df, "source_month", "reason"))
    assert (
        "trips_04.parquet" in reasons[4]
        and "total_amount" in reasons[5]
        and "no file" in reasons[8]
    )
    assert reasons[1] is None


@pytest.mark.parametrize("stored", [[], [trip(file="2015-04")]])
def test_merge_skips_bad_files(spark, warehouse, template, damaged_months, stored):
    warehouse.raw_trips.append(raw_trips(spark, stored))
    source = MonthlyFiles(spark, template, period_range(2015, 2016, [1, 2, 4, 8]))
    actions = rows(merge_reissued_months(warehouse, source), "source_month", "action")
    assert actions == [(1, "inserted"), (2, "unreadable"), (4, "unreadable")]
    assert column(warehouse.raw_trips.read(), "source_month") == [1, 1, 1] + [4] * len(
        stored
    )


def test_timestamps_in_any_unit_are_floored_to_microseconds(
    warehouse, template, publish
):
    pickup_col = "tpep_pickup_datetime"
    dst_gap_seconds = 1_425_781_800
    timestamps_by_unit = {
        "ms": [dst_gap_seconds * 1000, -1],
        "ns": [dst_gap_seconds * 10**9 + 999, -1],
        "us": [None, -1],
    }
    for month, (unit, values) in enumerate(timestamps_by_unit.items(), 1):
        table = make_arrow_table([trip()] * 2, FILE_SCHEMA).set_column(
            1, pickup_col, pa.array(values, pa.timestamp(unit))
        )
        pq.write_table(table, publish(month, []))

    report_df = ingest_months(warehouse, template, 2015, 2016, [1, 2, 3])

    assert rows(report_df, "source_month", "time_unit") == list(
        enumerate(timestamps_by_unit, 1)
    )
    assert [
        str(timestamp)
        for _, timestamp in rows(warehouse.raw_trips.read(), "source_month", pickup_col)
    ] == [
        *("1969-12-31 23:59:59.999000", "2015-03-08 02:30:00"),
        *("1969-12-31 23:59:59.999999", "2015-03-08 02:30:00"),
        *("1969-12-31 23:59:59.999999", "None"),
    ]


def test_unreadable_schema_does_not_affect_other_months(
    spark, folder, template, publish
):
    pickup_col = "tpep_pickup_datetime"
    publish(1, [trip()])
    publish(
        2,
        [trip()],
        make_modified_schema(pickup_col, pa.field(pickup_col, pa.timestamp("ns"))),
    )
    publish(3, [trip()], FILE_SCHEMA.append(pa.field("vendorid", pa.int64())))
    dataset_dir = folder / "2015" / "trips_04.parquet"
    write_file(dataset_dir / "a.parquet", [trip()])
    write_file(
        dataset_dir / "b.parquet",
        [trip(extra="x")],
        make_modified_schema("extra", pa.field("extra", pa.string())),
    )

    report_df = inspect_months(spark, template, period_range(2015, 2016, range(1, 5)))
    assert column(report_df, "status") == ["read", "read", "unreadable", "unreadable"]


def test_reads_tz_aware_timestamps_as_utc_and_casts_numeric_strings(
    spark, template, publish
):
    pickup_col = "tpep_pickup_datetime"
    publish(
        1,
        [trip("2015-03-08 02:30")],
        make_modified_schema(
            pickup_col, pa.field(pickup_col, pa.timestamp("us", "UTC"))
        ),
    )
    publish(
        2,
        [trip(None, tip_amount="NaN")],
        make_modified_schema("tip_amount", pa.field("tip_amount", pa.string())),
    )
    trips_df = MonthlyFiles(spark, template, period_range(2015, 2016, [1, 2])).read()
    assert rows(trips_df, pickup_col, "tip_amount") == [
        (datetime(2015, 3, 8, 2, 30), 2.0),
        (None, None),
    ]


def test_errors_unrelated_to_file_corruption_propagate(spark, template, publish):
    publish(1, [trip()])
    source = MonthlyFiles(spark, template, [Period(2015, 1)])
    with pytest.raises(Exception, match="out of quota"):
        source.process(
            lambda df: df.selectExpr("raise_error('out of quota')").collect()
        )
    assert not source.skipped


def test_rejects_path_template_without_month_placeholder(warehouse):
    with pytest.raises(ConfigurationError, match="path of its own"):
        ingest_months(warehouse, "trips_{year}.parquet")


def test_ingestion_without_source_files_creates_empty_table(warehouse, template):
    assert column(ingest_months(warehouse, template, 2015, 2016, [1]), "action") == [
        "missing"
    ]
    assert rows(warehouse.raw_trips.read()) == []


def test_ingestion_resumes_after_interruption_and_rerun_is_noop(
    spark, warehouse, template, publish
):
    for month in (1, 2, 3):
        publish(month, [trip(), trip()])
    warehouse.raw_trips.append(raw_trips(spark, [trip(file="2015-03")]))

    def ingest():
        report_df = ingest_months(
            warehouse, template, 2015, 2016, [1, 2, 3], rows_per_load=2
        )
        return [action for _, action in rows(report_df, "source_month", "action")]

    with stop_before_rename(1, within="/pending/"), pytest.raises(Stopped):
        ingest()
    assert ingest() == ["skip", "fresh", "resume"]
    assert set(count_by_period(warehouse.raw_trips.read()).values()) == {2}
    files_before = list_parquet_files(warehouse.root)
    assert ingest() == ["skip"] * 3
    assert list_parquet_files(warehouse.root) == files_before


def test_append_month_creates_table_and_never_rewrites_or_deduplicates(
    warehouse, publish
):
    path = str(publish(1, [trip()]))
    append_month(warehouse, path, Period(2025, 1))
    files_before = list_parquet_files(warehouse.raw_trips.path)
    append_month(warehouse, path, Period(2025, 1))
    assert count_by_period(warehouse.raw_trips.read()) == {(2025, 1): 2}
    assert files_before < list_parquet_files(warehouse.raw_trips.path)


def test_merge_detects_changed_content_with_same_row_count(spark, warehouse):
    trip_a = trip(file="2015-02")
    trip_b = trip(file="2015-02", fare_amount=11.0)
    warehouse.raw_trips.append(
        raw_trips(
            spark, [trip(tip_amount=NAN), trip_a, trip_a, trip_b, trip(file="2015-03")]
        )
    )
    source = BundledFiles(
        make_published_trips(
            spark, [trip(tip_amount=None), trip_a, trip_b, trip_b, trip(file="2015-04")]
        )
    )

    actions = rows(merge_reissued_months(warehouse, source), "source_month", "action")
    assert actions == [
        (1, "unchanged"),
        (2, "replaced"),
        (3, "retained"),
        (4, "inserted"),
    ]
    files_before = list_parquet_files(warehouse.root)
    assert set(column(merge_reissued_months(warehouse, source), "action")) == {
        "unchanged",
        "retained",
    }
    assert list_parquet_files(warehouse.root) == files_before
