"""Tests for table maintenance jobs: compaction and zone history versioning."""

from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from meterhouse.errors import LoadError
from meterhouse.operators.cleaning import rename_route_columns
from meterhouse.plans.compaction import compact_months
from meterhouse.plans.fact_rules import enforce_fact_rules
from meterhouse.plans.zone_history import (
    add_zone_versions,
    join_zones_as_of_pickup,
    zones_as_of,
)
from meterhouse.schemas import ZONE_VERSIONS_SCHEMA
from meterhouse.streaming.arrivals import read_file_stream
from meterhouse.streaming.loads import RawIngestion
from tests.support import (
    Stopped,
    column,
    list_parquet_files,
    make_df,
    make_published_trips,
    raw_trips,
    rows,
    stop_before_rename,
    trip,
    write_file,
)


def test_compacts_only_fragmented_partitions_into_evenly_sized_files(spark, warehouse):
    table = warehouse.raw_trips
    table.append(
        raw_trips(spark, [trip()] * 10 + [trip(file="2015-02")]).repartition(5)
    )
    rows_before = rows(table.read())
    february_files = list_parquet_files(f"{table.path}/source_year=2015/source_month=2")

    assert rows(compact_months(table, file_rows=4)) == [
        (2015, 1, True, 5, 3),
        (2015, 2, False, 1, 1),
    ]
    assert rows(table.read()) == rows_before
    assert sorted(
        pq.read_metadata(path).num_rows
        for path in list_parquet_files(table.path) - february_files
    ) == [3, 3, 4]
    files_before = list_parquet_files(warehouse.root)
    assert column(compact_months(table, file_rows=4), "compacted") == [False, False]
    assert list_parquet_files(warehouse.root) == files_before


def test_stream_keeps_appending_after_interrupted_compaction(
    spark, warehouse, tmp_path
):
    def write_and_ingest(vendor_id):
        write_file(
            tmp_path / "inbox" / f"{vendor_id}.parquet", [trip(vendorid=vendor_id)]
        )
        RawIngestion(warehouse).catch_up(
            read_file_stream(spark, str(tmp_path / "inbox"))
        )

    write_and_ingest(1)
    write_and_ingest(2)
    with stop_before_rename(0, within="raw/trips/source_year"), pytest.raises(Stopped):
        compact_months(warehouse.raw_trips)
    assert column(warehouse.raw_trips.read(), "vendorid") == [1, 2]
    write_and_ingest(3)
    assert column(warehouse.raw_trips.read(), "vendorid") == [1, 2, 3]
    assert len(list_parquet_files(warehouse.raw_trips.path)) == 2


def test_as_of_join_uses_zone_version_valid_at_pickup(spark, warehouse):
    def make_version(month, *zones):
        records = [
            {"locationid": key, "_zone": name, "valid_from": datetime(2015, month, 1)}
            for key, name in zones
        ]
        return make_df(spark, records, ZONE_VERSIONS_SCHEMA)

    march_df = make_version(3, (1, "New Pier"))
    january_df = make_version(1, (1, "Pier"), (1, "Quay"), (2, "Mill"), (2, "Mill"))
    assert add_zone_versions(warehouse, march_df) == ["2015-03-01 00:00:00"]
    assert add_zone_versions(warehouse, january_df.union(march_df)) == [
        "2015-01-01 00:00:00"
    ]
    assert add_zone_versions(warehouse, january_df) == []
    with pytest.raises(LoadError, match="differs"):
        add_zone_versions(warehouse, make_version(3, (1, "Other Pier")))

    history_df = warehouse.zone_history.read()
    pickup_times = [
        None,
        "2014-12-31 23:59:59",
        "2015-01-01 00:00",
        "2015-02-28 23:59:59.999999",
        "2015-03-01 00:00",
    ]
    trips_df = rename_route_columns(
        make_published_trips(
            spark, [trip(ts, vendorid=i) for i, ts in enumerate(pickup_times)]
        )
    )
    assert rows(
        join_zones_as_of_pickup(trips_df, history_df),
        "vendorid",
        "pickup_zone",
        "dropoff_zone",
    ) == [
        (0, None, None),
        (1, None, None),
        (2, "Pier", "Mill"),
        (3, "Pier", "Mill"),
        (4, "New Pier", None),
    ]
    assert (
        column(zones_as_of(history_df, "2030-01-01"), "_zone") == ["New Pier"]
        and history_df.count() == 5
    )
