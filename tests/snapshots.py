"""Build test snapshots with edge cases that are rare in real source data. All added rows are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterhouse.snapshot import DIMENSION_TABLES
from tests.support import INF, NAN, make_arrow_table, trip

TABLES = (
    "trip_files",
    "latest_trips",
    "raw_trips",
    "stored_fact",
    "raw_zones",
    "zone_csv",
    "zone_editions",
    "passenger_list",
    *DIMENSION_TABLES.values(),
)

_EDGE_CASE_TRIPS = [
    # DST transitions: New York skipped 02:00 to 03:00 on 8 March 2015 and repeated 01:00 to 02:00 on 1 November.
    trip("2015-03-08 02:30", 40, "2015-03"),
    trip("2015-03-08 01:50", 25, "2015-03"),
    trip("2015-11-01 01:30", 170, "2015-11"),
    trip("2015-01-31 23:50", 10),
    trip("2015-01-31 23:55", 180),
    trip("2015-02-01 00:00", 1),
    trip("2015-02-01 00:30", 180 + 1 / 60_000_000),
    trip("2015-02-01 00:30", 5),
    trip("2015-02-01 01:00:00.000001", 5),
    trip("1969-12-31 23:59:59.999999", 5),
    trip(None, vendorid=None, pulocationid=None, dolocationid=None, payment_type=None),
    trip(
        trip_distance=1.005,
        fare_amount=2.675,
        tip_amount=-1.005,
        tolls_amount=2.125,
        total_amount=0.125,
    ),
    trip(
        trip_distance=NAN,
        fare_amount=NAN,
        tip_amount=NAN,
        tolls_amount=NAN,
        total_amount=NAN,
    ),
    trip(tip_amount=99_999_999.996, tolls_amount=1e30, vendorid=-5, pulocationid=-1),
    *[
        trip(minutes=7 + micros / 60_000_000, pulocationid=901, dolocationid=902)
        for micros in range(40)
    ],
    *[
        trip(pulocationid=location, dolocationid=location)
        for location in range(901, 909)
    ],
]

_PUBLISHED_ONLY_TRIPS = [
    trip(vendorid=300, payment_type=2**40, pulocationid=2**33),
    trip(vendorid=2**40, passenger_count=2.5, ratecodeid=3e9),
    trip(
        file="2016-05",
        trip_distance=-INF,
        fare_amount=INF,
        total_amount=-INF,
        passenger_count=INF,
    ),
    trip(file="2016-06", tip_amount=INF, tolls_amount=-INF),
    trip(file="2019-07", trip_distance=1.005, total_amount=2.675, passenger_count=None),
    # Simulate data skew: repeat one trip and its reversal until they make up a third of the table.
    *[
        trip("2016-03-03 08:00", file=f"2016-{month:02d}")
        for month in (3, 4, 6)
        for _ in range(250)
    ],
    *[
        trip("2016-03-03 08:00", file=f"2016-{month:02d}", total_amount=-12.5)
        for month in (3, 5)
        for _ in range(400)
    ],
]

_RAW_ONLY_TRIPS = [
    trip(
        file="2018-10",
        payment_type=NAN,
        pulocationid=3e9,
        dolocationid=2.5,
        passenger_count=3.5,
    ),
    trip(
        file="2019-03",
        payment_type=1.5,
        pulocationid=NAN,
        dolocationid=1e30,
        ratecodeid=NAN,
    ),
    *[trip(file="2019-04")] * 700,
]

_EDGE_CASE_ZONE_NAMES = [
    "two\nlines",
    "two\r\nlines",
    "cut\rshort",
    '"quoted"',
    "",
    " ",
    "ends in \\",
    '#1, \\"N/A\\"',
]

_EDGE_CASE_ZONE_LINES = [
    "   \t ",
    '"LocationID","Borough","Zone","service_zone"',
    "901,North",
    "902,North,Pier,Core Area,surplus,fields",
    '903,"NA"," NA ","N/A"',
    '"904",North,"ends in \\",x',
    "1.5,North,Fraction,",
    "#905,North,Hash,",
    ",,,",
    "99999999999999999999,North,Huge,",
]


def write_edge_case_snapshot(source_dir: Path, target_dir: Path) -> str:
    """Copy a snapshot, appending edge-case rows to its tables."""
    locations = range(901, 901 + len(_EDGE_CASE_ZONE_NAMES))
    extra_rows = {
        "trip_files": _EDGE_CASE_TRIPS + _PUBLISHED_ONLY_TRIPS,
        "latest_trips": [
            *_EDGE_CASE_TRIPS,
            trip(vendorid=300, store_and_fwd_flag="", airport_fee=NAN),
        ],
        "raw_trips": _EDGE_CASE_TRIPS + _RAW_ONLY_TRIPS,
        "stored_fact": [
            record
            | {
                "trip_key": 2**60 + i,
                "pickup_key": 901 + i,
                "source_year": 2018,
                "source_month": 2,
            }
            for i, record in enumerate(_EDGE_CASE_TRIPS)
        ],
        "stored_pickup_dim": [
            {"pickup_key": location, "location_id": location} for location in locations
        ],
        "stored_vendor_dim": [{"vendor_key": 20, "vendor_id": 20}],
        "raw_zones": [
            {"locationid": location, "_zone": name}
            for location, name in zip(locations, _EDGE_CASE_ZONE_NAMES)
        ],
        "zone_csv": [
            {"line_no": 10_000 + i, "line_text": line}
            for i, line in enumerate(_EDGE_CASE_ZONE_LINES)
        ],
        "passenger_list": [
            {
                "passengerid": 10**9 + i,
                "passengername": name,
                "age": NAN,
                "fare": 0.0,
                "ticket": name,
            }
            for i, name in enumerate(_EDGE_CASE_ZONE_NAMES)
        ],
    }
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        extended = pa.concat_tables(
            [table, make_arrow_table(extra_rows.get(name, []), table.schema)]
        )
        pq.write_table(extended, target_dir / f"{name}.parquet")
    return str(target_dir)


def write_empty_snapshot(source_dir: Path, target_dir: Path) -> str:
    """Write empty tables with the same schemas as the source snapshot."""
    for name in TABLES:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
