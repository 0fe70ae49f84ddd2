import pytest
from pyspark.sql.types import ByteType, FloatType

from meterhouse import Period
from meterhouse.errors import LayoutError
from meterhouse.operators.columns import (
    cast_columns,
    conform_to_schema,
    downcast_floats,
    normalize_column_names,
    rename_columns,
    union_with_schema_merge,
)
from meterhouse.operators.periods import (
    add_source_period,
    filter_periods,
    to_published_trips,
    to_raw_trips,
)
from meterhouse.operators.staging import stage_zones
from meterhouse.quality.profiling import compare_schemas, profile_table
from meterhouse.schemas import PERIOD_COLUMNS, build_schema
from meterhouse.summaries import create_small_df
from tests.support import NAN, make_published_trips, raw_trips, rows, trip


def test_normalizes_and_renames_columns(spark):
    df = create_small_df(spark, [], "`VendorID` int, ` Trip Distance ` double")
    assert rename_columns(normalize_column_names(df)).columns == [
        "vendor_id",
        "trip_distance",
    ]


def test_rejects_column_names_that_collide_after_normalization(spark):
    df = create_small_df(spark, [], "`airport fee` double, `Airport_fee` double")
    with pytest.raises(LayoutError, match="airport_fee"):
        normalize_column_names(df)
    with pytest.raises(LayoutError, match="airport_fee"):
        union_with_schema_merge([df])


def test_casts_skip_missing_columns_and_return_null_for_overflow_and_nan(spark):
    df = create_small_df(spark, [(127, 12.3), (128, NAN)], "code bigint, fare double")
    downcast_df = downcast_floats(
        cast_columns(df, {"code": ByteType(), "absent": ByteType()})
    )
    assert downcast_df.dtypes == [("code", "tinyint"), ("fare", "float")]
    assert rows(downcast_df) == [(127, 12.300000190734863), (None, None)]


def test_conform_to_schema_reports_missing_columns(spark):
    with pytest.raises(LayoutError, match="missing columns: tip"):
        conform_to_schema(
            create_small_df(spark, [], "Fare double"),
            build_schema(fare=FloatType(), tip=FloatType()),
        )


def test_union_merges_schemas_by_name_in_either_order(spark):
    old_df = create_small_df(
        spark, [(1, 2.5, "Y")], "Vendor bigint, riders double, flag string"
    )
    new_df = create_small_df(
        spark, [(3, 2, 0.75)], "riders bigint, vendor int, `New Fee` double"
    )
    for dfs in ([old_df, new_df], [new_df, old_df]):
        union_df = union_with_schema_merge(dfs).select(
            "vendor", "riders", "flag", "new_fee"
        )
        assert [dtype for _, dtype in union_df.dtypes] == [
            "bigint",
            "float",
            "string",
            "float",
        ]
        assert rows(union_df) == [(1, 2.5, "Y", None), (2, 3.0, None, 0.75)]


def test_union_rejects_incompatible_column_types(spark):
    with pytest.raises(LayoutError, match="cannot be combined"):
        union_with_schema_merge(
            [
                create_small_df(spark, [], "flag string"),
                create_small_df(spark, [], "flag int"),
            ]
        )


def test_drops_rows_without_valid_period_in_file_name(spark):
    file_names = [
        "trips_2016-02.parquet",
        "trips_2016-13.parquet",
        "trips_12016-021.parquet",
        "trips.parquet",
        None,
    ]
    trips = make_published_trips(spark, [trip(file_name=name) for name in file_names])
    assert (
        rows(add_source_period(trips), *PERIOD_COLUMNS)
        == [(2016, 2)] + [(None, None)] * 4
    )
    assert rows(to_raw_trips(trips), *PERIOD_COLUMNS) == [(2016, 2)]


def test_period_filter_matches_exact_year_month_pairs(spark):
    trips = raw_trips(
        spark,
        [trip(file=period) for period in ("2015-01", "2015-02", "2016-01", "2016-02")],
    )
    assert rows(
        filter_periods(trips, [Period(2016, 1), Period(2015, 2)]), *PERIOD_COLUMNS
    ) == [(2015, 2), (2016, 1)]
    assert rows(filter_periods(trips, [])) == []


def test_converts_raw_trips_to_published_schema(spark):
    published_df = to_published_trips(
        raw_trips(spark, [trip(file="2016-03", pulocationid=7.5)])
    )
    assert rows(published_df, "file_name", "pulocationid") == [
        ("trips_2016-03.parquet", 8)
    ]


@pytest.mark.parametrize("name_column", ["Zone", "_zone"])
def test_stage_zones_accepts_either_zone_column_name(spark, name_column):
    schema = (
        f"LocationID int, Borough string, {name_column} string, service_zone string"
    )
    staged_df = stage_zones(
        create_small_df(spark, [(1, "North", "Pier", None)], schema)
    )
    assert rows(staged_df, "location_id", "zone_name") == [(1, "Pier")]


def test_profiles_empty_table_with_special_characters_in_column_names(spark):
    assert rows(
        profile_table(create_small_df(spark, [], "`a.b` double, `it``s` string"))
    ) == [
        ("a.b", 1, "double", 0, 0, 0),
        ("it`s", 2, "string", 0, 0, 0),
    ]


def test_compare_schemas_reports_each_change_type(spark):
    old_df = create_small_df(
        spark,
        [(1, 1.0, 1.0, "Y")],
        "VendorID bigint, fee double, fare double, flag string",
    )
    new_df = create_small_df(
        spark,
        [(1, NAN, 1.0, 0), (1, 2.0, 1.0, 0)],
        "VendorID int, Fee double, fare double, x int",
    )
    assert rows(
        compare_schemas(old_df, new_df),
        "column_name",
        "change",
        "old_missing_share",
        "new_missing_share",
    ) == [
        ("fare", "unchanged", 0, 0),
        ("fee", "respelled", 0, 0.5),
        ("flag", "removed", 0, None),
        ("vendorid", "retyped", 0, 0),
        ("x", "added", None, 0),
    ]
