from itertools import count
from unittest import mock

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from meterhouse.errors import ConfigurationError, LoadError, MissingTableError
from meterhouse.plans.file_loads import (
    clean_passenger_list,
    load_file,
    load_zone_lookup,
)
from meterhouse.schemas import RAW_TRIPS_SCHEMA, TRIP_FILES_SCHEMA
from meterhouse.sources.csv_files import export_csv, scan_csv
from meterhouse.sources.jdbc import JdbcTable, export_table, scan_table
from meterhouse.sources.tables import scan_parquet
from meterhouse.summaries import create_small_df
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    list_parquet_files,
    raw_trips,
    rows,
    trip,
    write_file,
)


@pytest.mark.parametrize("row_count", [0, 6, 7])
def test_load_file_overwrites_data_and_schema_in_batches(
    spark, warehouse, tmp_path, row_count
):
    target = warehouse.table("raw", "month")
    target.replace(spark.range(3))
    path = write_file(
        tmp_path / "month.parquet", [trip(vendorid=i) for i in range(row_count)]
    )

    loaded_df = load_file(str(path), target, batch_rows=3)
    assert loaded_df.columns == TRIP_FILES_SCHEMA.names
    assert rows(loaded_df, "VendorID") == [(i,) for i in range(row_count)]
    assert all(
        pq.read_metadata(part_file).num_rows <= 3
        for part_file in list_parquet_files(target.path)
    )


def test_load_zone_lookup_handles_bom_and_crlf_and_is_idempotent(warehouse, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_bytes(
        '\ufeffLocationID,Borough,Zone,service_zone\r\n1,Øvre," A, ""B"" ",N/A\r\n\r\nx,NA\r\n'.encode()
    )
    load_zone_lookup(warehouse, str(path))
    assert rows(load_zone_lookup(warehouse, str(path))) == [
        (1, "Øvre", ' A, "B" ', None),
        (None, None, None, None),
    ]


def test_clean_passenger_list_is_idempotent(spark, tmp_path):
    source = tmp_path / "passengers.csv"
    target = str(tmp_path / "clean")
    # Synthetic passenger data.
    source.write_text(
        'Survived,Name,Pclass,Age,SibSp,Parch,Fare\n1,"Vex, ""Jo"" \\",1,,0,0,0\n0,"two\nlines",3,30,,1,7.25\n'
    )
    cleaned_rows = rows(clean_passenger_list(spark, str(source), target))
    assert cleaned_rows == [(30.0, 0.0, 0, 1, 0, 1), (30.0, 7.25, 1, 3, 0, 0)]
    assert rows(clean_passenger_list(spark, target, target)) == cleaned_rows


def test_preserves_integers_written_as_floats_by_pandas(spark, tmp_path):
    # Synthetic passenger data.
    int_columns = {
        "Parch": [0, 2, None, 0],
        "Pclass": 1,
        "SibSp": [1, None, 3, 2.5],
        "Survived": [1, 0, None, 0],
    }
    pd.DataFrame({"Age": 30.0, "Fare": 7.0, **int_columns}).to_csv(
        tmp_path / "list.csv", index=False
    )
    cleaned_df = clean_passenger_list(
        spark, str(tmp_path / "list.csv"), str(tmp_path / "clean")
    )
    assert rows(cleaned_df, "Parch", "SibSp", "Survived") == [
        (0, 1, 1),
        (0, 2, 0),
        (0, 3, 0),
        (2, 2, 0),
    ]


@pytest.mark.parametrize(
    ("name", "is_split"), [('"Vex, ""Jo"""', True), ('"two\nlines"', False)]
)
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, name, is_split
):
    (tmp_path / "list.csv").write_text(
        "name,note\n" + f"plain,{'x' * 1000}\n" * 9000 + f"{name},last\n"
    )
    df = scan_csv(spark, str(tmp_path / "list.csv"))
    assert (df.rdd.getNumPartitions() > 1, df.count()) == (is_split, 9001)


def test_scan_parquet_reads_all_or_selected_columns(spark, tmp_path):
    path = str(write_file(tmp_path / "month.parquet", [trip()]))
    assert scan_parquet(spark, path).columns == TRIP_FILES_SCHEMA.names
    assert rows(scan_parquet(spark, path, ["total_amount", "VendorID"])) == [(12.5, 1)]


def test_csv_export_round_trips_extreme_values_and_all_null_rows(spark, tmp_path):
    data = [(2**63 - 1, value) for value in (NAN, INF, -INF, 5e-324, 0.1 + 0.2)] + [
        (None, None)
    ]
    exported_df = export_csv(
        create_small_df(spark, data, "key bigint, amount double"), str(tmp_path / "out")
    )
    assert_same_rows(rows(exported_df), data)
    assert (
        scan_csv(spark, str(tmp_path / "out"), infer_types=True).dtypes
        == exported_df.dtypes
    )


def test_missing_csv_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="zones.csv"):
        scan_csv(spark, str(tmp_path / "zones.csv"))


def simulate_duplicate_writes(num_writes):
    """Patch the first `num_writes` JDBC writes to run twice, simulating a task retried after it commits."""
    original_jdbc = DataFrameWriter.jdbc
    call_counter = count()

    def write_with_duplicates(writer, *args, **kwargs):
        for _ in range(2 if next(call_counter) < num_writes else 1):
            original_jdbc(writer, *args, **kwargs)

    return mock.patch.object(DataFrameWriter, "jdbc", write_with_duplicates)


class TestDatabaseExport:
    """JDBC export tests that use embedded Derby in the test JVM, so no database server is started."""

    @pytest.fixture
    def target(self, spark, tmp_path):
        return JdbcTable.embedded(spark, str(tmp_path / "database"), "raw", "trips")

    def test_out_of_range_value_raises_and_leaves_table_unchanged(self, spark, target):
        export_table(raw_trips(spark, [trip(vendorid=7)]), target)
        with pytest.raises(LoadError, match="raw.trips is unchanged.*range"):
            export_table(raw_trips(spark, [trip(), trip(tip_amount=INF)]), target)
        assert rows(scan_table(spark, target, RAW_TRIPS_SCHEMA), "vendorid") == [(7,)]

    def test_export_recovers_from_duplicate_task_commit(self, spark, target):
        with simulate_duplicate_writes(1):
            export_table(raw_trips(spark, [trip()]), target)
        assert rows(scan_table(spark, target, RAW_TRIPS_SCHEMA), "vendorid") == [(1,)]

    def test_persistent_duplicate_writes_raise_and_leave_table_unchanged(
        self, spark, target
    ):
        export_table(raw_trips(spark, [trip(vendorid=7)]), target)
        with simulate_duplicate_writes(99), pytest.raises(LoadError, match="unchanged"):
            export_table(raw_trips(spark, [trip()]), target)
        assert rows(scan_table(spark, target, RAW_TRIPS_SCHEMA), "vendorid") == [(7,)]

    def test_reads_connection_settings_from_spark_conf(self):
        mock_spark = mock.Mock()
        # Dummy URL and password.
        mock_spark.conf.getAll = {
            "spark.meterhouse.jdbc.url": "jdbc:none",
            "spark.meterhouse.jdbc.password": "hidden",
        }
        table = JdbcTable.from_settings(mock_spark, "raw", "trips")
        assert (table.url, table.properties) == (
            "jdbc:none",
            {"password": "hidden"},
        ) and "hidden" not in repr(table)

    def test_rejects_missing_url_or_unsafe_identifier(self, spark):
        with pytest.raises(ConfigurationError, match="spark.meterhouse.jdbc.url"):
            JdbcTable.from_settings(spark, "raw", "trips")
        with pytest.raises(ConfigurationError, match="plain SQL name"):
            JdbcTable("jdbc:none", "raw", "trips; --")
