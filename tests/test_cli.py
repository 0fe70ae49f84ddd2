import pyarrow.parquet as pq
import pytest

from meterhouse.cli import main
from meterhouse.schemas import RAW_TRIPS_SCHEMA
from meterhouse.sources.jdbc import URL_SETTING, JdbcTable
from tests.support import trip, write_file


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.split("|")[1:-1]] for line in table_lines[1:]
        ]

    return run_command


def test_end_to_end_from_monthly_files_to_star_schema_queries(run, tmp_path):
    write_file(
        tmp_path / "2015-01.parquet",
        [trip(), trip(vendorid=2), trip(vendorid=2, trip_distance=60.0)],
    )
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Pier,\n2,North,Mill,\n"
    )
    warehouse_args = "--warehouse", tmp_path / "warehouse"

    run(
        "backfill",
        *warehouse_args,
        tmp_path / "{year}-{month:02d}.parquet",
        "--end-year",
        2016,
        "--max-distance",
        50
    )
    assert run("reconcile", *warehouse_args)[0][-1] == "short"
    run("rebuild", *warehouse_args, "2015-01")
    run("load-zones", *warehouse_args, tmp_path / "zones.csv")
    assert {passed for *_, passed in run("models", *warehouse_args)} == {"true"}
    assert run("export-csv", *warehouse_args, tmp_path / "export")[0][1] == "3"

    query = """SELECT vendor_name, sum(total_amount) FROM clean.fact_trips JOIN clean.dim_vendor USING (vendor_key)
                 GROUP BY ALL ORDER BY ALL"""
    assert run("sql", *warehouse_args, query) == [
        ["Creative Mobile Technologies", "12.5"],
        ["VeriFone Inc", "25.0"],
    ]
    assert run(
        "sql", *warehouse_args, "SELECT zone_name, trips FROM gold.daily_zone_trips"
    ) == [["Pier", "3"]]

    run("add-zone-edition", *warehouse_args, tmp_path / "zones.csv", "2015-01-01 00:00")
    assert [zone[2] for zone in run("zones-as-of", *warehouse_args, "2016-01-01")] == [
        "Pier",
        "Mill",
    ]
    run("enforce-rules", *warehouse_args, "--max-distance", 50)
    assert run(
        "sql", *warehouse_args, "SELECT trip_distance FROM clean.quarantined_facts"
    ) == [["60.0"]]


def test_loads_single_file(run, tmp_path):
    path = write_file(tmp_path / "month.parquet", [trip()] * 3)
    assert run("load-file", "--warehouse", tmp_path / "warehouse", path) == [
        ["latest_month", "3"]
    ]


def test_builtin_query_runs_on_snapshot_and_writes_full_result(run, data_dir, tmp_path):
    assert (
        len(
            run(
                "query",
                "check_inventory",
                data_dir,
                "--rows",
                2,
                "--output",
                tmp_path / "checks",
            )
        )
        == 2
    )
    assert pq.read_table(tmp_path / "checks").num_rows == 6


@pytest.mark.parametrize(("period", "status"), [("2015-01", 0), ("2014-12", 1)])
def test_strict_mode_exit_code_reflects_check_results(spark, tmp_path, period, status):
    write_file(tmp_path / "trip_files.parquet", [trip(file=period)])
    write_file(tmp_path / "raw_trips.parquet", [trip()], RAW_TRIPS_SCHEMA)
    assert main(["query", "check_inventory", str(tmp_path), "--strict"]) == status


def test_missing_table_exits_with_error_message(spark, tmp_path, caplog):
    assert main(["star", "--warehouse", str(tmp_path)]) == 1
    assert "there is no table" in caplog.text


def test_raw_layer_commands(run, spark, tmp_path):
    path = write_file(
        tmp_path / "in" / "2015-01.parquet", [trip(), trip(fare_amount=0)]
    )
    warehouse_args = "--warehouse", tmp_path / "warehouse"
    source_args = (
        tmp_path / "in" / "{year}-{month:02d}.parquet",
        "--end-year",
        2016,
        "--months",
        1,
        2,
    )

    assert [month[2] for month in run("inspect", *source_args)] == ["read", "missing"]
    assert [month[2] for month in run("ingest", *warehouse_args, *source_args)] == [
        "fresh",
        "missing",
    ]
    assert run("append", *warehouse_args, path, "2015-01") == [["2015", "1", "4", "4"]]
    assert run("compact", *warehouse_args) == [["2015", "1", "true", "2", "1"]]
    assert run("merge", *warehouse_args, *source_args) == [["2015", "1", "replaced"]]
    assert run("quarantine", *warehouse_args) == [
        ["accepted", "1"],
        ["quarantined", "1"],
    ]
    assert run("stream", *warehouse_args, "deduplication", path.parent)[0][1] == "2"

    spark.conf.set(
        URL_SETTING,
        JdbcTable.embedded(spark, str(tmp_path / "database"), "raw", "trips").url,
    )
    try:
        assert run("export-database", *warehouse_args, "raw", "trips") == [
            ["raw.trips", "2"]
        ]
        assert run(
            "export-database", *warehouse_args, "raw", "whole", "--file", path
        ) == [["raw.whole", "2"]]
        assert run(
            "export-database",
            *warehouse_args,
            "a",
            "b",
            "--source",
            "silver.distinct_trips"
        ) == [["a.b", "2"]]
        assert run("database-star", "raw", "trips")[0][-1] == "10.0"
    finally:
        spark.conf.unset(URL_SETTING)
