"""The command line: one subcommand per job, each printing the job's report."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.analytics.demand import DAILY_ZONE_MART, build_daily_zone_mart
from meterhouse.catalog import register_stored_tables
from meterhouse.errors import MeterhouseError, MissingTableError
from meterhouse.functions.validity import TripLimits
from meterhouse.operators.cleaning import filter_valid_trips
from meterhouse.operators.dimensional import PICKUP_LOCATION
from meterhouse.operators.periods import to_published_trips
from meterhouse.periods import ALL_MONTHS, Period, period_range
from meterhouse.plans import (
    compaction,
    exports,
    fact_rules,
    file_loads,
    ingestion,
    models,
    star_schema,
    zone_history,
)
from meterhouse.plans.database_star import DatabaseStar
from meterhouse.quality.audits import EXPECTED_YEARS, count_rows, monthly_inventory
from meterhouse.quality.reconciliation import reconcile_raw_with_fact
from meterhouse.quality.rejections import quarantine_invalid_trips
from meterhouse.queries import all_queries
from meterhouse.session import build_session
from meterhouse.sources.csv_files import scan_zone_lookup
from meterhouse.sources.jdbc import JdbcTable, Transfer
from meterhouse.sources.monthly_files import MonthlyFiles
from meterhouse.sources.parquet_files import scan_source_file
from meterhouse.sources.tables import Table
from meterhouse.streaming import demand, loads
from meterhouse.streaming.arrivals import read_file_stream
from meterhouse.streaming.jobs import StreamStorage
from meterhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

_STREAM_JOBS = {
    job.name: job
    for job in (
        loads.RawIngestion,
        loads.StarSchemaLoad,
        loads.RawAudit,
        loads.ZoneEnrichment,
        loads.TripDeduplication,
        demand.HourlyZoneDemand,
        demand.ZoneBusySpells,
        demand.WatermarkedDemand,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the job refuses its input, or a strict check fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    try:
        result = args.run(args)
        if args.output:
            saved = Table(result.sparkSession, args.output)
            saved.replace(result)
            result = saved.read()
    except MeterhouseError as error:
        log.error("%s", error)
        return 1
    result.show(args.rows, truncate=False)
    if (
        args.strict
        and "passed" in result.columns
        and not result.filter("NOT passed").isEmpty()
    ):
        log.error("some checks did not pass")
        return 1
    return 0


def _inspect(args: Namespace) -> DataFrame:
    """Try the monthly files, and say which are missing or unreadable."""
    return ingestion.inspect_months(
        build_session(), args.template, _parse_periods(args)
    )


def _ingest(args: Namespace) -> DataFrame:
    """Load the monthly files into the raw table, skipping finished months."""
    return ingestion.ingest_months(
        _build_warehouse(args),
        args.template,
        args.first_year,
        args.end_year,
        args.months,
    )


def _merge(args: Namespace) -> DataFrame:
    """Replace the raw months whose files now have other contents."""
    warehouse = _build_warehouse(args)
    return ingestion.merge_reissued_months(
        warehouse, MonthlyFiles(warehouse.spark, args.template, _parse_periods(args))
    )


def _append(args: Namespace) -> DataFrame:
    """Append one file to the raw table, unconditionally."""
    warehouse = _build_warehouse(args)
    ingestion.append_month(warehouse, args.file, args.period)
    return monthly_inventory(warehouse.raw_trips.read())


def _compact(args: Namespace) -> DataFrame:
    """Rewrite the raw months that are scattered over more files than they need."""
    return compaction.compact_months(_build_warehouse(args).raw_trips, args.file_rows)


def _star(args: Namespace) -> DataFrame:
    """Create the star schema, or add the raw months that it lacks."""
    return star_schema.load_star_schema(
        _build_warehouse(args),
        limits=_build_trip_limits(args),
        years=_parse_years(args),
    ).fact_audit


def _rebuild(args: Namespace) -> DataFrame:
    """Reprocess chosen months of the fact table."""
    return star_schema.rebuild_fact_months(
        _build_warehouse(args), args.periods, limits=_build_trip_limits(args)
    )


def _repair(args: Namespace) -> DataFrame:
    """Rebuild the fact months whose row counts disagree with the raw table."""
    return star_schema.repair_fact_months(
        _build_warehouse(args), limits=_build_trip_limits(args)
    )


def _enforce_rules(args: Namespace) -> DataFrame:
    """Quarantine the fact's invalid trips and clear its dangling keys, without the raw table."""
    return fact_rules.enforce_fact_rules(
        _build_warehouse(args), _build_trip_limits(args)
    )


def _backfill(args: Namespace) -> DataFrame:
    """Ingest the monthly files, then load the star schema."""
    return star_schema.backfill(
        _build_warehouse(args),
        args.template,
        args.first_year,
        args.end_year,
        args.months,
        _build_trip_limits(args),
        _parse_years(args),
    )


def _reconcile(args: Namespace) -> DataFrame:
    """Compare each raw month with the fact table."""
    warehouse = _build_warehouse(args)
    months = reconcile_raw_with_fact(
        warehouse.raw_trips.read(),
        warehouse.fact_trips.read(),
        _build_trip_limits(args),
    )
    return months.orderBy("source_year", "source_month")


def _quarantine(args: Namespace) -> DataFrame:
    """Store the accepted and the rejected raw trips apart."""
    warehouse = _build_warehouse(args)
    return count_rows(
        quarantine_invalid_trips(
            warehouse, warehouse.raw_trips.read(), _build_trip_limits(args)
        )._asdict()
    )


def _models(args: Namespace) -> DataFrame:
    """Build and test the bronze, silver and gold models."""
    warehouse = _build_warehouse(args)
    trips = warehouse.raw_trips.read()
    zones = warehouse.raw_zones.read()
    built = models.build_layered_models(warehouse, trips, zones)
    build_daily_zone_mart(
        warehouse,
        filter_valid_trips(to_published_trips(trips), _build_trip_limits(args)),
        zones,
    )
    models.describe_models(warehouse, [*models.TRIP_MODELS, DAILY_ZONE_MART])
    return built.test_results


def _load_file(args: Namespace) -> DataFrame:
    """Replace a table of the raw layer by one Parquet file with all its columns."""
    load = (
        file_loads.load_file_with_warehouse_names
        if args.warehouse_names
        else file_loads.load_file
    )
    return count_rows(
        {args.table: load(args.file, _build_warehouse(args).table("raw", args.table))}
    )


def _load_zones(args: Namespace) -> DataFrame:
    """Replace the raw zones table by the lookup's CSV file."""
    return count_rows(
        {"zones": file_loads.load_zone_lookup(_build_warehouse(args), args.file)}
    )


def _add_zone_edition(args: Namespace) -> DataFrame:
    """Add the lookup's CSV file to the zone history, as the edition that applies from a given time."""
    warehouse = _build_warehouse(args)
    edition = scan_zone_lookup(warehouse.spark, args.file).withColumn(
        "valid_from", F.lit(args.valid_from)
    )
    zone_history.add_zone_versions(warehouse, edition)
    return (
        warehouse.zone_history.read()
        .groupBy("valid_from")
        .count()
        .orderBy("valid_from")
    )


def _zones_as_of(args: Namespace) -> DataFrame:
    """Show the zone lookup as it was at a given time."""
    return zone_history.zones_as_of(
        _build_warehouse(args).zone_history.read(), args.time
    ).orderBy("locationid")


def _clean_passengers(args: Namespace) -> DataFrame:
    """Turn a passenger list into a CSV of median-filled features."""
    cleaned = file_loads.clean_passenger_list(
        build_session(), args.file, args.target, args.multiline
    )
    return count_rows({args.target: cleaned})


def _export_csv(args: Namespace) -> DataFrame:
    """Export the fact table, with pickup zone names, as a folder of CSV files."""
    warehouse = _build_warehouse(args)
    tables = (
        warehouse.fact_trips.read(),
        warehouse.dimensions.read()[PICKUP_LOCATION],
        warehouse.raw_zones.read(),
    )
    return count_rows({args.target: exports.export_trips_csv(*tables, args.target)})


def _export_database(args: Namespace) -> DataFrame:
    """Replace a table of the database at spark.meterhouse.jdbc.url by a stored table or a Parquet file."""
    warehouse = _build_warehouse(args)
    target = JdbcTable.from_settings(warehouse.spark, args.schema, args.table)
    if args.file:
        rows = scan_source_file(warehouse.spark, args.file)
    else:
        register_stored_tables(warehouse)
        if not warehouse.spark.catalog.tableExists(args.catalog_prefix + args.source):
            raise MissingTableError(
                f"the warehouse has no table {args.source}; load it first"
            )
        rows = warehouse.spark.table(args.catalog_prefix + args.source)
    return count_rows(
        {
            str(target): exports.export_to_database(
                rows, target, _build_transfer_options(args)
            )
        }
    )


def _database_star(args: Namespace) -> DataFrame:
    """Create or update a star schema in the database at spark.meterhouse.jdbc.url, from its raw table."""
    spark = build_session()
    star = DatabaseStar(
        spark,
        JdbcTable.from_settings(spark, args.star_schema, "fact_trips"),
        _build_transfer_options(args),
    )
    return star.load(
        JdbcTable.from_settings(spark, args.schema, args.table),
        _build_trip_limits(args),
        _parse_years(args),
    )


def _stream(args: Namespace) -> DataFrame:
    """Run a streaming job over the files that arrive in a folder."""
    storage = StreamStorage(args.partition_days, args.kept_editions)
    job = _STREAM_JOBS[args.job](
        _build_warehouse(args), _build_trip_limits(args), storage
    )
    arrivals = read_file_stream(job.warehouse.spark, args.folder, args.files_per_batch)
    job.start(arrivals, args.interval).awaitTermination()
    return count_rows({job.table.path: job.table.read()})


def _sql(args: Namespace) -> DataFrame:
    """Run Spark SQL over the warehouse, as in SELECT count(*) FROM clean.fact_trips."""
    warehouse = _build_warehouse(args)
    register_stored_tables(warehouse)
    return warehouse.spark.sql(args.statement)


def _query(args: Namespace) -> DataFrame:
    """Run a ready-made query over a snapshot."""
    return all_queries()[args.name](build_session(), args.snapshot)


def _build_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.catalog_prefix)


def _parse_periods(args: Namespace) -> list[Period]:
    return period_range(args.first_year, args.end_year, args.months)


def _parse_years(args: Namespace) -> range:
    first, last = args.expected_years
    return range(first, last + 1)


def _build_trip_limits(args: Namespace) -> TripLimits:
    return TripLimits(
        **{limit.name: getattr(args, limit.name) for limit in fields(TripLimits)}
    )


def _build_transfer_options(args: Namespace) -> Transfer:
    return Transfer(args.batch_size, args.connections, args.read_ranges)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterhouse", description="A taxi-trip warehouse on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], DataFrame], *groups: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=groups
        )
        added.add_argument(
            "--rows", type=int, default=50, help="how many rows of the result to print"
        )
        added.add_argument(
            "--output",
            help="also store the whole result, replacing the Parquet table at this path",
        )
        added.set_defaults(run=run, strict=False)
        return added

    warehouse, files, limits, years, strict, database = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    strict.add_argument(
        "--strict",
        action="store_true",
        help="exit with 1 if a reported check did not pass",
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    warehouse.add_argument(
        "--catalog-prefix", default="", help="put before the layers' database names"
    )
    files.add_argument(
        "template",
        help="path of a monthly file, such as in/trips_{year}-{month:02d}.parquet",
    )
    files.add_argument("--first-year", type=int, default=ingestion.FIRST_YEAR)
    files.add_argument(
        "--end-year",
        type=int,
        default=ingestion.END_YEAR,
        help="the first year that is left out",
    )
    files.add_argument(
        "--months",
        type=int,
        nargs="+",
        choices=ALL_MONTHS,
        default=ALL_MONTHS,
        metavar="MONTH",
    )
    for limit in fields(TripLimits):
        limits.add_argument(
            f"--{limit.name.replace('_', '-')}",
            type=float,
            default=limit.default,
            metavar="LIMIT",
        )
    expected_years = EXPECTED_YEARS[0], EXPECTED_YEARS[-1]
    years.add_argument(
        "--expected-years",
        type=int,
        nargs=2,
        default=expected_years,
        metavar=("FIRST", "LAST"),
    )
    database.add_argument("schema")
    database.add_argument("table")
    database.add_argument("--batch-size", type=int, default=Transfer.batch_rows)
    database.add_argument(
        "--connections",
        type=int,
        default=Transfer.connections,
        help="how many tasks write at once",
    )
    database.add_argument(
        "--read-ranges",
        type=int,
        default=Transfer.read_ranges,
        help="how finely to split reads",
    )

    command(_inspect, files)
    command(_ingest, warehouse, files)
    command(_merge, warehouse, files)
    append = command(_append, warehouse)
    append.add_argument("file")
    append.add_argument("period", type=Period.parse, help="YYYY-MM")
    command(_compact, warehouse).add_argument(
        "--file-rows", type=int, default=compaction.TARGET_FILE_ROWS
    )
    command(_star, warehouse, limits, years)
    command(_rebuild, warehouse, limits).add_argument(
        "periods", type=Period.parse, nargs="+", help="YYYY-MM"
    )
    command(_repair, warehouse, limits)
    command(_enforce_rules, warehouse, limits)
    command(_backfill, warehouse, files, limits, years)
    command(_reconcile, warehouse, limits)
    command(_quarantine, warehouse, limits)
    command(_models, warehouse, limits, strict)
    load_file = command(_load_file, warehouse)
    load_file.add_argument("file")
    load_file.add_argument("--table", default="latest_month")
    load_file.add_argument(
        "--warehouse-names",
        action="store_true",
        help="rename VendorID to vendor_id and so on",
    )
    command(_load_zones, warehouse).add_argument("file")
    add_zone_edition = command(_add_zone_edition, warehouse)
    add_zone_edition.add_argument("file")
    add_zone_edition.add_argument(
        "valid_from", help='a wall-clock time, such as "2016-03-01 00:00"'
    )
    command(_zones_as_of, warehouse).add_argument("time")
    clean_passengers = command(_clean_passengers)
    clean_passengers.add_argument("file")
    clean_passengers.add_argument("target")
    clean_passengers.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        help="whether fields hold line breaks, if known",
    )
    command(_export_csv, warehouse).add_argument("target")
    exported = command(
        _export_database, warehouse, database
    ).add_mutually_exclusive_group()
    exported.add_argument(
        "--source",
        default="raw.trips",
        help="the stored table to export, as layer.table",
    )
    exported.add_argument(
        "--file", help="export this Parquet file instead, with all its columns"
    )
    command(_database_star, database, limits, years).add_argument(
        "--star-schema", default="clean"
    )
    stream = command(_stream, warehouse, limits)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument("folder")
    stream.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "1 minute"',
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--partition-days", type=int, default=StreamStorage.partition_days
    )
    stream.add_argument(
        "--kept-editions", type=int, default=StreamStorage.kept_editions
    )
    command(_sql, warehouse).add_argument("statement")
    query = command(_query, strict)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("snapshot", help="a folder with one Parquet table per name")
    return parser
