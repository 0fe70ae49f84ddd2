"""Queries that run each streaming job until it has processed the whole snapshot in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.dimensional import resolve_dimension_keys
from meterhouse.snapshot import Sandbox
from meterhouse.streaming.arrivals import read_file_stream
from meterhouse.streaming.demand import (
    HourlyZoneDemand,
    WatermarkedDemand,
    ZoneBusySpells,
)
from meterhouse.streaming.jobs import StreamJob
from meterhouse.streaming.loads import (
    RawAudit,
    RawIngestion,
    StarSchemaLoad,
    TripDeduplication,
    ZoneEnrichment,
)


def stream_raw_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the published trips into an empty raw table, and return that table."""
    sandbox = Sandbox(spark, data_dir)
    return _run_stream_job(RawIngestion(sandbox.warehouse), sandbox, "trip_files")


def stream_star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw trips into an empty star schema; return the fact rows with dimension keys resolved to IDs."""
    sandbox = Sandbox(spark, data_dir)
    fact_df = _run_stream_job(StarSchemaLoad(sandbox.warehouse), sandbox, "raw_trips")
    return resolve_dimension_keys(
        fact_df, sandbox.warehouse.dimensions.read(), labels=False
    )


def stream_raw_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each file's quality report as trips arrive, and return the final report."""
    sandbox = Sandbox(spark, data_dir)
    return _run_stream_job(RawAudit(sandbox.warehouse), sandbox, "trip_files")


def stream_zone_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add zone names to incoming trips, quarantining those that fail validation; return the enriched trips."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_raw_zones()
    return _run_stream_job(ZoneEnrichment(sandbox.warehouse), sandbox, "trip_files")


def stream_deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream and return the distinct trips."""
    sandbox = Sandbox(spark, data_dir)
    return _run_stream_job(
        TripDeduplication(sandbox.warehouse), sandbox, "trip_files"
    ).drop("pickup_date", "first_day")


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each zone's hourly pickups and revenue, including late trips, and return the table."""
    sandbox = Sandbox(spark, data_dir)
    return _run_stream_job(
        HourlyZoneDemand(sandbox.warehouse), sandbox, "trip_files"
    ).drop("first_day")


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each zone's pickups, including late trips, and return the sessions."""
    sandbox = Sandbox(spark, data_dir)
    return _run_stream_job(
        ZoneBusySpells(sandbox.warehouse), sandbox, "trip_files"
    ).drop("block")


def stream_watermarked_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly demand with a one-day watermark; return the published, open and late trips per hour."""
    sandbox = Sandbox(spark, data_dir)
    job = WatermarkedDemand(sandbox.warehouse)
    _run_stream_job(job, sandbox, "trip_files")
    return job.ledger()


def _run_stream_job(job: StreamJob, sandbox: Sandbox, source_table: str) -> DataFrame:
    # The file source requires a directory or a glob; the braces turn a single file name into a glob.
    job.catch_up(read_file_stream(sandbox.spark, sandbox.path(f"{{{source_table}}}")))
    return job.table.read()
