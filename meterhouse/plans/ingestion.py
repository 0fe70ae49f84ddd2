"""Ingest published trips into the raw table by month."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterhouse.functions.times import month_label, month_start
from meterhouse.operators.periods import count_by_period, filter_periods, to_raw_trips
from meterhouse.periods import (
    ALL_MONTHS,
    ROWS_PER_LOAD,
    Period,
    batch_periods,
    period_range,
)
from meterhouse.quality.audits import raw_quality_report
from meterhouse.quality.reconciliation import reconcile_files_with_raw
from meterhouse.schemas import (
    PERIOD_COLUMNS,
    PUBLISHED_TRIP_VALUES_SCHEMA,
    RAW_TRIPS_SCHEMA,
    build_schema,
)
from meterhouse.sources.monthly_files import UNREADABLE, MonthlyFiles, MonthSource
from meterhouse.sources.parquet_files import scan_source_file
from meterhouse.summaries import materialize_and_log, create_small_df
from meterhouse.warehouse import Warehouse

FIRST_YEAR = 2015
END_YEAR = 2018

_PICKUP_MONTH_TRIPS_SCHEMA = build_schema(RAW_TRIPS_SCHEMA, pickup_month=StringType())


def ingest_months(
    warehouse: Warehouse,
    template: str,
    first_year: int = FIRST_YEAR,
    end_year: int = END_YEAR,
    months: Iterable[int] = ALL_MONTHS,
    rows_per_load: int = ROWS_PER_LOAD,
) -> DataFrame:
    """Load the monthly files from ``first_year`` (inclusive) to ``end_year`` (exclusive).

    Returns one row per month with its pre-load row counts, post-load audit results and ``action``:

    - ``missing``: the file is absent, empty or unreadable (see ``reason``), so existing data is kept;
    - ``skip``: the table already has at least as many rows for the month as the file;
    - ``resume``: the table has fewer rows, so the month is reloaded in full;
    - ``fresh``: the table has no rows for the month.

    Rows are written without a shuffle. ``template`` is passed to :class:`MonthlyFiles`.
    """
    periods = period_range(first_year, end_year, months)
    files = MonthlyFiles(warehouse.spark, template, periods)
    raw_table = warehouse.raw_trips.create_if_absent()
    incoming_counts = files.row_counts()
    stored_counts = count_by_period(filter_periods(raw_table.read(), periods))

    pending_periods = {
        period: row_count
        for period, row_count in incoming_counts.items()
        if stored_counts.get(period, 0) < row_count
    }
    for batch in batch_periods(pending_periods, rows_per_load):
        files.process(raw_table.replace_partitions, batch)

    time_units = files.time_units()

    def build_summary_row(period: Period) -> tuple:
        incoming_rows = 0 if period in files.skipped else incoming_counts.get(period, 0)
        stored_rows = stored_counts.get(period, 0)
        reason = (
            files.skipped[period].reason
            if period in files.skipped
            else "the file has no rows"
        )
        action = _choose_load_action(incoming_rows, stored_rows)
        return (
            *period,
            action,
            incoming_rows,
            stored_rows,
            time_units.get(period),
            None if incoming_rows else reason,
        )

    summary_df = create_small_df(
        warehouse.spark,
        map(build_summary_row, periods),
        "source_year int, source_month int, action string, incoming_rows bigint, stored_rows bigint, "
        "time_unit string, reason string",
    )
    audited_df = summary_df.join(
        raw_quality_report(filter_periods(raw_table.read(), periods)),
        list(PERIOD_COLUMNS),
        "left",
    )
    return materialize_and_log(
        "raw month",
        audited_df.fillna(0, ["total_rows", "null_vendors", "null_payments"]),
        sort=True,
    )


def _choose_load_action(incoming_rows: int, stored_rows: int) -> str:
    if incoming_rows == 0:
        return "missing"
    if stored_rows >= incoming_rows:
        return "skip"
    return "resume" if stored_rows else "fresh"


def inspect_months(
    spark: SparkSession, template: str, periods: Iterable[Period]
) -> DataFrame:
    """Read the monthly files as a dry run and return each month's ``status``, row counts and skip ``reason``."""
    periods = list(periods)
    files = MonthlyFiles(spark, template, periods, PUBLISHED_TRIP_VALUES_SCHEMA)

    def count_rows_and_null_vendors(
        trips_df: DataFrame,
    ) -> dict[Period, tuple[int, int]]:
        # Counting every column forces Spark to decode them all, which detects corrupt Parquet pages.
        non_null_counts = [
            F.count(name).alias(name) for name in PUBLISHED_TRIP_VALUES_SCHEMA.names
        ]
        period_stats = (
            trips_df.groupBy(*PERIOD_COLUMNS)
            .agg(F.count("*").alias("rows"), *non_null_counts)
            .collect()
        )
        return {
            Period(row.source_year, row.source_month): (
                row.rows,
                row.rows - row.vendorid,
            )
            for row in period_stats
        }

    counts = files.process(count_rows_and_null_vendors)

    def build_summary_row(period: Period) -> tuple:
        if skipped := files.skipped.get(period):
            return (*period, skipped.status, 0, 0, skipped.reason)
        return (*period, "read", *counts.get(period, (0, 0)), None)

    return create_small_df(
        spark,
        map(build_summary_row, periods),
        "source_year int, source_month int, status string, row_count bigint, null_vendors bigint, reason string",
    )


def append_month(warehouse: Warehouse, path: str, period: Period) -> None:
    """Append a file's trips to the raw table under ``period``, without checking for existing rows."""
    warehouse.raw_trips.append(
        to_raw_trips(scan_source_file(warehouse.spark, path), period)
    )


def merge_reissued_months(
    warehouse: Warehouse, files: MonthSource, rows_per_load: int = ROWS_PER_LOAD
) -> DataFrame:
    """Sync the raw table with the current files, rewriting only the months that differ.

    Unlike :func:`ingest_months`, this compares contents, so it detects a corrected file with the same
    row count. Returns each period's ``action``: ``inserted``, ``replaced``, ``unchanged``, ``retained`` for
    a stored period without a file, or ``unreadable``, which also keeps the existing data.
    """
    raw_table = warehouse.raw_trips.create_if_absent()
    action = (
        F.when(F.col("raw_rows") == 0, "inserted")
        .when(F.col("file_rows") == 0, "retained")
        .when(F.col("identical"), "unchanged")
        .otherwise("replaced")
    )

    def reconcile() -> list[Row]:
        return (
            reconcile_files_with_raw(files, raw_table.read())
            .select(*PERIOD_COLUMNS, action, "file_rows")
            .collect()
        )

    merge_plan = {
        Period(year, month): (action, row_count)
        for year, month, action, row_count in files.retrying(reconcile)
    }
    changed_periods = {
        period: row_count
        for period, (action, row_count) in merge_plan.items()
        if action in ("inserted", "replaced")
    }
    for batch in batch_periods(changed_periods, rows_per_load):
        files.retrying(
            lambda periods=batch: raw_table.replace_partitions(files.read(periods)),
            batch,
        )

    actions = {period: action for period, (action, _) in merge_plan.items()}
    actions |= {
        period: UNREADABLE
        for period, skipped in files.skipped.items()
        if skipped.status == UNREADABLE
    }
    summary_rows = [(*period, action) for period, action in actions.items()]
    schema = "source_year int, source_month int, action string"
    return materialize_and_log(
        "merged month",
        create_small_df(warehouse.spark, summary_rows, schema),
        sort=True,
    )


def repartition_by_pickup_month(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Overwrite ``clean/trips_by_pickup_month`` with the raw trips, partitioned by pickup month.

    Returns the stored row count and ``months_late`` for each pickup month and source period.
    """
    table = warehouse.table(
        "clean", "trips_by_pickup_month", _PICKUP_MONTH_TRIPS_SCHEMA, ["pickup_month"]
    )
    table.replace(table.gather(raw_df.withColumn("pickup_month", month_label())))

    pickup_month_start = month_start()
    years_late = F.col("source_year").cast("bigint") - F.year(pickup_month_start)
    months_late = years_late * 12 + F.col("source_month") - F.month(pickup_month_start)
    grouped = table.read().groupBy(
        "pickup_month", *PERIOD_COLUMNS, months_late.alias("months_late")
    )
    return grouped.agg(F.count("*").alias("row_count"))
