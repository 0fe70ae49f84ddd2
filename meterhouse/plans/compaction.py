"""Compaction of monthly partitions that appends have fragmented into small files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.errors import ConfigurationError
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.periods import filter_periods
from meterhouse.periods import ROWS_PER_LOAD, Period, batch_periods
from meterhouse.schemas import PERIOD_COLUMNS
from meterhouse.sources.tables import SOURCE_FILE, SOURCE_ROW, Table
from meterhouse.summaries import materialize_and_log, create_small_df

TARGET_FILE_ROWS = 500_000

FileRowCounts = Mapping[Period, Mapping[str, int]]


def compact_months(
    table: Table, file_rows: int = TARGET_FILE_ROWS, rows_per_load: int = ROWS_PER_LOAD
) -> DataFrame:
    """Compact each month that has more files than needed at ``file_rows`` rows per file, leaving the data unchanged.

    Returns one row per month with ``compacted``, ``files_before`` and ``files_after``. Other months' files
    are untouched, and an interrupted run never leaves a month partially rewritten. A streaming writer can
    resume appending afterwards, but a streaming reader would reprocess the compacted files as new trips.
    """
    if file_rows < 1:
        raise ConfigurationError("a file must hold at least one row")
    files_before = count_rows_per_file(table.create_if_absent())
    row_counts = {period: sum(files.values()) for period, files in files_before.items()}
    target_file_counts = {
        period: -(-count // file_rows) for period, count in row_counts.items()
    }
    fragmented = {
        period: row_counts[period]
        for period, files in files_before.items()
        if len(files) > target_file_counts[period]
    }
    for batch in batch_periods(fragmented, rows_per_load):
        rewrite_months(
            table,
            files_before,
            {period: target_file_counts[period] for period in batch},
        )

    files_after = count_rows_per_file(table) if fragmented else files_before
    summary_df = create_small_df(
        table.spark,
        [
            (*period, period in fragmented, len(files), len(files_after[period]))
            for period, files in files_before.items()
        ],
        "source_year int, source_month int, compacted boolean, files_before bigint, files_after bigint",
    )
    return materialize_and_log("month", summary_df, sort=True)


def count_rows_per_file(table: Table) -> FileRowCounts:
    """Return the row count of each non-empty file, grouped by period."""
    file_row_counts: dict[Period, dict[str, int]] = defaultdict(dict)
    for year, month, file, row_count in (
        table.read(file_position=True)
        .groupBy(*PERIOD_COLUMNS, SOURCE_FILE)
        .count()
        .collect()
    ):
        file_row_counts[Period(year, month)][file] = row_count
    return dict(file_row_counts)


def rewrite_months(
    table: Table,
    file_row_counts: FileRowCounts,
    target_file_counts: Mapping[Period, int],
) -> None:
    """Rewrite each given month into its target number of files, with row counts differing by at most one.

    Rows are assigned to output files by their position in the existing files, so duplicate rows do not cause
    skew and the partitioning is deterministic across task retries.
    """
    plan, num_partitions = [], 0
    for period, file_count in target_file_counts.items():
        month_rows = sum(file_row_counts[period].values())
        row_offset = 0
        for file, row_count in sorted(file_row_counts[period].items()):
            plan.append((file, row_offset, month_rows, file_count, num_partitions))
            row_offset += row_count
        num_partitions += file_count
    if not plan:
        return
    plan_schema = f"{SOURCE_FILE} string, earlier_rows long, month_rows long, month_files long, first_file long"
    partition_id = F.expr(
        f"first_file + (earlier_rows + {SOURCE_ROW}) * month_files div month_rows"
    ).cast("int")
    unexpected_file_error = F.raise_error(
        F.concat(
            F.lit("a file appeared while its month was being rewritten: "), SOURCE_FILE
        )
    )
    repartitioned_df = (
        filter_periods(table.read(file_position=True), target_file_counts)
        .join(
            broadcast_if_small(create_small_df(table.spark, plan, plan_schema)),
            SOURCE_FILE,
            "left",
        )
        .repartitionById(
            num_partitions, F.coalesce(partition_id, unexpected_file_error)
        )
    )
    table.replace_partitions(
        repartitioned_df.select(*table.schema.names), rows_per_file=0
    )
