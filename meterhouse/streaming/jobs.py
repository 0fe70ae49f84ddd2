"""Shared streaming job logic: checkpointing, per-batch load IDs and corrupt file handling."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from meterhouse.errors import ConfigurationError
from meterhouse.functions.times import calendar_date
from meterhouse.functions.validity import DEFAULT_LIMITS, TripLimits
from meterhouse.schemas import PICKUP_TIME_COLUMN, TRIP_FILES_SCHEMA, build_schema
from meterhouse.sources.parquet_files import SPARK_ERRORS, get_corruption_reason
from meterhouse.sources.tables import Table
from meterhouse.streaming.arrivals import FileBatch
from meterhouse.summaries import create_small_df
from meterhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

_SKIPPED_FILES_SCHEMA = build_schema(path=StringType(), reason=StringType())


@dataclass(frozen=True)
class StreamStorage:
    """Partitioning and retention settings for jobs that read or rewrite their own output.

    A late trip triggers a read or rewrite of its partition, so use a smaller ``partition_days`` for higher
    daily volumes. It must not change once the table has data. ``kept_editions`` is the number of recent batches
    for which a running job retains partition versions that it wrote and later replaced; None retains all.
    """

    partition_days: int = 7
    kept_editions: int | None = 2

    def __post_init__(self) -> None:
        if self.partition_days < 1 or (self.kept_editions or 0) < 0:
            raise ConfigurationError(
                "partition_days must be positive, and kept_editions not negative"
            )

    def partition_of(self, timestamp_col: str = PICKUP_TIME_COLUMN) -> Column:
        """Return the start date of the timestamp's partition as ``YYYY-MM-DD``, or ``unknown`` for null."""
        day = calendar_date(timestamp_col)
        first_day = F.date_sub(
            day, F.pmod(F.unix_date(day), F.lit(self.partition_days))
        )
        return F.coalesce(first_day.cast("string"), F.lit("unknown"))


class StreamJob(ABC):
    """Base class for jobs that write micro-batches of incoming files to warehouse tables.

    Spark replays the last batch after a failure. To keep writes idempotent, each batch has a load ID that
    is stable across retries, and tables skip IDs they have already committed. Unreadable files are recorded
    in ``skipped_files`` and do not fail the stream. ``limits`` applies only to jobs that filter for valid
    trips.
    """

    name: ClassVar[str]
    input_schema: ClassVar[StructType] = TRIP_FILES_SCHEMA

    def __init__(
        self,
        warehouse: Warehouse,
        limits: TripLimits = DEFAULT_LIMITS,
        storage: StreamStorage = StreamStorage(),
    ) -> None:
        self.warehouse = warehouse
        self.limits = limits
        self.storage = storage
        self.table = self.output_table().create_if_absent()
        self.table.limit_own_editions(storage.kept_editions)
        self.skipped_files = warehouse.table(
            "raw", f"skipped_by_{self.name.replace('-', '_')}", _SKIPPED_FILES_SCHEMA
        )

    @abstractmethod
    def output_table(self) -> Table:
        """Return the job's main output table."""

    @abstractmethod
    def store(self, batch_df: DataFrame, load_id: str) -> None:
        """Process and write one micro-batch. Implementations must be idempotent."""

    def start(
        self, file_stream: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``) or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            file_stream.writeStream.option(
                "checkpointLocation", self.warehouse.path("_streams", self.name)
            )
            .foreachBatch(self._store_files)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, file_stream: DataFrame) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        self.start(file_stream).awaitTermination()

    def _store_files(self, files_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it survives restarts and changes with a new checkpoint.
        query_id = files_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_id = f"{self.name}-{query_id}-{batch_id}"
        # Deduplicate paths: Spark lists a batch's files more than once if any name contains a glob character.
        file_batch = FileBatch(
            self.warehouse.spark,
            sorted({row.path for row in files_df.collect()}),
            self.input_schema,
        )
        self._report(file_batch.open(), f"{load_id}-opening")
        try:
            if file_batch:
                self.store(file_batch.read(), load_id)
        except SPARK_ERRORS as error:
            # Corruption in a file with a valid footer only surfaces here. Checking up front would scan every file twice.
            log.warning(
                "looking for damaged files after: %s", get_corruption_reason(error)
            )
            self._report(file_batch.drop_damaged(), f"{load_id}-decoding")
            if file_batch:
                self.store(file_batch.read(), load_id)

    def _report(self, skipped_files: dict[str, str], load_id: str) -> None:
        for file, reason in skipped_files.items():
            log.warning("skipping %s: %s", file, reason)
        if skipped_files:
            self.skipped_files.append(
                create_small_df(
                    self.warehouse.spark, skipped_files.items(), _SKIPPED_FILES_SCHEMA
                ),
                load_id,
            )
