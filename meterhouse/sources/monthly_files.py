"""Read a range of monthly Parquet files, handling schema drift and corrupt files."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Protocol, TypeVar
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from meterhouse.concurrency import run_concurrently
from meterhouse.errors import ConfigurationError, LayoutError, UnreadableFileError
from meterhouse.operators.columns import (
    conform_to_schema,
    build_conform_expressions,
    union_all,
)
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.periods import count_by_file, to_raw_trips
from meterhouse.periods import Period
from meterhouse.schemas import (
    PERIOD_COLUMNS,
    PERIOD_SCHEMA,
    PICKUP_TIME_COLUMN,
    RAW_TRIP_VALUES_SCHEMA,
    build_schema,
)
from meterhouse.sources.parquet_files import (
    SPARK_ERRORS,
    FileSchema,
    SchemaReader,
    get_corruption_reason,
    damage_in,
    summarize_error,
)
from meterhouse.sources.storage import StoragePath
from meterhouse.summaries import create_small_df

log = logging.getLogger(__name__)

Result = TypeVar("Result")

MISSING = "missing"
UNREADABLE = "unreadable"

_FILE_PERIODS_SCHEMA = build_schema(PERIOD_SCHEMA, _file=StringType())


@dataclass(frozen=True)
class SkippedMonth:
    """The status of a skipped month and the reason it was skipped."""

    status: str
    reason: str


class MonthSource(Protocol):
    """A source of published trips that can be counted and read by month, using the raw trips schema."""

    skipped: dict[Period, SkippedMonth]

    def row_counts(self) -> dict[Period, int]:
        """Return the row count of each non-empty period."""

    def read(self, periods: Iterable[Period]) -> DataFrame:
        """Read the given periods without scanning the others."""

    def retrying(
        self, action: Callable[[], Result], periods: Iterable[Period] | None = None
    ) -> Result:
        """Run an ``action`` that reads some or all periods, retrying without any that are found to be corrupt."""


class BundledFiles:
    """Monthly files combined into a single table, with each row's source file in ``file_name``."""

    def __init__(self, published: DataFrame) -> None:
        self.skipped: dict[Period, SkippedMonth] = {}
        self._published = published
        file_counts = count_by_file(published).collect()
        self._files = [
            (Period(year, month), name, row_count)
            for name, row_count, year, month in file_counts
        ]

    def row_counts(self) -> dict[Period, int]:
        """Return the row count of each non-empty period."""
        counts: Counter[Period] = Counter()
        for period, _, row_count in self._files:
            counts[period] += row_count
        return dict(counts)

    def read(self, periods: Iterable[Period]) -> DataFrame:
        """Read the given periods, filtering by file name so that the scan can skip row groups."""
        requested_periods = set(periods)
        file_names = [
            name for period, name, _ in self._files if period in requested_periods
        ]
        return to_raw_trips(self._published.filter(F.col("file_name").isin(file_names)))

    def retrying(
        self, action: Callable[[], Result], periods: Iterable[Period] | None = None
    ) -> Result:
        """Run ``action`` without retrying, since corruption in the combined table cannot be attributed to a month."""
        return action()


class MonthlyFiles:
    """The files for the given periods, exposed as one table with ``columns`` plus the period columns.

    ``template`` is a path with ``{year}`` and ``{month:02d}`` placeholders that points to a Parquet file
    or directory. Each month is read with its own schema, because Spark cannot read a column that is
    an integer in one file and a float in another. Months that are missing, are corrupt or lack a
    required column return no rows and are recorded in ``skipped``.
    """

    def __init__(
        self,
        spark: SparkSession,
        template: str,
        periods: Iterable[Period],
        columns: StructType = RAW_TRIP_VALUES_SCHEMA,
    ) -> None:
        self.skipped: dict[Period, SkippedMonth] = {}
        self._spark = spark
        self._columns = columns
        self._paths = {
            period: template.format(year=period.year, month=period.month)
            for period in periods
        }
        if len(set(self._paths.values())) < len(self._paths):
            raise ConfigurationError(
                f"{template} must give every year and month a path of its own"
            )
        self._reader = SchemaReader(spark)
        self._layouts: dict[Period, FileSchema] = {}
        run_concurrently(spark, self._open, self._paths)
        self._skip_unusable_layouts()

    def row_counts(self) -> dict[Period, int]:
        """Return the row count of each non-empty period."""

        def count_rows() -> dict[Period, int]:
            counts: Counter[Period] = Counter()
            for months in self._by_layout():
                df = self._as_stored(months)
                period_by_file = self._periods_of_files(df, months)
                for file, row_count in (
                    df.groupBy("_metadata.file_path").count().collect()
                ):
                    counts[period_by_file[file]] += row_count
            return dict(counts)

        return self.retrying(count_rows)

    def time_units(self) -> dict[Period, str | None]:
        """Return the pickup timestamp unit of each readable month: ``ms``, ``us`` or ``ns``."""
        return {
            period: self._layouts[period].time_unit(PICKUP_TIME_COLUMN)
            for period in self._readable(None)
        }

    def read(self, periods: Iterable[Period] | None = None) -> DataFrame:
        """Read the given periods (all by default). Months with the same schema are read in a single scan."""
        dfs = [self._scan(months) for months in self._by_layout(periods)]
        return union_all(dfs) if dfs else create_small_df(self._spark, [], self.schema)

    def process(
        self,
        action: Callable[[DataFrame], Result],
        periods: Iterable[Period] | None = None,
    ) -> Result:
        """Run ``action`` on the result of :meth:`read`, with the retry handling of :meth:`retrying`."""
        readable_periods = self._readable(periods)
        return self.retrying(
            lambda: action(self.read(readable_periods)), readable_periods
        )

    def retrying(
        self, action: Callable[[], Result], periods: Iterable[Period] | None = None
    ) -> Result:
        """Run an ``action`` that reads some or all periods, retrying without any that are found to be corrupt.

        Opening a file validates only its footer. To avoid decoding all data twice, this checks for
        corrupt months only after the action fails, and then retries once without them.
        A failed action must therefore leave no partial output.
        """
        try:
            return action()
        except SPARK_ERRORS as error:
            log.warning(
                "looking for damaged months after: %s", get_corruption_reason(error)
            )
        run_concurrently(self._spark, self._decode, self._readable(periods))
        return action()

    @property
    def schema(self) -> StructType:
        """The schema of the DataFrame returned by :meth:`read`."""
        return build_schema(self._columns, PERIOD_SCHEMA)

    def _open(self, period: Period) -> None:
        path = self._paths[period]
        if not StoragePath.of(self._spark, path).exists():
            self._skip(period, MISSING, f"there is no file at {path}")
            return
        try:
            self._layouts[period] = self._reader.layout_of(path)
        except UnreadableFileError as error:
            self._skip(period, UNREADABLE, str(error))

    def _decode(self, period: Period) -> None:
        if corruption_reason := damage_in(
            conform_to_schema(self._as_stored([period]), self._columns)
        ):
            self._skip(period, UNREADABLE, corruption_reason)

    def _skip_unusable_layouts(self) -> None:
        for months in self._by_layout():
            try:
                conform_to_schema(self._as_stored(months[:1]), self._columns)
            except (LayoutError, AnalysisException) as error:
                for period in months:
                    self._skip(period, UNREADABLE, summarize_error(error))

    def _skip(self, period: Period, status: str, reason: str) -> None:
        log.warning("skipping %s, which is %s: %s", period, status, reason)
        self.skipped[period] = SkippedMonth(status, reason)

    def _readable(self, periods: Iterable[Period] | None) -> list[Period]:
        return [
            period
            for period in (self._paths if periods is None else periods)
            if period not in self.skipped
        ]

    def _by_layout(self, periods: Iterable[Period] | None = None) -> list[list[Period]]:
        periods_by_schema: dict[FileSchema, list[Period]] = {}
        for period in self._readable(periods):
            periods_by_schema.setdefault(self._layouts[period], []).append(period)
        return list(periods_by_schema.values())

    def _as_stored(self, months: list[Period]) -> DataFrame:
        return self._layouts[months[0]].scan(
            self._spark, [self._paths[period] for period in months]
        )

    def _periods_of_files(
        self, df: DataFrame, months: list[Period]
    ) -> dict[str, Period]:
        """Map each input file of ``df`` to its period, keyed by the path as it appears in ``_metadata.file_path``."""
        period_by_path = {
            str(StoragePath.of(self._spark, self._paths[period])): period
            for period in months
        }

        def find_period(path: str) -> Period:
            return period_by_path.get(path) or find_period(path[: path.rindex("/")])

        # inputFiles() formats a path without a host as file:///a, whereas the metadata column uses file:/a.
        files = (file.replace(":///", ":/", 1) for file in df.inputFiles())
        return {file: find_period(unquote(file)) for file in files}

    def _scan(self, months: list[Period]) -> DataFrame:
        df = self._as_stored(months)
        file_periods = [
            (*period, file)
            for file, period in self._periods_of_files(df, months).items()
        ]
        file_periods_df = broadcast_if_small(
            create_small_df(self._spark, file_periods, _FILE_PERIODS_SCHEMA)
        )
        unknown_file_error = F.raise_error(
            F.concat(F.lit("no month is known for the file "), "_file")
        )
        return (
            df.select(
                *build_conform_expressions(df.schema, self._columns),
                F.col("_metadata.file_path").alias("_file"),
            )
            .join(file_periods_df, "_file", "left")
            .select(
                *self._columns.names,
                *[
                    F.coalesce(name, unknown_file_error).alias(name)
                    for name in PERIOD_COLUMNS
                ],
            )
        )
