"""Read source Parquet files with varying schemas and timestamp precisions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterhouse.errors import MissingTableError, UnreadableFileError
from meterhouse.functions.times import from_nanoseconds
from meterhouse.operators.columns import quoted_col, normalize_name
from meterhouse.sources.storage import StoragePath

SPARK_ERRORS = (Py4JJavaError, PySparkException)

# Spark rejects nanosecond timestamps by default. This setting reads them as longs and affects no other types.
_NANOSECONDS_AS_INTEGERS = "spark.sql.legacy.parquet.nanosAsLong"
_TIME_COLUMN = re.compile(
    r"^  (?:optional|required) int64 (.+) \(TIMESTAMP\((\w+),", re.MULTILINE
)
_TIME_UNITS = {"MILLIS": "ms", "MICROS": "us", "NANOS": "ns"}

# Spark error messages that indicate a corrupt or unreadable file. Any other error must fail the job.
_CORRUPT_FILE_PATTERN = re.compile(
    r"\[(?:FAILED_READ_FILE|CANNOT_MERGE_SCHEMAS|PARQUET_TYPE_).*|Checksum error: .*"
)


@dataclass(frozen=True)
class FileSchema:
    """A file's Spark schema and the time unit of each timestamp column."""

    schema: StructType
    time_units: tuple[tuple[str, str], ...]

    def time_unit(self, column: str) -> str | None:
        """Return the time unit of a timestamp column, looked up by its normalized name."""
        return next(
            (unit for name, unit in self.time_units if normalize_name(name) == column),
            None,
        )

    def scan(
        self, spark: SparkSession, paths: Sequence[str], **options: str
    ) -> DataFrame:
        """Read files with this schema, rounding nanosecond timestamps down to microseconds."""
        df = (
            spark.read.schema(self.schema)
            .options(**options)
            .parquet(*map(_escape_glob, paths))
        )
        return df.withColumns(
            {
                name: from_nanoseconds(quoted_col(name))
                for name, unit in self.time_units
                if unit == "ns"
            }
        )


class SchemaReader:
    """Infer schemas from Parquet footers, caching results so files with the same schema share one Spark job."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._layouts: dict[str, FileSchema] = {}
        self._lock = Lock()
        self._configuration = spark._jsc.hadoopConfiguration()
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._input_file = (
            spark._jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath
        )
        self._open_file = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.open

    def layout_of(self, path: str) -> FileSchema:
        """Return the schema of a file or a directory of part files, or raise :class:`UnreadableFileError`."""
        location = StoragePath.of(self._spark, path)
        part_files = (
            [location / name for name in location.children()]
            if location.is_folder()
            else [location]
        )
        footer_schema = self._declared_columns(str(part_files[0])) if part_files else ""
        if len(part_files) > 1 or not footer_schema:
            return self._infer(path, footer_schema)
        with self._lock:
            if footer_schema not in self._layouts:
                self._layouts[footer_schema] = self._infer(path, footer_schema)
            return self._layouts[footer_schema]

    def _declared_columns(self, file: str) -> str:
        """Return the footer schema, or an empty string if it is unreadable so that Spark reports the error."""
        try:
            reader = self._open_file(
                self._input_file(self._path(file), self._configuration)
            )
        except SPARK_ERRORS:
            return ""
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    def _infer(self, path: str, footer_schema: str) -> FileSchema:
        time_units = tuple(
            (name, _TIME_UNITS[unit])
            for name, unit in _TIME_COLUMN.findall(footer_schema)
        )
        if any(unit == "ns" for _, unit in time_units):
            self._spark.conf.set(_NANOSECONDS_AS_INTEGERS, "true")
        try:
            # mergeSchema reads every part file's footer; a plain scan would silently skip a zero-byte file.
            return FileSchema(
                self._spark.read.option("mergeSchema", True)
                .parquet(_escape_glob(path))
                .schema,
                time_units,
            )
        except AnalysisException as error:
            raise UnreadableFileError(summarize_error(error)) from error
        except SPARK_ERRORS as error:
            raise UnreadableFileError(get_corruption_reason(error)) from error


def scan_source_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a source file or a directory of part files using its inferred schema."""
    if not StoragePath.of(spark, path).exists():
        raise MissingTableError(f"there is no file at {path}")
    return SchemaReader(spark).layout_of(path).scan(spark, [path])


def get_corruption_reason(error: Exception) -> str:
    """Extract the file corruption message from ``error``, or re-raise it if it has another cause."""
    causes = _CORRUPT_FILE_PATTERN.findall(str(error))
    if not causes:
        raise error
    return causes[-1]


def damage_in(rows: DataFrame) -> str | None:
    """Force a full scan of ``rows`` and return the corruption reason, or None if all files are readable."""
    try:
        rows.write.format("noop").mode("append").save()
    except SPARK_ERRORS as error:
        return get_corruption_reason(error)
    return None


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, omitting the query plan and stack trace."""
    return str(error).splitlines()[0]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
