"""Read and write standard CSV: a header row, optional double quotes, and embedded quotes escaped by doubling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from meterhouse.errors import MissingTableError
from meterhouse.operators.columns import quoted_col
from meterhouse.schemas import RAW_ZONES_SCHEMA, build_schema
from meterhouse.sources.publishing import LoadMode, StagedFolder
from meterhouse.sources.storage import StoragePath

# Multiline CSV files are not splittable (one task reads each file), so exports cap the rows per file.
ROWS_PER_CSV_FILE = 2_000_000

# Strings that represent null in the published zone lookup.
NULL_MARKERS = ("", "N/A", "NA")

# By default, Spark would escape with backslashes, trim whitespace and drop microseconds.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

_ZONE_CSV_SCHEMA = build_schema(**dict.fromkeys(RAW_ZONES_SCHEMA.names, StringType()))


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer_types: bool = False,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file or directory with headers. Columns are strings unless a schema is given or inferred.

    A file can be split across tasks only if no field contains a line break. If ``multiline`` is not set,
    it is detected with a quick parallel scan for lines with unbalanced quotes.
    """
    location = StagedFolder(StoragePath.of(spark, path)).current_edition()
    if not location.exists():
        raise MissingTableError(f"there is no CSV file at {path}")
    if multiline is None:
        quote_count = F.octet_length("value") - F.octet_length(
            F.replace("value", F.lit('"'))
        )
        multiline = (
            not spark.read.text(str(location)).filter(quote_count % 2 == 1).isEmpty()
        )
    reader = spark.read.options(
        **_CSV_OPTIONS, header=True, multiLine=multiline, inferSchema=infer_types
    )
    return reader.csv(str(location), schema)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the directory at ``path`` with UTF-8 CSV files with headers, and return the data read back."""

    def write(output_dir: StoragePath) -> None:
        df.write.options(
            **_CSV_OPTIONS, header=True, maxRecordsPerFile=ROWS_PER_CSV_FILE
        ).csv(str(output_dir))

    StagedFolder(StoragePath.of(df.sparkSession, path)).load(LoadMode.REPLACE, write)
    return scan_csv(df.sparkSession, path, df.schema, multiline=True)


def scan_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the published zone lookup (one record per line) and cast it to the raw zones schema."""
    return _cast_zone_columns(scan_csv(spark, path, _ZONE_CSV_SCHEMA, multiline=False))


def parse_zone_lookup(lines_df: DataFrame) -> DataFrame:
    """Like :func:`scan_zone_lookup`, but parse a DataFrame with ``line_no`` and ``line_text`` columns."""
    header_line_no = lines_df.select(F.min("line_no")).scalar()
    records_df = lines_df.filter(
        (F.col("line_no") > header_line_no) & F.col("line_text").rlike(r"\S")
    )
    parsed_record = F.from_csv(
        "line_text", _ZONE_CSV_SCHEMA.simpleString(), _CSV_OPTIONS
    )
    return _cast_zone_columns(
        records_df.select(parsed_record.alias("record")).select("record.*")
    )


def _cast_zone_columns(df: DataFrame) -> DataFrame:
    return df.select(
        [
            _text_or_null(field.name, NULL_MARKERS)
            .try_cast(field.dataType)
            .alias(field.name)
            for field in RAW_ZONES_SCHEMA
        ]
    )


def _text_or_null(name: str, null_markers: Sequence[str]) -> Column:
    return F.when(~quoted_col(name).isin(*null_markers), quoted_col(name))
