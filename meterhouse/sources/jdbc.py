"""Write SQL database tables over JDBC, and read them in parallel."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import compress
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    StringType,
    StructType,
    TimestampNTZType,
)

from meterhouse.errors import ConfigurationError, LayoutError, LoadError
from meterhouse.operators.columns import cast_columns, quoted_col, nans_to_nulls

SETTINGS_PREFIX = "spark.meterhouse.jdbc."
URL_SETTING = SETTINGS_PREFIX + "url"

_EXPORT_ATTEMPTS = 3
_DATABASE_ERROR = re.compile(r"(?:SQL\w*|BatchUpdate)Exception: (.*)")

# Mapping from Spark types to standard SQL types.
_SQL_TYPES = {
    "boolean": "BOOLEAN",
    "tinyint": "SMALLINT",
    "smallint": "SMALLINT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


@dataclass(frozen=True)
class _Dialect:
    """Database-specific SQL for unbounded text, table renames and time-zone-independent timestamp/string casts."""

    text_type: str = "TEXT"
    rename: str = "ALTER TABLE {0} RENAME TO {1}"
    parse_timestamp: str = "CAST({0} AS TIMESTAMP)"
    show_timestamp: str = "CAST({0} AS VARCHAR(32))"
    properties: Mapping[str, str] = field(default_factory=dict)


_DIALECTS = {
    # Derby's casts use the JVM time zone, whereas its date and time functions do not.
    "derby": _Dialect(
        "CLOB",
        "RENAME TABLE {0} TO {1}",
        "TIMESTAMP({0})",
        "CAST(DATE({0}) AS CHAR(10)) || ' ' || CAST(TIME({0}) AS CHAR(8)) || SUBSTR(CAST({0} AS VARCHAR(32)), 20)",
    ),
    # PostgreSQL accepts strings for a timestamp column only if the connection sends them as untyped parameters.
    "postgresql": _Dialect(properties={"stringtype": "unspecified"}),
}


@dataclass(frozen=True)
class Transfer:
    """JDBC throughput settings: rows per batch, concurrent write connections and number of read ranges."""

    batch_rows: int = 500_000
    connections: int = 16
    read_ranges: int = 16

    def __post_init__(self) -> None:
        if min(self.batch_rows, self.connections, self.read_ranges) < 1:
            raise ConfigurationError(
                "the batch size and the numbers of connections and ranges must be positive"
            )


@dataclass(frozen=True)
class JdbcTable:
    """A table in a SQL database. ``properties`` holds connection properties such as ``user`` and ``password``."""

    url: str
    schema: str
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        for identifier in (self.schema, self.name):
            if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", identifier):
                raise ConfigurationError(f"{identifier!r} is not a plain SQL name")

    @classmethod
    def from_settings(cls, spark: SparkSession, schema: str, name: str) -> JdbcTable:
        """Connect by ``spark.meterhouse.jdbc.url``; other settings under that prefix are properties."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            raise ConfigurationError(
                f"set {URL_SETTING} to a database that every executor can reach"
            )
        return cls(settings.pop("url"), schema, name, settings)

    @classmethod
    def embedded(
        cls, spark: SparkSession, database_dir: str, schema: str, name: str
    ) -> JdbcTable:
        """Return a table in an embedded Derby database (bundled with Spark). For local mode only."""
        # Derby would otherwise write its log to the working directory.
        spark._jvm.java.lang.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{database_dir}.log"
        )
        return cls(f"jdbc:derby:{database_dir};create=true", schema, name)

    def __str__(self) -> str:
        return f"{self.schema}.{self.name}"


def export_table(
    frame: DataFrame,
    target: JdbcTable,
    transfer: Transfer = Transfer(),
    keys: Sequence[str] = (),
    index_columns: Sequence[str] = (),
) -> int:
    """Overwrite ``target`` with ``frame``, writing NaN as null, and return the row count.

    Executors write to a staging table, which is then swapped in within a single transaction. A failed export,
    including one with a value the database cannot store, leaves the existing table unchanged. The first of
    ``keys`` is the primary key and the rest get unique constraints. An index on ``index_columns`` is created
    if the database supports indexes.
    """
    with _connect(frame.sparkSession, target) as db, _staging_table(
        frame, target, transfer, keys
    ) as (staging, row_count):
        if index_columns:
            db.attempt(
                f"CREATE INDEX {staging.name}_index ON {staging} ({', '.join(map(quoted, index_columns))})"
            )
        drop_statements = [f"DROP TABLE {target}"] if db.has(target) else []
        db.transact(
            *drop_statements, _get_dialect(target).rename.format(staging, target.name)
        )
    return row_count


def append_rows(
    frame: DataFrame, target: JdbcTable, transfer: Transfer = Transfer()
) -> int:
    """Atomically append ``frame`` to ``target``, writing NaN as null, and return the appended row count."""
    columns = ", ".join(map(quoted, frame.columns))
    with _connect(frame.sparkSession, target) as db, _staging_table(
        frame, target, transfer
    ) as (staging, row_count):
        db.transact(f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging}")
    return row_count


def table_exists(spark: SparkSession, table: JdbcTable) -> bool:
    """Return whether the table exists in the database."""
    with _connect(spark, table) as db:
        return db.has(table)


def query_integers(
    spark: SparkSession, table: JdbcTable, query: str
) -> list[tuple[int, ...]]:
    """Run a query with a small, all-integer result in the table's database. Nulls are returned as 0."""
    with _connect(spark, table) as db:
        return db.integers(query)


def build_time_range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """Build predicates that partition a timestamp column at ascending ``boundaries``. Each row matches exactly one."""
    name = quoted(column)
    lower_bounds = [f"{name} IS NOT NULL", *(f"{name} >= '{ts}'" for ts in boundaries)]
    return [
        *(
            f"{bound} AND {name} < '{ts}'"
            for bound, ts in zip(lower_bounds, boundaries)
        ),
        lower_bounds[-1],
        f"{name} IS NULL",
    ]


def scan_table(
    spark: SparkSession,
    source: JdbcTable,
    schema: StructType,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``source`` and cast it to ``schema``, with one partition per SQL predicate.

    Each row must match exactly one of the ``predicates``.
    """
    # Read timestamps as strings under an alias, so that predicates still apply to the indexed columns.
    ts_aliases = {name: f"{name} as text" for name in _time_columns(schema)}
    ts_exprs = [
        f"{_get_dialect(source).show_timestamp.format(quoted(name))} AS {quoted(ts_aliases[name])}"
        for name in ts_aliases
    ]
    jdbc_df = spark.read.option("fetchsize", 10_000).jdbc(
        source.url,
        f"(SELECT {', '.join([*map(quoted, schema.names), *ts_exprs])} FROM {source}) stored",
        predicates=list(predicates) if predicates else None,
        # Disable predicate pushdown: not every database can compare unbounded text columns.
        properties={**source.properties, "pushDownPredicate": "false"},
    )
    selected_df = jdbc_df.select(
        *(quoted_col(ts_aliases.get(name, name)).alias(name) for name in schema.names)
    )
    return cast_columns(
        selected_df, {column.name: column.dataType for column in schema}
    )


def quoted(name: str) -> str:
    """Quote a column name as a case-sensitive SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


@contextmanager
def _staging_table(
    frame: DataFrame, target: JdbcTable, transfer: Transfer, keys: Sequence[str] = ()
) -> Iterator[tuple[JdbcTable, int]]:
    """Load ``frame`` into a staging table in the target's schema, yield it with its row count, and drop it on exit.

    A task that fails just after committing is retried and writes duplicate rows. The staged row count is therefore
    validated, and the load is retried on a mismatch. Key constraints are added last for the same reason.
    """
    staging = replace(target, name=f"{target.name}_{uuid.uuid4().hex[:12]}")
    constraints = [
        f"{'UNIQUE' if i else 'PRIMARY KEY'} ({quoted(key)})"
        for i, key in enumerate(keys)
    ]
    batches, expected_count = _split_write_batches(frame)

    with _connect(frame.sparkSession, target) as db:
        db.attempt(f"CREATE SCHEMA {target.schema}")
        for _ in range(_EXPORT_ATTEMPTS):
            db.transact(_build_create_table_sql(staging, frame.schema, keys))
            try:
                for batch in batches:
                    _write_batch(batch, staging, transfer, db)
                if (
                    staged_count := db.integers(f"SELECT COUNT(*) FROM {staging}")[0][0]
                ) == expected_count:
                    db.transact(
                        *(
                            f"ALTER TABLE {staging} ADD {constraint}"
                            for constraint in constraints
                        )
                    )
                    yield staging, expected_count
                    return
            except (Py4JJavaError, PySparkException) as error:
                if not (error_match := _DATABASE_ERROR.search(str(error))):
                    raise
                raise LoadError(
                    f"the database refused the rows, and {target} is unchanged: {error_match[1]}"
                ) from error
            finally:
                db.attempt(f"DROP TABLE {staging}")
    raise LoadError(
        f"{staged_count} rows arrived instead of {expected_count}; {target} is unchanged"
    )


class _WriteBatch(NamedTuple):
    """Rows whose timestamp columns (``times``) are all non-null and cast to strings.

    ``skipped`` is true if each row has a timestamp in a daylight saving time (DST) gap of the local time zone.
    """

    rows: DataFrame
    times: list[str]
    skipped: bool


def _split_write_batches(frame: DataFrame) -> tuple[list[_WriteBatch], int]:
    """Split ``frame`` by timestamp null pattern and DST gap status, and return the batches and total row count.

    Timestamps are sent as strings so that executor time zones cannot affect them. Spark would bind a null
    string with a type that timestamp columns reject, so each batch omits its null timestamp columns.
    """
    ts_columns = _time_columns(frame.schema)
    jvm_tz = F.lit(frame.sparkSession._jvm.java.time.ZoneId.systemDefault().toString())
    utc = F.lit("UTC")
    gap_checks = (
        F.convert_timezone(
            utc, jvm_tz, F.convert_timezone(jvm_tz, utc, quoted_col(name))
        )
        != quoted_col(name)
        for name in ts_columns
    )
    dst_gap_flag = F.coalesce(
        *(F.when(check, True) for check in gap_checks), F.lit(False)
    )
    batch_key = F.array(
        dst_gap_flag, *(quoted_col(name).isNotNull() for name in ts_columns)
    )
    string_casts = {name: quoted_col(name).cast("string") for name in ts_columns}
    batches, row_count = [], 0
    for (in_dst_gap, *non_null_mask), count in (
        frame.select(batch_key.alias("kind")).groupBy("kind").count().collect()
    ):
        batch_df = (
            nans_to_nulls(frame)
            .filter(batch_key == F.lit([in_dst_gap, *non_null_mask]))
            .withColumns(string_casts)
        )
        non_null_columns = list(compress(ts_columns, non_null_mask))
        batches.append(
            _WriteBatch(
                batch_df.drop(*set(ts_columns).difference(non_null_columns)),
                non_null_columns,
                in_dst_gap,
            )
        )
        row_count += count
    return batches, row_count


def _write_batch(
    batch: _WriteBatch, table: JdbcTable, transfer: Transfer, db: _Database
) -> None:
    writer = batch.rows.write.mode("append").options(
        batchsize=transfer.batch_rows, numPartitions=transfer.connections
    )
    properties = {**_get_dialect(table).properties, **table.properties}
    if not batch.skipped:
        writer.jdbc(table.url, str(table), properties=properties)
        return
    # The JDBC driver may shift timestamps in a DST gap even when sent as strings, so parse these few in the database.
    temp_table = replace(table, name=f"{table.name}_text")
    db.transact(
        _build_create_table_sql(temp_table, batch.rows.schema, short_texts=batch.times)
    )
    try:
        writer.jdbc(table.url, str(temp_table), properties=properties)
        columns = {name: quoted(name) for name in batch.rows.columns}
        select_exprs = columns | {
            name: _get_dialect(table).parse_timestamp.format(quoted(name))
            for name in batch.times
        }
        column_list = ", ".join(columns.values())
        select_list = ", ".join(select_exprs.values())
        db.transact(
            f"INSERT INTO {table} ({column_list}) SELECT {select_list} FROM {temp_table}"
        )
    finally:
        db.attempt(f"DROP TABLE {temp_table}")


def _build_create_table_sql(
    table: JdbcTable,
    schema: StructType,
    keys: Sequence[str] = (),
    short_texts: Sequence[str] = (),
) -> str:
    types = {column.name: _sql_type(column.dataType, table) for column in schema}
    types |= dict.fromkeys(short_texts, "VARCHAR(32)") | {
        key: f"{types[key]} NOT NULL" for key in keys
    }
    return f"CREATE TABLE {table} ({', '.join(f'{quoted(name)} {sql_type}' for name, sql_type in types.items())})"


class _Database:
    """A JDBC connection wrapper for the table operations that Spark's writer does not support."""

    def __init__(self, connection: Any) -> None:
        self._connection = connection
        self._statement = connection.createStatement()
        connection.setAutoCommit(False)

    def transact(self, *statements: str) -> None:
        try:
            for statement in statements:
                self._statement.execute(statement)
            self._connection.commit()
        except Py4JJavaError:
            self._connection.rollback()
            raise

    def attempt(self, statement: str) -> bool:
        """Execute a statement and return whether it succeeded. Used instead of IF EXISTS, which is not portable."""
        try:
            self.transact(statement)
        except Py4JJavaError:
            return False
        return True

    def has(self, table: JdbcTable) -> bool:
        return self.attempt(f"SELECT 1 FROM {table} WHERE 1 = 0")

    def integers(self, query: str) -> list[tuple[int, ...]]:
        result_set = self._statement.executeQuery(query)
        rows = []
        column_indices = range(1, result_set.getMetaData().getColumnCount() + 1)
        while result_set.next():
            rows.append(tuple(map(result_set.getLong, column_indices)))
        result_set.close()
        self._connection.commit()
        return rows


@contextmanager
def _connect(spark: SparkSession, table: JdbcTable) -> Iterator[_Database]:
    jvm = spark._jvm
    if "driver" in table.properties:
        # A driver class added with --jars is not visible to DriverManager until Spark has registered it.
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
            table.properties["driver"]
        )
    properties = jvm.java.util.Properties()
    for key, value in table.properties.items():
        properties.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(table.url, properties)
    try:
        yield _Database(connection)
    finally:
        connection.close()


def _get_dialect(table: JdbcTable) -> _Dialect:
    return _DIALECTS.get(table.url.removeprefix("jdbc:").partition(":")[0], _Dialect())


def _time_columns(schema: StructType) -> list[str]:
    return [
        column.name
        for column in schema
        if isinstance(column.dataType, TimestampNTZType)
    ]


def _sql_type(data_type: DataType, table: JdbcTable) -> str:
    if isinstance(data_type, StringType):
        return _get_dialect(table).text_type
    if isinstance(data_type, DecimalType):
        return data_type.simpleString().upper()
    if data_type.simpleString() not in _SQL_TYPES:
        raise LayoutError(
            f"columns of type {data_type.simpleString()} cannot be exported"
        )
    return _SQL_TYPES[data_type.simpleString()]
