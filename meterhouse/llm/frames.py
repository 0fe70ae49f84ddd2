"""DataFrame helpers shared by the corpus operators.

Input columns are packed into a single struct to avoid name collisions with an operator's internal columns.
Documents are identified by a composite key of id and text, so ids may be null or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.scratch import materialize

DOCUMENT_KEY = ["id_hash", "text_hash"]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_exit_stack: ContextVar[ExitStack | None] = ContextVar(
    "running_step", default=None
)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Return the two ``DOCUMENT_KEY`` hash columns, which are never null."""
    return [
        F.xxhash64(column(id_col)).alias("id_hash"),
        F.xxhash64(column(text_col)).alias("text_hash"),
    ]


def pack_rows(rows: DataFrame, *derived_cols: Column) -> DataFrame:
    """Pack all columns of ``rows`` into a struct named ``row`` and append ``derived_cols``."""
    return rows.select(F.struct("*").alias("row"), *derived_cols)


def unpack_rows(
    packed: DataFrame, result_cols: dict[str, Column] | None = None
) -> DataFrame:
    """Reverse :func:`pack_rows` and add ``result_cols``, overwriting packed columns with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in (result_cols or {}).items()
    }
    return packed.select(*columns.values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if lambdas in ``body`` reference it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def store(df: DataFrame, conf_overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize a step's result to shared storage so that it survives executor loss.

    The step's shuffle files are removed as soon as it finishes, without waiting for garbage collection.
    Any ``conf_overrides`` apply to this step only.
    """
    conf, conf_overrides = df.sparkSession.conf, {
        _SHUFFLE_CLEANUP_KEY: "true",
        **(conf_overrides or {}),
    }
    original_conf = {key: conf.get(key) for key in conf_overrides}
    try:
        for key, value in conf_overrides.items():
            conf.set(key, value)
        return materialize(df, _active_exit_stack.get())
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result with :func:`store`, then delete its intermediate results.

    Steps can be nested: an inner step's result is retained until the outer step's result is materialized.
    """

    @wraps(step)
    def wrapper(*args: object) -> DataFrame:
        with ExitStack() as exit_stack:
            context_token = _active_exit_stack.set(exit_stack)
            try:
                result_df = step(*args)
            finally:
                _active_exit_stack.reset(context_token)
            return store(result_df)

    return wrapper
