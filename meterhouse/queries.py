"""Discover the built-in queries: functions taking ``(spark, data_dir)`` in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "quality", "analytics", "streaming", "learning")


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = [import_module(f"meterhouse.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or ``None`` if its package has none."""
    return read_sql(query.__module__.rpartition(".")[0], query.__name__)


def read_sql(package: str, name: str) -> str | None:
    """Read a package's ``sql/<name>.sql`` as a complete statement over the snapshot tables, if the file exists."""
    sql_file = resources.files(package) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    shared_views = (resources.files("meterhouse") / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return (
        f"WITH\n{shared_views}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
    )
