"""Synthetic text generators and brute-force reference helpers for the corpus operator tests."""

from __future__ import annotations

import random
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "found",
    "id_hash",
    "text_hash",
    "lines",
    "root",
    "bucket",
    "hash",
    "segments",
    "token",
    "a.b",
]


def make_random_text(
    seed: object, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate a text of random words. Different seeds produce texts with almost no overlap."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def with_conflicting_columns(frame: DataFrame) -> DataFrame:
    return frame.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def plan_of(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()
