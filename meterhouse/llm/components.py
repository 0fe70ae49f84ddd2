"""Connected components via union-find on an edge list, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.frames import store
from meterhouse.operators.joins import broadcast_if_small


def union(edges_df: DataFrame, forest_df: DataFrame | None = None) -> DataFrame:
    """Merge the components of each edge's nodes ``a`` and ``b`` (longs), optionally extending a previous result.

    Returns ``node`` and ``root`` (the smallest node in its component) for every non-root node.
    Each iteration attaches every root to its smallest neighbour, compresses paths and drops edges that
    are now within a single tree. Every two iterations at least halve the number of trees that still have
    edges. The only aggregate is a minimum, so a component never has to fit in a single task.
    """
    if forest_df is not None:
        edges_df = _contract_edges(edges_df, forest_df)
    edges_df = store(edges_df.filter(F.col("a") != F.col("b")).select("a", "b"))
    while not edges_df.isEmpty():
        parents_df = edges_df.groupBy(F.greatest("a", "b").alias("node")).agg(
            F.min(F.least("a", "b")).alias("root")
        )
        trees_df = _compress_paths(store(parents_df))
        forest_df = (
            trees_df
            if forest_df is None
            else store(
                find_roots(forest_df, "root", trees_df, "root").unionByName(trees_df)
            )
        )
        edges_df = store(_contract_edges(edges_df, trees_df).distinct())
    return edges_df.toDF("node", "root") if forest_df is None else forest_df


def find_roots(
    df: DataFrame, node_col: str, forest_df: DataFrame, root_col: str
) -> DataFrame:
    """Set ``root_col`` to the root of ``node_col``. A node missing from ``forest_df`` is its own root."""
    lookup_df = broadcast_if_small(
        forest_df.select(
            F.col("node").alias("tree_node"), F.col("root").alias("tree_root")
        )
    )
    return (
        df.join(lookup_df, F.col(node_col) == F.col("tree_node"), "left")
        .withColumn(root_col, F.coalesce("tree_root", node_col))
        .drop("tree_node", "tree_root")
    )


def _contract_edges(edges_df: DataFrame, forest_df: DataFrame) -> DataFrame:
    return find_roots(
        find_roots(edges_df, "a", forest_df, "a"), "b", forest_df, "b"
    ).filter(F.col("a") != F.col("b"))


def _compress_paths(parents_df: DataFrame) -> DataFrame:
    """Replace each node's parent with its grandparent (pointer jumping) until every node points to a root."""
    while True:
        grandparents_df = find_roots(parents_df, "root", parents_df, "grandparent")
        if grandparents_df.filter(F.col("grandparent") != F.col("root")).isEmpty():
            return parents_df
        parents_df = store(
            grandparents_df.select("node", F.col("grandparent").alias("root"))
        )
