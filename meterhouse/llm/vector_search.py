"""Exact top-k vector search with one KD-tree per shard.

Queries and vectors both grow with the corpus, so neither is broadcast: each task gets one bounded shard of
vectors and one bounded block of queries. Each query first searches a single shard. The k-th best cost
from that shard is then used as an upper bound to prune the trees of all other shards, starting at the root.
"""

from __future__ import annotations

import math
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.errors import ConfigurationError
from meterhouse.llm.arrays import run_start_mask
from meterhouse.llm.frames import column, store
from meterhouse.llm.tasks import ship_library

Metric = Literal["inner_product", "euclidean"]

_LEAF_ROWS = 256
_QUERIES_PER_BATCH = 4096
_NO_ID = np.iinfo(np.int64).max
_LONG_MAX = 2**63 - 1
# Bounds and costs are summed in different orders, so prune a node only if the gap exceeds rounding error.
_ROUNDING_TOLERANCE = 1e-9


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    metric: Metric = "inner_product",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own_id: bool = True,
    values_per_task: int = 1 << 22,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the inner product (descending) or the squared Euclidean distance (ascending). Ties are broken
    by the smaller id. For integer vectors the score is an exact long, clamped to the type's range.
    Each shard and each query block holds about ``values_per_task`` vector components.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated on id and vector, and ``exclude_own_id`` excludes all rows with
    a query's id from its results. Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ConfigurationError(
            "k must be positive, and the metric inner_product or euclidean"
        )
    spark = vectors.sparkSession
    ship_library(spark)
    vectors, queries = (
        store(_select_valid_vectors(df, id_col, vector_col))
        for df in (vectors, queries)
    )
    (num_vectors, dim), (num_queries, query_dim) = (
        df.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
        for df in (vectors, queries)
    )
    dim = max(dim, query_dim, 1)
    parallelism = min(spark.sparkContext.defaultParallelism, num_vectors // _LEAF_ROWS)
    num_shards = max(math.ceil(num_vectors * dim / values_per_task), parallelism, 1)
    num_blocks = max(math.ceil(num_queries * dim / values_per_task), 1)
    is_integral = all(
        df.schema["vector"].dataType.elementType.typeName() == "long"
        for df in (vectors, queries)
    )
    cost_type = "long" if is_integral else "double"

    def search(sharded_queries: DataFrame, num_blocks: int) -> DataFrame:
        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(
                block, shard, k, metric, dim, exclude_own_id, is_integral
            )

        replicated_shards = vectors.withColumns(
            {
                "shard": _hash_partition_id("shard", num_shards),
                "block": _explode_partition_ids(num_blocks),
            }
        )
        return (
            sharded_queries.withColumn("block", _hash_partition_id("block", num_blocks))
            .groupBy("shard", "block")
            .cogroup(replicated_shards.groupBy("shard", "block"))
            .applyInArrow(
                search_shard,
                f"query_id long, digest long, vec_id long, cost {cost_type}",
            )
        )

    first_pass_queries = queries.withColumns(
        {"shard": _hash_partition_id("shard", num_shards), "limit": F.lit(math.inf)}
    )
    first_pass_results = store(
        search(first_pass_queries, math.ceil(num_blocks / num_shards))
    )
    cost_limits = first_pass_results.groupBy(
        F.col("query_id").alias("id"), "digest"
    ).agg(F.when(F.count("*") == k, F.max("cost").cast("double")).alias("limit"))
    second_pass_queries = (
        queries.join(cost_limits, ["id", "digest"], "left")
        .withColumns(
            {
                "shard": _explode_partition_ids(num_shards),
                "limit": F.coalesce("limit", F.lit(math.inf)),
            }
        )
        .filter(F.col("shard") != _hash_partition_id("shard", num_shards))
    )
    rank_window = Window.partitionBy("query_id", "digest").orderBy("cost", "vec_id")
    score = F.col("cost") if metric == "euclidean" else 0 - F.col("cost")
    return (
        first_pass_results.unionByName(search(second_pass_queries, num_blocks))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            score.alias("score"),
        )
        .filter(F.col("rank") <= k)
    )


class KDTree:
    """A complete binary tree built by median splits, where each node stores the bounding box of its points.

    Node ``n`` has the children ``2n + 1`` and ``2n + 2``. A *cost* is a squared distance or a negated inner
    product, so that lower is always better.
    """

    def __init__(
        self,
        points: np.ndarray,
        ids: np.ndarray,
        metric: Metric,
        leaf_rows: int = _LEAF_ROWS,
    ) -> None:
        self._metric = metric
        self._first_leaf = (
            2 ** max(math.ceil(math.log2(len(points) / leaf_rows)), 0) - 1
        )
        self._low = np.empty((2 * self._first_leaf + 1, points.shape[1]), points.dtype)
        self._high = np.empty_like(self._low)
        self._leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.scanned_points = 0
        self._build(0, points, ids)

    def search(
        self,
        queries: np.ndarray,
        k: int,
        cost_limits: np.ndarray,
        exclude_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` costs and ids within each query's cost limit; unfilled slots have infinite cost.

        Uses best-first search: each query keeps its own frontier, expands the node with the smallest lower
        bound, and stops once that bound exceeds its k-th cost. Each step is vectorised across all queries.
        """
        costs = np.full((len(queries), k), np.inf, queries.dtype)
        ids = np.full((len(queries), k), _NO_ID)
        frontier = np.full((len(queries), len(self._low)), np.inf)
        frontier[:, 0] = self._bounds(queries, np.zeros(len(queries), int))
        active = np.arange(len(queries))
        while len(active):
            nodes = frontier[active].argmin(axis=1)
            bounds = frontier[active, nodes]
            thresholds = np.minimum(costs[:, -1], cost_limits)
            thresholds = thresholds + _ROUNDING_TOLERANCE * (np.abs(thresholds) + 1)
            should_expand = (bounds < np.inf) & (bounds <= thresholds[active])
            active = active[should_expand]
            nodes = nodes[should_expand]
            frontier[active, nodes] = np.inf

            is_internal = nodes < self._first_leaf
            for child in (2 * nodes[is_internal] + 1, 2 * nodes[is_internal] + 2):
                frontier[active[is_internal], child] = self._bounds(
                    queries[active[is_internal]], child
                )

            order = np.argsort(nodes[~is_internal])
            leaves = nodes[~is_internal][order]
            query_indices = active[~is_internal][order]
            run_starts = np.flatnonzero(run_start_mask(leaves))
            for leaf, rows in zip(
                leaves[run_starts], np.split(query_indices, run_starts[1:])
            ):
                points, point_ids = self._leaves[leaf]
                leaf_costs = self._costs(queries[rows], points)
                leaf_costs[~(leaf_costs <= thresholds[rows, None])] = np.inf
                if exclude_ids is not None:
                    leaf_costs[exclude_ids[rows, None] == point_ids] = np.inf
                _merge_top_k(costs, ids, rows, leaf_costs, point_ids)
                self.scanned_points += leaf_costs.size
        return costs, ids

    def _build(self, node: int, points: np.ndarray, ids: np.ndarray) -> None:
        self._low[node], self._high[node] = points.min(axis=0), points.max(axis=0)
        if node >= self._first_leaf:
            self._leaves[node] = points, ids
            return
        middle = len(points) // 2
        order = np.argpartition(
            points[:, np.argmax(self._high[node] - self._low[node])], middle
        )
        for child, indices in (
            (2 * node + 1, order[:middle]),
            (2 * node + 2, order[middle:]),
        ):
            self._build(child, points[indices], ids[indices])

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return, per query and node pair, a lower bound on the cost of any point in the node's bounding box."""
        low, high = self._low[nodes], self._high[nodes]
        if self._metric == "inner_product":
            return -np.maximum(queries * low, queries * high).sum(axis=1)
        return np.square(queries - np.clip(queries, low, high)).sum(axis=1)

    def _costs(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        if self._metric == "inner_product":
            return -(queries @ points.T)
        return sum(
            np.square(query_coords[:, None] - coords)
            for query_coords, coords in zip(queries.T, points.T)
        )


def _merge_top_k(
    costs: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_costs: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge the finite ``new_costs`` into the top-k of the queries at ``rows`` in place, ordered by cost, then id."""
    k = costs.shape[1]
    hit_rows, hit_cols = np.nonzero(new_costs < np.inf)
    affected_rows = rows[np.unique(hit_rows)]
    query_indices = np.concatenate([np.repeat(affected_rows, k), rows[hit_rows]])
    all_costs = np.concatenate(
        [costs[affected_rows].ravel(), new_costs[hit_rows, hit_cols]]
    )
    all_ids = np.concatenate([ids[affected_rows].ravel(), new_ids[hit_cols]])
    order = np.lexsort((all_ids, all_costs, query_indices))
    top_k = order[
        np.flatnonzero(run_start_mask(query_indices[order]))[:, None] + np.arange(k)
    ]
    costs[query_indices[top_k[:, 0]]], ids[query_indices[top_k[:, 0]]] = (
        all_costs[top_k],
        all_ids[top_k],
    )


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    k: int,
    metric: Metric,
    dim: int,
    exclude_own_id: bool,
    is_integral: bool,
) -> pa.Table:
    costs = np.full((len(block), k), np.inf)
    ids = np.full((len(block), k), _NO_ID)
    if len(block) and len(shard):
        queries = _to_matrix(block, dim)
        points = _to_matrix(shard, dim)
        magnitude_bound = (
            np.abs(queries, dtype=float).max() + np.abs(points, dtype=float).max()
        )
        # Doubles represent integers exactly below 2**53. Beyond that, use Python's arbitrary-precision integers.
        dtype = object if is_integral and dim * magnitude_bound**2 >= 2**53 else float
        tree = KDTree(points.astype(dtype), shard["id"].to_numpy(), metric)
        costs = costs.astype(dtype)
        for offset in range(0, len(block), _QUERIES_PER_BATCH):
            batch = block.slice(offset, _QUERIES_PER_BATCH)
            rows = slice(offset, offset + _QUERIES_PER_BATCH)
            exclude_ids = batch["id"].to_numpy() if exclude_own_id else None
            costs[rows], ids[rows] = tree.search(
                queries[rows].astype(dtype), k, batch["limit"].to_numpy(), exclude_ids
            )
    rows, ranks = np.nonzero(costs < np.inf)
    finite_costs = costs[rows, ranks]
    return pa.table(
        {
            "query_id": block["id"].take(rows),
            "digest": block["digest"].take(rows),
            "vec_id": ids[rows, ranks],
            "cost": (
                np.clip(finite_costs, -_LONG_MAX, _LONG_MAX).astype(np.int64)
                if is_integral
                else finite_costs
            ),
        }
    )


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(table), dim), values.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return the distinct valid rows as ``id``, ``vector`` and ``digest`` (a hash of the vector)."""
    vectors = df.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    is_integral = vectors.schema["vector"].dataType.elementType.typeName() in (
        "byte",
        "short",
        "integer",
        "long",
    )
    is_finite = F.forall(
        "vector",
        lambda value: value.isNotNull() & (F.abs(value.cast("double")) < math.inf),
    )
    return (
        vectors.filter(F.col("id").isNotNull() & is_finite)
        .withColumn(
            "vector",
            F.col("vector").cast("array<long>" if is_integral else "array<double>"),
        )
        .distinct()
        .withColumn("digest", F.xxhash64("vector"))
    )


def _hash_partition_id(salt: str, num_partitions: int) -> Column:
    """Hash a row to a shard or block. The id is included so that duplicate vectors do not cause skew."""
    return F.pmod(F.xxhash64(F.lit(salt), "id", "digest"), F.lit(num_partitions)).cast(
        "int"
    )


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
