import math
from itertools import zip_longest

import numpy as np
import pytest

from meterhouse.llm.queries import nearest_embeddings
from meterhouse.llm.vector_search import KDTree, exact_top_k
from tests.llm.support import with_conflicting_columns


def brute_force_knn(vectors, queries, k, metric="inner_product"):
    sign = 1 if metric == "euclidean" else -1
    rows = []
    for query_id, query in queries:
        pairs = {
            vec_id: zip_longest(query, vector, fillvalue=0)
            for vec_id, vector in vectors
            if vec_id != query_id
        }
        costs = [
            (sum((a - b) ** 2 if sign > 0 else -a * b for a, b in coords), vec_id)
            for vec_id, coords in pairs.items()
        ]
        rows += [
            (query_id, rank, vec_id, sign * cost)
            for rank, (cost, vec_id) in enumerate(sorted(costs)[:k], 1)
        ]
    return sorted(rows)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_top_k_breaks_ties_across_shards_and_blocks(spark, metric):
    vectors = list(
        enumerate(np.random.default_rng(0).integers(-3, 4, (1500, 3)).tolist())
    )
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<int>")
    result_df = exact_top_k(
        df, df.filter("vec_id % 4 = 0"), 7, metric=metric, values_per_task=1000
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(
        vectors, vectors[::4], 7, metric
    )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_kd_tree_prunes_by_bounding_box_and_cost_limit(metric):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20_000, 3))
    queries = rng.normal(size=(50, 3))
    tree = KDTree(points, np.arange(len(points)), metric, leaf_rows=32)

    _, ids = tree.search(queries, 5, np.full(50, np.inf))
    costs = (
        -queries @ points.T
        if metric == "inner_product"
        else np.square(queries[:, None] - points).sum(axis=2)
    )
    assert (ids == np.argsort(costs, axis=1)[:, :5]).all()
    assert (scanned := tree.scanned_points) < 0.05 * costs.size

    assert (
        np.isinf(tree.search(queries, 5, np.full(50, -1000.0))[0]).all()
        and tree.scanned_points == scanned
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [1.0, 2.0, 9.0])]
    invalid_rows = [
        (None, [5.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf, 1.0]),
    ]
    df = spark.createDataFrame(
        [*valid_rows, valid_rows[0], *invalid_rows],
        "vec_id long, embedding array<double>",
    )
    df = with_conflicting_columns(df)

    assert collect_sorted_rows(exact_top_k(df, df, 5)) == brute_force_knn(
        valid_rows, valid_rows, 5
    )
    assert (
        exact_top_k(df.limit(0), df, 5).collect()
        == exact_top_k(df, df.limit(0), 5).collect()
        == []
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [2**62, 0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<long>")
    result_df = exact_top_k(df, df.filter("vec_id = 0"), 3)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 2),
        (0, 3, 1, 2**60 + 1),
    ]


def test_query_matches_brute_force(spark, training_dir):
    rows = spark.read.parquet(f"{training_dir}/embeddings.parquet").collect()
    vectors = [
        (row.vec_id, [math.floor(256 * value) for value in row.embedding])
        for row in rows
    ]
    queries = [row for row in vectors if row[0] % 50 == 0]
    assert collect_sorted_rows(
        nearest_embeddings(spark, training_dir)
    ) == brute_force_knn(vectors, queries, 5)
