import random

from meterhouse.llm.components import union
from tests.llm.support import reference_connected_components


def test_chains_stars_and_incremental_edges_match_brute_force(spark):
    chain_nodes = random.Random(1).sample(range(-100, 100), 60)
    star_edges = [(1000, leaf) for leaf in range(900, 1000)]
    edges = [*zip(chain_nodes, chain_nodes[1:]), *star_edges, *star_edges, (500, 500)]
    new_edges = [(950, chain_nodes[7]), (2001, 2000)]

    initial_forest_df = union(spark.createDataFrame(edges, "a long, b long"))
    forest_df = union(
        spark.createDataFrame(new_edges, "a long, b long"), initial_forest_df
    )

    expected = reference_connected_components(
        {node for edge in edges + new_edges for node in edge}, edges + new_edges
    )
    assert sorted(map(tuple, forest_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_returns_empty_forest_without_edges(spark):
    forest_df = union(spark.createDataFrame([], "a long, b long"))
    assert forest_df.columns == ["node", "root"] and forest_df.isEmpty()
