import numpy as np

from meterhouse.analytics import queries
from meterhouse.operators.graphs import page_rank, detect_communities, shortest_paths
from meterhouse.summaries import create_small_df
from tests.support import assert_same_rows, rows, read_valid_trips_pandas

ROUTE_COLUMNS = ["PULocationID", "DOLocationID"]


def make_edges_df(spark, edges):
    return create_small_df(spark, edges, "src bigint, dst bigint, weight bigint")


def to_adjacency_matrix(edges, absent=0.0):
    nodes = sorted({int(node) for src, dst, _ in edges for node in (src, dst)})
    node_index = {node: i for i, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), absent)
    for src, dst, weight in edges:
        matrix[node_index[src], node_index[dst]] = weight
    return nodes, matrix


def reference_page_rank(edges):
    nodes, weights = to_adjacency_matrix(edges)
    num_nodes = len(nodes)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return list(zip(nodes, weights.sum(axis=1), weights.sum(axis=0), scores))


def count_trips_by_route(data_dir):
    return [
        (*route, count)
        for route, count in read_valid_trips_pandas(data_dir)
        .groupby(ROUTE_COLUMNS)
        .size()
        .items()
    ]


def test_page_rank_converges_with_dangling_nodes_self_loops_and_closed_cycle(spark):
    edges = [
        (1, 2, 5),
        (2, 1, 1),
        (3, 1, 1),
        (3, 4, 2),
        (5, 5, 99),
        (5, 3, 1),
        (6, 6, 1),
    ]
    assert_same_rows(
        rows(page_rank(make_edges_df(spark, edges))), reference_page_rank(edges)
    )


def test_zone_flow_rank_matches_reference_page_rank(spark, data_dir):
    assert_same_rows(
        rows(queries.zone_flow_rank(spark, data_dir)),
        reference_page_rank(count_trips_by_route(data_dir)),
    )


def test_shortest_paths_prefers_cheaper_multi_hop_path_over_direct_edge(spark):
    chain_edges = [(node, node + 1, 1) for node in range(6)]
    paths_df = shortest_paths(
        make_edges_df(spark, [*chain_edges, (0, 6, 100), (3, 3, 1)])
    )
    assert rows(paths_df) == [
        (src, dst, dst - src) for src in range(7) for dst in range(src + 1, 7)
    ]


def test_fastest_zone_paths_match_floyd_warshall(spark, data_dir):
    edges = [
        (src, dst, sorted(durations)[len(durations) // 2])
        for (src, dst), durations in read_valid_trips_pandas(data_dir)
        .groupby(ROUTE_COLUMNS)
        .duration
        if src != dst and len(durations) >= 3
    ]
    nodes, weights = to_adjacency_matrix(edges, absent=np.inf)
    distances = weights
    for via in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    expected = [
        (
            nodes[src],
            nodes[dst],
            distances[src, dst],
            weights[src, dst] if np.isfinite(weights[src, dst]) else None,
        )
        for src, dst in np.argwhere(np.isfinite(distances))
        if src != dst
    ]
    assert_same_rows(rows(queries.fastest_zone_paths(spark, data_dir)), expected)


def test_detect_communities_recovers_loosely_connected_cliques(spark):
    cliques = [range(0, 4), range(10, 15), range(20, 23)]
    edges = [
        (src, dst, 10)
        for clique in cliques
        for src in clique
        for dst in clique
        if src < dst
    ]
    assignments = rows(
        detect_communities(
            make_edges_df(spark, [*edges, (3, 10, 1), (14, 20, 1), (99, 99, 1)])
        )
    )
    communities = {
        frozenset(node for node, label in assignments if label == community)
        for _, community in assignments
    }
    assert communities == {*map(frozenset, cliques), frozenset([99])}


def test_zone_communities_meet_containment_and_modularity_thresholds(
    spark, training_dir
):
    nodes, flows = to_adjacency_matrix(count_trips_by_route(training_dir))
    result_pdf = (
        queries.zone_communities(spark, training_dir)
        .toPandas()
        .sort_values("location_id")
    )
    assert result_pdf.location_id.tolist() == nodes

    undirected_flows = flows + flows.T
    modularity = 0.0
    for district_id, district in result_pdf.groupby("district_id"):
        mask = (result_pdf.district_id == district_id).to_numpy()
        degree_sum = undirected_flows[mask].sum()
        internal_weight = undirected_flows[np.ix_(mask, mask)].sum()
        modularity += (
            internal_weight / undirected_flows.sum()
            - (degree_sum / undirected_flows.sum()) ** 2
        )
        assert district_id == district.location_id.min()
        assert set(district.district_zones) == {len(district)} and set(
            district.district_trip_ends
        ) == {degree_sum}
        assert (
            set(district.district_containment) == {internal_weight / degree_sum}
            and internal_weight / degree_sum > 0.5
        )
    assert modularity > 0.25
