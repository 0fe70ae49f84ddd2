"""Graph algorithms implemented as iterative joins over an edge table of ``src``, ``dst`` and ``weight``.

Expects at most one edge per ordered pair of nodes, with positive weights. State is checkpointed after every
iteration, so query plans stay short and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.joins import broadcast_if_small
from meterhouse.scratch import checkpoint

_STEPS_PER_CHECKPOINT = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its ``weight_out``, ``weight_in`` and PageRank ``score``.

    Scores sum to 1, with a total error below ``tolerance``.

    The random surfer is modelled as a series of walks, each from one uniform teleport to the next, so a node's
    score is proportional to the time that walks spend there. With one walk starting at every node, a node's
    expected arrivals are 1 plus the inflow from its incoming edges. Unlike standard power iteration, this needs
    no global sum over dangling nodes, so each step is one join and one aggregation.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"the damping must lie in [0, 1), got {damping}")
    edges = checkpoint(edges)
    nodes = checkpoint(_compute_node_weights(edges, damping))
    node_count = nodes.count()
    transitions = checkpoint(_compute_transition_probabilities(edges, nodes, damping))
    transitions = broadcast_if_small(transitions, transitions.count())

    # Each step multiplies the error by at most the damping factor, so the last delta bounds the remaining error.
    contraction_factor = damping**_STEPS_PER_CHECKPOINT
    error_bound_factor = (
        2 * contraction_factor / (1 - contraction_factor) / (1 - damping)
    )

    arrivals = F.col("arrivals")
    time_spent = arrivals * F.col("dwell")
    state = nodes.withColumn("arrivals", F.lit(1 / (1 - damping)))
    total_time = 1.0
    while node_count:
        state = checkpoint(
            state.withColumnRenamed("arrivals", "before").join(
                _propagate_rank(state, transitions), "node"
            )
        )
        delta, terminated_walks, total_time = state.agg(
            F.sum(F.abs(arrivals - F.col("before"))),
            F.sum(arrivals * F.col("ending")),
            F.sum(time_spent),
        ).first()
        if delta * error_bound_factor <= tolerance * total_time:
            break
        # Renormalise so that as many walks terminate as start. This removes the slowest-decaying error component.
        state = state.drop("before").withColumn(
            "arrivals", arrivals * (node_count / terminated_walks)
        )
    return state.select(
        "node", "weight_out", "weight_in", (time_spent / total_time).alias("score")
    )


def _compute_node_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Compute weighted degrees, expected steps per visit (``dwell``) and termination probability (``ending``)."""
    endpoints = F.expr(
        """inline(array(
            named_struct('node', src, 'outward', weight, 'inward', 0, 'looping', if(src = dst, weight, 0)),
            named_struct('node', dst, 'outward', 0, 'inward', weight, 'looping', 0)))"""
    )
    self_loop_prob = (
        F.zeroifnull(F.try_divide(F.sum("looping"), F.sum("outward"))) * damping
    )
    teleport_prob = F.when(F.sum("outward") > 0, 1 - damping).otherwise(1.0)
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(
            F.sum("outward").alias("weight_out"),
            F.sum("inward").alias("weight_in"),
            (1 / (1 - self_loop_prob)).alias("dwell"),
            (teleport_prob / (1 - self_loop_prob)).alias("ending"),
        )
    )


def _compute_transition_probabilities(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute the transition probability (``chance``) from ``node`` to ``dst``.

    Every node also gets a zero-probability self-loop, so that nodes with no incoming edges are not dropped.
    """
    transition_prob = F.col("weight") / F.col("weight_out") * F.col("dwell") * damping
    out_edges = edges.filter("src != dst").join(nodes, F.col("src") == F.col("node"))
    self_loops = nodes.select(
        "node", F.col("node").alias("dst"), F.lit(0.0).alias("chance")
    )
    return out_edges.select("node", "dst", transition_prob.alias("chance")).unionByName(
        self_loops
    )


def _propagate_rank(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return the ``arrivals`` at each ``node`` after ``_STEPS_PER_CHECKPOINT`` propagation steps."""
    target = F.col("dst").alias("node")
    inflow = F.sum(F.col("arrivals") * F.col("chance")) + 1
    for _ in range(_STEPS_PER_CHECKPOINT):
        state = (
            state.join(transitions, "node")
            .groupBy(target)
            .agg(inflow.alias("arrivals"))
        )
    return state


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest-path ``weight`` from ``src`` to ``dst`` for every reachable pair of distinct nodes.

    Each iteration extends, by one edge, only the paths that improved in the previous iteration.
    """
    paths = checkpoint(
        edges.filter("src != dst").select(
            "src", "dst", "weight", F.lit(True).alias("improved")
        )
    )
    next_hops = paths.select(
        F.col("src").alias("dst"),
        F.col("dst").alias("next"),
        F.col("weight").alias("step"),
    )
    improved_count = paths.count()
    next_hops = broadcast_if_small(next_hops, improved_count)

    min_weight = F.min("weight")
    previous_weight = F.min("known")
    agg_exprs = min_weight.alias("weight"), (
        ~min_weight.eqNullSafe(previous_weight)
    ).alias("improved")
    while improved_count:
        extended_paths = (
            paths.filter("improved")
            .join(next_hops, "dst")
            .filter("src != next")
            .selectExpr(
                "src", "next AS dst", "weight + step AS weight", "NULL AS known"
            )
        )
        known_paths = paths.selectExpr("src", "dst", "weight", "weight AS known")
        paths = checkpoint(
            known_paths.unionByName(extended_paths)
            .groupBy("src", "dst")
            .agg(*agg_exprs)
        )
        improved_count = paths.filter("improved").count()
    return paths.drop("improved")


def detect_communities(edges: DataFrame, min_containment: float = 0.5) -> DataFrame:
    """Assign each ``node`` a ``community``, identified by one of its nodes. Edges are treated as undirected.

    Every node starts in its own community. In each iteration, a community picks the neighbour with the highest
    modularity gain and proposes a merge if the gain is positive or if its internal weight is at most
    ``min_containment`` of its volume (total weighted degree). Each iteration applies many merges and contracts
    the graph to one node per community. The algorithm stops when no merges are proposed.
    """
    symmetric_edges = edges.select("src", "dst", "weight").union(
        edges.select("dst", "src", "weight")
    )
    graph = checkpoint(_sum_edge_weights(symmetric_edges))
    total_weight = graph.agg(F.sum("weight")).first()[0]
    members = graph.selectExpr("src AS node", "src AS community").distinct()
    while total_weight:
        merges = checkpoint(
            _select_community_merges(graph, total_weight, min_containment)
        )
        if not (merge_count := merges.count()):
            break
        merges = broadcast_if_small(merges, merge_count)
        graph = checkpoint(
            _sum_edge_weights(
                _relabel_communities(
                    _relabel_communities(graph, "src", merges), "dst", merges
                )
            )
        )
        members = checkpoint(_relabel_communities(members, "community", merges))
    return members


def _select_community_merges(
    graph: DataFrame, total_weight: float, min_containment: float
) -> DataFrame:
    """Select this iteration's merges as source (``guest``) and target (``host``). No target is also a source."""
    weight, volume = F.col("weight"), F.col("volume")
    community_weights = graph.groupBy("src").agg(
        F.sum(weight).alias("volume"),
        F.sum(F.when(F.col("src") == F.col("dst"), weight).otherwise(0)).alias(
            "inside"
        ),
    )
    gain = weight - volume / total_weight * F.col("host_volume")
    best_target = F.max(
        F.struct(gain.alias("gain"), F.col("dst").alias("host"), "host_volume")
    )
    proposals = checkpoint(
        graph.filter("src != dst")
        .join(community_weights, "src")
        .join(
            community_weights.selectExpr("src AS dst", "volume AS host_volume"), "dst"
        )
        .groupBy(F.col("src").alias("guest"), "volume", "inside")
        .agg(best_target.alias("choice"))
        .filter(
            (F.col("choice.gain") > 0) | (F.col("inside") <= volume * min_containment)
        )
        .select("guest", "volume", "choice.host", "choice.host_volume")
    )
    # If the target also proposes a merge, only allow the smaller to merge into the larger. This prevents cycles.
    proposers = proposals.selectExpr("guest AS host", "true AS restless")
    allowed = proposals.join(proposers, "host", "left").filter(
        "restless IS NULL OR (volume, guest) < (host_volume, host)"
    )
    return allowed.join(
        allowed.selectExpr("guest AS host"), "host", "left_anti"
    ).select("guest", "host")


def _relabel_communities(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.withColumnRenamed("guest", column), column, "left")
    return joined.withColumn(column, F.coalesce("host", column)).select(df.columns)


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
