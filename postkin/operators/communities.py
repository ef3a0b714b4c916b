"""Detect communities of authors with similar posts by greedy modularity optimization.

As in the Louvain method (Blondel et al., 2008), whole communities are merged and individual authors are
reassigned. Here the updates run in parallel, using a few joins per iteration. Plain label propagation is
unsuitable: one prolific author links to nearly everyone and would collapse the graph into a single community.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postkin.operators.edges import STRONG_SIMILARITY, filter_valid_pairs
from postkin.operators.joins import lookup_join
from postkin.workspace import materialize_to_parquet

# Reassigning all authors at once would make neighbours oscillate between each other's communities.
_MOVING_PERCENT = 70


def detect_author_communities(
    pairs: DataFrame, min_similarity: float = STRONG_SIMILARITY, min_gain: float = 0.01
) -> DataFrame:
    """Return each connected author's `community`, identified by its minimum user ID, and the community size.

    Communities are merged first, then individual authors are reassigned. Each phase stops once the relative
    modularity gain is at most `min_gain`, which is guaranteed because modularity cannot exceed 1. An iteration
    that lowers modularity is discarded.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    strong_pairs = filter_valid_pairs(pairs, min_similarity).filter(
        "user_id_1 != user_id_2"
    )
    directed_edges = strong_pairs.selectExpr(
        "stack(2, user_id_1, user_id_2, user_id_2, user_id_1) AS (user_id, peer)"
    )
    edges = materialize_to_parquet(directed_edges.distinct())
    total_degree = max(edges.count(), 1)

    members = materialize_to_parquet(
        edges.groupBy("user_id").agg(
            F.count("*").alias("degree"), F.col("user_id").alias("label")
        )
    )
    modularity = _compute_modularity(members, edges, total_degree)
    for node_col, weight_col in (("label", "volume"), ("user_id", "degree")):
        for iteration in count():
            is_sampled = (
                f"pmod(xxhash64({iteration}, user_id), 100) < {_MOVING_PERCENT}"
            )
            can_move = F.expr("target < label" if node_col == "label" else is_sampled)
            reassigned = _reassign_communities(
                members, edges, total_degree, node_col, weight_col, can_move
            )
            gain = _compute_modularity(reassigned, edges, total_degree) - modularity
            if gain > 0:
                members = reassigned
                modularity = modularity + gain
            if gain <= min_gain * abs(modularity):
                break

    communities = members.groupBy("label").agg(
        F.min("user_id").alias("community"), F.count("*").alias("community_size")
    )
    return lookup_join(members, communities, ["label"]).select(
        "user_id", "community", "community_size"
    )


def _compute_modularity(
    members: DataFrame, edges: DataFrame, total_degree: int
) -> float:
    """Return the fraction of intra-community edges minus the fraction expected in a random graph."""
    dst_labels = members.selectExpr("user_id AS peer", "label AS target")
    internal = lookup_join(
        lookup_join(edges, members, ["user_id"]), dst_labels, ["peer"]
    ).filter("label = target")
    expected = (
        members.groupBy("label")
        .agg(F.expr(f"-pow(sum(degree), 2) / {total_degree} AS ends"))
        .select("ends")
    )
    return (
        internal.selectExpr("1D AS ends").union(expected).agg(F.sum("ends")).first()[0]
        or 0
    ) / total_degree


def _reassign_communities(
    members: DataFrame,
    edges: DataFrame,
    total_degree: int,
    node_col: str,
    weight_col: str,
    can_move: Column,
) -> DataFrame:
    """Move each node to the neighbouring community with the highest modularity gain, subject to `can_move`.

    `node_col` identifies the node, either an author or a whole community, and `weight_col` holds its degree.
    A community's `volume` is the sum of its members' degrees.
    """
    volumes = members.groupBy("label").agg(F.sum("degree").alias("volume"))
    with_volume = lookup_join(members, volumes, ["label"])
    src_nodes = with_volume.selectExpr(
        "user_id", f"{node_col} AS mover", f"{weight_col} AS weight", "label", "volume"
    )
    dst_nodes = with_volume.selectExpr(
        "user_id AS peer", "label AS target", "volume AS target_volume"
    )
    edge_counts = (
        lookup_join(lookup_join(edges, src_nodes, ["user_id"]), dst_nodes, ["peer"])
        .groupBy("mover", "weight", "label", "volume", "target", "target_volume")
        .count()
    )
    # Score each target community by the node's edge count into it minus the count expected at random.
    score_expr = f"count - weight / {total_degree} * target_volume"
    best_target_expr = (
        f"max(struct({score_expr} AS worth, target)) FILTER (WHERE target != label)"
    )
    internal_edges_expr = "sum(if(target = label AND volume > weight, count, 0))"
    moves = (
        edge_counts.groupBy("mover", "weight", "volume")
        .agg(
            F.expr(f"{best_target_expr} AS best"),
            F.expr(f"{internal_edges_expr} AS links_at_home"),
        )
        .filter(
            f"best.worth > links_at_home - weight / {total_degree} * (volume - weight)"
        )
        .selectExpr(f"mover AS {node_col}", "best.target")
    )
    label = F.coalesce(F.when(can_move, F.col("target")), "label")
    return materialize_to_parquet(
        lookup_join(members, moves, [node_col], "left").select(
            "user_id", "degree", label.alias("label")
        )
    )
