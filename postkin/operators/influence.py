"""PageRank (Brin and Page, 1998) over the user-to-author like graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from postkin.workspace import (
    checkpoint_frame,
    checkpoint_with_metric,
    checkpoint_with_count,
    materialize_to_parquet,
)


def compute_author_pagerank(
    accepted_likes: DataFrame,
    n_iterations: int = 20,
    damping: float = 0.85,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    lane_links: int = 100_000,
) -> DataFrame:
    """Compute each user's PageRank `score` and the number of likes received from others. Scores sum to 1.

    A score is the inflow from incoming edges plus a uniform base score. The base score distributes the
    remaining rank mass, so dangling nodes need no separate pass.

    Each iteration exchanges only scores, not edges. Scores are broadcast if small enough; otherwise the edges
    are partitioned once, with high-degree users salted into buckets (`lane`) of about `lane_links` edges each.
    """
    like_counts = checkpoint_frame(
        accepted_likes.filter("user_id != author").groupBy("user_id", "author").count()
    )
    users, n_users = checkpoint_with_count(_build_user_nodes(like_counts, lane_links))
    edges = materialize_to_parquet(_links(like_counts, users, damping))
    use_salting = n_users > max_broadcast_rows
    if use_salting:
        n_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        edges = (
            edges.repartition(n_partitions, "node", "lane")
            .sortWithinPartitions("node", "lane")
            .persist()
        )

    inflow = users.selectExpr("node", "n_lanes", "0D AS inflow").limit(0)
    base_score = 1 / max(n_users, 1)
    for _ in range(n_iterations):
        next_inflow = _propagate_scores(edges, inflow, base_score, use_salting)
        inflow, total_inflow = checkpoint_with_metric(
            next_inflow, F.expr("coalesce(sum(inflow), 0)")
        )
        base_score = (1 - total_inflow) / max(n_users, 1)
    edges.unpersist()
    score_expr = f"coalesce(inflow, 0) + {base_score!r}D AS score"
    return users.join(inflow, "node", "left").selectExpr(
        "user_id", score_expr, "n_received"
    )


def _propagate_scores(
    edges: DataFrame, inflow: DataFrame, base_score: float, use_salting: bool
) -> DataFrame:
    """Run one PageRank iteration and return the new inflow of every node with incoming edges."""
    if use_salting:
        salted_inflow = inflow.withColumn(
            "lane", F.expr("explode(sequence(0L, n_lanes - 1))")
        )
        joined = edges.join(salted_inflow, ["node", "lane"], "left")
    else:
        joined = edges.join(F.broadcast(inflow), "node", "left")
    # Keep the base score outside the sums so the generated per-edge code never changes and is compiled only once.
    per_target = joined.groupBy(
        F.col("target").alias("node"), F.col("target_lanes").alias("n_lanes")
    )
    return per_target.agg(
        F.expr(
            f"sum(share * coalesce(inflow, 0)) + {base_score!r}D * sum(share) AS inflow"
        )
    )


def _build_user_nodes(like_counts: DataFrame, lane_links: int) -> DataFrame:
    """Build one row per user in the graph, with a numeric `node` id that is a cheaper join key than `user_id`."""
    endpoints = like_counts.selectExpr(
        "stack(2, user_id, count, 0L, author, 0L, count) AS (user_id, given, received)"
    )
    degrees = endpoints.groupBy("user_id").agg(
        F.sum("given").alias("n_given"), F.sum("received").alias("n_received")
    )
    return degrees.selectExpr(
        "*",
        "monotonically_increasing_id() AS node",
        f"n_given div {lane_links} + 1 AS n_lanes",
    )


def _links(like_counts: DataFrame, users: DataFrame, damping: float) -> DataFrame:
    """Build weighted edges, where `share` is the fraction of a node's score passed to `target`."""
    targets = users.selectExpr(
        "user_id AS author", "node AS target", "n_lanes AS target_lanes"
    )
    return lookup_join(
        lookup_join(like_counts, users, ["user_id"]), targets, ["author"]
    ).selectExpr(
        "node",
        "pmod(xxhash64(target), n_lanes) AS lane",
        "target",
        "target_lanes",
        f"{damping!r}D * count / n_given AS share",
    )
