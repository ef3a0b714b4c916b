"""Connected components, used to group posts that are transitively linked by strong similarity into stories.

Alternating large-star and small-star steps (Kiveris et al., SoCC 2014) rewire the edges until every node points
to the minimum node of its component. This takes a logarithmic number of steps, even for a long chain. Between
iterations, each task computes components over its local edges, which eliminates most of those steps.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.operators.edges import STRONG_SIMILARITY, filter_valid_pairs
from postkin.operators.joins import lookup_join
from postkin.workspace import materialize_to_parquet

# Arrow batches that a task processes at once: 500,000 edges by default, regardless of partition size.
_BATCHES_PER_CHUNK = 50


def group_connected_posts(
    pairs: DataFrame, min_similarity: float = STRONG_SIMILARITY
) -> DataFrame:
    """Return each connected post with its group ID (the minimum post ID in the group) and the group size."""
    components = connected_components(
        filter_valid_pairs(pairs, min_similarity), "tweet_id_1", "tweet_id_2"
    )
    members = components.selectExpr("node AS tweet_id", "component AS group_id")
    groups = members.groupBy("group_id").agg(F.expr("count(*) + 1 AS group_size"))
    roots = groups.selectExpr("group_id AS tweet_id", "group_id", "group_size")
    return roots.unionByName(lookup_join(members, groups, ["group_id"]))


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to the minimum node of its `component`. That root node has no row of its own.

    Node IDs may be numeric, string or binary. Self-loops and edges with a null endpoint are ignored.
    """
    endpoints = [
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    ]
    compressed_edges = _compress_paths(
        edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints)
    )
    while not _is_star_forest(compressed_edges):
        compressed_edges = _compress_paths(_small_star(_large_star(compressed_edges)))
    return compressed_edges.selectExpr("high AS node", "low AS component").distinct()


def local_connected_components(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node in each node's component, given an in-memory (2, n_edges) array of node indices."""
    root = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    rewired = lookup_join(
        edges.withColumnRenamed("low", "node"), min_neighbours, ["node"], "left"
    )
    return rewired.selectExpr("high", "coalesce(lowest, node) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    rewired = lookup_join(edges, min_neighbours, ["high"])
    return rewired.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    per_node = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    ).groupBy("node")
    neighbour_bounds = per_node.agg(
        F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest")
    )
    return neighbour_bounds.filter("lowest < node AND lowest != highest").isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    node_type = edges.schema["high"].dataType.simpleString()
    return materialize_to_parquet(
        edges.mapInArrow(_link_to_component_min, f"high {node_type}, low {node_type}")
    )


def _link_to_component_min(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with one edge from each non-root node to the minimum node of its local component."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("high", "low") for batch in chunk]
        )
        nodes = endpoints.unique().sort()
        root = local_connected_components(
            pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1), len(nodes)
        )
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"high": nodes.take(non_roots), "low": nodes.take(root[non_roots])}
        )
