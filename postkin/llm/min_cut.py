"""Minimum-cost binary labelling of a small graph using max-flow/min-cut (Greig et al., JRSS B, 1989)."""

from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties resolve to the smallest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge from the
    node to the sink. Each `(u, v, capacity)` in `edges` is undirected.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        parents = _find_augmenting_paths(supply, residual)
        demand_nodes = [node for node in parents if supply[node] < 0]
        if not demand_nodes:
            return [node in parents for node in range(len(supply))]
        for demand_node in demand_nodes:
            _augment(demand_node, parents, supply, residual)


def _find_augmenting_paths(
    supply: list[int], residual: list[dict[int, int]]
) -> dict[int, int | None]:
    """Return the parent map of a BFS from the source that stops at nodes with residual capacity to the sink."""
    queue = [node for node, amount in enumerate(supply) if amount > 0]
    parents: dict[int, int | None] = dict.fromkeys(queue)
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents:
                parents[neighbour] = node
                if supply[neighbour] == 0:
                    queue.append(neighbour)
    return parents


def _augment(
    demand_node: int,
    parents: dict[int, int | None],
    supply: list[int],
    residual: list[dict[int, int]],
) -> None:
    path_edges, node = [], demand_node
    while (parent := parents[node]) is not None:
        path_edges.append((parent, node))
        node = parent
    flow = min(
        supply[node],
        -supply[demand_node],
        *(residual[tail][head] for tail, head in path_edges),
    )
    supply[node] -= flow
    supply[demand_node] += flow
    for tail, head in path_edges:
        residual[tail][head] -= flow
        residual[head][tail] += flow
