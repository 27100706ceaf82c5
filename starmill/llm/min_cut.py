"""Max-flow/min-cut solver for binary labelling of small graphs."""

from __future__ import annotations

from collections.abc import Iterable


def find_source_side(
    gains: list[int], edges: Iterable[tuple[int, int, int]]
) -> list[int]:
    """Return the smallest node set that maximizes total gain minus the weight of the cut edges.

    A positive gain is a capacity from the source and a negative one a capacity to the sink.
    ``edges`` are undirected ``(node, node, weight)`` tuples. Each phase runs a breadth-first search
    from the source and pushes flow along the augmenting paths. When none remain, the nodes still
    reachable in the residual graph form the source side of the minimum cut.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for a, b, weight in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + weight

    while True:
        reachable = [node for node, capacity in enumerate(excess) if capacity > 0]
        predecessors = dict.fromkeys(reachable)
        sinks = []
        for node in reachable:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in predecessors:
                    predecessors[neighbour] = node
                    (sinks if excess[neighbour] < 0 else reachable).append(neighbour)
        if not sinks:
            return sorted(reachable)
        for sink in sinks:
            path, node = [], sink
            while predecessors[node] is not None:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[node], -excess[sink], *(residual[a][b] for a, b in path))
            excess[node] -= flow
            excess[sink] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
