"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.scratch import materialize, materialize_measured


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Remove self-loops and duplicates, and return the materialized edges and their count."""
    normalized = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    distinct_edges, stats = materialize_measured(normalized.distinct())
    return distinct_edges, stats["rows"]


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    lookup = representatives.select("node", "leader").toDF(column, "_leader")
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's representative: the node within two hops with the lowest seeded hash."""
    min_hash_node = F.min_by("near", F.xxhash64("near", F.lit(seed))).alias("leader")
    adjacency = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
    one_hop_mapping = materialize(adjacency.groupBy("node").agg(min_hash_node))
    return materialize(
        _relabel(adjacency, "near", one_hop_mapping).groupBy("node").agg(min_hash_node)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge ``(a, b)`` to another node.

    Each component is identified by one of its nodes. Each iteration contracts nodes into nearby
    representatives and drops the resulting self-loops. The graph shrinks by a constant factor per
    iteration regardless of topology, so even a long chain converges in O(log n) iterations.
    Neighbours are aggregated rather than collected into lists, so there is no limit on node degree.
    """
    edges, edge_count = _simplify_edges(edges)
    mappings = []
    while edge_count:
        mapping = _select_representatives(edges, seed=len(mappings))
        mappings.append(mapping)
        edges, edge_count = _simplify_edges(
            _relabel(_relabel(edges, "a", mapping), "b", mapping)
        )

    # Later mappings are smaller, so composing them in reverse order keeps the joins small.
    components = mappings.pop() if mappings else edges.toDF("node", "leader")
    for mapping in reversed(mappings):
        components = _relabel(mapping, "leader", components)
    return components.select("node", F.col("leader").alias("component"))
