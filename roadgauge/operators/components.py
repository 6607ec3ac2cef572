"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.operators.joins import salted_join
from roadgauge.sources import scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge table with the ``smallest`` node in its component.

    The smallest node itself gets no row. Large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) alternate until each component is a star,
    which takes a logarithmic number of steps even for long chains and never adds edges.
    Every step is materialized to truncate lineage, so losing an executor recomputes only one step.
    The centre of a very large star is salted like any other hot key.
    """
    endpoints = ", ".join(edges.columns)
    current_edges = edges.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS other"
    )
    current_edges = current_edges.filter("node <> other").distinct()
    while not _is_star_forest(current_edges):
        current_edges = scratch.materialize(
            _small_star(scratch.materialize(_large_star(current_edges)))
        )
    return current_edges.withColumnRenamed("other", "smallest")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        expr("least(node, min(other)) AS smallest")
    )
    return salted_join(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_smallest_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "smallest AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_edges = _with_smallest_neighbour(edges).selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    node_status = edges_by_node.agg(
        expr("min(other) < node AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
