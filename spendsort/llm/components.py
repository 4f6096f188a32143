"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond", 2014. The number of edges never
grows, and even a long chain converges in roughly O(log n) iterations. No step collects a node's
adjacency list: each computes a minimum, which allows map-side aggregation, and joins it back.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsort.operators.lookup import SizedTable, lookup, materialize_and_measure
from spendsort.session import materialize


def connected_components(edges: DataFrame) -> SizedTable:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest node reachable from it.

    The smallest node of each component is omitted. Self-loops, duplicate edges and edges with a null
    endpoint are ignored.
    """
    valid_edges = edges.toDF("one", "other").where(F.col("one") != F.col("other"))
    oriented = valid_edges.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("target"),
    )
    current_edges = materialize(oriented.distinct())
    while True:
        min_neighbours = materialize_and_measure(
            current_edges.groupBy("node").agg(F.min("target").alias("component"))
        )
        large_star_edges = _large_star(current_edges, min_neighbours)
        n_edges, n_moved = large_star_edges.agg(
            F.count("*"), F.count_if("moved")
        ).first()
        if n_moved == 0 and n_edges == min_neighbours.n_rows:
            return min_neighbours
        current_edges = materialize(_small_star(large_star_edges))


def component_of(node_col: str) -> Column:
    """Return a node's component after a left join to :func:`connected_components`."""
    return F.coalesce("component", node_col)


def _large_star(edges: DataFrame, min_neighbours: SizedTable) -> DataFrame:
    """Reconnect each node's larger neighbours to its neighbourhood's minimum. Star centres are hot join keys."""
    joined = lookup(
        edges,
        min_neighbours.select(F.col("node").alias("target"), "component"),
        ["target"],
    )
    return joined.select(
        "node",
        component_of("target").alias("target"),
        F.isnotnull("component").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize_and_measure(
        edges.groupBy("node").agg(F.min("target").alias("component"))
    )
    non_min_edges = lookup(edges, min_neighbours, ["node"], "inner").where(
        F.col("target") != F.col("component")
    )
    return (
        min_neighbours.rows.union(non_min_edges.select("target", "component"))
        .toDF("node", "target")
        .distinct()
    )
