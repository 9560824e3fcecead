"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum, which is partially aggregated map-side, followed by a join with the edges.
Adjacency lists are never collected, and the number of steps grows with the logarithm of the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from pedalcast.llm.cluster import store


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, root) for an edge list of two id columns, where ``root`` is the component's smallest id.

    Root nodes have no row of their own.
    """
    src_col, dst_col = pairs.columns
    edges = _normalise_edges(
        pairs.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate and materialize the edges that point from a larger ``node`` to a smaller ``root``."""
    return store(edges.filter("node > root").distinct())


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    The aggregate is materialized so that the skew join can split a high-degree node's edges across tasks.
    """
    joined = edges.join(
        store(_min_neighbours(edges)).withColumnRenamed("node", "root"), "root", "left"
    )
    return _normalise_edges(joined.selectExpr("node", "coalesce(lowest, root) AS root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), "node")
    return _normalise_edges(
        joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, true AS points), struct(root AS id, false AS points)))"
    )
    return (
        endpoints.groupBy("id")
        .agg(expr("any(points) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
