"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from tillwise.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    ``input_edges`` has two columns of node ids. The edge count never increases, and the number of
    iterations is logarithmic in the length of the longest path. Adjacency lists are never collected
    in one task: the minimum neighbour is computed by aggregation, and adaptive query execution
    (AQE) splits the skewed joins caused by high-degree nodes.
    """
    id_cols = input_edges.columns
    directed_edges = input_edges.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges = materialize(directed_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    by_node = endpoints.groupBy("id").agg(expr("any(points) AND count(*) > 1 AS busy"))
    return by_node.filter("busy").isEmpty()


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return the minimum ``root`` for each ``node``, with ``node`` renamed to ``join_key``.

    The result is materialized because AQE cannot split a skewed join that reads directly from an
    aggregation.
    """
    return materialize(
        edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_find_min_neighbours(edges, "root"), "root", "left")
    return materialize(
        joined.select("node", coalesce("smallest", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_find_min_neighbours(edges, "node"), "node")
    new_edges = joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return new_edges.distinct()
