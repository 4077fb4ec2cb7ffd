"""Connected components by alternating star contractions (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014). The iteration count grows with the logarithm of a component's size, not with its diameter.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit, when

from wardline.llm.shuffles import with_group_aggregate
from wardline.sources.workspace import materialize


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregate(
        edges, "node", "least", F.min, least("node", "root"), spread=col("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = _with_min_neighbour(edges.union(edges.select("root", "node")))
    return (
        neighbours.filter(col("root") > col("node"))
        .select("root", "least")
        .toDF("node", "root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return _with_min_neighbour(edges).select(source_node, "least").toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("root", lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((bool_or("points") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Return `(node, root)` for each non-root node in a two-column edge list. A root is its component's minimum node."""
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    contractions = cycle((_large_star, _small_star))
    while not _is_star_forest(edges):
        edges = materialize(next(contractions)(edges).distinct())
    return edges
