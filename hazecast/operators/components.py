"""Connected components of a graph, computed in a number of iterations logarithmic in its size.

The algorithm alternates the large-star and small-star operations of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.workspace import materialize


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("other")).alias("least")
    )
    # A struct key forces a shuffle directly below both join sides, so AQE can split partitions skewed by hub nodes.
    join_key = F.struct("node").alias("key")
    return (
        edges.select("*", join_key)
        .join(min_neighbours.select(join_key, "least"), "key")
        .drop("key")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges))
    return (
        neighbours.where(F.col("other") > F.col("node"))
        .select("other", "least")
        .toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_edges = _with_min_neighbour(edges).select(
        F.explode(F.array("node", "other")), "least"
    )
    return (
        new_edges.toDF("node", "other")
        .where(F.col("node") != F.col("other"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("edges"), F.min("other").alias("least"))
    )
    return nodes.where(
        (F.col("least") < F.col("node")) & (F.col("edges") > 1)
    ).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges (`node`, `other`), map each `node` to its `component`, identified by its minimum node.

    Isolated nodes and the minimum node of each component are omitted from the result.
    """
    oriented = edges.select(F.greatest("node", "other"), F.least("node", "other")).toDF(
        "node", "other"
    )
    edges = materialize(oriented.where(F.col("node") != F.col("other")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")
