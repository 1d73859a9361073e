"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.joins import with_group_aggregates
from ledgerloom.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component_id``, the smallest id in its component.

    ``pairs`` is an edge list with two id columns. The number of iterations is logarithmic in the
    path length. Each iteration is materialized, and no neighbourhood is collected in a single task.
    """
    edges = materialize(_orient_edges(pairs), "component-edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "component-edges")
    return edges.toDF("doc_id", "component_id")


def _orient_edges(pairs: DataFrame) -> DataFrame:
    """Return distinct edges from the larger ``node`` to the smaller ``neighbour``."""
    endpoints = F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias(
        "neighbour"
    )
    return pairs.select(*endpoints).filter("node != neighbour").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_id = F.min(F.least("node", "neighbour"))
    return with_group_aggregates(edges, ["node"], spread_by="neighbour", least=min_id)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    return larger_neighbours.select("neighbour", "least").toDF("node", "neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    source_node = F.when(F.col("neighbour") == F.col("least"), F.col("node"))
    source_node = source_node.otherwise(F.col("neighbour")).alias("moved")
    return _orient_edges(_with_min_neighbour(edges).select(source_node, "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    node_stats = _symmetrize_edges(edges).groupBy("node")
    node_stats = node_stats.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return node_stats.filter("degree > 1 AND least < node").count() == 0
