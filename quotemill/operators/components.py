"""Connected components, using the alternating star algorithm of Kiveris et al. (2014).

The number of iterations grows with the logarithm of a component's size rather than with its
diameter, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from quotemill.operators.joins import join_lookup
from quotemill.session import checkpoint_dataframe


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in a two-column edge list.

    A component's root is the node with the smallest ID.
    """
    endpoints = edges.columns
    directed_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    directed_edges = directed_edges.filter(col("node") != col("root")).distinct()
    while not _has_converged(directed_edges):
        directed_edges = checkpoint_dataframe(_small_star(_large_star(directed_edges)))
    return directed_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edges = edges.select("root", "node")
    return edges.toDF("node", "neighbor").union(reversed_edges)


def _has_converged(edges: DataFrame) -> bool:
    """Check that every component is a star: any node with a smaller neighbor has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("neighbors"), F.min("neighbor").alias("least"))
    )
    return degrees.filter(
        (col("least") < col("node")) & (col("neighbors") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    neighbors = _symmetrize_edges(edges)
    min_nodes = neighbors.groupBy("node").agg(
        least(F.min("neighbor"), "node").alias("root")
    )
    larger_neighbors = join_lookup(
        neighbors.filter(col("neighbor") > col("node")), min_nodes, "node"
    )
    return larger_neighbors.select(col("neighbor").alias("node"), "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    min_nodes = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    updated_edges = join_lookup(edges, min_nodes, "node").select(source_node, "least")
    return updated_edges.toDF("node", "root").distinct()
