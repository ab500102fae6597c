"""Distributed union-find using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots have no row of their own. Each iteration attaches every node to its smallest neighbour
    (union), compresses the resulting paths (find), and keeps only the edges between different trees.
    The number of connected trees halves at least every two iterations. Each step is materialized to
    shared storage, so it survives executor loss and Spark can split skewed joins on a giant component.
    """
    edges = materialize(_canonicalize_edges(input_edges.toDF("node", "root")))
    roots = edges.limit(0)
    while not edges.isEmpty():
        parents = _compress_paths(
            materialize(edges.groupBy("node").agg(F.min("root").alias("root")))
        )
        roots = replace_with_roots(roots, "root", parents).unionByName(parents)
        edges = materialize(
            _canonicalize_edges(
                replace_with_roots(
                    replace_with_roots(edges, "node", parents), "root", parents
                )
            )
        )
    return materialize(roots)


def replace_with_roots(df: DataFrame, column_name: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in `column_name` with their roots, leaving unmatched nodes unchanged."""
    mapping = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    joined = df.join(mapping, F.col(column_name) == F.col("_node"), "left")
    return joined.withColumn(column_name, F.coalesce("_root", column_name)).drop(
        "_node", "_root"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node to the smaller, and deduplicate."""
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return edges.filter(F.col("node") != F.col("root")).select(*endpoints).distinct()


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node at its root using pointer jumping, which halves the depth each iteration."""
    while True:
        grandparents = materialize(
            replace_with_roots(
                parents.withColumn("before", F.col("root")), "root", parents
            )
        )
        if grandparents.filter(F.col("root") != F.col("before")).isEmpty():
            return parents
        parents = grandparents.drop("before")
