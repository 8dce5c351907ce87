"""Connected components of an edge list, using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a
per-node min aggregation and a join, so no task holds a node's adjacency list in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellargrade.llm.rows import Scratch, join_aggregate


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to its ``component_id``.

    The component id is the smallest id in the component. That root node is omitted from the
    output, as are isolated nodes.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    scratch = Scratch(input_edges.sparkSession)
    edges = scratch.stored(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = scratch.superseding(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, upper)")
    degrees = endpoints.groupBy("node").agg(
        F.max("upper").alias("upper"), F.count("*").alias("n")
    )
    return degrees.filter("upper = 1 AND n > 1").select(F.count("*")).first()[0] == 0


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_aggregate(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_aggregate(edges, _min_neighbours(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()
