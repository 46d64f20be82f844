"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step
reconnects edges to the smallest node of a neighbourhood and never increases the edge count. The number of steps
needed to collapse a chain is logarithmic in its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from paceline.operators.skew import lookup_join
from paceline.session import materialise


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    parents = edges.groupBy(col("high").alias("low")).agg(F.min("low").alias("parent"))
    return lookup_join(edges, parents, "low", "left").select(
        "high", coalesce("parent", "low").alias("low")
    )


def _small_star(edges: DataFrame, profile: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    edges_with_parent = lookup_join(edges, parents, "high", profile=profile)
    return edges_with_parent.select(
        child.alias("high"), col("parent").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        count_if(col("end") == "high").alias("parents"), count("*").alias("degree")
    )
    return nodes.filter((col("parents") > 0) & (col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list, using each component's smallest node as its ID.

    Root nodes and isolated nodes are omitted from the result, as each is its own component ID.
    """
    src, dst = edges.columns
    canonical_edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = materialise(canonical_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges), profile=edges))
    return edges.select(col("high").alias("node"), col("low").alias("component"))
