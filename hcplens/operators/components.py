"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path, the edge count never grows, and no
step collects a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hcplens.operators.joins import hot_keys, lookup_join, skew_aware_join
from hcplens.workspace import materialise_as_table


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for each node connected to a smaller one in the edge list ``df``.

    ``root`` is the smallest node in the component. Roots and isolated nodes are omitted.
    """
    edges = _materialise_edges(df.select(src_col, dst_col).toDF("node", "other"))
    while not _has_converged(edges):
        # Large-star leaves the node column unchanged, so its output has the same hot keys.
        edges = _materialise_edges(
            _small_star(_large_star(edges), hot_keys(edges, ["node"]))
        )
    return edges.withColumnRenamed("other", "root")


def _materialise_edges(edges: DataFrame) -> DataFrame:
    """Materialise deduplicated edges without self-loops, oriented so that ``node > other``."""
    return materialise_as_table(
        edges.filter("node != other")
        .select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        )
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("other")).agg(
        F.min("other").alias("lowest")
    )
    return skew_aware_join(edges, min_neighbours, ["other"], "left").select(
        "node", F.coalesce("lowest", "other").alias("other")
    )


def _small_star(edges: DataFrame, hot_key_hashes: list[int]) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    new_src = F.coalesce(F.nullif("other", "lowest"), "node")
    new_edges = lookup_join(edges, min_neighbours, ["node"], hot=hot_key_hashes).select(
        new_src, "lowest"
    )
    return new_edges.toDF("node", "other")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    return (
        edges.union(edges.select("other", "node"))
        .groupBy("node")
        .agg(F.count("*").alias("neighbours"), F.min("other").alias("lowest"))
        .filter("lowest < node AND neighbours > 1")
        .isEmpty()
    )
