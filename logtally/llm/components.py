"""Connected components of an undirected graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import written


def _least(edges: DataFrame, node: str, other: str) -> DataFrame:
    # Stored, so that a join with it can be split where a node has very many edges.
    return written(edges.groupBy(F.col(node).alias("_node")).agg(F.min(other).alias("_least")), "least")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per node that has an edge to another: ``node`` and ``component``, its smallest node.

    Every round hangs a node's larger neighbours, then its smaller ones, on the
    smallest node among them.  The number of rounds grows with the logarithm of the
    longest path, and only edges are shuffled.  Self-edges and rows with a null do
    not count; edges may repeat and point either way.
    """
    tree = written(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct(),
        "edges",
    )
    while True:
        both = tree.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            tree.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        least = _least(both, "u", "v")
        large = written(
            both.where("v > u")
            .join(least, F.col("u") == F.col("_node"))
            .select(F.col("v").alias("hi"), F.least("u", "_least").alias("lo"))
            .distinct(),
            "large-star",
        )
        least = _least(large, "hi", "lo")
        rest = large.join(least, F.col("hi") == F.col("_node")).where(F.col("lo") != F.col("_least"))
        tree = written(
            rest.select(F.col("lo").alias("hi"), F.col("_least").alias("lo"))
            .unionByName(least.select(F.col("_node").alias("hi"), F.col("_least").alias("lo")))
            .distinct(),
            "small-star",
        )
        # Done once every node hangs on a single one, and that one on none.
        between = tree.join(least, F.col("lo") == F.col("_node"), "left_semi")
        if tree.count() == least.count() and between.isEmpty():
            break
    roots = tree.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return tree.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
