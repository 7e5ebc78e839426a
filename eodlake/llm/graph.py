"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(edges: DataFrame) -> DataFrame:
    """Each (node, other) edge with the smallest node among ``node`` and its others."""
    lowest = edges.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
    return edges.join(lowest, "node")


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(node, other)``: root is its component's smallest node.

    Alternates two steps until nothing changes: hang larger neighbours below the smallest
    neighbour, then hang smaller neighbours below it. The number of rounds grows with the
    logarithm of the longest path. Minima are pre-aggregated and joined back, so a node with
    very many edges is never gathered in one place. Each round is written to the checkpoint
    folder. Loops and repeated edges do no harm; an empty table gives an empty table.
    """
    tidy = lambda e: e.where("node > other").distinct()
    state = None
    edges = tidy(edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))).checkpoint()
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _lowest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        large = tidy(large)
        small = _lowest(large)
        edges = tidy(
            small.select(F.col("other").alias("node"), F.col("low").alias("other"))
            .union(small.select("node", F.col("low").alias("other")))
        ).checkpoint()
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return edges.select("node", F.col("other").alias("root")).union(
        edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    )
