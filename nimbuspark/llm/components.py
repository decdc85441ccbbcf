"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbuspark.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``root``.

    ``links`` has two columns of comparable values, in any direction.  Each
    round hangs the neighbours of every node under the smallest of them, first
    the larger neighbours and then the smaller ones, until all links point to
    a root; the number of rounds grows with the logarithm of the longest
    chain.  Rounds are written to shared storage.  Neighbours are never
    gathered: a node with very many of them only meets its own minimum, and
    adaptive execution splits that join.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    edges, before = stored(edges, "links"), None
    while (state := _state(edges)) != before:
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour or itself."""
    both = edges.union(edges.select("root", "node")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
    return both.join(least, "node").where("near > node").select(F.col("near").alias("node"), "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.toDF("node", "root")).distinct()
