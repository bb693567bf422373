"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reckon.session import write_table


def _pulled_down(edges: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to its smallest neighbour (or to itself)."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
    return both.filter("low > node").join(least, "node").select(
        F.col("low").alias("node"), F.col("least").alias("low")).distinct()


def _gathered(edges: DataFrame) -> DataFrame:
    """Every node hands itself and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(least, "node").filter("low != least").select(
        F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    Each round keeps at most as many edges as there were, a hub's included, and few rounds
    are needed however long the chains are.  Every round's edges are written, so a lost
    executor costs no more than that round.
    """
    edges = write_table(edges.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = write_table(_gathered(_pulled_down(edges)), "links")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).unionByName(roots)
