"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carwash.llm.common import checkpoint


def _to_smallest(pairs: DataFrame, everyone: bool) -> DataFrame:
    """Link the neighbours ``b`` of each node ``a`` to the smallest of them (or ``a``, if smaller).

    With ``everyone``, ``pairs`` holds both directions and only neighbours above ``a`` are moved.
    """
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = pairs.join(smallest, "a")
    if everyone:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every linked node; the component is its smallest member.

    Alternates two steps until nothing changes: link all larger neighbours of a node to its smallest
    neighbour, then do the same for the smaller ones. The number of rounds grows with the logarithm
    of the longest chain, and no step holds more than one row per link. Nulls link nothing.
    """
    edges = checkpoint(
        _down(links.where(F.col(a) != F.col(b)).select(F.col(a).alias("a"), F.col(b).alias("b"))).distinct()
    )

    def state(df: DataFrame):
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = checkpoint(_to_smallest(_down(_to_smallest(both, True)), False))
        before, now = now, state(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _down(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
