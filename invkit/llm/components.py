"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invkit.llm.shared import materialize


def _hang(links: DataFrame) -> DataFrame:
    """Link every ``b`` and ``a`` itself to the smallest neighbour of ``a``, itself included.

    The smallest neighbour is aggregated before it is joined, so the links of a
    node with many neighbours stay spread over tasks.
    """
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: link all larger neighbours of a
    node to its smallest one, then do the same with its smaller neighbours and
    the node itself. Both keep components intact and flatten them to stars, in
    a number of rounds that grows with the logarithm of the graph's size.
    """
    links = materialize(links.select("a", "b").filter("a <> b"), "component_links")  # each round reads them several times
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _hang(both).filter("b > a and b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        small = _hang(down)
        links = materialize(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", F.col("least").alias("b"))).filter("a <> b").distinct(), "component_links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b") % 1_000_003)).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
