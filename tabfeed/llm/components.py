"""Connected components of a large, distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfeed.llm.common import stored


def _to_least(links: DataFrame, either_way: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them (or to the node itself)."""
    if either_way:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    near = links.join(least, "a")
    if either_way:  # only larger neighbours move
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``id`` and ``component``, its smallest member.

    ``links`` has the integer columns ``a`` and ``b``. Neighbours are re-linked to the smallest
    node around, in turn among larger and smaller ones, until each component is a star; the
    number of turns grows with the logarithm of the longest chain. Every turn is stored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.where("a > b").distinct(), "links")
    mark = None
    while True:
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
        if now == mark:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        mark = now
        links = stored(_to_least(_to_least(links, True), False), "links")
