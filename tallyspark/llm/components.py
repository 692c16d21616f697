"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.ordering import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links each node's neighbours to the smallest of them (or the node itself).

    ``larger`` moves the neighbours above the node, otherwise the node and the
    neighbours below it. The smallest is found by an aggregate and joined back, so a
    node with very many neighbours is spread over tasks.
    """
    near = links.select("a", "b")
    if larger:
        near = near.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = near.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node with a link to another: the smallest node it can reach.

    ``links`` has two whole-number columns. Alternates between linking larger
    and smaller neighbours to the smallest one until nothing moves, which takes few
    rounds even for long chains. Each round is written to the shared folder.
    """
    first, second = links.columns[:2]
    now = stored(links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a > b").distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
        seen, now = state, stored(_star(_star(now, larger=True), larger=False), "links")
