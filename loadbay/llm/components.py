"""Connected components of a graph given as a table of links.

Every round links each node's neighbours to the smallest of them (large star, then small
star), which needs only joins' worth of shuffles per round and a number of rounds that
grows with the logarithm of a chain's length.  A hub's links are grouped on the map side
first, so that none has to fit one task.  Merge joins keep the links out of the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.staging import staged


def _towards_smallest(links: DataFrame, large: bool) -> DataFrame:
    """One star step over links (a, b) with a > b."""
    if large:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least.hint("merge"), "a").where(F.col("b") > F.col("a") if large else F.col("b") != F.col("least"))
    linked = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        linked = linked.union(least.select("a", F.col("least").alias("b")))
    return linked.where("a != b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """`node` and the smallest node it reaches, `root`, for every linked node except the roots.

    `links` has columns a and b of one ordered type; direction, loops and repeats don't matter.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        pairs = staged(pairs, "links")
        state = pairs.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        pairs = _towards_smallest(_towards_smallest(pairs, large=True), large=False)
