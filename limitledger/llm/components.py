"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitledger.llm.storage import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node, root`` for links ``a, b``.

    Links are rewired towards smaller neighbours in turns (large star, then small star) until
    every node has one link, to a root that has none itself: the smallest of its component.
    Nodes that are their own root are left out.  Rows are joined and grouped by node only;
    nothing reaches the driver but a count per turn.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    while True:
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        # One row per link and one per node at most, so repeats can stay until the end of the turn.
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.union(least.where("least < node").select("node", "least"))
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        moved = large.join(least, "node").where("root > least").select("root", "least")
        links = stored(moved.union(least).distinct().toDF("node", "root"))
        ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("root", F.lit(0), F.lit(1)))
        unsettled = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0")
        if not unsettled.count():
            return links
