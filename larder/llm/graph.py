"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component, as node and root; the root itself is left out.

    Columns a and b of ``links`` are nodes. Two steps alternate until nothing changes: every node links its greater
    neighbours to its smallest one, then its smaller neighbours. Paths at least halve each time, and no step gathers a
    node's neighbours in one place: a grouped minimum meets the links again in a join.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = saved(links)
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        joined = links.join(least, "a")
        links = saved(joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
