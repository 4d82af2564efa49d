"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import keep_stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for links ``a``, ``b``.

    Each round points every node and its neighbours to the smallest of them,
    first along larger and then along smaller neighbours, which shortens all
    paths until every component is a star. Links are kept in the shared
    checkpoint folder between rounds; only two sums per round reach the driver.
    A NULL end or a self-link adds nothing; no links give no rows.
    """
    links = keep_stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # Larger neighbours go to the smallest neighbour of the node.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        # Smaller neighbours, and the node itself, go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        links = keep_stage(small.where("a != b").distinct())
        after = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(20)"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = after
