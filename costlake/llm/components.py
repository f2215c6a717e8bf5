"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.llm.tables import stored


def _roots(near: DataFrame) -> DataFrame:
    """``near`` (node, root), where each root is smaller than its node, followed to the last root."""
    while True:
        far = near.select(F.col("node").alias("root"), F.col("root").alias("far"))
        after = stored(near.join(far, "root", "left").select("node", F.coalesce("far", "root").alias("root"),
                                                             F.col("far").isNotNull().alias("moved")), "roots")
        near = after.select("node", "root")
        if after.filter("moved").isEmpty():
            return near


def components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (a, b): columns node and root, the smallest node reachable.

    Each round hangs every node below its smallest neighbour, replaces the ends of links by the roots of these trees, and
    goes on with the links that are left between different roots. Links so shrink from round to round. Links with
    a null end are left out. Rounds are written to shared storage.
    """
    def between(a: str, b: str, rows: DataFrame) -> DataFrame:
        return stored(rows.filter(f"{a} != {b}").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")

    links = between("a", "b", links.filter("a IS NOT NULL AND b IS NOT NULL"))
    rounds = []
    while not links.isEmpty():
        rounds.append(_roots(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))))
        ends = [rounds[-1].select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("a", "b")]
        links = between("a_end", "b_end", links.join(ends[0], "a").join(ends[1], "b", "left").select(
            F.col("a_root").alias("a_end"), F.coalesce("b_root", "b").alias("b_end")))
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds.pop()
    for earlier in reversed(rounds):
        # Roots of this round that the later ones hung below others.
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = earlier.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")).union(found)
    return found.union(found.select("root", "root").distinct())
