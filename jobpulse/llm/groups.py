"""Joins and connected components for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.plans.materialize import cut_lineage

#: Groups with over this share of all rows are hot; there are at most 1/HOT_SHARE of them.
HOT_SHARE = 1e-3


def join_groups(rows: DataFrame, groups: DataFrame, by: list[str], size: str) -> DataFrame:
    """Give each row the columns of its group; `size` has the rows of each group.

    Hot groups are few by their definition, so they are broadcast and their rows
    stay where they are; only the rest is shuffled. Both frames are read twice.
    """
    hot = F.col(size) > max(1, int(rows.count() * HOT_SHARE))
    known = rows.join(F.broadcast(groups.filter(hot)), by, "left")
    rest = known.filter(F.col(size).isNull()).select(*rows.columns)
    return known.filter(F.col(size).isNotNull()).unionByName(rest.join(groups.filter(~hot), by))


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, root) from links (a, b) of longs.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours to its smallest one, then its smaller ones. Each keeps the
    components and needs no node's neighbours in one place. Rounds grow with the
    logarithm of the longest chain, and each is written to the shared folder.
    """
    edges = cut_lineage(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = cut_lineage(small.select("e.*").filter("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
