"""Connected components of a link table, in few rounds however long the chains are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingspan.llm.tables import written


def _hook_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hook_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them. Needs a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every node of the links ``(a, b)``: root is the smallest node of its component.

    Alternates two hooking steps until the links are stars around their
    smallest nodes. Each round is written to the shared folder.
    """
    now = written(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            return now.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
                now.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
        state = found
        now = written(_hook_smaller(_hook_larger(now)), "links")
