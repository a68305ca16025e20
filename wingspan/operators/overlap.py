"""How much sets have in common, for all pairs of them at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_overlaps(members: DataFrame, owner: str, element: Sequence[str]) -> DataFrame:
    """``a, b, size_a, size_b, common, overlap`` for every two owners (a < b) that share an element.

    ``members`` holds a row per owner and element; repeated rows count once.
    Elements are first counted by who owns them, so pairs are formed once per
    distinct list of owners and not once per element. Meant for elements that few
    owners share, such as the carriers on a route.
    """
    sets = members.select(owner, *element).distinct()
    owners = sets.groupBy(*element).agg(F.sort_array(F.collect_list(owner)).alias("owners")).filter(F.size("owners") > 1)
    lists = owners.groupBy("owners").agg(F.count("*").alias("n"))
    first = lists.select("n", "owners", F.posexplode("owners").alias("at", "a"))
    pairs = first.select("n", "a", F.explode(F.expr("slice(owners, at + 2, size(owners))")).alias("b"))
    sizes = sets.groupBy(owner).agg(F.count("*").alias("size"))
    common = pairs.groupBy("a", "b").agg(F.sum("n").alias("common"))
    both = common.join(sizes.select(F.col(owner).alias("a"), F.col("size").alias("size_a")), "a").join(
        sizes.select(F.col(owner).alias("b"), F.col("size").alias("size_b")), "b")
    return both.select("a", "b", "size_a", "size_b", "common",
                       (F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))).alias("overlap"))
