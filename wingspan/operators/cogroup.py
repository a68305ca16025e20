"""Two tables side by side per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def side_by_side(left: DataFrame, right: DataFrame, key: Sequence[str], left_order: Sequence[str], left_fields: Sequence[str],
                 right_order: Sequence[str], right_fields: Sequence[str], names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """One row per ``key`` found in either table, with the list of its rows in each.

    The lists hold structs of the named fields, sorted ascending by the order
    columns (nulls first), which must tell rows apart. A table without rows of a
    key gives an empty list, and a null in a key equals another null. Both tables
    share one shuffle on the key.
    """
    def item(order: Sequence[str], fields: Sequence[str]) -> Column:
        return F.struct(*dict.fromkeys([*order, *fields]))

    def listed(c: str, fields: Sequence[str]) -> Column:
        return F.transform(F.sort_array(F.collect_list(c)), lambda r: F.struct(*[r[f].alias(f) for f in fields]))

    ours = left.select(*key, item(left_order, left_fields).alias("_l"))
    theirs = right.select(*key, item(right_order, right_fields).alias("_r"))
    return ours.unionByName(theirs, allowMissingColumns=True).groupBy(*key).agg(
        listed("_l", left_fields).alias(names[0]), listed("_r", right_fields).alias(names[1]))
