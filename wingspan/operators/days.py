"""Daily series without gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_days(observed: DataFrame, keys: DataFrame, key: str, day: str, value: str, first: dt.date, last: dt.date,
              back: int | None = None, ahead: int | None = None) -> DataFrame:
    """One row per key and day from ``first`` to ``last``: ``<key>, <day>, <value>, source``.

    ``observed`` holds at most one row per key and day; null values are gaps. A
    gap takes the value of the nearest earlier observed day at most ``back`` days
    before it, else that of the nearest later one at most ``ahead`` days after it,
    else null (None: no limit, 0: no filling from that side). Filled values are
    never passed on. ``source`` is observed, earlier, later or null.

    A key's window holds one row per day of the span, whatever the input's size.
    """
    days = keys.select(key).distinct().withColumn(day, F.explode(F.sequence(F.lit(first), F.lit(last))))
    seen = observed.filter(F.col(value).isNotNull()).select(key, day, F.struct(F.col(day).alias("on"), F.col(value).alias("value")).alias("seen"))
    order = Window.partitionBy(key).orderBy(day)
    found = days.join(seen, [key, day], "left").select(
        key, day, F.last("seen", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.first("seen", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("after"))

    def within(side: Column, distance: Column, limit: int | None) -> Column:
        return side.isNotNull() if limit is None else side.isNotNull() & (distance <= limit)

    earlier = within(F.col("before"), F.datediff(day, "before.on"), back)
    later = within(F.col("after"), F.datediff("after.on", day), ahead)
    source = F.when(F.col("before.on") == F.col(day), "observed").when(earlier, "earlier").when(later, "later")
    filled = found.withColumn("source", source)
    return filled.select(key, day, F.when(F.col("source") == "later", F.col("after.value")).when(
        F.col("source").isNotNull(), F.col("before.value")).alias(value), "source")
