"""Backward as-of join: for each left row, the latest right row at or before its time, per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_backward(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str,
                  right_payload: Sequence[str], tie: str, bucket: str = "day") -> DataFrame:
    """Attach to every ``left`` row the ``right_payload`` of the latest right row with the same ``by``
    keys and ``right_time`` <= ``left_time`` (ties: larger ``tie``); nulls when there is none.

    Both sides are cut into (key, time bucket) groups. Inside a group, the
    two sides are merged on one time line and a running last-value window
    carries the latest right row forward. The latest right row of each
    earlier bucket comes from a small per-key table with one row per
    bucket, so even a key holding a large share of the rows is spread over
    as many tasks as it has buckets.
    """
    by = list(by)
    # A null key matches nothing, as in an equi-join.
    for c in by:
        right = right.filter(F.col(c).isNotNull())
    pay = F.struct(*[F.col(c) for c in right_payload])
    r = right.select(*by, F.col(right_time).alias("_t"), F.date_trunc(bucket, right_time).alias("_b"),
                     F.lit(0).alias("_kind"), F.col(tie).alias("_tie"), F.struct(F.col(right_time).alias("_t"), F.col(tie).alias("_tie"), pay.alias("p")).alias("_ev"))
    left_cols = [c for c in left.columns]
    l = left.select(*by, F.col(left_time).alias("_t"), F.date_trunc(bucket, left_time).alias("_b"), F.lit(1).alias("_kind"),
                    F.lit(None).cast(r.schema["_tie"].dataType).alias("_tie"),
                    F.lit(None).cast(r.schema["_ev"].dataType).alias("_ev"), F.struct(*left_cols).alias("_left"))
    r = r.withColumn("_left", F.lit(None).cast(l.schema["_left"].dataType))
    merged = r.unionByName(l)
    w = (Window.partitionBy(*by, "_b").orderBy("_t", "_kind", "_tie")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = merged.withColumn("_in", F.last("_ev", ignorenulls=True).over(w)).filter(F.col("_kind") == 1)
    per_bucket = merged.groupBy(*by, "_b").agg(F.max(F.when(F.col("_kind") == 0, F.col("_ev"))).alias("_last"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*by, "_b", F.last("_last", ignorenulls=True).over(before).alias("_prev"))
    j = inside.join(carry, by + ["_b"], "left")
    best = F.coalesce("_in", "_prev")
    return j.select("_left.*", *[best["p"][c].alias(c) for c in right_payload])
