"""Version selection: keep one row per key by an ordering of versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column], versions_col: str | None = None) -> DataFrame:
    """One row per ``key``: the first row under ``order`` (a list of sort columns).

    Planned as one hash shuffle on ``key`` and a sort within partitions;
    Spark pushes a partial per-group limit below the shuffle, so each map
    task already drops superseded rows. With ``versions_col`` the number of
    distinct ``record_id`` values of the key is attached as well.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    out = df.withColumn("_rn", F.row_number().over(w))
    if versions_col:
        out = out.withColumn(versions_col, F.size(F.collect_set("record_id").over(Window.partitionBy(*key))).cast("bigint"))
    return out.filter(F.col("_rn") == 1).drop("_rn")


def distinct_records(df: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Drop exact repeated deliveries: rows equal in ``id_col`` are copies."""
    return df.dropDuplicates([id_col])
