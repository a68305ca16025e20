"""Distributed matrix products over vector columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gramian(df: DataFrame, col: str, dim: int) -> DataFrame:
    """Entries (i, j, value) of X^T X for the array column ``col`` of length ``dim``.

    Each partition multiplies its own rows in NumPy (one d x d block per
    task, Arrow-batched), and Spark sums the blocks: the tree of partial
    sums that a distributed Gramian needs, without emitting pairs per row.
    """
    def blocks(frames):
        acc = np.zeros((dim, dim))
        for pdf in frames:
            if len(pdf):
                x = np.stack(pdf[col].to_numpy()).astype(np.float64)
                acc += x.T @ x
        ii, jj = np.meshgrid(np.arange(dim), np.arange(dim), indexing="ij")
        yield pd.DataFrame({"i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"), "value": acc.ravel()})

    parts = df.select(F.col(col).cast("array<double>").alias(col)).mapInPandas(blocks, "i int, j int, value double")
    return parts.groupBy("i", "j").agg(F.sum("value").alias("value"))
