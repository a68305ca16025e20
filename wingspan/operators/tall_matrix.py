"""Factors of a tall matrix whose rows are spread over the cluster.

A task reduces its rows to a triangle of at most as many rows as the matrix has
columns, and triangles are merged in a tree of the same kind. So tasks and the
driver hold a square of the matrix's width, never its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingspan.session import checkpoint_root

MERGED_AT_ONCE = 16
SAME = 1e-10  # a column that is left with so small a part of its length depends on those before it


def block(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def triangle(rows: DataFrame, column: str, width: int) -> np.ndarray:
    """R of the QR factors of the rows in ``column`` (arrays of ``width`` numbers), without negative diagonal entries."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for b in batches:
            if b.num_rows:
                r = np.linalg.qr(np.vstack([r, block(b.column(0), width)]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], ["r"])

    checkpoint_root(rows.sparkSession)
    parts = rows.select(column).mapInArrow(fold, "r array<double>").checkpoint()
    left = -(-parts.count() // width)
    while left > 1:
        left = -(-left // MERGED_AT_ONCE)
        parts = parts.repartition(left).mapInArrow(fold, "r array<double>").checkpoint()
    r = np.array([x["r"] for x in parts.collect()]).reshape(-1, width)
    r = np.linalg.qr(r, mode="r") if len(r) else r
    return r * np.where(np.diag(r) < 0, -1.0, 1.0)[:, None] if len(r) else r


def times(column: str | Column, matrix: np.ndarray) -> Column:
    """Each row in ``column`` times ``matrix``."""
    @F.arrow_udf("array<double>")
    def product(rows: pa.Array) -> pa.Array:
        return pa.array(list(block(rows, len(matrix)) @ matrix), pa.list_(pa.float64()))

    return product(column)


def singular_vectors(rows: DataFrame, column: str, width: int, k: int, least: float = 1e-9) -> tuple[Column, np.ndarray]:
    """The ``k`` strongest left singular vectors, as a column of their entries per row, and the singular values.

    The largest entry of each right singular vector is positive. Values below
    ``least`` times the largest count as zero and are left out.
    """
    _, s, vt = np.linalg.svd(triangle(rows, column, width), full_matrices=False)
    s = s[:k][s[:k] > least * (s[0] if len(s) else 0)]
    v = vt[:len(s)].T
    v = v * np.sign(v[np.abs(v).argmax(0), np.arange(len(s))]) if len(s) else v.reshape(width, 0)
    return times(column, v / s), s


def orthonormal(rows: DataFrame, column: str, width: int, id_col: str) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with their rows of Q as column ``q``, and R: the rows are Q times R, and Q's columns are orthonormal.

    R is upper triangular without negative diagonal entries. A column that
    depends on those before it adds no direction; numbers made from the ids stand
    in for it while Q is built. With fewer rows than columns, Q is as wide as there
    are rows.
    """
    size = rows.limit(width).count()
    if size < width:
        few = rows.select(id_col, column).collect()  # at most ``width`` rows
        q, r = np.linalg.qr(np.array([x[column] for x in few], float).reshape(size, width))
        sign = np.where(np.diag(r) < 0, -1.0, 1.0)
        made = rows.sparkSession.createDataFrame([(x[id_col], line.tolist()) for x, line in zip(few, q * sign)],
                                                 f"{id_col} {rows.schema[id_col].dataType.simpleString()}, q array<double>")
        return made, r * sign[:, None]
    first = triangle(rows, column, width)
    dependent = np.flatnonzero(np.diag(first) <= SAME * np.linalg.norm(first, axis=0))
    full, used = rows.select(id_col, column), column
    if len(dependent):
        spare = F.array(*[(F.xxhash64(F.lit(int(j)), id_col) / float(2 ** 63)) if j in dependent else F.col(column)[int(j)] for j in range(width)])
        full, used = full.withColumn("_spare", spare), "_spare"
        first = triangle(full, used, width)
    # A second round removes what rounding left in the first.
    full = full.withColumn("_q", times(used, np.linalg.inv(first)))
    second = triangle(full, "_q", width)
    q = full.withColumn("q", times("_q", np.linalg.inv(second)))
    r = second @ first
    if len(dependent):
        sums = [F.sum(F.col("q")[i] * F.col(column)[int(j)]).alias(f"r{i}_{j}") for j in dependent for i in range(int(j))]
        inner = q.agg(*sums).first().asDict() if sums else {}
        r[:, dependent] = 0
        for j in dependent:
            for i in range(int(j)):
                r[i, j] = inner[f"r{i}_{j}"]
    return q.select(id_col, "q"), r
