"""Singular vectors and orthonormal factors of the embedding matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.operators.tall_matrix import orthonormal, singular_vectors
from wingspan.session import work_path
from wingspan.sources.tables import read_table


def matrix_rows(spark: SparkSession, base: str) -> tuple[DataFrame, int]:
    """The embeddings that are finite vectors of the most frequent length (ties: the longer), and that length."""
    e = read_table(spark, base, "embeddings", ["vec_id", "embedding"]).withColumn("embedding", F.col("embedding").cast("array<double>"))
    finite = e.filter(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0))
    widest = finite.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = widest["width"] if widest else 0
    return finite.filter(F.size("embedding") == width), width


def embedding_svd(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Every embedding's entries in the ``k`` strongest left singular vectors, and the singular values."""
    rows, width = matrix_rows(spark, base)
    if not width:
        return rows.select("vec_id", F.col("embedding").alias("u"), F.col("embedding").alias("s"))
    u, s = singular_vectors(rows, "embedding", width, k)
    return rows.select("vec_id", u.alias("u"), F.lit(s.tolist()).cast("array<double>").alias("s"))


def embedding_qr(spark: SparkSession, base: str, r_path: str | None = None) -> DataFrame:
    """Every embedding's row of Q. R is written to ``r_path``, by default in the work folder, a row per line of it."""
    rows, width = matrix_rows(spark, base)
    if not width:
        return rows.select("vec_id", F.col("embedding").alias("q"))
    q, r = orthonormal(rows, "embedding", width, "vec_id")
    spark.createDataFrame([(i, line.tolist()) for i, line in enumerate(r)], "line int, r array<double>").coalesce(1).write.mode(
        "overwrite").parquet(r_path or work_path(spark, "embedding-qr"))
    return q
