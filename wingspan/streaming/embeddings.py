"""Online k-means over embedding vectors arriving in batches, with decay of older batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wingspan.session import work_path
from wingspan.sources.tables import stream_parquet, table_path
from wingspan.streaming.runner import path_exists, run_available

EMBEDDINGS = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())),
                           T.StructField("label", T.IntegerType())])


def _sq_dist(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, t: acc + t)


def update_centers(batch: DataFrame, state: DataFrame | None, k: int, decay: float) -> DataFrame:
    """One step of decayed online k-means on a batch.

    Each vector goes to its nearest center; per cluster the new center is
    (decay * n_old * c_old + sum of batch vectors) / (decay * n_old + n_batch).
    The first batch seeds the centers with k of its vectors chosen by a hash of vec_id.
    """
    spark = batch.sparkSession
    x = batch.filter(F.col("embedding").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    if state is None:
        seeds = x.orderBy(F.xxhash64("vec_id"), "vec_id").limit(k)
        state = seeds.select(F.row_number().over(Window.orderBy("vec_id")).alias("c"),
                             F.col("x").alias("center"), F.lit(0.0).alias("weight"))
        state = state.select((F.col("c") - 1).cast("int").alias("cluster"), "center", "weight")
    cs = state.agg(F.array_sort(F.collect_list(F.struct("cluster", "center"))).alias("cs"))
    # k centers: a one-row frame, broadcast.
    d2 = F.transform("cs", lambda c: _sq_dist("x", c["center"]))
    near = F.element_at("cs", F.array_position(d2, F.array_min(d2)).cast("int"))["cluster"]
    a = x.crossJoin(F.broadcast(cs)).select(near.alias("cluster"), "x")
    sums = a.groupBy("cluster").agg(F.count(F.lit(1)).cast("double").alias("n"),
                                    F.array(*[F.sum(F.col("x")[i]) for i in range(_dim(x))]).alias("s"))
    j = state.join(sums, "cluster", "left")
    w_old = F.col("weight") * decay
    n = F.coalesce("n", F.lit(0.0))
    new_center = F.when(n > 0, F.zip_with("center", "s", lambda c, s: (c * w_old + s) / (w_old + n))).otherwise(F.col("center"))
    return j.select("cluster", new_center.alias("center"), (w_old + n).alias("weight"))


def _dim(x: DataFrame) -> int:
    return int(x.agg(F.max(F.size("x"))).first()[0])


def stream_kmeans_embeddings(spark: SparkSession, base: str, k: int = 10, decay: float = 0.9,
                             source: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Centers after every batch of the embedding stream: batch_id, cluster, center and decayed weight."""
    root = work_path(spark, "stream-kmeans")
    stream = stream_parquet(spark, EMBEDDINGS, source or table_path(base, "embeddings"), files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        prev = None
        if path_exists(s, f"{root}/centers"):
            hist = s.read.parquet(f"{root}/centers").filter(F.col("batch_id") < batch_id)
            last = hist.agg(F.max("batch_id")).first()[0]
            if last is not None:
                prev = hist.filter(F.col("batch_id") == last).drop("batch_id")
        if batch.limit(1).count() == 0:
            return
        new = update_centers(batch, prev, k, decay).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        new.write.mode("overwrite").parquet(f"{root}/centers/batch_id={batch_id}")

    run_available(stream, f"{root}/checkpoint", batch=handle)
    return spark.read.parquet(f"{root}/centers").select(
        F.col("batch_id").cast("bigint"), "cluster", "center", "weight")
