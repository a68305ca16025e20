"""Running streams to the end of their input, with checkpoints, and keyed sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def run_available(stream: DataFrame, checkpoint: str, *, sink: str | None = None, fmt: str = "parquet",
                  mode: str = "append", batch: Callable[[DataFrame, int], None] | None = None,
                  partition_by: list[str] | None = None) -> StreamingQuery:
    """Process everything available now, then stop; resumable from ``checkpoint``.

    Either ``sink`` (a file sink, append mode) or ``batch`` (a function of
    (batch frame, batch id), for keyed or multi-output writes) receives the rows.
    """
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).trigger(availableNow=True)
    if batch is not None:
        w = w.foreachBatch(batch)
    else:
        w = w.format(fmt).option("path", sink)
        if partition_by:
            w = w.partitionBy(*partition_by)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch_id`` of a Parquet table, replacing it on replay.

    A replayed batch id rewrites the same partition with the same rows, so
    the table never holds a batch twice.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The batches written so far. The schema is declared: batches without rows leave no file that states it."""
    full = f"{schema}, batch_id bigint"
    return spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def first_write_by_key(batch: DataFrame, batch_id: int, path: str, key: list[str], order: list,
                       time_col: str | None = None, retention: str | None = None) -> None:
    """Append the rows of ``batch`` whose key is not yet in the table at ``path``.

    Within the batch the first row by ``order`` is kept per key. Keys already
    written by earlier batches are removed with an anti join; with
    ``time_col`` and ``retention`` the earliest time that matters is pushed
    into that scan, so it skips older files. Rows of this same batch id are
    ignored in the lookup, so a replay writes the same rows.
    """
    from wingspan.operators.topk import top_k_per_group
    spark = batch.sparkSession
    firsts = top_k_per_group(batch, key, order, 1).persist()
    new = firsts
    if path_exists(spark, path):
        schema = T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])
        seen = spark.read.schema(schema).parquet(path).filter(F.col("batch_id") != batch_id)
        if time_col and retention:
            since = firsts.agg((F.min(time_col) - F.expr(f"INTERVAL {retention}")).alias("t")).first()["t"]
            if since is not None:
                seen = seen.filter(F.col(time_col) >= F.lit(since))
        new = firsts.join(seen.select(*key).distinct(), key, "left_anti")
    write_batch_partition(new, path, batch_id)
    firsts.unpersist()
