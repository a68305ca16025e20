"""Stream scoring: requests from the topic to predictions on a topic and in a keyed store.

Every micro-batch is handled by one function: keep the first copy of each
RequestId not stored before, attach the route distance, featurise exactly
like batch training, score with the published model, then

* publish each prediction as a keyed JSON message (at least once), and
* store it by RequestId, written as the batch's own partition, so a
  replayed batch id rewrites the same rows and a restart duplicates nothing.

Unscorable requests (null DepDelay, unknown distance, unseen category) are
set aside with a reason.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.models import delay_forest as dm
from wingspan.plans.features import distance_table
from wingspan.plans.requests import with_distance
from wingspan.session import work_path
from wingspan.sources.requests import decode, messages_path, stream_messages
from wingspan.streaming.runner import path_exists, read_batches, run_available, write_batch_partition

STORE_COLUMNS = ["RequestId", "FlightDate", "Carrier", "Origin", "Dest", "DepDelay", "Distance", "Prediction", "probability"]
STORED = ("RequestId string, FlightDate date, Carrier string, Origin string, Dest string, DepDelay double, Distance double, "
          "Prediction double, probability array<double>")


def prediction_message(df: DataFrame) -> DataFrame:
    """Key = RequestId (UTF-8), value = the prediction as a JSON object."""
    value = F.to_json(F.struct(
        "RequestId", F.date_format("FlightDate", "yyyy-MM-dd").alias("FlightDate"), "Carrier", "Origin", "Dest",
        "DepDelay", "Distance", "Prediction"))
    return df.select(F.col("RequestId").cast("binary").alias("key"), value.cast("binary").alias("value"))


def publish_messages(messages: DataFrame, topic_path: str, servers: str | None = None, topic: str | None = None) -> None:
    """Append messages to the prediction topic, or to a folder of JSON files when no broker is given."""
    if servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    else:
        messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")) \
            .write.mode("append").json(topic_path)


def score_batch(model: PipelineModel, distances: DataFrame, store: str, topic: str, rejected: str,
                servers: str | None = None, topic_name: str | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        from wingspan.operators.topk import top_k_per_group
        spark = batch.sparkSession
        firsts = top_k_per_group(batch, ["RequestId"], [F.col("msg_offset").asc()], 1)
        if path_exists(spark, store):
            seen = read_batches(spark, store, STORED).filter(F.col("batch_id") != batch_id).select("RequestId")
            firsts = firsts.join(seen, "RequestId", "left_anti")
            if path_exists(spark, rejected):
                gone = read_batches(spark, rejected, "RequestId string").filter(F.col("batch_id") != batch_id).select("RequestId")
                firsts = firsts.join(gone, "RequestId", "left_anti")
        rows = with_distance(firsts, distances).persist()
        scored, aside = dm.score(model, rows)
        scored = scored.select(*STORE_COLUMNS).persist()
        publish_messages(prediction_message(scored), topic, servers, topic_name)
        write_batch_partition(scored, store, batch_id)
        write_batch_partition(aside.select("RequestId", "msg_offset", "reason"), rejected, batch_id)
        scored.unpersist()
        rows.unpersist()
    return handle


def run_scoring(spark: SparkSession, base: str, source: str | None = None, root: str | None = None,
                files_per_trigger: int | None = None) -> dict[str, str]:
    """Run the scoring stream over the available messages; return the output paths.

    ``root`` may name an earlier run's folder to resume it from its checkpoint.
    """
    model_path, _ = dm.train_and_publish(spark, base)
    model = dm.load(model_path)
    root = root or work_path(spark, "stream-score")
    paths = {k: f"{root}/{k}" for k in ["store", "topic", "rejected", "checkpoint"]}
    distances = distance_table(spark, base).persist()
    stream = decode(stream_messages(spark, source or messages_path(base), files_per_trigger)).filter(F.col("reason").isNull())
    run_available(stream, paths["checkpoint"],
                  batch=score_batch(model, distances, paths["store"], paths["topic"], paths["rejected"]))
    distances.unpersist()
    return paths


def flight_stream_score(spark: SparkSession, base: str) -> DataFrame:
    """One prediction per distinct RequestId, scored as the topic streams."""
    p = run_scoring(spark, base)
    return read_batches(spark, p["store"], STORED).select(*STORE_COLUMNS)


def flight_prediction_store(spark: SparkSession, base: str) -> DataFrame:
    """The keyed prediction store after the whole topic: RequestId, Prediction, probability, batch_id."""
    p = run_scoring(spark, base)
    return read_batches(spark, p["store"], STORED).select("RequestId", "Prediction", "probability", F.col("batch_id").cast("bigint"))


def flight_prediction_topic(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (key, value) messages published to the prediction topic."""
    p = run_scoring(spark, base)
    return spark.read.schema("key string, value string").json(p["topic"]).distinct()
