"""Decoding of the scoring-request topic.

Messages arrive as (msg_offset, msg_partition, topic, msg_key, msg_value,
msg_ts) rows, whether read from the topic itself or from files holding its
messages. ``decode`` turns a batch or streaming frame of messages into typed
requests plus a ``reason`` column that is null for valid messages and one of
null_value, not_json, missing_field or bad_date otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wingspan.sources.tables import REQUEST_MESSAGES, table_path

# Declared payload schema. Every field is read as text first so a quoted
# number, a bare number and a malformed value can be told apart.
PAYLOAD = T.StructType([
    T.StructField("RequestId", T.StringType()),
    T.StructField("FlightDate", T.StringType()),
    T.StructField("Carrier", T.StringType()),
    T.StructField("FlightNum", T.StringType()),
    T.StructField("Origin", T.StringType()),
    T.StructField("Dest", T.StringType()),
    T.StructField("DepDelay", T.StringType()),
    T.StructField("RequestedAt", T.StringType()),
])
MESSAGE = T.StructType([T.StructField("payload", PAYLOAD), T.StructField("_corrupt", T.StringType())])
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

REQUEST_COLUMNS = ["RequestId", "FlightDate", "Carrier", "FlightNum", "Origin", "Dest", "DepDelay", "RequestedAt"]

REASONS = ["null_value", "not_json", "missing_field", "bad_date"]


def code(c: Column) -> Column:
    """Airport and carrier codes: surrounding blanks removed, upper case."""
    return F.upper(F.trim(c))


def decode(messages: DataFrame) -> DataFrame:
    """Typed request fields and a rejection ``reason`` for every message."""
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    # The parser stops at the end of an object and takes whatever follows. Inside a wider object and inside a list
    # it can't, and no text can pass for the end of both.
    m = F.from_json(F.concat(F.lit('{"payload":'), text, F.lit("}")), MESSAGE, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    # As a generated column, the parsed message is made once; otherwise each field and the filter on the reason parse it anew.
    parsed = messages.select("*", F.explode(F.array(F.struct(m.alias("m"), alone.alias("alone")))).alias("_m"))
    d = parsed.select("*", F.explode(F.array(F.when(F.col("_m.m._corrupt").isNull() & F.col("_m.alone"), F.col("_m.m.payload")))).alias("_j"))
    date_ok = F.col("_j.FlightDate").rlike(r"^\d{4}-\d{2}-\d{2}$")
    fdate = F.when(date_ok, F.try_to_date(F.col("_j.FlightDate"), "yyyy-MM-dd"))
    carrier, origin, dest = code(F.col("_j.Carrier")), code(F.col("_j.Origin")), code(F.col("_j.Dest"))

    def blank(c):
        return c.isNull() | (c == "")

    reason = (
        F.when(F.col("msg_value").isNull(), F.lit("null_value"))
        .when(F.col("_j").isNull(), F.lit("not_json"))
        .when(blank(F.col("_j.RequestId")) | blank(carrier) | blank(origin) | blank(dest)
              | blank(F.col("_j.FlightDate")), F.lit("missing_field"))
        .when(fdate.isNull(), F.lit("bad_date"))
    )
    return d.select(
        *[c for c in messages.columns],
        F.col("_j.RequestId").alias("RequestId"),
        fdate.alias("FlightDate"),
        carrier.alias("Carrier"),
        F.col("_j.FlightNum").try_cast("int").alias("FlightNum"),
        origin.alias("Origin"),
        dest.alias("Dest"),
        F.when(F.col("_j.DepDelay").rlike(NUMBER), F.col("_j.DepDelay").try_cast("double")).alias("DepDelay"),
        F.col("_j.RequestedAt").try_cast("timestamp").alias("RequestedAt"),
        reason.alias("reason"),
    )


def read_messages(spark: SparkSession, base: str) -> DataFrame:
    from wingspan.sources.tables import read_table
    return read_table(spark, base, "request_messages")


def stream_messages(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Messages as a stream from Parquet files holding the topic's rows."""
    from wingspan.sources.tables import stream_parquet
    raw = T.StructType([f if f.name != "msg_ts" else T.StructField("msg_ts", T.TimestampNTZType()) for f in REQUEST_MESSAGES.fields])
    df = stream_parquet(spark, raw, path, files_per_trigger)
    return df.withColumn("msg_ts", F.col("msg_ts").cast("timestamp"))


def topic_messages(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Messages straight from the request topic; needs the Kafka connector on the classpath."""
    k = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return k.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"), "topic",
                    F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), F.col("timestamp").alias("msg_ts"))


def messages_path(base: str) -> str:
    return table_path(base, "request_messages")


def valid_requests(spark: SparkSession, base: str) -> DataFrame:
    d = decode(read_messages(spark, base))
    return d.filter(F.col("reason").isNull()).drop("reason")


def first_copies(requests: DataFrame) -> DataFrame:
    """One row per RequestId: its lowest-offset valid message (batch form)."""
    from wingspan.operators.topk import top_k_per_group
    return top_k_per_group(requests, ["RequestId"], [F.col("msg_offset").asc()], 1)
