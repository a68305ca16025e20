"""Declared schemas and readers for the input tables.

Each table lives in ``<base>/<name>.parquet``. Columns are read by name and
cast to the declared type in one projection, so Catalyst still prunes
columns and pushes filters into the Parquet scan. Zone-less timestamps are
read as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wingspan.session import prepare

# Declared schemas of the service's own tables.
FLIGHT_HISTORY = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("FlightDate", T.DateType()),
    T.StructField("Carrier", T.StringType()),
    T.StructField("FlightNum", T.IntegerType()),
    T.StructField("TailNum", T.StringType()),
    T.StructField("Origin", T.StringType()),
    T.StructField("Dest", T.StringType()),
    T.StructField("CRSDepTime", T.IntegerType()),
    T.StructField("DepDelay", T.DoubleType()),
    T.StructField("ArrDelay", T.DoubleType()),
    T.StructField("Cancelled", T.IntegerType()),
    T.StructField("Diverted", T.IntegerType()),
    T.StructField("Distance", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ROUTE_DISTANCES = T.StructType([
    T.StructField("Origin", T.StringType()),
    T.StructField("Dest", T.StringType()),
    T.StructField("Distance", T.DoubleType()),
])

AIRPORTS = T.StructType([
    T.StructField("airport_code", T.StringType()),
    T.StructField("airport_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("tz_name", T.StringType()),
    T.StructField("elevation_ft", T.IntegerType()),
])

REQUEST_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("msg_ts", T.TimestampType()),
])

WEB_ACCESS_LOG = T.StructType([T.StructField("line", T.StringType())])

SCHEMAS = {
    "flight_history": FLIGHT_HISTORY,
    "route_distances": ROUTE_DISTANCES,
    "airports": AIRPORTS,
    "request_messages": REQUEST_MESSAGES,
    "web_access_log": WEB_ACCESS_LOG,
}

FLIGHT_KEY = ["FlightDate", "Carrier", "FlightNum", "Origin"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one input table, optionally only some columns, in its declared types."""
    prepare(spark)
    df = spark.read.parquet(table_path(base, name))
    schema = SCHEMAS.get(name)
    wanted = columns or (schema.fieldNames() if schema is not None else df.columns)
    if schema is None:
        return df.select(*wanted)
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in wanted])


def history(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "flight_history", columns)


def stream_parquet(spark: SparkSession, schema: T.StructType, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files at ``path`` (a folder, or one table file inside a folder).

    A single table file is streamed through its folder with a file-name
    filter, since the file source watches folders.
    """
    prepare(spark)
    r = spark.readStream.schema(schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    if path.endswith(".parquet") and not path.endswith("/"):
        folder, name = path.rsplit("/", 1)
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(p):
            return r.option("pathGlobFilter", name).parquet(folder)
    return r.parquet(path)


def stream_history(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """flight_history files as a stream, with the declared schema applied."""
    raw = T.StructType([f if f.name != "loaded_at" else T.StructField("loaded_at", T.TimestampNTZType())
                        for f in FLIGHT_HISTORY.fields])
    df = stream_parquet(spark, raw, path, files_per_trigger)
    return df.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
