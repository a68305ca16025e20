"""Feature jobs of the delay model: route key, calendar, classes, dictionaries, vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wingspan.functions.flight import (
    CATEGORY_COLUMNS,
    calendar_columns,
    delay_bucket,
    first_of_month,
    local_departure,
    route_key,
)
from wingspan.operators.dedupe import latest_per_key
from wingspan.plans.common import (
    CURRENT_FLIGHTS_SQL,
    DELAY_BUCKET_SQL,
    DISTINCT_HISTORY_SQL,
    version_order,
    current_flights,
    distinct_history,
)
from wingspan.sources.tables import FLIGHT_KEY, history, read_table


def flight_route_key(spark: SparkSession, base: str) -> DataFrame:
    """Route = Origin-Dest for every distinct delivered record."""
    df = distinct_history(spark, base, ["Origin", "Dest"])
    return df.select("record_id", "Origin", "Dest", route_key().alias("Route"))


ROUTE_KEY_SQL = f"""WITH {DISTINCT_HISTORY_SQL}
SELECT record_id, Origin, Dest, Origin || '-' || Dest AS Route FROM dh"""


def flight_calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Day of month, day of week (Sunday = 1) and day of year of each record's flight date."""
    df = distinct_history(spark, base, ["FlightDate"])
    cal = calendar_columns()
    return df.select("record_id", "FlightDate", *[c.alias(n) for n, c in cal.items()])


CALENDAR_FEATURES_SQL = f"""WITH {DISTINCT_HISTORY_SQL}
SELECT record_id, FlightDate, CAST(dayofmonth(FlightDate) AS INTEGER) AS DayOfMonth,
       CAST(dayofweek(FlightDate) + 1 AS INTEGER) AS DayOfWeek, CAST(dayofyear(FlightDate) AS INTEGER) AS DayOfYear
FROM dh"""


def flight_delay_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Arrival-delay class of every distinct record with a known arrival delay."""
    df = distinct_history(spark, base, ["ArrDelay"]).filter(F.col("ArrDelay").isNotNull())
    return df.select("record_id", "ArrDelay", delay_bucket().alias("ArrDelayBucket"))


DELAY_BUCKET_TABLE_SQL = f"""WITH {DISTINCT_HISTORY_SQL}
SELECT record_id, ArrDelay, {DELAY_BUCKET_SQL} AS ArrDelayBucket FROM dh WHERE ArrDelay IS NOT NULL"""


def distance_table(spark: SparkSession, base: str) -> DataFrame:
    """One distance per directed airport pair: the largest non-null imported value."""
    d = read_table(spark, base, "route_distances")
    return d.groupBy("Origin", "Dest").agg(F.max("Distance").alias("Distance"))


def flight_distance_table(spark: SparkSession, base: str) -> DataFrame:
    """The distance import reduced to a keyed lookup table, one row per pair."""
    return distance_table(spark, base)


DISTANCE_TABLE_SQL = """SELECT Origin, Dest, max(Distance) AS Distance FROM route_distances GROUP BY Origin, Dest"""


def flight_history_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """One current version per flight with the number of distinct deliveries seen."""
    df = history(spark, base)
    cols = df.columns
    return latest_per_key(df, FLIGHT_KEY, version_order(), versions_col="versions").select(*cols, "versions")


HISTORY_DEDUPE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY FlightDate, Carrier, FlightNum, Origin
                               ORDER BY loaded_at DESC, record_id DESC) AS rn,
         count(DISTINCT record_id) OVER (PARTITION BY FlightDate, Carrier, FlightNum, Origin) AS versions
  FROM flight_history) WHERE rn = 1"""


def category_frequencies(flights: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Per (feature, value): flights and the index by descending frequency, ties by value.

    One shuffle for the counts; the ranking window runs over the small
    dictionary (one row per distinct value), not over the flights.
    """
    pairs = flights.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns
    ])).alias("p")).select("p.*").filter(F.col("value").isNotNull())
    counts = pairs.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("flights"))
    w = Window.partitionBy("feature").orderBy(F.col("flights").desc(), F.col("value").asc())
    return counts.select(
        "feature", "value", (F.row_number().over(w) - 1).cast("double").alias("category_index"), "flights"
    )


def flights_with_route(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    cur = current_flights(spark, base, list(dict.fromkeys(["Dest"] + columns)))
    return cur.withColumn("Route", route_key())


def flight_category_index(spark: SparkSession, base: str) -> DataFrame:
    """Dictionaries of Carrier, Origin, Dest and Route by descending frequency."""
    return category_frequencies(flights_with_route(spark, base, []))


CATEGORY_INDEX_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
p AS (
  SELECT 'Carrier' AS feature, Carrier AS value FROM cur UNION ALL
  SELECT 'Origin', Origin FROM cur UNION ALL
  SELECT 'Dest', Dest FROM cur UNION ALL
  SELECT 'Route', Origin || '-' || Dest FROM cur),
c AS (SELECT feature, value, count(*) AS flights FROM p WHERE value IS NOT NULL GROUP BY feature, value)
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY flights DESC, value ASC) - 1 AS DOUBLE) AS category_index,
       flights
FROM c"""


def flight_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Carrier index by frequency and its indicator vector, dropping the last level."""
    cur = current_flights(spark, base, [])
    dictionary = category_frequencies(cur, ["Carrier"]).select(
        F.col("value").alias("Carrier"), F.col("category_index").alias("carrier_index"))
    size = dictionary.agg(F.count(F.lit(1)).alias("levels"))
    # The dictionary has one row per carrier; it is broadcast, as is the one-row level count.
    joined = cur.join(F.broadcast(dictionary), "Carrier").crossJoin(F.broadcast(size))
    onehot = F.transform(
        F.sequence(F.lit(0), F.col("levels") - 2),
        lambda i: F.when(i == F.col("carrier_index").cast("int"), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    return joined.select(
        *FLIGHT_KEY, "carrier_index",
        F.when(F.col("levels") > 1, onehot).otherwise(F.array().cast("array<double>")).alias("carrier_onehot"),
    )


def history_impute_delays(spark: SparkSession, base: str) -> DataFrame:
    """Fill null delays and distances with the column mean over current flights."""
    cols = ["DepDelay", "ArrDelay", "Distance"]
    cur = current_flights(spark, base, cols)
    means = cur.agg(*[F.avg(c).alias(f"m_{c}") for c in cols])
    # One-row statistics are broadcast to every task.
    j = cur.crossJoin(F.broadcast(means))
    filled = [F.coalesce(F.col(c), F.col(f"m_{c}")).alias(c) for c in cols]
    imputed = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0)).cast("int").alias("imputed")
    return j.select(*FLIGHT_KEY, *filled, imputed)


IMPUTE_DELAYS_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
m AS (SELECT avg(DepDelay) md, avg(ArrDelay) ma, avg(Distance) mdist FROM cur)
SELECT FlightDate, Carrier, FlightNum, Origin, coalesce(DepDelay, md) AS DepDelay,
       coalesce(ArrDelay, ma) AS ArrDelay, coalesce(Distance, mdist) AS Distance,
       CAST((DepDelay IS NULL)::INT + (ArrDelay IS NULL)::INT + (Distance IS NULL)::INT AS INTEGER) AS imputed
FROM cur, m"""


def feature_standardize(spark: SparkSession, base: str) -> DataFrame:
    """Unit-variance scaling (no centring) and min-max scaling of DepDelay and Distance."""
    cur = current_flights(spark, base, ["DepDelay", "Distance"]).filter(
        F.col("DepDelay").isNotNull() & F.col("Distance").isNotNull())
    stats = cur.agg(*[
        e for c in ["DepDelay", "Distance"] for e in (
            F.stddev_samp(c).alias(f"sd_{c}"), F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))
    ])
    j = cur.crossJoin(F.broadcast(stats))

    def std(c):
        sd = F.col(f"sd_{c}")
        # Zero deviation exactly when all values are equal.
        return F.when(sd.isNull() | (F.col(f"hi_{c}") == F.col(f"lo_{c}")), F.lit(0.0)).otherwise(F.col(c) / sd)

    def mm(c):
        lo, hi = F.col(f"lo_{c}"), F.col(f"hi_{c}")
        return F.when(hi == lo, F.lit(0.5)).otherwise((F.col(c) - lo) / (hi - lo))

    return j.select(*FLIGHT_KEY, std("DepDelay").alias("std_dep_delay"), std("Distance").alias("std_distance"),
                    mm("DepDelay").alias("minmax_dep_delay"), mm("Distance").alias("minmax_distance"))


STANDARDIZE_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
f AS (SELECT * FROM cur WHERE DepDelay IS NOT NULL AND Distance IS NOT NULL),
s AS (SELECT stddev_samp(DepDelay) sd1, min(DepDelay) lo1, max(DepDelay) hi1,
             stddev_samp(Distance) sd2, min(Distance) lo2, max(Distance) hi2 FROM f)
SELECT FlightDate, Carrier, FlightNum, Origin,
  CASE WHEN sd1 IS NULL OR hi1 = lo1 THEN 0.0 ELSE DepDelay / sd1 END AS std_dep_delay,
  CASE WHEN sd2 IS NULL OR hi2 = lo2 THEN 0.0 ELSE Distance / sd2 END AS std_distance,
  CASE WHEN hi1 = lo1 THEN 0.5 ELSE (DepDelay - lo1) / (hi1 - lo1) END AS minmax_dep_delay,
  CASE WHEN hi2 = lo2 THEN 0.5 ELSE (Distance - lo2) / (hi2 - lo2) END AS minmax_distance
FROM f, s"""


def flight_departure_utc(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled departure read in the origin airport's zone and converted to UTC.

    The airport list is a bounded dimension (one row per airport code) and
    is broadcast. Nonexistent or repeated local times take the earlier
    offset, which is what ``to_utc_timestamp`` does for gaps and overlaps.
    """
    df = distinct_history(spark, base, ["FlightDate", "Origin", "CRSDepTime"])
    ap = read_table(spark, base, "airports", ["airport_code", "tz_name"])
    j = df.join(F.broadcast(ap), df.Origin == ap.airport_code, "left")
    local = local_departure()
    return j.select(
        "record_id", "Origin", local.cast("timestamp").alias("dep_local"),
        F.when(F.col("tz_name").isNotNull() & local.isNotNull(),
               F.to_utc_timestamp(local.cast("timestamp"), F.col("tz_name"))).alias("dep_utc"),
    )


def dep_delay_quantile_bins(spark: SparkSession, base: str, bins: int = 10) -> DataFrame:
    """Ten roughly equal-count bins of DepDelay from approximate deciles.

    The split points come from one distributed quantile sketch (rank error
    0.001); the flights are then labelled in a map-only pass.
    """
    cur = current_flights(spark, base, ["DepDelay"]).filter(F.col("DepDelay").isNotNull())
    probs = [i / bins for i in range(1, bins)]
    splits = cur.agg(F.percentile_approx("DepDelay", probs, 1000).alias("q"))
    j = cur.crossJoin(F.broadcast(splits)).withColumn("q", F.array_distinct(F.array_sort("q")))
    # bin = number of distinct split points at or below the value
    b = F.size(F.filter("q", lambda s: s <= F.col("DepDelay"))).cast("double")
    return j.select(*FLIGHT_KEY, "DepDelay", b.alias("bin"))
