"""Delay statistics over current flights: distributions, moments, ranks, rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wingspan.functions.flight import delay_bucket, first_of_month
from wingspan.operators.topk import top_k, top_k_per_group
from wingspan.plans.common import CURRENT_FLIGHTS_SQL, DELAY_BUCKET_SQL, current_flights
from wingspan.sources.tables import FLIGHT_KEY


def labelled_flights(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    cur = current_flights(spark, base, list(dict.fromkeys(["ArrDelay"] + columns)))
    return cur.filter(F.col("ArrDelay").isNotNull())


def carrier_delay_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Per carrier and delay class: flights, mean departure delay and share of the carrier."""
    f = labelled_flights(spark, base, ["DepDelay"]).withColumn("ArrDelayBucket", delay_bucket())
    g = f.groupBy("Carrier", "ArrDelayBucket").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("DepDelay").alias("avg_dep_delay"))
    # The window runs over at most four rows per carrier.
    share = F.col("flights") / F.sum("flights").over(Window.partitionBy("Carrier"))
    return g.select("Carrier", "ArrDelayBucket", "flights", "avg_dep_delay", share.alias("share"))


DELAY_DISTRIBUTION_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
g AS (SELECT Carrier, {DELAY_BUCKET_SQL} AS ArrDelayBucket, count(*) AS flights, avg(DepDelay) AS avg_dep_delay
      FROM cur WHERE ArrDelay IS NOT NULL GROUP BY ALL)
SELECT Carrier, ArrDelayBucket, flights, avg_dep_delay,
       flights / sum(flights) OVER (PARTITION BY Carrier) AS share FROM g"""


def most_frequent(df: DataFrame, col: str) -> DataFrame:
    """One-row frame with the most frequent value of ``col`` (ties: smallest value)."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col(col).asc()).limit(1).select(col))


def flight_daily_delays(spark: SparkSession, base: str, dests: list[str] | None = None) -> DataFrame:
    """Per flight date, flights and mean delays into the chosen destinations.

    Without ``dests`` the most frequent destination is chosen, inside the
    plan (a one-row frame joined back), so no value passes through the driver.
    """
    cur = current_flights(spark, base, ["Dest", "DepDelay", "ArrDelay"])
    if dests is None:
        chosen = F.broadcast(most_frequent(cur, "Dest"))
        f = cur.join(chosen, "Dest", "left_semi")
    else:
        f = cur.filter(F.col("Dest").isin(list(dests)))
    return f.groupBy("FlightDate").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("DepDelay").alias("avg_dep_delay"),
        F.avg("ArrDelay").alias("avg_arr_delay"))


DAILY_DELAYS_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
top AS (SELECT Dest FROM cur GROUP BY Dest ORDER BY count(*) DESC, Dest LIMIT 1)
SELECT FlightDate, count(*) AS flights, avg(DepDelay) AS avg_dep_delay, avg(ArrDelay) AS avg_arr_delay
FROM cur WHERE Dest IN (SELECT Dest FROM top) GROUP BY FlightDate"""


def route_delay_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per route: flights, cancellations, diversions, delay means and extremes, late share."""
    cur = current_flights(spark, base, ["Dest", "DepDelay", "ArrDelay", "Cancelled", "Diverted"])
    a = F.col("ArrDelay")
    return cur.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("Cancelled").cast("bigint").alias("cancelled"),
        F.sum("Diverted").cast("bigint").alias("diverted"),
        F.avg("DepDelay").alias("avg_dep_delay"), F.avg(a).alias("avg_arr_delay"),
        F.min(a).alias("min_arr_delay"), F.max(a).alias("max_arr_delay"),
        (F.sum(F.when(a >= 15, 1.0).when(a.isNotNull(), 0.0)) / F.count(a)).alias("late_share"),
    )


ROUTE_DELAY_STATS_SQL = f"""WITH {CURRENT_FLIGHTS_SQL}
SELECT Origin, Dest, count(*) AS flights, CAST(sum(Cancelled) AS BIGINT) AS cancelled,
       CAST(sum(Diverted) AS BIGINT) AS diverted, avg(DepDelay) AS avg_dep_delay, avg(ArrDelay) AS avg_arr_delay,
       min(ArrDelay) AS min_arr_delay, max(ArrDelay) AS max_arr_delay,
       sum(CASE WHEN ArrDelay >= 15 THEN 1.0 WHEN ArrDelay IS NOT NULL THEN 0.0 END) / nullif(count(ArrDelay), 0) AS late_share
FROM cur GROUP BY Origin, Dest"""


def carrier_delay_moments(spark: SparkSession, base: str) -> DataFrame:
    """Variance, deviation, skewness, excess kurtosis, standard error and MAD per carrier.

    Two passes over the carrier groups: the first gives the mean, the second
    the absolute deviations; both are partial (map-side) aggregations.
    """
    f = labelled_flights(spark, base, [])
    a = F.col("ArrDelay")
    m = f.groupBy("Carrier").agg(
        F.count(F.lit(1)).alias("n"), F.avg(a).alias("mean"), F.var_samp(a).alias("var_samp"),
        F.stddev_samp(a).alias("stddev_samp"), F.var_pop(a).alias("var_pop"),
        F.skewness(a).alias("skewness"), F.kurtosis(a).alias("kurtosis"), (F.min(a) < F.max(a)).alias("_spread"))
    mad = (f.join(F.broadcast(m.select("Carrier", F.col("mean").alias("_mu"))), "Carrier")
           .groupBy("Carrier").agg(F.avg(F.abs(a - F.col("_mu"))).alias("mad")))
    n2 = F.col("n") >= 2
    return m.join(mad, "Carrier").select(
        "Carrier", "n", "mean",
        F.when(n2, F.col("var_samp")).alias("var_samp"), F.when(n2, F.col("stddev_samp")).alias("stddev_samp"),
        "var_pop",
        F.when(F.col("_spread"), F.col("skewness")).alias("skewness"),
        F.when(F.col("_spread"), F.col("kurtosis")).alias("kurtosis"),
        F.when(n2, F.col("stddev_samp") / F.sqrt(F.col("n"))).alias("sem"), "mad")


DELAY_MOMENTS_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
f AS (SELECT Carrier, ArrDelay FROM cur WHERE ArrDelay IS NOT NULL),
m AS (SELECT Carrier, count(*) n, avg(ArrDelay) mean, min(ArrDelay) < max(ArrDelay) spread FROM f GROUP BY Carrier),
c AS (SELECT f.Carrier, avg(power(ArrDelay - mean, 2)) m2, avg(power(ArrDelay - mean, 3)) m3,
             avg(power(ArrDelay - mean, 4)) m4, avg(abs(ArrDelay - mean)) mad
      FROM f JOIN m USING (Carrier) GROUP BY f.Carrier)
SELECT Carrier, n, mean,
  CASE WHEN n >= 2 THEN m2 * n / (n - 1) END AS var_samp,
  CASE WHEN n >= 2 THEN sqrt(m2 * n / (n - 1)) END AS stddev_samp,
  m2 AS var_pop,
  CASE WHEN spread THEN m3 / power(m2, 1.5) END AS skewness,
  CASE WHEN spread THEN m4 / (m2 * m2) - 3 END AS kurtosis,
  CASE WHEN n >= 2 THEN sqrt(m2 * n / (n - 1)) / sqrt(n) END AS sem,
  mad
FROM m JOIN c USING (Carrier)"""


def dep_arr_delay_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation and covariances of departure and arrival delay per carrier."""
    f = current_flights(spark, base, ["DepDelay", "ArrDelay"]).filter(
        F.col("DepDelay").isNotNull() & F.col("ArrDelay").isNotNull())
    g = f.groupBy("Carrier").agg(
        F.count(F.lit(1)).alias("n"), F.corr("DepDelay", "ArrDelay").alias("corr"),
        F.covar_pop("DepDelay", "ArrDelay").alias("covar_pop"), F.covar_samp("DepDelay", "ArrDelay").alias("covar_samp"),
        (F.min("DepDelay") < F.max("DepDelay")).alias("_vd"), (F.min("ArrDelay") < F.max("ArrDelay")).alias("_va"))
    ok = F.col("n") >= 2
    return g.select(
        "Carrier", "n", F.when(ok & F.col("_vd") & F.col("_va"), F.col("corr")).alias("corr"),
        F.when(ok, F.col("covar_pop")).alias("covar_pop"), F.when(ok, F.col("covar_samp")).alias("covar_samp"))


DELAY_CORRELATION_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
f AS (SELECT * FROM cur WHERE DepDelay IS NOT NULL AND ArrDelay IS NOT NULL)
SELECT Carrier, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min(DepDelay) < max(DepDelay) AND min(ArrDelay) < max(ArrDelay) THEN corr(DepDelay, ArrDelay) END AS corr,
  CASE WHEN count(*) >= 2 THEN covar_pop(DepDelay, ArrDelay) END AS covar_pop,
  CASE WHEN count(*) >= 2 THEN covar_samp(DepDelay, ArrDelay) END AS covar_samp
FROM f GROUP BY Carrier"""


def route_worst_flight(spark: SparkSession, base: str) -> DataFrame:
    """The latest-arriving flight of each route (ties: later date, larger number, carrier).

    A top-1 window: Spark places a partial per-group limit before the
    shuffle, so even a hot route sends only one row per map task.
    """
    f = labelled_flights(spark, base, ["Dest"])
    order = [F.col("ArrDelay").desc(), F.col("FlightDate").desc(), F.col("FlightNum").desc(), F.col("Carrier").asc()]
    return top_k_per_group(f, ["Origin", "Dest"], order, 1).select(
        "Origin", "Dest", "FlightDate", "Carrier", "FlightNum", "ArrDelay")


WORST_FLIGHT_SQL = f"""WITH {CURRENT_FLIGHTS_SQL}
SELECT Origin, Dest, FlightDate, Carrier, FlightNum, ArrDelay FROM cur WHERE ArrDelay IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Origin, Dest ORDER BY ArrDelay DESC, FlightDate DESC, FlightNum DESC, Carrier ASC) = 1"""


def routes_above_carrier_mean(spark: SparkSession, base: str, min_flights: int = 20) -> DataFrame:
    """Routes of a carrier, with at least ``min_flights``, whose mean delay beats the carrier's."""
    f = labelled_flights(spark, base, ["Dest"])
    routes = f.groupBy("Carrier", "Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("ArrDelay").alias("_s"))
    # Carrier means come from the route partials, not from a second pass over flights.
    carriers = routes.groupBy("Carrier").agg((F.sum("_s") / F.sum("flights")).alias("carrier_mean"))
    r = routes.withColumn("route_mean", F.col("_s") / F.col("flights"))
    return (r.join(carriers, "Carrier")
            .filter((F.col("flights") >= min_flights) & (F.col("route_mean") > F.col("carrier_mean")))
            .select("Carrier", "Origin", "Dest", "flights", "route_mean", "carrier_mean"))


ROUTES_ABOVE_CARRIER_MEAN_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
f AS (SELECT * FROM cur WHERE ArrDelay IS NOT NULL),
c AS (SELECT Carrier, avg(ArrDelay) carrier_mean FROM f GROUP BY Carrier),
r AS (SELECT Carrier, Origin, Dest, count(*) flights, avg(ArrDelay) route_mean FROM f GROUP BY ALL)
SELECT Carrier, Origin, Dest, flights, route_mean, carrier_mean FROM r JOIN c USING (Carrier)
WHERE flights >= 20 AND route_mean > carrier_mean"""

WEEKDAYS = ["sun", "mon", "tue", "wed", "thu", "fri", "sat"]


def carrier_weekday_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Mean arrival delay per carrier, one column per weekday (Sunday first)."""
    f = labelled_flights(spark, base, []).withColumn("_dow", F.dayofweek("FlightDate"))
    p = f.groupBy("Carrier").pivot("_dow", list(range(1, 8))).agg(F.avg("ArrDelay"))
    return p.select("Carrier", *[F.col(str(i + 1)).alias(d) for i, d in enumerate(WEEKDAYS)])


WEEKDAY_PIVOT_SQL = f"""WITH {CURRENT_FLIGHTS_SQL}
SELECT Carrier, {", ".join(f"avg(ArrDelay) FILTER (WHERE dayofweek(FlightDate) = {i}) AS {d}" for i, d in enumerate(WEEKDAYS))}
FROM cur WHERE ArrDelay IS NOT NULL GROUP BY Carrier"""


def carrier_cumulative_cancellations(spark: SparkSession, base: str) -> DataFrame:
    """Daily flights and cancellations per carrier with running totals and running maximum.

    Flights are first reduced to one row per carrier and day, so the
    running window sorts days, not flights.
    """
    cur = current_flights(spark, base, ["Cancelled"])
    d = cur.groupBy("Carrier", "FlightDate").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("Cancelled").cast("bigint").alias("cancelled"))
    w = Window.partitionBy("Carrier").orderBy("FlightDate").rowsBetween(Window.unboundedPreceding, 0)
    return d.select("Carrier", "FlightDate", "flights", "cancelled",
                    F.sum("flights").over(w).cast("bigint").alias("cum_flights"),
                    F.sum("cancelled").over(w).cast("bigint").alias("cum_cancelled"),
                    F.max("cancelled").over(w).cast("bigint").alias("max_daily_cancelled"))


CUMULATIVE_CANCELLATIONS_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
d AS (SELECT Carrier, FlightDate, count(*) flights, CAST(sum(Cancelled) AS BIGINT) cancelled FROM cur GROUP BY ALL)
SELECT Carrier, FlightDate, flights, cancelled,
  CAST(sum(flights) OVER w AS BIGINT) cum_flights, CAST(sum(cancelled) OVER w AS BIGINT) cum_cancelled,
  CAST(max(cancelled) OVER w AS BIGINT) max_daily_cancelled
FROM d WINDOW w AS (PARTITION BY Carrier ORDER BY FlightDate ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def most_delayed_flights(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k flights with the largest arrival delay, numbered 1..k."""
    f = labelled_flights(spark, base, ["Dest"])
    order = [F.col("ArrDelay").desc(), F.col("FlightDate").asc(), F.col("Carrier").asc(),
             F.col("FlightNum").asc(), F.col("Origin").asc()]
    return top_k(f, order, k).select(F.col("pos").cast("int"), "FlightDate", "Carrier", "FlightNum", "Origin", "Dest", "ArrDelay")


MOST_DELAYED_SQL = f"""WITH {CURRENT_FLIGHTS_SQL}
SELECT CAST(row_number() OVER (ORDER BY ArrDelay DESC, FlightDate, Carrier, FlightNum, Origin) AS INTEGER) pos,
       FlightDate, Carrier, FlightNum, Origin, Dest, ArrDelay
FROM cur WHERE ArrDelay IS NOT NULL ORDER BY pos LIMIT 100"""


def top_delays_per_origin(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k most delayed departures of each origin airport."""
    f = current_flights(spark, base, ["DepDelay"]).filter(F.col("DepDelay").isNotNull())
    order = [F.col("DepDelay").desc(), F.col("FlightDate").asc(), F.col("Carrier").asc(), F.col("FlightNum").asc()]
    return top_k_per_group(f, ["Origin"], order, k, "pos").select(
        "Origin", F.col("pos").cast("int"), "FlightDate", "Carrier", "FlightNum", "DepDelay")


TOP_DELAYS_PER_ORIGIN_SQL = f"""WITH {CURRENT_FLIGHTS_SQL}
SELECT * FROM (
  SELECT Origin, CAST(row_number() OVER (PARTITION BY Origin ORDER BY DepDelay DESC, FlightDate, Carrier, FlightNum) AS INTEGER) pos,
         FlightDate, Carrier, FlightNum, DepDelay FROM cur WHERE DepDelay IS NOT NULL) WHERE pos <= 5"""


def delay_rollup_carrier_origin_month(spark: SparkSession, base: str) -> DataFrame:
    """Flights and mean arrival delay with subtotals over carrier, origin and month."""
    cur = current_flights(spark, base, ["ArrDelay"]).withColumn("FlightMonth", first_of_month())
    r = cur.rollup("Carrier", "Origin", "FlightMonth").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("ArrDelay").alias("avg_arr_delay"),
        (F.grouping("Carrier") + F.grouping("Origin") + F.grouping("FlightMonth")).cast("int").alias("level"))
    return r.select("Carrier", "Origin", "FlightMonth", "level", "flights", "avg_arr_delay")


ROLLUP_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
f AS (SELECT *, date_trunc('month', FlightDate)::DATE AS FlightMonth FROM cur)
SELECT Carrier, Origin, FlightMonth,
       CAST(grouping(Carrier) + grouping(Origin) + grouping(FlightMonth) AS INTEGER) AS level,
       count(*) flights, avg(ArrDelay) avg_arr_delay
FROM f GROUP BY ROLLUP (Carrier, Origin, FlightMonth)"""


def origin_rolling_delay(spark: SparkSession, base: str) -> DataFrame:
    """Trailing seven-day mean departure delay per origin airport and day.

    Days are pre-aggregated per airport, so the range window scans daily
    rows; a hub with a third of all flights still has one row per day.
    """
    f = current_flights(spark, base, ["DepDelay"]).filter(F.col("DepDelay").isNotNull())
    d = f.groupBy("Origin", "FlightDate").agg(F.count(F.lit(1)).alias("flights"), F.sum("DepDelay").alias("_s"))
    w = Window.partitionBy("Origin").orderBy(F.unix_date("FlightDate")).rangeBetween(-6, 0)
    rf = F.sum("flights").over(w)
    return d.select("Origin", "FlightDate", "flights", rf.cast("bigint").alias("rolling_flights"),
                    (F.sum("_s").over(w) / rf).alias("rolling_mean"))


ROLLING_DELAY_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
d AS (SELECT Origin, FlightDate, count(*) flights, sum(DepDelay) s FROM cur WHERE DepDelay IS NOT NULL GROUP BY ALL)
SELECT a.Origin, a.FlightDate, a.flights, CAST(sum(b.flights) AS BIGINT) rolling_flights, sum(b.s) / sum(b.flights) rolling_mean
FROM d a JOIN d b ON a.Origin = b.Origin AND b.FlightDate BETWEEN a.FlightDate - INTERVAL 6 DAY AND a.FlightDate
GROUP BY a.Origin, a.FlightDate, a.flights"""


def arr_delay_histogram(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    """Counts of arrival delay in equal-width bins from the minimum to the maximum; empty bins kept."""
    f = labelled_flights(spark, base, [])
    rng = f.agg(F.min("ArrDelay").alias("lo"), F.max("ArrDelay").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(bins - 1)).otherwise(
        F.least(F.floor((F.col("ArrDelay") - F.col("lo")) / w), F.lit(bins - 1))).cast("int")
    counts = f.crossJoin(F.broadcast(rng)).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("flights"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return (grid.join(counts, "bin", "left").select(
        "bin", (F.col("lo") + F.col("bin") * w).alias("lower"), (F.col("lo") + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights")))


HISTOGRAM_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
f AS (SELECT ArrDelay FROM cur WHERE ArrDelay IS NOT NULL),
r AS (SELECT min(ArrDelay) lo, max(ArrDelay) hi FROM f),
c AS (SELECT CAST(CASE WHEN hi = lo THEN 19 ELSE least(floor((ArrDelay - lo) / ((hi - lo) / 20)), 19) END AS INTEGER) bin,
             count(*) flights FROM f, r GROUP BY 1)
SELECT CAST(g.b AS INTEGER) bin, lo + g.b * (hi - lo) / 20 lower, lo + (g.b + 1) * (hi - lo) / 20 upper,
       CAST(coalesce(flights, 0) AS BIGINT) flights
FROM range(20) g(b) CROSS JOIN r LEFT JOIN c ON c.bin = g.b"""


def arr_delay_density(spark: SparkSession, base: str, bandwidth: float = 5.0) -> DataFrame:
    """Gaussian kernel density of arrival delay at -60, -50, ..., 240 minutes.

    Delays are first counted per distinct value, so the kernel sum runs
    over distinct delays times 31 points, not over flights.
    """
    f = labelled_flights(spark, base, [])
    vals = f.groupBy("ArrDelay").agg(F.count(F.lit(1)).alias("c"))
    n = f.agg(F.count(F.lit(1)).alias("n"))
    points = spark.range(-60, 250, 10).select(F.col("id").cast("double").alias("x"))
    z = (F.col("x") - F.col("ArrDelay")) / bandwidth
    k = F.exp(-0.5 * z * z) / (bandwidth * (2 * 3.141592653589793) ** 0.5)
    # The 31 evaluation points are broadcast against the distinct delays.
    s = vals.crossJoin(F.broadcast(points)).groupBy("x").agg(F.sum(k * F.col("c")).alias("_s"))
    return s.crossJoin(F.broadcast(n)).select("x", (F.col("_s") / F.col("n")).alias("density"))


DENSITY_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
f AS (SELECT ArrDelay FROM cur WHERE ArrDelay IS NOT NULL)
SELECT CAST(p.x AS DOUBLE) x, avg(exp(-0.5 * power((p.x - ArrDelay) / 5.0, 2)) / (5.0 * sqrt(2 * pi()))) density
FROM range(-60, 250, 10) p(x) CROSS JOIN f GROUP BY p.x"""


def route_linear_fit(spark: SparkSession, base: str) -> DataFrame:
    """Per route, least-squares line of arrival delay on departure delay, with r²."""
    f = current_flights(spark, base, ["Dest", "DepDelay", "ArrDelay"]).filter(
        F.col("DepDelay").isNotNull() & F.col("ArrDelay").isNotNull())
    g = f.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("DepDelay", "ArrDelay").alias("_c"),
        F.var_samp("DepDelay").alias("_vx"), F.var_samp("ArrDelay").alias("_vy"),
        F.avg("DepDelay").alias("_mx"), F.avg("ArrDelay").alias("_my"),
        (F.min("DepDelay") < F.max("DepDelay")).alias("_sx"), (F.min("ArrDelay") < F.max("ArrDelay")).alias("_sy"))
    # A variance is zero exactly when all values are equal; floating sums can leave 1e-15 instead.
    ok = (F.col("n") >= 2) & F.col("_sx")
    slope = F.col("_c") / F.col("_vx")
    return g.select(
        "Origin", "Dest", "n", F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok & F.col("_sy"), F.col("_c") * F.col("_c") / (F.col("_vx") * F.col("_vy"))).alias("r2"))


LINEAR_FIT_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
g AS (SELECT Origin, Dest, count(*) n, covar_samp(DepDelay, ArrDelay) c, var_samp(DepDelay) vx, var_samp(ArrDelay) vy,
             avg(DepDelay) mx, avg(ArrDelay) my, min(DepDelay) < max(DepDelay) sx, min(ArrDelay) < max(ArrDelay) sy
      FROM cur WHERE DepDelay IS NOT NULL AND ArrDelay IS NOT NULL GROUP BY Origin, Dest)
SELECT Origin, Dest, n,
  CASE WHEN n >= 2 AND sx THEN c / vx END slope,
  CASE WHEN n >= 2 AND sx THEN my - c / vx * mx END intercept,
  CASE WHEN n >= 2 AND sx AND sy THEN c * c / (vx * vy) END r2
FROM g"""


def carrier_delay_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Flights outside the Tukey fences of their carrier's arrival delays.

    Delays are whole minutes, so the exact quartiles come from one aggregation
    that counts the flights of each delay.
    """
    f = labelled_flights(spark, base, [])
    q = f.groupBy("Carrier").agg(*[F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY ArrDelay)").alias(name)
                                   for name, p in (("q1", 0.25), ("q3", 0.75))])
    iqr = F.col("q3") - F.col("q1")
    q = q.select("Carrier", "q1", "q3", (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
                 (F.col("q3") + 1.5 * iqr).alias("upper_fence"))
    # One row per carrier: flights stay where they are instead of gathering by carrier.
    return (f.join(F.broadcast(q), "Carrier")
            .filter((F.col("ArrDelay") < F.col("lower_fence")) | (F.col("ArrDelay") > F.col("upper_fence")))
            .select("Carrier", "FlightDate", "FlightNum", "Origin", "ArrDelay", "q1", "q3", "lower_fence", "upper_fence"))


OUTLIERS_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
f AS (SELECT * FROM cur WHERE ArrDelay IS NOT NULL),
v AS (SELECT Carrier, ArrDelay v, count(*) c FROM f GROUP BY ALL),
cum AS (SELECT Carrier, v, sum(c) OVER (PARTITION BY Carrier ORDER BY v) cum, sum(c) OVER (PARTITION BY Carrier) n FROM v),
q AS (SELECT Carrier, min(v) FILTER (WHERE cum >= ceil(0.25 * n)) q1, min(v) FILTER (WHERE cum >= ceil(0.75 * n)) q3 FROM cum GROUP BY Carrier),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) lower_fence, q3 + 1.5 * (q3 - q1) upper_fence FROM q)
SELECT Carrier, FlightDate, FlightNum, Origin, ArrDelay, q1, q3, lower_fence, upper_fence
FROM f JOIN b USING (Carrier) WHERE ArrDelay < lower_fence OR ArrDelay > upper_fence"""


def route_delay_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay per route from a quantile sketch.

    The sketch's relative rank error is 1e-4, inside the allowed 1e-3; it
    merges map-side, so a busy route costs no more shuffle than a quiet one.
    """
    f = labelled_flights(spark, base, ["Dest"])
    g = f.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("ArrDelay", [0.5, 0.9, 0.99], 10000).alias("q"))
    return g.select("Origin", "Dest", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
