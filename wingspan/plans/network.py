"""Route-network jobs: coverage of the distance import, ranks, tails and airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wingspan.functions.flight import first_of_month
from wingspan.functions.geo import haversine_miles
from wingspan.plans.common import CURRENT_FLIGHTS_SQL, DISTINCT_HISTORY_SQL, current_flights, distinct_history
from wingspan.plans.features import distance_table
from wingspan.sources.tables import FLIGHT_KEY, read_table

SEP = "\u0001"


def carrier_network_size(spark: SparkSession, base: str) -> DataFrame:
    """Per carrier and month: distinct routes, airports, aircraft and flights.

    Each record is spread into tagged members (route, airport, tail, flight);
    one shuffle de-duplicates the members and a second counts them per kind,
    both with map-side partial aggregation.
    """
    df = distinct_history(spark, base, ["FlightDate", "Carrier", "FlightNum", "TailNum", "Origin", "Dest"])
    df = df.withColumn("FlightMonth", first_of_month())
    members = F.array(
        F.struct(F.lit("routes").alias("k"), F.concat_ws(SEP, "Origin", "Dest").alias("v")),
        F.struct(F.lit("airports").alias("k"), F.col("Origin").alias("v")),
        F.struct(F.lit("airports").alias("k"), F.col("Dest").alias("v")),
        F.struct(F.lit("tails").alias("k"), F.col("TailNum").alias("v")),
        F.struct(F.lit("flights").alias("k"),
                 F.concat_ws(SEP, F.col("FlightDate").cast("string"), F.col("FlightNum").cast("string"), "Origin").alias("v")),
    )
    m = df.select("Carrier", "FlightMonth", F.explode(members).alias("m")).select("Carrier", "FlightMonth", "m.k", "m.v")
    m = m.filter(F.col("v").isNotNull()).distinct()
    kinds = ["routes", "airports", "tails", "flights"]
    p = m.groupBy("Carrier", "FlightMonth").pivot("k", kinds).agg(F.count(F.lit(1)))
    return p.select("Carrier", "FlightMonth", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in kinds])


NETWORK_SIZE_SQL = f"""WITH {DISTINCT_HISTORY_SQL}
SELECT Carrier, date_trunc('month', FlightDate)::DATE FlightMonth,
  count(DISTINCT (Origin, Dest)) routes,
  (SELECT count(DISTINCT a) FROM unnest(list(Origin) || list(Dest)) t(a)) airports,
  count(DISTINCT TailNum) tails, count(DISTINCT (FlightDate, FlightNum, Origin)) flights
FROM dh GROUP BY ALL"""


def carrier_route_rank(spark: SparkSession, base: str) -> DataFrame:
    """Each carrier's routes ranked by flights: competition rank, dense rank, percent rank."""
    cur = current_flights(spark, base, ["Dest"])
    r = cur.groupBy("Carrier", "Origin", "Dest").agg(F.count(F.lit(1)).alias("flights"))
    # The window partitions hold one row per route of a carrier, not flights.
    w = Window.partitionBy("Carrier").orderBy(F.col("flights").desc())
    return r.select("Carrier", "Origin", "Dest", "flights", F.rank().over(w).alias("rnk"),
                    F.dense_rank().over(w).alias("dense_rnk"), F.percent_rank().over(w).alias("pct_rank"))


ROUTE_RANK_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
r AS (SELECT Carrier, Origin, Dest, count(*) flights FROM cur GROUP BY ALL)
SELECT Carrier, Origin, Dest, flights, CAST(rank() OVER w AS INTEGER) rnk, CAST(dense_rank() OVER w AS INTEGER) dense_rnk,
       percent_rank() OVER w pct_rank
FROM r WINDOW w AS (PARTITION BY Carrier ORDER BY flights DESC)"""


def route_changes_between_years(spark: SparkSession, base: str) -> DataFrame:
    """Carrier routes flown in only one of 2023 and 2024: 'started' or 'dropped'."""
    df = distinct_history(spark, base, ["FlightDate", "Carrier", "Origin", "Dest", "Cancelled"]).filter(F.col("Cancelled") == 0)
    y = F.year("FlightDate")
    g = df.filter(y.isin(2023, 2024)).groupBy("Carrier", "Origin", "Dest").agg(
        F.max((y == 2023).cast("int")).alias("a"), F.max((y == 2024).cast("int")).alias("b"))
    return g.filter(F.col("a") != F.col("b")).select(
        "Carrier", "Origin", "Dest", F.when(F.col("b") == 1, "started").otherwise("dropped").alias("change"))


ROUTE_CHANGES_SQL = f"""WITH {DISTINCT_HISTORY_SQL},
g AS (SELECT Carrier, Origin, Dest, max((year(FlightDate) = 2023)::INT) a, max((year(FlightDate) = 2024)::INT) b
      FROM dh WHERE Cancelled = 0 AND year(FlightDate) IN (2023, 2024) GROUP BY ALL)
SELECT Carrier, Origin, Dest, CASE WHEN b = 1 THEN 'started' ELSE 'dropped' END change FROM g WHERE a <> b"""


def airport_codes(spark: SparkSession, base: str) -> DataFrame:
    """The airport list's codes: a bounded dimension, broadcast by the jobs that use it."""
    return read_table(spark, base, "airports", ["airport_code"])


def orphan_airport_flights(spark: SparkSession, base: str) -> DataFrame:
    """Records whose origin, destination or both are missing from the airport list."""
    df = distinct_history(spark, base, ["Origin", "Dest"])
    codes = F.broadcast(airport_codes(spark, base))
    o = codes.select(F.col("airport_code").alias("Origin"), F.lit(True).alias("_ko"))
    d = codes.select(F.col("airport_code").alias("Dest"), F.lit(True).alias("_kd"))
    j = df.join(o, "Origin", "left").join(d, "Dest", "left")
    ko, kd = F.col("_ko").isNotNull(), F.col("_kd").isNotNull()
    return j.filter(~ko | ~kd).select(
        "record_id", "Origin", "Dest",
        F.when(~ko & ~kd, "both").when(~ko, "origin").otherwise("dest").alias("which"))


ORPHAN_SQL = f"""WITH {DISTINCT_HISTORY_SQL},
j AS (SELECT record_id, Origin, Dest, Origin IN (SELECT airport_code FROM airports) ko,
             Dest IN (SELECT airport_code FROM airports) kd FROM dh)
SELECT record_id, Origin, Dest, CASE WHEN NOT ko AND NOT kd THEN 'both' WHEN NOT ko THEN 'origin' ELSE 'dest' END which
FROM j WHERE NOT ko OR NOT kd"""


def route_distance_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Flown routes against the distance import: missing, unflown, mismatch or ok."""
    flown = distinct_history(spark, base, ["Origin", "Dest", "Distance"]).groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"), F.max("Distance").alias("flown_distance"))
    imp = distance_table(spark, base).select("Origin", "Dest", F.col("Distance").alias("imported_distance"),
                                             F.lit(True).alias("_imp"))
    j = flown.join(imp, ["Origin", "Dest"], "full")
    status = (F.when(F.col("_imp").isNull(), "missing").when(F.col("flights").isNull(), "unflown")
              .when(F.col("flown_distance").isNotNull() & F.col("imported_distance").isNotNull()
                    & (F.col("flown_distance") != F.col("imported_distance")), "mismatch").otherwise("ok"))
    return j.select("Origin", "Dest", F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
                    "flown_distance", "imported_distance", status.alias("status"))


DISTANCE_COVERAGE_SQL = f"""WITH {DISTINCT_HISTORY_SQL},
f AS (SELECT Origin, Dest, count(*) flights, max(Distance) flown_distance FROM dh GROUP BY ALL),
i AS (SELECT Origin, Dest, max(Distance) imported_distance FROM route_distances GROUP BY ALL)
SELECT coalesce(f.Origin, i.Origin) Origin, coalesce(f.Dest, i.Dest) Dest, CAST(coalesce(flights, 0) AS BIGINT) flights,
  flown_distance, imported_distance,
  CASE WHEN i.Origin IS NULL THEN 'missing' WHEN f.Origin IS NULL THEN 'unflown'
       WHEN flown_distance IS NOT NULL AND imported_distance IS NOT NULL AND flown_distance <> imported_distance THEN 'mismatch'
       ELSE 'ok' END status
FROM f FULL JOIN i ON f.Origin = i.Origin AND f.Dest = i.Dest"""


def busiest_routes(spark: SparkSession, base: str, support: float = 0.005) -> DataFrame:
    """Routes with at least ``support`` of all records, exact counts, and the top route(s)."""
    df = distinct_history(spark, base, ["Origin", "Dest"])
    counts = df.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("flights"))
    total = counts.agg(F.sum("flights").alias("_t"))
    heavy = counts.crossJoin(F.broadcast(total)).filter(F.col("flights") >= F.lit(support) * F.col("_t"))
    # At most 1 / support routes qualify, so the unpartitioned max runs over a bounded set.
    top = F.max("flights").over(Window.partitionBy())
    return heavy.select("Origin", "Dest", "flights", (F.col("flights") / F.col("_t")).alias("share"),
                        (F.col("flights") == top).alias("is_top"))


BUSIEST_ROUTES_SQL = f"""WITH {DISTINCT_HISTORY_SQL},
c AS (SELECT Origin, Dest, count(*) flights FROM dh GROUP BY ALL),
t AS (SELECT sum(flights) t, max(flights) m FROM c)
SELECT Origin, Dest, flights, flights / t share, flights = m is_top FROM c, t WHERE flights >= 0.005 * t"""


def route_matrix_two_hop(spark: SparkSession, base: str) -> DataFrame:
    """Non-zero entries of A·A for the airport-to-airport flight-count matrix A.

    A has at most one entry per airport pair; the product joins A with
    itself on the middle airport and sums, all as DataFrame shuffles.
    """
    a = distinct_history(spark, base, ["Origin", "Dest"]).groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).cast("double").alias("v"))
    left = a.select(F.col("Origin").alias("i"), F.col("Dest").alias("k"), F.col("v").alias("v1"))
    right = a.select(F.col("Origin").alias("k"), F.col("Dest").alias("j"), F.col("v").alias("v2"))
    p = left.join(right, "k").groupBy("i", "j").agg(F.sum(F.col("v1") * F.col("v2")).alias("value"))
    return p.filter(F.col("value") != 0)


TWO_HOP_SQL = f"""WITH {DISTINCT_HISTORY_SQL},
a AS (SELECT Origin, Dest, count(*)::DOUBLE v FROM dh GROUP BY ALL)
SELECT l.Origin i, r.Dest j, sum(l.v * r.v) value FROM a l JOIN a r ON l.Dest = r.Origin GROUP BY ALL HAVING sum(l.v * r.v) <> 0"""


def airport_pair_distances(spark: SparkSession, base: str) -> DataFrame:
    """Haversine miles between every ordered pair of airports with coordinates, with the imported distance.

    The airport list is a fixed dimension (it does not grow with the
    flights), so its pairs are produced by joining the broadcast list with itself.
    """
    ap = read_table(spark, base, "airports", ["airport_code", "latitude", "longitude"]).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    a = ap.select(F.col("airport_code").alias("origin"), F.col("latitude").alias("la1"), F.col("longitude").alias("lo1"))
    b = ap.select(F.col("airport_code").alias("dest"), F.col("latitude").alias("la2"), F.col("longitude").alias("lo2"))
    pairs = a.join(F.broadcast(b), F.col("origin") != F.col("dest"))
    imp = distance_table(spark, base).select(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
                                             F.col("Distance").alias("imported"))
    return pairs.join(imp, ["origin", "dest"], "left").select(
        "origin", "dest", haversine_miles(F.col("la1"), F.col("lo1"), F.col("la2"), F.col("lo2")).alias("miles"), "imported")


PAIR_DISTANCES_SQL = """WITH ap AS (SELECT * FROM airports WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
i AS (SELECT Origin, Dest, max(Distance) imported FROM route_distances GROUP BY ALL)
SELECT a.airport_code origin, b.airport_code dest,
  2 * 3958.8 * asin(least(1.0, sqrt(power(sin(radians(b.latitude - a.latitude) / 2), 2)
     + cos(radians(a.latitude)) * cos(radians(b.latitude)) * power(sin(radians(b.longitude - a.longitude) / 2), 2)))) miles,
  imported
FROM ap a JOIN ap b ON a.airport_code <> b.airport_code
LEFT JOIN i ON i.Origin = a.airport_code AND i.Dest = b.airport_code"""


def daily_distinct_tails_approx(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per day and origin (2 % relative error)."""
    df = read_table(spark, base, "flight_history", ["FlightDate", "Origin", "TailNum"]).filter(F.col("TailNum").isNotNull())
    return df.groupBy("FlightDate", "Origin").agg(F.approx_count_distinct("TailNum", 0.02).alias("tails_approx"))


def tail_legs(spark: SparkSession, base: str, cancelled_ok: bool) -> DataFrame:
    cur = current_flights(spark, base, ["TailNum", "CRSDepTime", "Dest", "Cancelled", "DepDelay", "ArrDelay"])
    cur = cur.filter(F.col("TailNum").isNotNull() & F.col("CRSDepTime").isNotNull())
    if not cancelled_ok:
        cur = cur.filter(F.col("Cancelled") == 0)
    return cur


def itineraries(spark: SparkSession, base: str) -> DataFrame:
    """Per (TailNum, FlightDate): legs and the airports visited in departure order.

    An aircraft-day holds a handful of legs, so gathering them is bounded.
    """
    legs = tail_legs(spark, base, cancelled_ok=False)
    g = legs.groupBy("TailNum", "FlightDate").agg(
        F.array_sort(F.collect_list(F.struct("CRSDepTime", "FlightNum", "Origin", "Dest"))).alias("_l"))
    airports = F.concat(F.transform("_l", lambda x: x["Origin"]), F.array(F.element_at("_l", -1)["Dest"]))
    return g.select("TailNum", "FlightDate", F.size("_l").cast("bigint").alias("legs"), airports.alias("airports"))


def tail_daily_itinerary(spark: SparkSession, base: str) -> DataFrame:
    """The ordered list of airports each aircraft visits per day."""
    return itineraries(spark, base)


ITINERARY_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
f AS (SELECT * FROM cur WHERE TailNum IS NOT NULL AND CRSDepTime IS NOT NULL AND Cancelled = 0)
SELECT TailNum, FlightDate, count(*) legs,
  list(Origin ORDER BY CRSDepTime, FlightNum, Origin, Dest) || [arg_max(Dest, (CRSDepTime, FlightNum, Origin, Dest))] airports
FROM f GROUP BY ALL"""


def tail_delay_propagation(spark: SparkSession, base: str) -> DataFrame:
    """Each flight with the same aircraft's previous leg that day and the delay it carried in."""
    legs = tail_legs(spark, base, cancelled_ok=True)
    w = Window.partitionBy("TailNum", "FlightDate").orderBy("CRSDepTime", "FlightNum")
    prev_arr = F.lag("ArrDelay").over(w)
    return legs.select(*FLIGHT_KEY, "TailNum", F.row_number().over(w).alias("leg"),
                       F.lag("Origin").over(w).alias("prev_origin"), prev_arr.alias("prev_arr_delay"),
                       (F.col("DepDelay") - prev_arr).alias("dep_delay_change"))


DELAY_PROPAGATION_SQL = f"""WITH {CURRENT_FLIGHTS_SQL}
SELECT FlightDate, Carrier, FlightNum, Origin, TailNum, CAST(row_number() OVER w AS INTEGER) leg,
  lag(Origin) OVER w prev_origin, lag(ArrDelay) OVER w prev_arr_delay, DepDelay - lag(ArrDelay) OVER w dep_delay_change
FROM cur WHERE TailNum IS NOT NULL AND CRSDepTime IS NOT NULL
WINDOW w AS (PARTITION BY TailNum, FlightDate ORDER BY CRSDepTime, FlightNum)"""


def normalise_name(col: F.Column) -> F.Column:
    """NFC form, trimmed, runs of blanks collapsed, lower case."""
    from wingspan.functions.text_unicode import nfc
    return F.lower(F.regexp_replace(F.trim(nfc(col)), r"\s+", " "))


def edit_blocks(names: DataFrame, k: int) -> DataFrame:
    """Blocking keys for edit distance <= k (pigeonhole on k + 1 segments).

    A string of length L is cut into k + 1 segments; a string within k edits
    of it contains one of those segments, shifted by at most k positions.
    Each name emits its own segments (role 'seg') and, for each partner
    length within k of its own, the substrings at the shifted positions
    (role 'sub'); names sharing a key are candidates. The check afterwards
    is exact, so the blocking loses no pair and admits no false one.
    """
    n = F.length("name")

    def seg_bounds(length, i):
        # segment i of k + 1 over a string of ``length``: start (1-based) and size
        base_size = F.floor(length / (k + 1))
        extra = length - base_size * (k + 1)
        idx = i if isinstance(i, F.Column) else F.lit(i)
        start = F.lit(1) + base_size * idx + F.least(idx, extra)
        size = base_size + F.when(idx < extra, 1).otherwise(0)
        return start, size

    segs = []
    for i in range(k + 1):
        st, sz = seg_bounds(n, i)
        segs.append(F.struct(n.alias("L"), F.lit(i).alias("i"), F.substring("name", st.cast("int"), sz.cast("int")).alias("s")))
    own = names.select("code", "name", F.explode(F.array(*segs)).alias("b")).select("code", "name", "b.*")
    params = F.array(*[F.struct(F.lit(dl).alias("dl"), F.lit(i).alias("i"), F.lit(sh).alias("sh"))
                       for dl in range(-k, k + 1) for i in range(k + 1) for sh in range(-k, k + 1)])
    p = names.select("code", "name", n.alias("n"), F.explode(params).alias("p")).select(
        "code", "name", "n", F.col("p.dl").alias("dl"), F.col("p.i").alias("i"), F.col("p.sh").alias("sh"))
    other = F.col("n") + F.col("dl")
    st, sz = seg_bounds(other, F.col("i"))
    s0 = st + F.col("sh")
    valid = (other >= 0) & (s0 >= 1) & (s0 + sz - 1 <= F.col("n"))
    probe = p.filter(valid).select("code", "name", other.alias("L"), "i",
                                   F.substring("name", s0.cast("int"), sz.cast("int")).alias("s")).distinct()
    return own, probe


def airport_name_fuzzy_match(spark: SparkSession, base: str, max_distance: int = 2) -> DataFrame:
    """Airport pairs whose normalised names differ but are within two edits (code points)."""
    ap = read_table(spark, base, "airports", ["airport_code", "airport_name"]).select(
        F.col("airport_code").alias("code"), normalise_name(F.col("airport_name")).alias("name"))
    own, probe = edit_blocks(ap, max_distance)
    cand = own.alias("a").join(probe.alias("b"), ["L", "i", "s"]).select(
        F.col("a.code").alias("ca"), F.col("a.name").alias("na"), F.col("b.code").alias("cb"), F.col("b.name").alias("nb")
    ).filter(F.col("ca") != F.col("cb")).distinct()
    pairs = cand.select(F.least("ca", "cb").alias("code_a"), F.greatest("ca", "cb").alias("code_b"),
                        F.when(F.col("ca") < F.col("cb"), F.col("na")).otherwise(F.col("nb")).alias("name_a"),
                        F.when(F.col("ca") < F.col("cb"), F.col("nb")).otherwise(F.col("na")).alias("name_b")).distinct()
    d = F.levenshtein("name_a", "name_b")
    return pairs.filter(F.col("name_a") != F.col("name_b")).withColumn("distance", d.cast("int")).filter(
        F.col("distance") <= max_distance)


FUZZY_MATCH_SQL = """WITH a AS (SELECT airport_code code, lower(regexp_replace(trim(nfc_normalize(airport_name)), '\\s+', ' ', 'g')) name FROM airports)
SELECT x.code code_a, y.code code_b, x.name name_a, y.name name_b, CAST(levenshtein(x.name, y.name) AS INTEGER) distance
FROM a x JOIN a y ON x.code < y.code AND x.name <> y.name AND abs(length(x.name) - length(y.name)) <= 2
WHERE levenshtein(x.name, y.name) <= 2"""
