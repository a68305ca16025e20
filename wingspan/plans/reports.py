"""Reports on airports, states and carriers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.operators.days import fill_days
from wingspan.operators.overlap import set_overlaps
from wingspan.plans.common import CURRENT_FLIGHTS_SQL, current_flights
from wingspan.sources.tables import read_table

# The report itself, over the views ``flights`` (one row per flight) and ``airports``. Change it to change the report.
MONTHLY_STATE_REPORT = """
WITH carriers AS (
  SELECT a.state, CAST(trunc(f.FlightDate, 'MM') AS DATE) AS month, f.Carrier, count(*) AS flights,
         count_if(f.Cancelled = 1) AS cancelled,
         count_if(NOT isnan(f.ArrDelay) AND f.ArrDelay IS NOT NULL) AS arrived,
         count_if(NOT isnan(f.ArrDelay) AND f.ArrDelay >= 15) AS late
  FROM flights f LEFT JOIN airports a ON a.airport_code = f.Origin
  GROUP BY ALL),
states AS (
  SELECT state, month, sum(flights) AS flights, sum(cancelled) / sum(flights) AS cancelled_share,
         try_divide(sum(late), sum(arrived)) AS late_share,
         min(named_struct('fewer', -flights, 'carrier', Carrier)).carrier AS busiest_carrier
  FROM carriers
  GROUP BY state, month)
SELECT state, month, flights, cancelled_share, late_share, busiest_carrier,
       CASE WHEN late_share IS NOT NULL THEN rank() OVER (PARTITION BY month ORDER BY late_share DESC NULLS LAST) END AS late_rank,
       CASE WHEN lag(month) OVER before = add_months(month, -1) THEN late_share - lag(late_share) OVER before END AS late_change
FROM states
WINDOW before AS (PARTITION BY state ORDER BY month)
"""


def monthly_state_report(spark: SparkSession, base: str, report: str = MONTHLY_STATE_REPORT) -> DataFrame:
    """Run the SQL text of a ``report`` over the named views ``flights`` and ``airports``."""
    current_flights(spark, base, ["Dest", "DepDelay", "ArrDelay", "Cancelled", "Diverted", "Distance"]).createOrReplaceTempView("flights")
    read_table(spark, base, "airports").createOrReplaceTempView("airports")
    return spark.sql(report)


STATE_REPORT_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
f AS (SELECT state, date_trunc('month', FlightDate)::DATE AS month, cur.*, ArrDelay IS NOT NULL AND NOT isnan(ArrDelay) arrived
      FROM cur LEFT JOIN airports ON airport_code = Origin),
b AS (SELECT state, month, Carrier FROM f GROUP BY state, month, Carrier
      QUALIFY row_number() OVER (PARTITION BY state, month ORDER BY count(*) DESC, Carrier) = 1),
g AS (SELECT state, month, count(*) flights, count(*) FILTER (Cancelled = 1) / count(*) cancelled_share,
             CASE WHEN count(*) FILTER (arrived) > 0 THEN count(*) FILTER (arrived AND ArrDelay >= 15) / count(*) FILTER (arrived) END late_share
      FROM f GROUP BY ALL)
SELECT g.state, g.month, g.flights, g.cancelled_share, g.late_share, b.Carrier busiest_carrier,
       CASE WHEN g.late_share IS NOT NULL
            THEN (1 + (SELECT count(*) FROM g o WHERE o.month = g.month AND o.late_share > g.late_share))::INTEGER END late_rank,
       g.late_share - p.late_share late_change
FROM g JOIN b ON b.month = g.month AND b.state IS NOT DISTINCT FROM g.state
LEFT JOIN g p ON p.month = g.month - INTERVAL 1 MONTH AND p.state IS NOT DISTINCT FROM g.state"""


def origin_delay_calendar_fill(spark: SparkSession, base: str, limit: int = 7) -> DataFrame:
    """Mean departure delay per origin and day, gaps filled from at most ``limit`` days before, else after."""
    flights = current_flights(spark, base, ["DepDelay"])
    days = flights.groupBy("Origin", F.col("FlightDate").alias("date")).agg(F.avg(F.when(~F.isnan("DepDelay"), F.col("DepDelay"))).alias("dep_delay"))
    first, last = flights.agg(F.min("FlightDate"), F.max("FlightDate")).first()
    return fill_days(days, flights, "Origin", "date", "dep_delay", first, last, limit, limit)


CALENDAR_FILL_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
d AS (SELECT Origin, FlightDate AS date, avg(DepDelay) m FROM cur WHERE NOT isnan(DepDelay) GROUP BY ALL),
c AS (SELECT Origin, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date
      FROM (SELECT DISTINCT Origin FROM cur), (SELECT min(FlightDate)::TIMESTAMP lo, max(FlightDate)::TIMESTAMP hi FROM cur)),
n AS (SELECT c.Origin, c.date, (SELECT max(date) FROM d WHERE d.Origin = c.Origin AND d.date <= c.date AND d.date >= c.date - 7) e,
             (SELECT min(date) FROM d WHERE d.Origin = c.Origin AND d.date > c.date AND d.date <= c.date + 7) l FROM c)
SELECT n.Origin, n.date, d.m dep_delay, CASE WHEN e = n.date THEN 'observed' WHEN e IS NOT NULL THEN 'earlier' WHEN l IS NOT NULL THEN 'later' END source
FROM n LEFT JOIN d ON d.Origin = n.Origin AND d.date = coalesce(e, l)"""


def carrier_route_overlap(spark: SparkSession, base: str) -> DataFrame:
    """For every two carriers with a route in common, how many routes they share and how many each flies."""
    flown = current_flights(spark, base, ["Dest", "Cancelled"]).filter("Cancelled = 0")
    both = set_overlaps(flown, "Carrier", ["Origin", "Dest"])
    return both.toDF("carrier_a", "carrier_b", "routes_a", "routes_b", "common_routes", "overlap")


ROUTE_OVERLAP_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
r AS (SELECT DISTINCT Carrier, Origin, Dest FROM cur WHERE Cancelled = 0),
s AS (SELECT Carrier, count(*) n FROM r GROUP BY Carrier)
SELECT a.Carrier carrier_a, b.Carrier carrier_b, any_value(sa.n) routes_a, any_value(sb.n) routes_b, count(*) common_routes,
       count(*) / (any_value(sa.n) + any_value(sb.n) - count(*)) overlap
FROM r a JOIN r b ON a.Origin = b.Origin AND a.Dest = b.Dest AND a.Carrier < b.Carrier
JOIN s sa ON sa.Carrier = a.Carrier JOIN s sb ON sb.Carrier = b.Carrier GROUP BY ALL"""
