"""What deliveries change: corrected flights, refreshed daily figures, and all versions of a flight."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.functions.flight import first_of_month
from wingspan.operators.cogroup import side_by_side
from wingspan.operators.compare import compare_tables
from wingspan.operators.dedupe import latest_per_key
from wingspan.operators.named_table import load_parts
from wingspan.plans.common import CURRENT_FLIGHTS_SQL, distinct_history, version_order
from wingspan.session import work_path
from wingspan.sources.requests import first_copies, valid_requests
from wingspan.sources.tables import FLIGHT_KEY, history

COMPARED = ["TailNum", "Dest", "CRSDepTime", "DepDelay", "ArrDelay", "Cancelled", "Diverted", "Distance"]


def history_delivery_changes(spark: SparkSession, base: str, since: str = "2024-07-01 00:00:00") -> DataFrame:
    """Flights that deliveries from ``since`` on added or corrected, with the changed columns and both states' delays.

    Both states are reduced to one row per flight on the key that they are then
    joined on, so each is shuffled once.
    """
    rows = history(spark, base, [*FLIGHT_KEY, *COMPARED, "loaded_at", "record_id"])
    old = latest_per_key(rows.filter(F.col("loaded_at") < F.lit(since).cast("timestamp")), FLIGHT_KEY, version_order())
    changes = compare_tables(old, latest_per_key(rows, FLIGHT_KEY, version_order()), FLIGHT_KEY, COMPARED)
    return changes.select(*FLIGHT_KEY, "change", "changed", F.col("old.DepDelay").alias("old_dep_delay"), F.col("new.DepDelay").alias("new_dep_delay"),
                          F.col("old.ArrDelay").alias("old_arr_delay"), F.col("new.ArrDelay").alias("new_arr_delay"))


DELIVERY_CHANGES_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
old AS (SELECT * FROM flight_history WHERE loaded_at < TIMESTAMP '2024-07-01'
        QUALIFY row_number() OVER (PARTITION BY FlightDate, Carrier, FlightNum, Origin ORDER BY loaded_at DESC, record_id DESC) = 1),
d AS (SELECT c.FlightDate, c.Carrier, c.FlightNum, c.Origin, o.record_id IS NULL added,
             list_filter([{", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM c.{c} THEN '{c}' END" for c in COMPARED)}], lambda x: x IS NOT NULL) changed,
             o.DepDelay old_dep_delay, c.DepDelay new_dep_delay, o.ArrDelay old_arr_delay, c.ArrDelay new_arr_delay
      FROM cur c LEFT JOIN old o USING (FlightDate, Carrier, FlightNum, Origin))
SELECT FlightDate, Carrier, FlightNum, Origin, CASE WHEN added THEN 'added' ELSE 'corrected' END AS change,
       CASE WHEN added THEN [] ELSE changed END changed, old_dep_delay, new_dep_delay, old_arr_delay, new_arr_delay
FROM d WHERE added OR len(changed) > 0"""


def carrier_days(rows: DataFrame, delivery: dt.date) -> DataFrame:
    """Daily figures per carrier for the days that a row of the ``delivery`` month belongs to, from all their ``rows``."""
    loaded = first_of_month("loaded_at")
    touched = rows.filter(loaded == F.lit(delivery)).select("FlightDate").distinct()
    newest = F.max_by(F.struct("Cancelled", "ArrDelay"), F.struct("loaded_at", "record_id"))
    flights = rows.join(touched, "FlightDate", "left_semi").groupBy(*FLIGHT_KEY).agg(newest.alias("f"), F.max(loaded).alias("loaded"))
    delay = F.when(~F.isnan("f.ArrDelay"), F.col("f.ArrDelay"))
    return flights.groupBy("Carrier", "FlightDate").agg(
        F.count("*").alias("flights"), F.sum("f.Cancelled").cast("bigint").alias("cancelled"), F.avg(delay).alias("avg_arr_delay"),
        F.max("loaded").alias("last_delivery"))


def load_delivery(deliveries: DataFrame, delivery: dt.date, until: dt.date, table: str, path: str | None = None) -> None:
    """Bring the named table of daily figures up to date with one month's delivery.

    ``deliveries`` holds the raw rows with their FlightMonth, by which they are
    stored; only months that the delivery touches are read, with what was
    delivered up to the month ``until``. Days it touches are replaced, new ones
    appended.
    """
    loaded = first_of_month("loaded_at")
    # One row per month that the delivery touches.
    months = [r[0] for r in deliveries.filter(loaded == F.lit(delivery)).select("FlightMonth").distinct().collect()]
    rows = deliveries.filter(F.col("FlightMonth").isin(months) & (loaded <= F.lit(until)))
    load_parts(carrier_days(rows, delivery), table, "FlightDate", path)


def carrier_day_summary_refresh(spark: SparkSession, base: str) -> DataFrame:
    """A named table of daily figures per carrier, built by loading every monthly delivery in order."""
    root, table = work_path(spark, "carrier-days"), f"wingspan_carrier_days_{uuid.uuid4().hex[:12]}"
    rows = history(spark, base, [*FLIGHT_KEY, "Cancelled", "ArrDelay", "loaded_at", "record_id"]).withColumn("FlightMonth", first_of_month())
    rows.hint("rebalance", "FlightMonth").write.partitionBy("FlightMonth").mode("overwrite").parquet(f"{root}/rows")
    stored = spark.read.schema(rows.schema).parquet(f"{root}/rows")
    months = sorted(r[0] for r in stored.select(first_of_month("loaded_at")).distinct().collect())
    for month in months:
        load_delivery(stored, month, month, table, f"{root}/table")
    if not months:
        load_parts(carrier_days(stored, dt.date(1970, 1, 1)), table, "FlightDate", f"{root}/table")
    return spark.table(table).select("FlightDate", "Carrier", "flights", "cancelled", "avg_arr_delay", "last_delivery")


CARRIER_DAYS_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
l AS (SELECT FlightDate, Carrier, date_trunc('month', max(loaded_at))::DATE last_delivery FROM flight_history GROUP BY ALL)
SELECT FlightDate, Carrier, count(*) flights, sum(Cancelled)::BIGINT cancelled,
       avg(ArrDelay) FILTER (WHERE NOT isnan(ArrDelay)) avg_arr_delay, last_delivery
FROM cur JOIN l USING (FlightDate, Carrier) GROUP BY FlightDate, Carrier, last_delivery"""


def history_version_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """Per flight, its delivered versions beside the scoring requests that asked about it."""
    versions = distinct_history(spark, base, [*FLIGHT_KEY, "loaded_at", "DepDelay", "ArrDelay"])
    asked = first_copies(valid_requests(spark, base)).filter(F.col("FlightNum").isNotNull())
    return side_by_side(versions, asked, FLIGHT_KEY, ["loaded_at", "record_id"], ["record_id", "loaded_at", "DepDelay", "ArrDelay"],
                        ["msg_offset"], ["msg_offset", "RequestId", "RequestedAt"], ("versions", "requests"))
