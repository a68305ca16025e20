"""Inputs shared by many jobs: the current version of every flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.operators.dedupe import distinct_records, latest_per_key
from wingspan.sources.tables import FLIGHT_KEY, history

def version_order():
    """Newest delivery first; ties to the larger record id."""
    return [F.col("loaded_at").desc(), F.col("record_id").desc()]


def current_flights(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """One row per flight (FlightDate, Carrier, FlightNum, Origin): the latest delivery.

    The latest ``loaded_at`` wins; ties go to the larger ``record_id``. Only
    the requested columns (plus the key) are read from storage.
    """
    wanted = list(dict.fromkeys(FLIGHT_KEY + (columns or []) + ["loaded_at", "record_id"]))
    if columns is None:
        wanted = None
    df = history(spark, base, wanted)
    cur = latest_per_key(df, FLIGHT_KEY, version_order())
    if columns is None:
        return cur
    return cur.select(*dict.fromkeys(FLIGHT_KEY + columns))


def distinct_history(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Raw history with exact repeated deliveries counted once."""
    wanted = None if columns is None else list(dict.fromkeys(["record_id"] + columns))
    return distinct_records(history(spark, base, wanted))


# DuckDB form of the same inputs, for the SQL that states the jobs' results.
CURRENT_FLIGHTS_SQL = """
cur AS (
  SELECT * FROM flight_history
  QUALIFY row_number() OVER (PARTITION BY FlightDate, Carrier, FlightNum, Origin
                             ORDER BY loaded_at DESC, record_id DESC) = 1
)"""

DISTINCT_HISTORY_SQL = """
dh AS (
  SELECT * FROM flight_history
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1
)"""

DELAY_BUCKET_SQL = """CASE WHEN ArrDelay < -15 THEN 0.0 WHEN ArrDelay < 0 THEN 1.0
     WHEN ArrDelay < 30 THEN 2.0 WHEN ArrDelay IS NOT NULL THEN 3.0 END"""
