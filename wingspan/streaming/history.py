"""Streaming jobs over history files as they land.

New history files are merged into a clean table keyed by flight: per flight
key the latest loaded_at wins (ties: larger record_id). A micro-batch only
touches the flight months it carries, so only those month partitions are
read, merged and rewritten (dynamic partition overwrite). Merging the same
batch twice gives the same table, so replays after a restart are harmless;
the file source's checkpoint makes sure no file is skipped or read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.functions.distributions import t_p_value
from wingspan.operators.dedupe import latest_per_key
from wingspan.plans.common import CURRENT_FLIGHTS_SQL, version_order
from wingspan.plans.storage import read_months, write_months
from wingspan.session import checkpoint_root, work_path
from wingspan.sources.tables import FLIGHT_KEY, history, stream_history, table_path
from wingspan.streaming.runner import path_exists, run_available

INGEST_COLUMNS = ["record_id", "FlightDate", "Carrier", "FlightNum", "Origin", "Dest", "DepDelay", "ArrDelay",
                  "Cancelled", "Diverted", "Distance", "loaded_at"]


def merge_into_months(batch: DataFrame, target: str) -> None:
    """Merge ``batch`` into the month-partitioned ``target``: newest version per flight key wins."""
    spark = batch.sparkSession
    fresh = latest_per_key(batch, FLIGHT_KEY, version_order()).withColumn("FlightMonth", F.trunc("FlightDate", "month"))
    fresh = fresh.persist()
    months = fresh.select("FlightMonth").distinct()
    if path_exists(spark, target):
        # Only the touched months are read back (partition pruning via the semi join's dynamic filter).
        old = read_months(spark, target).select(*fresh.columns).join(F.broadcast(months), "FlightMonth", "left_semi")
        merged = latest_per_key(fresh.unionByName(old), FLIGHT_KEY, version_order())
    else:
        merged = fresh
    checkpoint_root(spark)
    merged = merged.checkpoint(eager=True)
    write_months(merged, target)
    fresh.unpersist()


def ingest_stream(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None,
                  keep=None) -> str:
    """Run the merge stream over the files available at ``source``; returns the target path."""
    target = f"{root}/clean"
    stream = stream_history(spark, source, files_per_trigger).filter(F.col("Origin") != F.col("Dest"))
    if keep is not None:
        stream = stream.filter(keep)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into_months(batch, target)

    run_available(stream, f"{root}/checkpoint", batch=handle)
    return target


def history_file_stream_ingest(spark: SparkSession, base: str, source: str | None = None, root: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    """The clean history table maintained incrementally from landing files."""
    root = root or work_path(spark, "history-stream")
    target = ingest_stream(spark, source or table_path(base, "flight_history"), root, files_per_trigger)
    return read_months(spark, target).select(*INGEST_COLUMNS)


FILE_STREAM_INGEST_SQL = """SELECT record_id, FlightDate, Carrier, FlightNum, Origin, Dest, DepDelay, ArrDelay, Cancelled, Diverted,
       Distance, loaded_at FROM flight_history WHERE Origin <> Dest
QUALIFY row_number() OVER (PARTITION BY FlightDate, Carrier, FlightNum, Origin ORDER BY loaded_at DESC, record_id DESC) = 1"""


def welch(moments: DataFrame) -> DataFrame:
    """Welch's t-test from per-group (n, mean, var_samp) columns suffixed _a and _b."""
    se2 = F.col("var_a") / F.col("n_a") + F.col("var_b") / F.col("n_b")
    t = (F.col("mean_a") - F.col("mean_b")) / F.sqrt(se2)
    dof = se2 * se2 / (F.pow(F.col("var_a") / F.col("n_a"), 2) / (F.col("n_a") - 1)
                       + F.pow(F.col("var_b") / F.col("n_b"), 2) / (F.col("n_b") - 1))
    return moments.select("n_a", "n_b", "mean_a", "mean_b", t.alias("statistic"), dof.alias("df"),
                          t_p_value(t, dof).alias("p_value"))


def two_group_moments(flights: DataFrame, a: str, b: str) -> DataFrame:
    g = flights.groupBy().agg(*[
        e for name, code in (("a", a), ("b", b)) for e in (
            F.count(F.when(F.col("Carrier") == code, F.lit(1))).alias(f"n_{name}"),
            F.avg(F.when(F.col("Carrier") == code, F.col("ArrDelay"))).alias(f"mean_{name}"),
            F.var_samp(F.when(F.col("Carrier") == code, F.col("ArrDelay"))).alias(f"var_{name}"))])
    return g


def top_two_carriers(spark: SparkSession, base: str) -> tuple[str, str]:
    top = (history(spark, base, ["Carrier"]).groupBy("Carrier").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("Carrier")).limit(2).collect())
    return top[0]["Carrier"], top[1]["Carrier"]


def delay_welch_test_stream(spark: SparkSession, base: str, carriers: tuple[str, str] | None = None,
                            source: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Running Welch test of arrival delay between two carriers as history streams in.

    The two carriers' flights are merged by flight key as they arrive; after
    every batch the test is recomputed from the merged table and kept under
    the batch's id, so a replayed batch replaces its own result. Returned is
    the test after the last batch.
    """
    a, b = carriers or top_two_carriers(spark, base)
    root = work_path(spark, "welch-stream")
    target = f"{root}/clean"
    stream = stream_history(spark, source or table_path(base, "flight_history"), files_per_trigger).filter(
        F.col("Carrier").isin(a, b))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into_months(batch, target)
        cur = read_months(batch.sparkSession, target).filter(F.col("ArrDelay").isNotNull())
        welch(two_group_moments(cur, a, b)).write.mode("overwrite").parquet(f"{root}/running/batch_id={batch_id}")

    run_available(stream, f"{root}/checkpoint", batch=handle)
    running = spark.read.parquet(f"{root}/running")
    last = running.agg(F.max("batch_id").alias("batch_id"))
    return running.join(last, "batch_id").select("n_a", "n_b", "mean_a", "mean_b", "statistic", "df", "p_value")


WELCH_STATISTIC_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
top AS (SELECT Carrier, row_number() OVER (ORDER BY count(*) DESC, Carrier) rn FROM flight_history GROUP BY Carrier),
m AS (SELECT count(*) FILTER (WHERE rn = 1) n_a, count(*) FILTER (WHERE rn = 2) n_b,
             avg(ArrDelay) FILTER (WHERE rn = 1) mean_a, avg(ArrDelay) FILTER (WHERE rn = 2) mean_b,
             var_samp(ArrDelay) FILTER (WHERE rn = 1) va, var_samp(ArrDelay) FILTER (WHERE rn = 2) vb
      FROM cur JOIN top USING (Carrier) WHERE ArrDelay IS NOT NULL)
SELECT n_a, n_b, mean_a, mean_b, (mean_a - mean_b) / sqrt(va / n_a + vb / n_b) statistic,
       power(va / n_a + vb / n_b, 2) / (power(va / n_a, 2) / (n_a - 1) + power(vb / n_b, 2) / (n_b - 1)) df FROM m"""


REGRESSORS = ["DepDelay", "Distance"]


def delay_online_regression(spark: SparkSession, base: str, source: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Least squares of ArrDelay on DepDelay and Distance, updated after every history batch.

    Each batch contributes its sufficient statistics (cross-product sums),
    computed by Spark; the running sums give the exact least-squares fit on
    all rows seen so far. Output: one row per batch with the fit after it.
    """
    import numpy as np
    import pandas as pd

    root = work_path(spark, "online-regression")
    stream = stream_history(spark, source or table_path(base, "flight_history"), files_per_trigger).filter(
        F.col("ArrDelay").isNotNull() & F.col("DepDelay").isNotNull() & F.col("Distance").isNotNull())
    xs = [F.lit(1.0)] + [F.col(c) for c in REGRESSORS] + [F.col("ArrDelay")]
    names = ["one"] + REGRESSORS + ["y"]
    sums = [F.sum(xs[i] * xs[j]).alias(f"s_{names[i]}_{names[j]}") for i in range(4) for j in range(i, 4)]

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.agg(*sums).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{root}/sums/batch_id={batch_id}"))

    run_available(stream, f"{root}/checkpoint", batch=handle)
    s = spark.read.parquet(f"{root}/sums")
    from pyspark.sql import Window
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    cols = [c for c in s.columns if c.startswith("s_")]
    cum = s.select("batch_id", *[F.sum(c).over(w).alias(c) for c in cols])

    def solve(frames):
        for pdf in frames:
            out = []
            for _, r in pdf.iterrows():
                m = np.zeros((4, 4))
                for i in range(4):
                    for j in range(i, 4):
                        m[i, j] = m[j, i] = r[f"s_{names[i]}_{names[j]}"]
                xtx, xty = m[:3, :3], m[:3, 3]
                beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
                out.append((r["batch_id"], int(m[0, 0]), *map(float, beta)))
            yield pd.DataFrame(out, columns=["batch_id", "n", "intercept", "dep_delay_coef", "distance_coef"])

    # One row per micro-batch: the running fits are solved per partition of that small table.
    return cum.mapInPandas(solve, "batch_id bigint, n bigint, intercept double, dep_delay_coef double, distance_coef double")
