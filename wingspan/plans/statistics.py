"""Hypothesis tests and correlation matrices over current flights."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, KolmogorovSmirnovTest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wingspan.functions.distributions import chi2_p_value, ks_p_value
from wingspan.functions.flight import delay_bucket, route_key
from wingspan.plans.common import CURRENT_FLIGHTS_SQL, DELAY_BUCKET_SQL, current_flights


def labelled(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    f = current_flights(spark, base, list(dict.fromkeys(["ArrDelay"] + columns))).filter(F.col("ArrDelay").isNotNull())
    return f.withColumn("label", delay_bucket())


def chi_square_tables(long: DataFrame) -> DataFrame:
    """Pearson chi-square per ``feature`` from (feature, value, label) rows.

    Uses sum(o^2 / e) - N over the observed cells only, which equals the
    sum over all cells including empty ones; levels and classes are the
    ones present. One shuffle builds the contingency counts; the rest runs
    on those counts.
    """
    cells = long.groupBy("feature", "value", "label").agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("feature", "value").agg(F.sum("o").alias("r"))
    cols = cells.groupBy("feature", "label").agg(F.sum("o").alias("c"))
    tot = cells.groupBy("feature").agg(F.sum("o").alias("n"))
    j = cells.join(rows, ["feature", "value"]).join(cols, ["feature", "label"]).join(tot, "feature")
    # Products of three counts leave the range of a long on a few million flights, so they are taken as doubles.
    o, n, r, c = [F.col(x).cast("double") for x in ["o", "n", "r", "c"]]
    stat = j.groupBy("feature").agg((F.sum(o * o * n / (r * c)) - F.first(n)).alias("statistic"))
    levels = rows.groupBy("feature").agg(F.count(F.lit(1)).alias("lv"))
    classes = cols.groupBy("feature").agg(F.count(F.lit(1)).alias("cl"))
    return stat.join(levels, "feature").join(classes, "feature").select(
        "feature", F.greatest(F.col("statistic"), F.lit(0.0)).alias("statistic"),
        ((F.col("lv") - 1) * (F.col("cl") - 1)).cast("int").alias("dof"))


def uniform_fit(counts: DataFrame) -> DataFrame:
    """Pearson chi-square of the class counts ``o`` against equal shares; in doubles, since squared counts can leave the range of a long."""
    o = F.col("o").cast("double")
    return counts.agg((F.sum(o * o) * F.count(F.lit(1)) / F.sum(o) - F.sum(o)).alias("statistic"), (F.count(F.lit(1)) - 1).cast("int").alias("dof"))


def carrier_bucket_chi_square(spark: SparkSession, base: str) -> DataFrame:
    """Independence of carrier and delay class, and fit of the class mix to equal shares."""
    f = labelled(spark, base, [])
    ind = chi_square_tables(f.select(F.lit("independence").alias("feature"), F.col("Carrier").alias("value"), "label"))
    fit = uniform_fit(f.groupBy("label").agg(F.count(F.lit(1)).alias("o"))).select(F.lit("uniform_fit").alias("feature"), "statistic", "dof")
    out = ind.unionByName(fit)
    return out.select(F.col("feature").alias("test"), "statistic", "dof",
                      chi2_p_value(F.col("statistic"), F.col("dof").cast("double")).alias("p_value"))


CHI_SQUARE_STATISTIC_SQL = f"""WITH {CURRENT_FLIGHTS_SQL},
f AS (SELECT Carrier, {DELAY_BUCKET_SQL} label FROM cur WHERE ArrDelay IS NOT NULL),
o AS (SELECT Carrier, label, count(*) o FROM f GROUP BY ALL),
r AS (SELECT Carrier, sum(o) r FROM o GROUP BY ALL), c AS (SELECT label, sum(o) c FROM o GROUP BY ALL),
n AS (SELECT sum(o) n FROM o),
ind AS (SELECT 'independence' test, sum(o * o * n / (r * c)) - max(n) statistic,
               CAST(((SELECT count(*) FROM r) - 1) * ((SELECT count(*) FROM c) - 1) AS INTEGER) dof
        FROM o JOIN r USING (Carrier) JOIN c USING (label), n),
fit AS (SELECT 'uniform_fit' test, sum(c * c) * count(*) / sum(c) - sum(c) statistic, CAST(count(*) - 1 AS INTEGER) dof FROM c)
SELECT * FROM ind UNION ALL SELECT * FROM fit"""


def feature_chi_square_select(spark: SparkSession, base: str, keep: int = 3) -> DataFrame:
    """Chi-square dependence of six categorical features on the delay class; the top ``keep`` selected."""
    f = labelled(spark, base, ["Dest"]).withColumn("Route", route_key())
    feats = {"Carrier": F.col("Carrier"), "Origin": F.col("Origin"), "Dest": F.col("Dest"), "Route": F.col("Route"),
             "DayOfWeek": F.dayofweek("FlightDate").cast("string"), "FlightMonth": F.month("FlightDate").cast("string")}
    long = f.select("label", F.explode(F.array(*[
        F.struct(F.lit(k).alias("feature"), v.alias("value")) for k, v in feats.items()])).alias("x")).select("x.*", "label")
    t = chi_square_tables(long.filter(F.col("value").isNotNull()))
    t = t.withColumn("p_value", chi2_p_value(F.col("statistic"), F.col("dof").cast("double")))
    # Six rows: the ranking window is tiny.
    w = Window.orderBy(F.col("p_value").asc(), F.col("statistic").desc(), F.col("feature").asc())
    return t.withColumn("selected", F.row_number().over(w) <= keep).select("feature", "statistic", "dof", "p_value", "selected")


def dep_delay_ks_normal(spark: SparkSession, base: str) -> DataFrame:
    """One-sample Kolmogorov-Smirnov test of DepDelay against a normal with its own mean and deviation."""
    f = current_flights(spark, base, ["DepDelay"]).filter(F.col("DepDelay").isNotNull()).select("DepDelay").persist()
    m = f.agg(F.count(F.lit(1)).alias("n"), F.avg("DepDelay").alias("mu"), F.stddev_samp("DepDelay").alias("sd")).first()
    r = KolmogorovSmirnovTest.test(f, "DepDelay", "norm", float(m["mu"]), float(m["sd"]))
    n = F.lit(m["n"]).cast("bigint")
    out = r.select(n.alias("n"), F.col("statistic"), ks_p_value(F.col("statistic"), n.cast("double")).alias("p_value"))
    out = out.persist()
    out.count()
    f.unpersist()
    return out


CORRELATION_VARIABLES = ["DepDelay", "ArrDelay", "Distance", "DayOfWeek", "DayOfYear"]


def flight_feature_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson and Spearman (average ranks for ties) matrices of five flight variables.

    Spark ML computes each matrix in one distributed pass (Spearman after a
    distributed ranking); the 5 x 5 results are model-sized.
    """
    f = current_flights(spark, base, ["DepDelay", "ArrDelay", "Distance"]).filter(
        F.col("DepDelay").isNotNull() & F.col("ArrDelay").isNotNull() & F.col("Distance").isNotNull())
    f = f.withColumn("DayOfWeek", F.dayofweek("FlightDate").cast("double")).withColumn(
        "DayOfYear", F.dayofyear("FlightDate").cast("double"))
    v = VectorAssembler(inputCols=CORRELATION_VARIABLES, outputCol="v").transform(f).select("v", *CORRELATION_VARIABLES).persist()
    # Spark puts 1 on the diagonal even where a variable is constant and has no correlation.
    constant = v.agg(*[(F.min(c) == F.max(c)).alias(c) for c in CORRELATION_VARIABLES]).first()
    rows = []
    for method in ["pearson", "spearman"]:
        m = Correlation.corr(v, "v", method).first()[0].toArray()
        for a, i in enumerate(CORRELATION_VARIABLES):
            for b, j in enumerate(CORRELATION_VARIABLES):
                x = float(m[a][b])
                rows.append((method, i, j, None if x != x or constant[i] or constant[j] else x))
    v.unpersist()
    return spark.createDataFrame(rows, "method string, i string, j string, value double")


def _corr_sql() -> str:
    cols = {"DepDelay": "DepDelay", "ArrDelay": "ArrDelay", "Distance": "Distance",
            "DayOfWeek": "(dayofweek(FlightDate) + 1)::DOUBLE", "DayOfYear": "dayofyear(FlightDate)::DOUBLE"}
    ranks = ", ".join(
        f"(rank() OVER (ORDER BY {e}) + count(*) OVER (PARTITION BY {e}) * 0.5 - 0.5) r_{k}, {e} x_{k}" for k, e in cols.items())
    sel = []
    for i in cols:
        for j in cols:
            sel.append(f"SELECT 'pearson' method, '{i}' i, '{j}' j, corr(x_{i}, x_{j}) value FROM f")
            sel.append(f"SELECT 'spearman', '{i}', '{j}', corr(r_{i}, r_{j}) FROM f")
    return (f"WITH {CURRENT_FLIGHTS_SQL},\nf AS (SELECT {ranks} FROM cur WHERE DepDelay IS NOT NULL AND ArrDelay IS NOT NULL "
            f"AND Distance IS NOT NULL)\n" + "\nUNION ALL ".join(sel))


FEATURE_CORRELATION_SQL = _corr_sql()
