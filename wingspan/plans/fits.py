"""Models of delays fitted by least squares and by likelihood, and metrics of the classes predicted per route."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.operators.label_sets import label_set_metrics
from wingspan.operators.polynomial import polynomial_fit
from wingspan.plans.common import current_flights
from wingspan.plans.modeling import held_out_predictions


def route_delay_polynomial_fit(spark: SparkSession, base: str) -> DataFrame:
    """Arrival delay on all terms up to degree two in departure delay and distance: coefficients, flights, fit."""
    columns = ["DepDelay", "Distance", "ArrDelay"]
    rows = current_flights(spark, base, columns)
    for c in columns:
        rows = rows.filter(F.col(c).isNotNull() & ~F.isnan(c))
    fit = polynomial_fit(rows, columns[:2], "ArrDelay")
    return spark.createDataFrame([*fit.items()], "term string, value double")


AFT_TERMS = ["hub", "dep_hour", "summer"]


def departure_times(flights: DataFrame) -> DataFrame:
    """Minutes from an hour before schedule until each flight left, with the model's terms; cancelled flights are censored at 60.

    Flights without a time above zero are left out. The hub is the most frequent
    origin of all flights with a scheduled time.
    """
    timed = flights.filter(F.col("CRSDepTime").isNotNull())
    hub = timed.groupBy("Origin").count().orderBy(F.desc("count"), "Origin").first()
    gone = F.col("Cancelled") == 1
    time = F.when(gone, 60.0).when(~F.isnan("DepDelay"), 60 + F.col("DepDelay"))
    return timed.select(time.alias("t"), (~F.coalesce(gone, F.lit(False))).cast("double").alias("left"),
                        (F.col("Origin") == F.lit(hub["Origin"] if hub else None)).cast("double").alias("hub"),
                        (F.floor(F.col("CRSDepTime") / 100) + F.col("CRSDepTime") % 100 / 60).alias("dep_hour"),
                        F.month("FlightDate").between(6, 8).cast("double").alias("summer")).filter("t > 0")


def fit_departure_times(times: DataFrame) -> list[tuple[str, float]]:
    """Maximum likelihood of a Weibull model of ``ln t`` with censored rows: each term, then the scale."""
    vectors = VectorAssembler(inputCols=AFT_TERMS, outputCol="terms").transform(times).select("terms", "t", "left").persist()
    model = AFTSurvivalRegression(featuresCol="terms", labelCol="t", censorCol="left", maxIter=500, tol=1e-7).fit(vectors)
    vectors.unpersist()
    return [("intercept", float(model.intercept)), *zip(AFT_TERMS, map(float, model.coefficients)), ("scale", float(model.scale))]


def delay_survival_regression(spark: SparkSession, base: str) -> DataFrame:
    """How hub, hour and season stretch the time until a flight leaves; a cancelled one had not left by its scheduled time."""
    times = departure_times(current_flights(spark, base, ["CRSDepTime", "DepDelay", "Cancelled"]))
    return spark.createDataFrame(fit_departure_times(times), "term string, value double")


def delay_class_multilabel_eval(spark: SparkSession, base: str) -> DataFrame:
    """Per route, the delay classes predicted for held-out flights against those that occurred, and a row over all routes."""
    flights = held_out_predictions(spark, base).select("Origin", "Dest", "ArrDelayBucket", "Prediction")
    sets = flights.groupBy("Origin", "Dest").agg(F.sort_array(F.collect_set("ArrDelayBucket")).alias("actual"),
                                                 F.sort_array(F.collect_set("Prediction")).alias("predicted"))
    return label_set_metrics(sets)
