"""Pattern mining over aircraft days: airport itemsets, rules and visit sequences."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.plans.common import current_flights
from wingspan.plans.network import itineraries


def tail_day_airport_itemsets(spark: SparkSession, base: str, min_support: float = 0.01,
                              min_confidence: float = 0.3) -> DataFrame:
    """Frequent airport sets per aircraft day (FP-growth) and single-consequent rules with confidence and lift."""
    legs = current_flights(spark, base, ["TailNum", "Dest", "Cancelled"]).filter(
        F.col("TailNum").isNotNull() & (F.col("Cancelled") == 0))
    baskets = legs.groupBy("TailNum", "FlightDate").agg(F.array_distinct(F.flatten(F.collect_list(F.array("Origin", "Dest")))).alias("items"))
    baskets = baskets.persist()
    n = baskets.count()
    m = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    sets = m.freqItemsets.select(F.lit("itemset").alias("kind"), F.array_sort("items").alias("items"),
                                 F.lit(None).cast("string").alias("consequent"), F.col("freq").cast("bigint"),
                                 F.lit(None).cast("double").alias("confidence"), F.lit(None).cast("double").alias("lift"))
    rules = m.associationRules.filter(F.size("consequent") == 1).select(
        F.lit("rule").alias("kind"), F.array_sort("antecedent").alias("items"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * F.lit(n)).cast("bigint").alias("freq"), "confidence", "lift")
    return sets.unionByName(rules)


def tail_route_sequences(spark: SparkSession, base: str, min_support: float = 0.01, max_length: int = 4) -> DataFrame:
    """Airport sequences (1 to 4 airports, in order, gaps allowed) found in at least 1 % of aircraft days."""
    it = itineraries(spark, base).select(F.transform("airports", lambda a: F.array(a)).alias("sequence"))
    ps = PrefixSpan(minSupport=min_support, maxPatternLength=max_length, sequenceCol="sequence")
    pats = ps.findFrequentSequentialPatterns(it)
    return pats.select(F.flatten("sequence").alias("pattern"), F.col("freq").cast("bigint"))
