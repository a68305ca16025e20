"""Metrics of predicted sets of labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_set_metrics(sets: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """``sets`` with ``subset_accuracy``, ``hamming_loss`` and ``micro_f1`` per row, and one more row over all.

    Both columns are arrays without repeats. The Hamming loss divides by the
    number of labels that occur in any ``actual`` set. The last row has nulls in the
    columns of ``sets``, the means of the first two metrics, and the F1 of all labels
    counted together. Metrics without any label are null.
    """
    common = F.size(F.array_intersect(actual, predicted)).cast("double")
    apart = F.size(actual) + F.size(predicted) - 2 * common
    scored = sets.withColumn("_c", common).withColumn("_w", apart).persist()
    labels = scored.select(F.explode(actual)).distinct().count()

    def f1(c: Column, w: Column) -> Column:
        return F.when(2 * c + w > 0, 2 * c / (2 * c + w))

    rows = scored.select(*sets.columns, (F.col("_w") == 0).cast("double").alias("subset_accuracy"),
                         F.when(F.lit(labels > 0), F.col("_w") / max(labels, 1)).alias("hamming_loss"), f1(F.col("_c"), F.col("_w")).alias("micro_f1"))
    total = scored.agg(F.avg((F.col("_w") == 0).cast("double")).alias("subset_accuracy"),
                       F.when(F.lit(labels > 0), F.avg("_w") / max(labels, 1)).alias("hamming_loss"), f1(F.sum("_c"), F.sum("_w")).alias("micro_f1"))
    return rows.unionByName(total, allowMissingColumns=True)
