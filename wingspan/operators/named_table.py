"""Loading deliveries into a named table that keeps what they don't touch."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OVERWRITE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def replacing_partitions(spark: SparkSession) -> Iterator[None]:
    """Inserts that overwrite replace only the partitions they hold rows for."""
    before = spark.conf.get(OVERWRITE)
    spark.conf.set(OVERWRITE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE, before)


def load_parts(rows: DataFrame, table: str, part: str, path: str | None = None) -> None:
    """Put ``rows`` into the named table, which is partitioned by the column ``part``.

    Values of ``part`` that the table lacks are appended, those it has are
    replaced by the given rows, and all others stay as they are. So loading the
    same rows again changes nothing. The first load creates the table, at ``path``
    if given.
    """
    spark = rows.sparkSession
    rows = rows.select(*[c for c in rows.columns if c != part], part).hint("rebalance", part)
    if spark.catalog.tableExists(table):
        with replacing_partitions(spark):
            rows.write.mode("overwrite").insertInto(table)
        return
    writer = rows.write.format("parquet").partitionBy(part)
    (writer.option("path", path) if path else writer).saveAsTable(table)
