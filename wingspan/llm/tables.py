"""Lineage cuts shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wingspan.session import work_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder: computed once, and safe when executors are lost."""
    path = work_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
