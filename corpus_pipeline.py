"""From raw documents to packed training sequences, in five stages.

Every stage takes all documents that its predecessor kept. Its result is
written and read again before the next one starts, so a lost executor costs
at most the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.llm import decontaminate, exact_dedup, jobs, packing, simhash
from wingspan.llm.tables import written
from wingspan.sources.tables import read_table


KEY = "document_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """Every document with a key of its own, whatever its id. Only rows alike in id and text share one."""
    return docs.withColumn(KEY, F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose keys are not in ``dropped``."""
    return docs.join(dropped.select(KEY).distinct(), KEY, "left_anti").select(*docs.columns)


def _one_of_each(docs: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """One document of each of the ``groups`` (key, group): the one whose key ``best`` picks. Repeated rows leave one."""
    marks = groups.groupBy(KEY).agg(F.first("group").alias("group"), F.count("*").alias("n"))
    named = docs.select(KEY, "doc_id").distinct().join(marks, KEY).persist()
    kept = named.groupBy("group").agg(best.alias(KEY))
    left = _without(docs, named.join(kept, KEY, "left_anti"))
    return (left.dropDuplicates([KEY]) if named.filter("n > 1").limit(1).count() else left).drop(KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the rejection threshold."""
    keyed = _keyed(docs)
    scores = written(jobs.toxicity_model(spark, docs, sf_dir).score(keyed, KEY), "toxicity-scores")
    return _without(keyed, scores.filter(F.col("score") >= jobs.TOXIC_FROM)).drop(KEY)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id; a null id ranks below all others."""
    keyed = _keyed(docs)
    groups = exact_dedup.exact_duplicates(keyed, KEY).select(KEY, F.col("keep_id").alias("group"))
    return _one_of_each(keyed, groups, F.max(F.struct("doc_id", KEY))[KEY])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; a null id ranks above all others."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, width=4, max_bits=4, id_col=KEY).select(KEY, F.col("component_id").alias("group"))
    return _one_of_each(keyed, groups, F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", KEY))[KEY])


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = _keyed(docs)
    leaks = decontaminate.leaked_items(keyed, read_table(spark, sf_dir, "benchmark"), id_col=KEY)
    return _without(keyed, written(leaks, "leaks")).drop(KEY)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, with their token ids."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), jobs.END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
