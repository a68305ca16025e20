"""Text stream: word counts of arriving documents joined to a static sentiment lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wingspan.functions.text import letter_tokens
from wingspan.plans.text import lexicon
from wingspan.session import work_path
from wingspan.sources.tables import stream_parquet, table_path
from wingspan.streaming.requests import complete_table, read_complete

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])


def documents_lexicon_sentiment(spark: SparkSession, base: str, source: str | None = None,
                                files_per_trigger: int | None = None) -> DataFrame:
    """Running occurrences of lexicon words in the document stream, with score and weight.

    The lexicon is a bounded static table (500 words) joined to the stream
    by broadcast before the running count, so only lexicon words are kept
    in state.
    """
    lex = F.broadcast(lexicon(spark, base).persist())
    root = work_path(spark, "lexicon-sentiment")
    docs = stream_parquet(spark, DOCUMENTS, source or table_path(base, "documents"), files_per_trigger)
    words = docs.filter(F.col("text").isNotNull()).select(F.explode(letter_tokens()).alias("word"))
    counts = words.join(lex, "word").groupBy("word", "score").agg(F.count(F.lit(1)).alias("occurrences"))
    complete_table(counts, f"{root}/checkpoint", f"{root}/out")
    out = read_complete(spark, f"{root}/out", "word string, score int, occurrences bigint")
    return out.select("word", "occurrences", "score", (F.col("occurrences") * F.col("score")).cast("bigint").alias("weight"))
