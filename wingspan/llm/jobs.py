"""The operators bound to the tables of a folder: one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.llm import (decontaminate, exact_dedup, filter_audit, lm_score, packing, secret_scan, simhash, spelling, toxicity, transducer,
                          url_filter, warc)
from wingspan.sources.tables import read_table

TOXIC_FROM = 0.7
END_ID = 1
# The longest rule that fits a URL decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def tokenizer_file(folder: str | None = None) -> str:
    """The content of the byte-level BPE file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def multilingual_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The byte-level vocabulary for many languages in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return transducer.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def _held_out(id_col: str = "doc_id"):
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(3)) == 1


def toxicity_model(spark: SparkSession, docs: DataFrame, base: str) -> toxicity.ToxicityModel:
    """Fit on the labelled documents that are not held out."""
    labels = read_table(spark, base, "labels", ["doc_id", "toxic"]).filter(~_held_out() & F.col("toxic").isNotNull())
    rows = labels.count()
    if rows > toxicity.MAX_LABELLED:
        labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * toxicity.MAX_LABELLED / rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    return toxicity.fit_toxicity(texts.select(F.col("doc_id").alias("id"), "text", F.col("toxic").alias("label")))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How toxic every document is, 0 to 1, learned from two thirds of the labelled ones."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    scores = toxicity_model(spark, docs, base).score(docs)
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the one with the same text that stays, and how many there are."""
    return exact_dedup.exact_duplicates(read_table(spark, base, "documents", ["doc_id", "text"]))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash of every document over 4-word shingles, and its group at 4 differing bits or fewer."""
    return simhash.near_duplicates(read_table(spark, base, "documents", ["doc_id", "text"]), width=4, max_bits=4)


def document_benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every place in a document that holds a benchmark item, word for word or with few edits."""
    return decontaminate.leaked_items(read_table(spark, base, "documents", ["doc_id", "text"]), read_table(spark, base, "benchmark"))


def document_packing(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    return packing.pack_documents(docs, tokenizer_file(), END_ID, keep_ids=False).drop("ids")


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Every page as read back from its WARC record; repeated payloads refer to one that has them."""
    records = warc.archive_pages(read_table(spark, base, "pages", ["page_id", "url", "html"]))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_language_scores(spark: SparkSession, base: str) -> DataFrame:
    """How well each document's words fit their neighbours, by a network trained on all documents."""
    return lm_score.score_documents(read_table(spark, base, "documents", ["doc_id", "text"]))


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that decided."""
    return url_filter.filter_urls(read_table(spark, base, "pages", ["page_id", "url"]), URL_RULES)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets per document: counts by fixed pattern, a digest of their spans, and all spans, learned ones included."""
    found = secret_scan.find_secrets(read_table(spark, base, "documents", ["doc_id", "text"]))

    def line(span):
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != secret_scan.LEARNED)
    counts = [count(kind) for kind, *_ in secret_scan.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(F.transform(fixed, line), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("spans", line), ",").alias("spans"))


def document_token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text that these ids decode to."""
    ids = transducer.encode_texts(read_table(spark, base, "documents", ["doc_id", "text"]), multilingual_ranks(), decode_too=True)
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def document_filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five filters remove from every language's documents, in each of their 120 orders."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "lang"])
    losses = read_table(spark, base, "labels", ["doc_id", "quality", "toxic"]).select(
        "doc_id", (F.col("quality") == 1).alias("good_lost"), (F.col("toxic") == 1).alias("toxic_lost"))
    filters = filter_audit.word_and_character_filters(F.coalesce("text", F.lit("")))
    return filter_audit.filter_interactions(docs, filters, "E", losses)


def document_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Every frequent word of the documents with the spelling it varies. One occurrence in 97 is given a typing slip first."""
    runs = spelling.letter_runs(read_table(spark, base, "documents", ["doc_id", "text"]))
    return spelling.spelling_variants(spelling.with_slips(runs, 97))
