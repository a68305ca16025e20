"""The stages on documents whose ids are missing or repeated."""

import os
import random

import corpus_pipeline
from wingspan.llm import jobs


class WordModel:
    """Finds a text toxic if it holds the word "bad"."""

    def score(self, docs, id_col="doc_id"):
        return docs.selectExpr(id_col, "cast(text like '%bad%' as double) as score")


def test_documents_are_told_apart_without_ids(spark, tmp_path, monkeypatch):
    rng = random.Random(3)

    def text():
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60))

    base, item = os.fspath(tmp_path), text()
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    monkeypatch.setattr(jobs, "toxicity_model", lambda *_: WordModel())
    a, b, c, d, e = (text() for _ in range(5))
    near = " ".join([*e.split() * 8, "end"])
    clean = [(None, a), (None, b), (7, c), (7, d), (8, e + " " + " ".join([e] * 7))]
    extra = [(None, a), (7, c), (5, c), (None, near), (None, "bad " + text()), (7, "bad " + text()), (None, item), (7, text() + " " + item)]
    docs = spark.createDataFrame(clean + extra, "doc_id long, text string")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, base)
        assert docs.columns == ["doc_id", "text"], name
    assert sorted(docs.collect(), key=str) == sorted(clean, key=str)
