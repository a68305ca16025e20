"""Toxicity scores: gradient-boosted trees over dense text features, with isotonic calibration.

The features are densities of insulting words, how close these are to a
second-person pronoun, and rates of capitals, punctuation and obfuscated
words. The word list starts from common English insults and is extended from
the labelled texts: word stems that occur far more often in toxic ones than
chance allows. That also covers languages the starting list lacks.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wingspan.llm.tables import written

# Common English insults.
INSULTS = ["bastard", "clown", "crap", "creep", "dumb", "disgusting", "fool", "garbage", "idiot", "imbecile", "jerk", "loser", "moron",
           "pathetic", "pig", "scum", "shit", "stupid", "trash", "ugly", "vermin", "worthless"]
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "euch", "euer", "tu", "te", "toi", "ton", "tes",
                 "vous", "votre", "vos", "usted", "ustedes", "ti", "vuestro"]
STEM = 5
NEAR = 5
CERTAINTY = 4.0  # how much a stem must exceed the bound, as a logarithm
MAX_LABELLED = 20_000
WORD = re.compile(r"[^\W_]+")
OBFUSCATED = re.compile(r"[^\W\d_][@$*#!0-9]+[^\W\d_]")


def features(text: str | None, stems: frozenset[str]) -> list[float]:
    """Word count, insult and stem counts and densities, second-person proximity, and character rates."""
    text = text or ""
    words = WORD.findall(text.lower())
    n = len(words) or 1
    insults = [i for i, w in enumerate(words) if w in _INSULTS]
    marked = [i for i, w in enumerate(words) if w[:STEM] in stems]
    hits = {*insults, *marked}
    close = sum(not _SECOND.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    chars = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=128) if text else np.zeros(128)
    size = len(text) or 1
    return [math.log1p(len(words)), float(len(insults)), len(insults) / n, float(len(marked)), len(marked) / n, close / (len(hits) or 1),
            float(chars[65:91].sum() / size), float(chars[[33, 63]].sum() / size), float(chars[33:48].sum() / size),
            len(OBFUSCATED.findall(text)) / n]


_INSULTS, _SECOND = frozenset(INSULTS), frozenset(SECOND_PERSON)


def _with_features(df: DataFrame, stems: list[frozenset[str]]) -> DataFrame:
    """Adds the vector ``features``; the column ``half`` picks the list of stems."""
    shared = df.sparkSession.sparkContext.broadcast(stems)

    @pandas_udf("array<double>")
    def dense(texts: pd.Series, half: pd.Series) -> pd.Series:
        return pd.Series([features(t, shared.value[h]) for t, h in zip(texts, half)])

    return df.withColumn("features", array_to_vector(dense("text", "half")))


def _telling(counts: list, column: int, toxic: int, rows: int) -> frozenset[str]:
    """Stems whose share of toxic texts is beyond chance (Chernoff's bound over all stems) and over a half."""
    base, least = min(max(toxic / max(rows, 1), 1e-6), 1 - 1e-6), math.log(max(len(counts), 2)) + CERTAINTY
    found = set()
    for stem, *pairs in counts:
        bad, n = pairs[2 * column], pairs[2 * column + 1]
        share = bad / n if n else 0
        if share > max(0.5, base):
            clean = (1 - share) * math.log((1 - share) / (1 - base)) if share < 1 else 0
            if n * (share * math.log(share / base) + clean) > least:
                found.add(stem)
    return frozenset(found)


@dataclass
class ToxicityModel:
    stems: frozenset[str]
    trees: GBTClassificationModel | None  # None: no text is called toxic
    scale: IsotonicRegressionModel | None

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``(<id_col>, score)`` for every row, 0 to 1. Null and empty texts get the score of a text without words."""
        if self.trees is None:
            return docs.select(F.col(id_col), F.lit(0.0).alias("score"))
        rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).alias("half"))
        raw = self.trees.transform(_with_features(rows, [self.stems]).select("id", "features"))
        margin = raw.select("id", vector_to_array("rawPrediction")[1].alias("margin"))
        return self.scale.transform(margin).select(F.col("id").alias(id_col), F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))


def fit_toxicity(labelled: DataFrame, max_labelled: int = MAX_LABELLED, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Learn from rows ``(id, text, label)`` with labels 0 and 1.

    At most about ``max_labelled`` rows are used, chosen by a hash of the id.
    Stems for the trees' training rows come from the other half of the rows,
    so the trees see them as they are on new texts. A quarter of the rows is
    left out of the trees and calibrates their margins. Rows with a null label
    are left out; repeated rows count each.

    Unless both parts hold both labels, there is nothing to learn from: every
    score is then 0, so that no text is rejected without evidence.
    """
    rows = labelled.count()
    if rows > max_labelled:
        labelled = labelled.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * max_labelled / rows))
    deal = F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(8))
    sample = written(labelled.select("text", F.col("label").cast("double").alias("label"), (deal % 2).cast("int").alias("half"),
                                     (deal >= 6).alias("calibrates")).filter("label is not null"), "labelled-texts")
    stems = F.array_distinct(F.transform(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)),
                                         lambda w: F.substring(w, 1, STEM)))
    tallies = [agg.cast("long") for when in (F.col("half") == 0, F.col("half") == 1, F.lit(True))
               for agg in (F.sum(F.when(when, F.col("label"))), F.count(F.when(when, 1)))]
    tallies = [F.coalesce(t, F.lit(0)).alias(f"c{i}") for i, t in enumerate(tallies)]
    totals = sample.agg(*tallies).first()
    if len(sample.select("calibrates", "label").distinct().limit(4).collect()) < 4:
        return ToxicityModel(frozenset(), None, None)
    counts = (sample.select("half", "label", F.explode(stems).alias("stem")).groupBy("stem").agg(*tallies)
              .filter("c4 >= 2 and 2 * c4 > c5").collect())
    first, second, both = (_telling(counts, i, totals[2 * i], totals[2 * i + 1]) for i in range(3))
    dense = written(_with_features(sample, [second, first]).select("label", "calibrates", "features"), "toxicity-features").coalesce(4).persist()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7).fit(dense.filter("not calibrates"))
    margins = model.transform(dense.filter("calibrates")).select("label", vector_to_array("rawPrediction")[1].alias("margin"))
    scale = IsotonicRegression(featuresCol="margin", labelCol="label").fit(margins)
    dense.unpersist()
    return ToxicityModel(both, model, scale)
