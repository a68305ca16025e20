"""URL filtering: fixed rules first, gradient-boosted trees on lexical features for all other URLs.

A rule is a host with the start of a path. The trees learn from labelled
URLs, for which the URLs that rules decide serve well: they carry the rules'
judgement over to hosts and paths that no rule names.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wingspan.llm.tables import written

MAX_LABELLED = 20_000
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null URL or one without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.regexp_extract(url, PARTS, 2)


def longest_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule ``host/path`` that fits the host or a parent of it and the start of the path; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        fits.append(F.when(((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(slash + rule_path)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def lexical_features(url: str | None, suffixes: dict[str, tuple[float, float]]) -> list[float]:
    """Lengths, depth, digit ratio, entropy, parameter count, hyphens and host labels, and how often URLs of the suffix are blocked."""
    url = url or ""
    rest = url.partition("://")[2] or url
    host, _, path = rest.partition("/")
    n = len(url) or 1
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(url).values())
    query = url.partition("?")[2]
    share, seen = suffixes.get(host.lower().rpartition(".")[2], suffixes.get("", (0.5, 0.0)))
    return [float(len(url)), float(len(host)), float(path.count("/")), sum(c.isdigit() for c in url) / n, entropy,
            float(query.count("=")), float(host.count("-")), float(host.count(".")), share, seen]


def _vector(df: DataFrame, suffixes: dict[str, tuple[float, float]]) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(suffixes)

    @pandas_udf("array<double>")
    def dense(urls: pd.Series) -> pd.Series:
        return pd.Series([lexical_features(u, shared.value) for u in urls])

    return df.withColumn("features", array_to_vector(dense("url")))


def judge_urls(urls: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED, trees: int = 15, depth: int = 3) -> DataFrame:
    """Adds the column ``blocked`` (boolean) to rows with a column ``url``, learned from ``labelled`` (url, label 0 or 1).

    The trees are fitted on at most about ``max_labelled`` distinct URLs, chosen by hash.
    Without labels of both kinds nothing is blocked. A null URL is judged as an
    empty one, repeated rows alike.
    """
    known = labelled.filter("url is not null and label is not null").distinct()
    share = min(1.0, max_labelled / max(1, known.count()))
    sample = written(known.filter(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1_000_000 * share)).select(
        "url", F.col("label").cast("double").alias("label")), "labelled-urls")
    if sample.select("label").distinct().count() < 2:
        return urls.withColumn("blocked", F.lit(False))
    host = url_parts(F.col("url"))[0]
    tallies = sample.groupBy(F.substring_index(host, ".", -1).alias("s")).agg(F.sum("label").alias("bad"), F.count("*").alias("n")).collect()
    base = sum(r.bad for r in tallies) / sum(r.n for r in tallies)
    suffixes = {r.s: ((r.bad + 10 * base) / (r.n + 10), math.log1p(r.n)) for r in tallies} | {"": (base, 0.0)}
    dense = written(_vector(sample, suffixes).select("label", "features"), "url-features").coalesce(4).persist()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=3).fit(dense)
    dense.unpersist()
    judged = model.transform(_vector(urls, suffixes))
    return judged.select(*urls.columns, (F.col("prediction") == 1).alias("blocked"))


def filter_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL: ``<id_col>, host, path, rule, verdict`` with verdicts ``allow`` and ``block``.

    ``rules`` maps ``host/path`` to a verdict. URLs without a rule get the trees'
    verdict, which learn from the URLs that have one.
    """
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", longest_rule(F.col("host"), F.col("path"), list(rules)))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    rows = rows.withColumn("given", verdict)
    labelled = rows.filter("given is not null").select("url", (F.col("given") == "block").cast("int").alias("label"))
    judged = judge_urls(rows, labelled)
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule",
                         F.coalesce("given", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))
