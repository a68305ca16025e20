"""How document filters work together: what each removes, first, later or alone, in every order.

Each filter is a condition on a document, one bit of a number that says which
filters the document fails. One more filter, for repeated texts, holds where a
document with a smaller id has the same text: a left-semi join of the
documents with themselves on a hash of the text, the text and the ids. The
first ids per text are aggregated before that join, so copies meet one row
each, and Spark can split a text that a large part of the documents share.

Only the number of documents per combination of bits is left after that; what
any order of filters does follows from these few rows.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP = "array<struct<filter_order:string,step:int,own:int,before:int>>"


def word_and_character_filters(text: Column) -> dict[str, Column]:
    """Too few words (A), too few different words (B), too many capitals (C), characters of code or markup (D)."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def _repeats(docs: DataFrame) -> DataFrame:
    """The rows ``(id, text, hash, ...)`` whose text a row with a smaller id has, too."""
    first = docs.groupBy("hash", "text").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    same = (docs["hash"] == first["hash"]) & (docs["text"] == first["text"]) & (first["first"] < docs["id"])
    return docs.join(first, same, "left_semi")


def _steps(letters: str) -> list[dict]:
    """Every place in every order of the filters: its filter's bit, and the bits of all before it."""
    bit = {c: 1 << i for i, c in enumerate(letters)}
    return [{"filter_order": "".join(o), "step": i + 1, "own": bit[o[i]], "before": sum(bit[c] for c in o[:i])}
            for o in permutations(letters) for i in range(len(o))]


def failure_counts(docs: DataFrame, filters: dict[str, Column], losses: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents per part and combination of failed filters: ``part, failed, documents`` and one sum per column of ``losses``.

    Bit i of ``failed`` stands for filter i of ``filters``, the next one for repeated texts.
    """
    text, marks = F.coalesce(F.col(text_col), F.lit("")), [c for c in losses.columns if c != id_col]
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), F.xxhash64(text).alias("hash"),
                       text.alias("text"), bits.alias("bits"))
    key = ["id", "part", "hash"]
    found = rows.select(*key, "bits", F.lit(1).alias("n"), F.lit(0).alias("late")).unionByName(
        _repeats(rows.drop("bits")).select(*key, F.lit(0).alias("bits"), F.lit(0).alias("n"), F.lit(1).alias("late")))
    each = found.groupBy(*key).agg(F.max("bits").alias("bits"), F.sum("n").alias("n"), F.sum("late").alias("late"))
    named = losses.groupBy(F.col(id_col).alias("id")).agg(*[F.max(m).alias(m) for m in marks])
    both = F.array(F.struct("bits", (F.col("n") - F.col("late")).alias("n")),
                   F.struct(F.col("bits").bitwiseOR(F.lit(1 << len(filters))).alias("bits"), F.col("late").alias("n")))
    split = each.join(named, "id", "left").select("part", *marks, F.explode(both).alias("c")).filter("c.n > 0")
    return split.groupBy("part", F.col("c.bits").alias("failed")).agg(
        F.sum("c.n").alias("documents"), *[F.coalesce(F.sum(F.when(F.col(m), F.col("c.n"))), F.lit(0)).alias(m) for m in marks])


def filter_interactions(docs: DataFrame, filters: dict[str, Column], copies: str, losses: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What every filter removes at every place of every order, per part of the documents.

    ``filters`` gives each filter's letter and the condition under which a
    document fails it; ``copies`` is the letter of the filter for repeated texts.
    The columns of ``losses`` beside the id are conditions whose documents are
    counted where a filter removes them.

    Returns ``part, filter_order, step, kept, removed, redundant, unique_fails``,
    the losses' counts, and ``shapley``: what the filter of this step removes,
    summed over all orders. Null texts and parts count as empty. Rows with a null
    id repeat no text and have no losses. Repeated rows count each; where their
    ids are equal, none is a copy of the other. An empty table gives no rows.
    """
    marks = [c for c in losses.columns if c != id_col]
    counts = failure_counts(docs, filters, losses, id_col, text_col, part_col)
    steps = F.from_json(F.lit(json.dumps(_steps("".join(filters) + copies))), STEP)
    at = counts.select("*", F.explode(steps).alias("at")).select("part", "failed", "documents", *marks, "at.*")
    fails, earlier = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(when: Column, what: str = "documents") -> Column:
        return F.sum(F.when(when, F.col(what)).otherwise(0))

    done = at.groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~earlier).alias("kept"), total(fails & ~earlier).alias("removed"), total(fails & earlier).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), *[total(fails & ~earlier, m).alias(m) for m in marks])
    return done.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


# The same counts for the table ``documents``, straight from every document and order.
FILTER_INTERACTIONS_SQL = r"""WITH d AS (
  SELECT doc_id, coalesce(lang, '') part, coalesce(text, '') t FROM documents),
w AS (SELECT *, list_filter(regexp_split_to_array(t, '[\x20\x09-\x0D]+'), lambda x: x <> '') ws FROM d),
f AS (
  SELECT part, quality, toxic, {'A': len(ws) < 200, 'B': 100 * len(list_distinct(ws)) < 50 * len(ws),
         'C': 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 3 * length(t), 'D': regexp_matches(t, '[#$%&*|]'),
         'E': doc_id > min(doc_id) OVER (PARTITION BY t)} fails
  FROM w LEFT JOIN labels USING (doc_id)),
g AS (SELECT part, quality, toxic, concat(CASE WHEN fails.A THEN 'A' END, CASE WHEN fails.B THEN 'B' END, CASE WHEN fails.C THEN 'C' END,
             CASE WHEN fails.D THEN 'D' END, CASE WHEN fails.E THEN 'E' END) failed, count(*) n FROM f GROUP BY ALL),
l AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) c),
o AS (SELECT a.c || b.c || c.c || d.c || e.c filter_order FROM l a, l b, l c, l d, l e
      WHERE len(list_distinct([a.c, b.c, c.c, d.c, e.c])) = 5),
s AS (SELECT part, filter_order, step, filter_order[step] own, failed, n, quality, toxic,
             contains(failed, filter_order[step]) fails, step > 1 AND regexp_matches(failed, '[' || filter_order[1:step - 1] || '_]') earlier
      FROM g, o, (SELECT unnest(range(1, 6)) step)),
r AS (SELECT part, filter_order, step::INTEGER step, own, coalesce(sum(n) FILTER (NOT fails AND NOT earlier), 0)::BIGINT kept,
             coalesce(sum(n) FILTER (fails AND NOT earlier), 0)::BIGINT removed, coalesce(sum(n) FILTER (fails AND earlier), 0)::BIGINT redundant,
             coalesce(sum(n) FILTER (failed = own), 0)::BIGINT unique_fails,
             coalesce(sum(n) FILTER (fails AND NOT earlier AND quality = 1), 0)::BIGINT good_lost,
             coalesce(sum(n) FILTER (fails AND NOT earlier AND toxic = 1), 0)::BIGINT toxic_lost
      FROM s GROUP BY ALL)
SELECT * EXCLUDE (own), (sum(removed) OVER (PARTITION BY part, own))::BIGINT shapley FROM r"""
