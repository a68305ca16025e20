"""Spelling variants: words one edit apart, and the more frequent form that each belongs to.

Near words are found by walking a trie, one letter a round. The trie is a table
of edges, and the walks are a table of states (word, position, node, edits)
that each round joins with the edges of its depth. A state whose only edit is
done and whose word is used up at the end of another word is a near pair.

Two words that differ by one edit agree before its place and after it. So each
word is walked twice, as written and backwards, and starts at the node of its
first half: the edit lies behind that in one of the two walks. There the trie
has few branches, which keeps the states few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingspan.llm.tables import written

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = "[A-Za-zÀ-ÿ]+"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, run)``: every run of Latin letters in the texts, with A-Z lower-cased and all other letters as they are."""
    runs = docs.select(F.col(id_col).cast("string").alias("id"), F.explode(F.regexp_extract_all(text_col, F.lit(RUN), F.lit(0))).alias("run"))
    plain = F.length("run") == F.octet_length("run")
    return runs.select("id", F.when(plain, F.lower("run")).otherwise(F.translate("run", CAPITALS, SMALL)).alias("run"))


def with_slips(runs: DataFrame, one_in: int) -> DataFrame:
    """``(word)``: the runs, of which about ``one_in``-th lose a letter. A checksum of id and run decides which, and where."""
    h = F.crc32(F.concat(F.coalesce("id", F.lit("")), F.lit(":"), F.col("run")).cast("binary"))
    at = (h % F.length("run")).cast("int")
    cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return runs.select(F.when(h % one_in == 0, cut).otherwise(F.col("run")).alias("word"))


def _half(length: Column) -> Column:
    return F.floor(length / 2).cast("int")


def _contested(words: DataFrame) -> DataFrame:
    """``(word, back, s)``: words that share enough of their beginning with another to be near it; ``s`` is the word as walked."""
    both = words.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"))
    both = both.withColumn("s", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")))
    n = F.length("s")
    halves = both.select("back", "s", F.explode(F.array_distinct(F.array(_half(n), _half(n + 1)))).alias("depth")).withColumn(
        "node", F.expr("substring(s, 1, depth)"))
    shared = halves.groupBy("back", "node").agg(F.count("*").alias("n"), F.min("s").alias("a"), F.max("s").alias("b")).filter("a < b")
    kept = halves.join(shared.select("back", "node"), ["back", "node"], "left_semi").select("back", "s").distinct()
    return kept.select(F.when(F.col("back"), F.reverse("s")).otherwise(F.col("s")).alias("word"), "back", "s")


def _fits() -> Column:
    """Whether an edge leads on from a state that wants the letter ``own``, or after an edit another one."""
    letter, own = F.col("letter"), F.col("own")
    return (letter == own) | ((F.col("edits") == 0) & ((letter < own) | (letter == F.col("after"))))


def _moves() -> Column:
    """What a fitting edge makes of a state: ``(position, edits)`` for each way to take it. Needs the columns of both.

    Replaced letters only become smaller ones, and letters are deleted, never
    inserted: the other words of such pairs reach them. Of equal letters in a row
    the last is deleted.
    """
    own, after = F.col("own"), F.col("after")
    fresh, letter = F.col("edits") == 0, F.col("letter")

    def move(when: Column, steps: int, edits: Column) -> Column:
        return F.when(when, F.struct((F.col("position") + steps).alias("position"), edits.alias("edits")))

    one = F.lit(1)
    last = (F.col("position") + 2 == F.length("s")) & F.col("ends")
    ways = F.array(move(letter == own, 1, F.col("edits")), move(fresh & (letter < own), 1, one),
                   move(fresh & (letter == after) & (own != after), 2, one), move(fresh & (letter == own) & last, 2, one))
    return F.filter(ways, lambda w: w.isNotNull())


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)``, both ways, for all distinct ``words`` that differ by one inserted, deleted or replaced code point.

    Words need at least four code points. Each round writes its states, so a lost
    executor costs one round.
    """
    walked = written(_contested(words), "walked-words").withColumn("n", F.length("s"))
    first, last = walked.agg(F.min(_half(F.col("n"))), F.max("n")).first()
    state = ["back", "s", "position", "node", "edits"]
    moving, rounds = None, []
    for depth in range(first or 0, last or 0):
        node = F.substring("s", 1, depth).alias("node")
        edges = walked.filter((F.col("n") > depth) & (_half(F.col("n")) <= depth)).groupBy(
            F.col("back").alias("from_back"), node.alias("from"), F.substring("s", depth + 1, 1).alias("letter")).agg(F.max(F.col("n") == depth + 1).alias("ends"))
        begin = walked.filter(_half(F.col("n")) == depth).select("back", "s", F.lit(depth).alias("position"), node, F.lit(0).alias("edits"))
        states = begin if moving is None else moving.unionByName(begin)
        states = states.select("*", F.expr("substring(s, position + 1, 1)").alias("own"), F.expr("substring(s, position + 2, 1)").alias("after"))
        taken = states.join(edges, (F.col("back") == F.col("from_back")) & (F.col("node") == F.col("from")) & _fits()).select(
            "back", "s", F.concat("node", "letter").alias("node"), "ends", F.explode(_moves()).alias("m"))
        now = written(taken.select("back", "s", "m.position", "node", "m.edits", "ends"), "spelling-states")
        rounds.append(now.filter((F.col("position") == F.length("s")) & (F.col("edits") == 1) & F.col("ends")))
        moving = now.filter(F.col("position") < F.length("s")).select(*state)
    if not rounds:
        return words.select("word", F.col("word").alias("near")).limit(0)
    ends = reduce(DataFrame.unionByName, rounds)

    def spelled(c: str) -> Column:
        return F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c))

    pairs = ends.select(F.explode(F.array(F.struct(spelled("s").alias("word"), spelled("node").alias("near")),
                                          F.struct(spelled("node").alias("word"), spelled("s").alias("near")))).alias("p"))
    return pairs.select("p.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``(word, form)`` without circles: the last word on the way from form to form. The way halves each round."""
    now = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while now.filter("moved").limit(1).count():
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = written(now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                      "word-roots")
    return now.select("word", "root")


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Group the variants among ``words`` (word), a row per occurrence.

    Words of at least ``least_length`` (4 or more) code points that occur
    ``least_count`` times take part. The form of a word is the most frequent near
    word, if that occurs at least ``times`` as often; of equal ones the first in
    code-point order. Returns ``word, form, root, n, n_near, form_n``, where root is
    the last word on the way from form to form. Null words are left out; an empty
    table gives an empty result.
    """
    counts = written(words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count),
                     "spelling-counts")
    near = near_words(counts.select("word")).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    likely = -F.col("best.less") >= times * F.col("n")
    found = written(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(likely, F.col("best.near")).alias("form"),
        F.when(likely, -F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = _roots(found.filter("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
