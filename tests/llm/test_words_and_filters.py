"""Tokens, filter orders and spelling variants against plain computations on small made-up rows."""

import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
import tiktoken

from tests.oracle import assert_matches
from wingspan.llm import filter_audit, jobs, spelling, transducer


def test_tokens_are_those_of_merging_by_rank(spark):
    rng = random.Random(3)
    signs = ["a", "b", " ", "  ", "\n", "\r\n", "\t", "'s", "'", "é", "漢", "1", "٣", "!", " ", "\x85", "\x1c", "the", "ing", "\U0001f600", "́", "ß", "_"]
    texts = [None, "", " " * 5000 + "a" * 3000 + "\n" * 2000 + "ab" * 1500, "<|endoftext|>"]
    texts += ["".join(rng.choices(signs, k=rng.randint(0, 20))) for _ in range(3000)]
    rows = [*enumerate(texts), (None, "x y"), (3, texts[3])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, ids int")
    ranks = jobs.multilingual_ranks()
    plain = tiktoken.Encoding("plain", pat_str=transducer.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = transducer.encode_texts(docs, ranks)
    got = encoded.withColumn("text", transducer.decoded("ids", ranks)).collect()
    want = [(i, plain.encode_ordinary(t or ""), t or "") for i, t in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    both = transducer.encode_texts(docs, ranks, decode_too=True).select("doc_id", "ids", "decoded")
    assert sorted(map(repr, map(tuple, both.collect()))) == sorted(map(repr, want))
    assert "ArrowEvalPython" not in both._jdf.queryExecution().executedPlan().toString()
    assert transducer.encode_texts(docs.limit(0), ranks).count() == 0


def test_unreachable_tokens_and_forgetting(monkeypatch):
    monkeypatch.setattr(transducer, "HELD", 5)
    # Merging gives "ab" before "bc", so "abc" stands only for a piece equal to it.
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"aab": 257, b"bc": 258, b"bcb": 259, b"cbc": 260}
    plain = tiktoken.Encoding("plain", pat_str=transducer.SPLIT, mergeable_ranks=ranks, special_tokens={})
    machine = transducer.Encoder(transducer.Merges(ranks))
    for n in range(1, 8):
        for i in range(3 ** n):
            word = "".join("abc"[i // 3 ** k % 3] for k in range(n))
            assert machine.encode(word) == plain.encode_ordinary(word), word


def test_few_texts_are_encoded_at_once():
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(["ab", None] * 500)], ["id", "text"])
    seen = []
    parts = transducer.encoded([batch], lambda t: seen.append(t) or list(t.encode()))
    assert len(next(parts)) == len(seen) == transducer.TEXTS_AT_ONCE
    assert sum(map(len, parts)) == 1000 - transducer.TEXTS_AT_ONCE and seen == ["ab", ""] * 500


def test_decoding_joins_split_characters():
    tokens = {b: bytes([b]) for b in range(256)}
    text = "é漢\U0001f600a"
    assert list(transducer.decode([[b] for b in text.encode()], tokens)) == ["", "é", "", "", "漢", "", "", "", "\U0001f600", "a", ""]
    assert "".join(transducer.decode([[0xE6, 0xBC]], tokens)) == "�"


def _filtered(rows, losses, order):
    """The orders' counts by applying one filter after the other."""
    fails = {"A": lambda i, t: len(t.split()) < 200, "B": lambda i, t: 100 * len(set(t.split())) < 50 * len(t.split()),
             "C": lambda i, t: 100 * sum("A" <= c <= "Z" for c in t) > 3 * len(t), "D": lambda i, t: any(c in "#$%&*|" for c in t),
             "E": lambda i, t: i is not None and any(u == t and j is not None and j < i for j, u, _ in rows)}
    left, out = rows, []
    for c in order:
        gone = [r for r in left if fails[c](*r[:2])]
        others = [r for r in rows if fails[c](*r[:2]) and r not in left]
        left = [r for r in left if r not in gone]
        alone = [r for r in rows if [k for k in "ABCDE" if fails[k](*r[:2])] == [c]]
        lost = [sum(losses.get(r[0], (0, 0))[k] for r in gone) for k in (0, 1)]
        out.append((len(left), len(gone), len(others), len(alone), *lost))
    return out


def test_filters_in_every_order(spark):
    rng = random.Random(7)
    words = ["alpha", "beta", "GAMMA", "delta#", "é"]
    texts = ["", "a " * 250, " ".join(f"w{i}" for i in range(220)), "x y $"] + [" ".join(rng.choices(words, k=rng.choice([3, 210]))) for _ in range(12)]
    rows = [(i, rng.choice(texts), "de") for i in range(60)] + [(None, texts[2], "de"), (None, texts[3], "de")]
    losses = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)}
    docs = spark.createDataFrame([(*r, 1) for r in rows] + [(90, None, None, 1)], "doc_id long, text string, lang string, part int")
    marks = spark.createDataFrame([(i, bool(g), bool(t)) for i, (g, t) in losses.items()] * 2, "doc_id long, good_lost boolean, toxic_lost boolean")
    filters = filter_audit.word_and_character_filters(docs["text"])
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.filter_interactions(docs, filters, "E", marks).collect()}
    assert len(got) == 2 * 120 * 5
    removed = Counter()
    for order in map("".join, permutations("ABCDE")):
        for step, want in enumerate(_filtered(rows, losses, order), 1):
            r = got["de", order, step]
            assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == want, (order, step)
            removed[order[step - 1]] += r.removed
    assert all(r.shapley == removed[order[step - 1]] for (part, order, step), r in got.items() if part == "de")
    assert filter_audit.filter_interactions(docs.limit(0), filters, "E", marks).count() == 0


def test_filter_counts_match_sql(spark, sf001):
    assert_matches(jobs.document_filter_interactions(spark, sf001), sf001, filter_audit.FILTER_INTERACTIONS_SQL)


def _near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_near_words_match_all_pairs(spark):
    rng = random.Random(11)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(500)} | {"a" * n for n in range(4, 12)} | {"x" * 3000, "漢漢漢漢"}
    df = spark.createDataFrame([(w,) for w in sorted(words)], "word string")
    got = spelling.near_words(df).collect()
    assert sorted(map(tuple, got)) == sorted((a, b) for a in words for b in words if _near(a, b))
    assert spelling.near_words(df.limit(0)).count() == 0


def test_variants_lead_to_their_most_frequent_form(spark):
    counts = {"colour": 40, "color": 12, "colr": 9, "colours": 20, "coluor": 3, "colur": 5, "coloor": 6, "other": 3, "rare": 9, "raree": 2}
    df = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)], "word string")
    kept = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: sorted((v for v in kept if _near(w, v)), key=lambda v: (-kept[v], v)) for w in kept}
    form = {w: v[0] if v and kept[v[0]] >= 2 * kept[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = {tuple(r) for r in spelling.spelling_variants(df).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert got == {(w, form[w], root(w), kept[w], len(near[w]), kept.get(form[w])) for w in kept}
    assert {w: root(w) for w in ("colur", "colours", "coluor", "other")} == {"colur": "colour", "colours": "colour", "coluor": "colour", "other": "other"}


def test_runs_and_slips(spark):
    docs = spark.createDataFrame([(1, "ÀB-c_Dé×ÿ 漢x"), (2, None), (None, "Q")], "doc_id long, text string")
    runs = [(r.id, r.run) for r in spelling.letter_runs(docs).collect()]
    assert runs == [("1", "Àb"), ("1", "c"), ("1", "dé×ÿ"), ("1", "x"), (None, "q")]
    slipped = spelling.with_slips(spelling.letter_runs(docs), 1).collect()
    assert [len(r.word) for r in slipped] == [1, 0, 3, 0, 0]
