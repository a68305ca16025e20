"""Near-duplicate groups by SimHash, found by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most 2h bits have a common point within h
bits of each. So every distinct fingerprint stands for all variants within h
bits of itself, and two of them collide on a variant exactly when they link.
The space of variants is dealt out by its leading bits: a fingerprint goes,
as one row, to each part that holds some of its variants, and the task of
that part expands, sorts and compares them. The shuffle so carries tens of
rows for a fingerprint instead of the thousands of variants.

All fingerprints on one variant are within 2h bits of each other. A group of
m therefore needs m - 1 links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wingspan.llm.components import components
from wingspan.llm.tables import written

BITS = 64
SHINGLES_AT_ONCE = 1 << 16
VARIANTS_AT_ONCE = 1 << 22
FINGERPRINTS_PER_PART = 4096


def fingerprint(text: str | None, width: int = 4, seed: int = 42) -> int:
    """The SimHash of a text's word shingles; 0 when it has no words.

    Words are runs without ASCII white space, A-Z lower-cased. A bit is set if
    it is set in over half the XXH64 values of all shingles, repeats included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - width + 1)
    starts, ends = starts[:n].tolist(), (ends[width - 1:] if len(words) > width else ends[-1:]).tolist()
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, SHINGLES_AT_ONCE):
        h = np.array([digest(joined[s:e], seed) for s, e in zip(starts[at:at + SHINGLES_AT_ONCE], ends[at:at + SHINGLES_AT_ONCE])], ">u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fp)`` of every row, fp as a signed 64-bit number."""

    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).cast("long").alias("id"), simhash(F.col(text_col)).alias("fp"))


def _flips(low: int, most: int) -> np.ndarray:
    """Masks that flip up to ``most`` of the lowest ``low`` bits."""
    return np.array([sum(1 << i for i in c) for k in range(most + 1) for c in combinations(range(low), k)], np.uint64)


def _variants(fps: np.ndarray, left: np.ndarray, fixed: int, masks: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (variants, index of their fingerprint) that share ``fixed`` leading bits.

    ``fps`` already have these bits; ``left`` says how many flips each has
    left. Blocks too large for memory are split by the next bit.
    """
    if len(fps) < 2:
        return
    for k in range(int(left.max()) + 1):
        if (fixed, k) not in masks:
            masks[fixed, k] = _flips(BITS - fixed, k)
    count = np.bincount(left)
    if sum(int(c) * len(masks[fixed, k]) for k, c in enumerate(count) if c) <= VARIANTS_AT_ONCE or fixed == BITS:
        sets = [(np.flatnonzero(left == k), masks[fixed, k]) for k in range(len(count)) if count[k]]
        yield (np.concatenate([(fps[i][:, None] ^ m).ravel() for i, m in sets]),
               np.concatenate([np.repeat(i, len(m)) for i, m in sets]))
        return
    bit = np.uint64(1 << (BITS - 1 - fixed))
    for side in (np.uint64(0), bit):
        same = (fps & bit) == side
        stay = np.flatnonzero(same | (left > 0))
        for v, who in _variants((fps[stay] & ~bit) | side, left[stay] - ~same[stay], fixed + 1, masks):
            yield v, stay[who]


def _slot(variants: np.ndarray) -> np.ndarray:
    return (variants * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(BITS - 22)


def _collisions(variants: np.ndarray, who: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprint indexes with a common variant: each with the first of its variant."""
    s = np.sort(variants)
    repeated = s[1:][s[1:] == s[:-1]]
    if not len(repeated):
        return who[:0], who[:0]
    # Most variants occur once: a small table of hashes passes the repeated ones and few others to the full sort.
    table = np.zeros(1 << 22, bool)
    table[_slot(repeated)] = True
    some = np.flatnonzero(table[_slot(variants)])
    some = some[np.argsort(variants[some], kind="stable")]
    v, w = variants[some], who[some]
    new = np.concatenate([[True], v[1:] != v[:-1]])
    first = w[np.maximum.accumulate(np.where(new, np.arange(len(v)), 0))]
    return w[~new], first[~new]


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index each of n nodes is linked to through pairs (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            return root


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_bits`` (an even number) of each other.

    ``prints`` has one row ``fp`` per distinct fingerprint. The links span the
    same groups as all pairs within the distance do.
    """
    if max_bits % 2 or not 0 <= max_bits <= 8:
        raise ValueError("max_bits must be even and at most 8: both fingerprints of a pair flip half of it")
    half = max_bits // 2
    lead = min(24, max(2, (prints.count() // FINGERPRINTS_PER_PART).bit_length()))
    top = F.shiftrightunsigned("fp", BITS - lead)
    near_parts = F.explode(F.array(*[F.lit(int(m)) for m in _flips(lead, half)]))
    dealt = prints.select("fp", top.cast("int").alias("own"), near_parts.alias("flip")).select(
        "fp", F.col("own").bitwiseXOR(F.col("flip")).alias("part"), F.bit_count("flip").alias("used"))

    def link(key, rows):
        fps = rows["fp"].to_numpy().view(np.uint64)
        low = np.uint64((1 << (BITS - lead)) - 1)
        here = (fps & low) | np.uint64(int(key[0]) << (BITS - lead))
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for variants, who in _variants(here, half - rows["used"].to_numpy(), lead, {}):
            x, y = _collisions(variants, who)
            pairs = np.unique(x.astype(np.int64) * len(fps) + y)
            x, y = pairs // len(fps), pairs % len(fps)
            close = np.bitwise_count(fps[x] ^ fps[y]) <= max_bits
            a.append(x[close])
            b.append(y[close])
        root = _spanning(len(fps), np.concatenate(a), np.concatenate(b))
        linked = np.flatnonzero(root != np.arange(len(fps)))
        return pd.DataFrame({"a": fps[linked].view(np.int64), "b": fps[root[linked]].view(np.int64)})

    return dealt.groupBy("part").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its SimHash and its group of near duplicates.

    Returns ``(<id_col>, fingerprint, component_id)``: 16 hexadecimal digits, and
    the smallest id that a chain of links of at most ``max_bits`` differing bits
    reaches. Texts without words, null ones included, have fingerprint zero and
    link like any other. Repeated rows share a group; a null id never names a
    group unless no other id is in it. An empty table gives an empty result.
    """
    prints = written(fingerprints(docs, width, id_col, text_col), "fingerprints")
    distinct = written(prints.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = components(near_links(distinct.select("fp"), max_bits))
    labelled = distinct.join(roots.withColumnRenamed("id", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    groups = labelled.groupBy("root").agg(F.min("least").alias("component_id"))
    named = written(labelled.join(groups, "root").select("fp", "component_id"), "fingerprint-groups")
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
