"""Benchmark decontamination by q-gram filtering and banded alignment.

An item of m characters that occurs in a text with at most k edits shares at
least m - q + 1 - k*q of its q-grams with it, and all of them on diagonals
(position in the text less position in the item) at most k apart. The filter
counts shared q-grams in overlapping bands of diagonals, keeps the bands that
reach that number, and aligns the item with the text around each of them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 10
EDIT_RATE = 0.08
SHORTEST_ITEM = 32
CHARS_AT_ONCE = 1 << 20
ITEM_CHARS_PER_BLOCK = 8_000_000
TABLE_BITS = 22
OUTSIDE = 0xFFFFFFFF  # no character
SCHEMA = "id long, item_id long, start long, end long, edits int, item_chars int"


def folded(text: str) -> str:
    """Lower case, character by character, so that positions stay."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def normalised(text: str | None) -> str:
    """Lower case with every run of white space as one blank."""
    return " ".join(folded(text or "").split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of the q characters from each position on."""
    n = max(0, len(codes) - q + 1)
    h = np.zeros(n, np.uint64)
    for i in range(q):
        h *= np.uint64(0x9E3779B97F4A7C15)
        h += codes[i:i + n]
    return h


def _slot(h: np.ndarray) -> np.ndarray:
    return (h * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - TABLE_BITS)


@dataclass
class ItemIndex:
    """The q-grams of a block of benchmark items, sorted by hash."""

    ids: list[int]
    texts: list[str]
    q: int
    edits: np.ndarray   # edits each item allows
    shared: np.ndarray  # q-grams it then shares at least
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    table: np.ndarray   # whether a slot of hashes holds any q-gram

    @classmethod
    def of(cls, items: list[tuple[int, str]], q: int, edit_rate: float) -> ItemIndex:
        size = np.array([len(t) for _, t in items])
        edits = np.minimum((size * edit_rate).astype(int), (size - q) // q)
        grams = [_grams(_codes(t), q) for _, t in items]
        g = np.concatenate(grams)
        item = np.repeat(np.arange(len(items)), [len(x) for x in grams])
        place = np.concatenate([np.arange(len(x)) for x in grams])
        order = np.argsort(g, kind="stable")
        table = np.zeros(1 << TABLE_BITS, bool)
        table[_slot(g)] = True
        return cls([i for i, _ in items], [t for _, t in items], q, edits, size - q + 1 - edits * q,
                   g[order], item[order], place[order], table)

    def regions(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """``(item, diagonal)`` where a band starts that shares enough q-grams."""
        h = _grams(codes, self.q)
        at = np.flatnonzero(self.table[_slot(h)])
        low = np.searchsorted(self.grams, h[at], "left")
        n = np.searchsorted(self.grams, h[at], "right") - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        if not len(at):
            return []
        hit = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        item = self.item[hit]
        width = self.edits[item] + 1
        diagonal = np.repeat(at, n) - self.place[hit] + (1 << 32)
        # Bands are two widths wide and start at every width: one holds any set of diagonals a width apart.
        band = diagonal // width
        key, count = np.unique(np.concatenate([item << 40 | band, item << 40 | (band - 1)]), return_counts=True)
        item = key >> 40
        enough = count >= self.shared[item]
        item, band = item[enough], (key & ((1 << 40) - 1))[enough]
        return list(zip(item.tolist(), (band * (self.edits[item] + 1) - (1 << 32)).tolist()))


def align(item: np.ndarray, text: np.ndarray, diagonals: int) -> tuple[int, int, int]:
    """Fewest edits that turn ``item`` into a part of ``text`` that starts on one of the first ``diagonals`` places.

    Returns (edits, start, end). The alignment stays within that many diagonals.
    """
    far = len(item) + diagonals
    steps = np.arange(diagonals)
    cost, start = np.zeros(diagonals, np.int64), steps.copy()
    padded = np.concatenate([text, np.zeros(max(0, far - len(text)), text.dtype)])
    for i, c in enumerate(item):
        put = cost + (padded[i:i + diagonals] != c)
        gone = np.append(cost[1:] + 1, far)
        best, begun = np.minimum(put, gone), np.where(put <= gone, start, np.append(start[1:], 0))
        run = np.minimum.accumulate((best - steps) * diagonals + steps)  # text characters the item lacks
        source = run % diagonals
        cost, start = best[source] + steps - source, begun[source]
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end]), min(len(text), len(item) + end)


@dataclass
class Part:
    """A row's text, or a part of a long one, within the joined text."""

    row: int
    begin: int
    end: int
    at: int           # place in the row's text
    cut_before: bool  # whether the row's text goes on in another part
    cut_after: bool


def _found(index: ItemIndex, text: str, parts: list[Part]) -> Iterator[tuple[Part, int, int, int, int]]:
    """``(part, item, start, end, edits)`` of the items that occur in a part within their budgets."""
    codes = _codes(text)
    begins = [p.begin for p in parts]
    for item, diagonal in index.regions(codes):
        want, k = index.texts[item], int(index.edits[item])
        low, high = diagonal - k, diagonal + len(want) + 3 * k + 3
        for part in parts[max(0, bisect_right(begins, low) - 1):bisect_left(begins, high)]:
            first, last = max(low, part.begin), min(high, part.end)
            if last - first < len(want) - k:
                continue
            start, edits = text.find(want, first, last), 0
            end = start + len(want)
            if start < 0:
                # Places outside the part fit no character, so what the item lacks there counts as edits.
                window = np.full(high - low, OUTSIDE, "<u4")
                window[first - low:last - low] = codes[first:last]
                edits, start, end = align(_codes(want), window, 4 * k + 3)
                start, end = max(first, low + start), min(last, low + end)
            # What touches a cut lies in the next part as a whole.
            if edits <= k and not (part.cut_before and start == part.begin or part.cut_after and end == part.end):
                yield part, item, start, end, edits


def _pieces(texts: pd.Series, overlap: int) -> Iterator[tuple[list[Part], str]]:
    """Normalised texts joined to about ``CHARS_AT_ONCE``; longer ones in overlapping parts."""
    parts, held, size = [], [], 0
    for row, text in enumerate(texts):
        text = normalised(text)
        for at in range(0, max(1, len(text) - overlap), CHARS_AT_ONCE):
            part = text[at:at + CHARS_AT_ONCE + overlap]
            parts.append(Part(row, size, size + len(part), at, at > 0, at + len(part) < len(text)))
            held.append(part)
            size += len(part) + 1
            if size >= CHARS_AT_ONCE:
                yield parts, "\0".join(held)
                parts, held, size = [], [], 0
    if parts:
        yield parts, "\0".join(held)


def _places(text: str) -> np.ndarray:
    """Where each character of the normalised text, and its end, lies in the text itself."""
    places = []
    for w in re.finditer(r"\S+", folded(text)):
        places.extend(range(w.start(), w.end() + 1))
    return np.array(places)


def leaked_items(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE, q: int = GRAM, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items that documents contain with at most ``edit_rate`` edits per character.

    Returns a row per document and place: ``<id_col>, <item_col>, start, end``
    (code points of the text, end exclusive), ``edits``, ``item_chars``. Case and
    white space don't count. Items under ``SHORTEST_ITEM`` characters prove no
    leak and are left out, as are null texts on either side. Repeated rows are
    reported each.

    Items are searched in blocks of ``ITEM_CHARS_PER_BLOCK`` characters, so what
    a task holds is bounded however many there are.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("i"), F.col(item_text_col).alias("t")).filter("length(t) > 0").distinct()
    chars = items.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = 1 + chars // ITEM_CHARS_PER_BLOCK
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).collect()
        wanted = [(r.i, t) for r in rows if len(t := normalised(r.t)) >= max(SHORTEST_ITEM, q)]
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex.of(wanted, q, edit_rate) if wanted else None)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = shared.value
            if index is None:
                return
            overlap = 2 * max(len(t) for t in index.texts)
            for b in batches:
                out = set()
                for parts, joined in _pieces(b["text"], overlap):
                    for part, item, start, end, edits in _found(index, joined, parts):
                        shift = part.at - part.begin
                        out.add((part.row, item, start + shift, end + shift, edits))
                places = {row: _places(b["text"].iat[row]) for row in {o[0] for o in out}}
                yield pd.DataFrame([
                    (b["id"].iat[row], index.ids[item], places[row][start], places[row][end - 1] + 1, edits, len(index.texts[item]))
                    for row, item, start, end, edits in sorted(out)], columns=["id", "item_id", "start", "end", "edits", "item_chars"])

        part = source.mapInPandas(search, SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found.withColumnsRenamed({"id": id_col, "item_id": item_col})
