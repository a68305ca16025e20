"""Exact deduplication with a sharded cuckoo-filter index of live text digests.

The index is a table with one row per shard of the digest space. A shard
holds the stored keys (SHA-256 of each live text, the document that stands
for it, the number of its documents) and a cuckoo filter over them. New
digests ask the filter first: a miss is a new text without further look-up,
a hit is verified against the stored keys. A digest can be taken out again,
and a filter that overflows is rebuilt at twice the size from its keys.

Copies are merged per Arrow batch before any shuffle, so a text that fills
a third of the corpus reaches its shard as a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingspan.llm.tables import written

KEYS_PER_SHARD = 50_000
NO_ID = -(2**63)  # stands for a null id, below all others
INDEX_SCHEMA = "shard int, filter binary, digests array<string>, keep array<struct<id:long,row:long>>, sizes array<long>"


class CuckooFilter:
    """Set membership of 64-bit keys with 16-bit fingerprints, four to a bucket; supports removal."""

    SLOTS = 4
    MAX_KICKS = 200

    def __init__(self, buckets: int = 64, table: np.ndarray | None = None):
        self.table = np.zeros((buckets, self.SLOTS), np.uint16) if table is None else table
        self.mask = len(self.table) - 1

    def _place(self, key: int) -> tuple[int, int, int]:
        mark = (key >> 48) or 1
        first = key & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995) & self.mask)

    def add(self, key: int) -> bool:
        """Insert a key; False when the table is too full and must be rebuilt larger."""
        mark, a, b = self._place(key)
        for bucket in (a, b):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = a
        for kick in range(self.MAX_KICKS):
            slot = kick % self.SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket = self._other(bucket, mark)
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def remove(self, key: int) -> None:
        """Take one inserted key out again."""
        mark, a, b = self._place(key)
        for bucket in (a, b):
            found = np.flatnonzero(self.table[bucket] == mark)
            if len(found):
                self.table[bucket, found[0]] = 0
                return

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """For each key: False if it was surely not inserted."""
        mark = np.maximum(keys >> np.uint64(48), np.uint64(1))
        first = keys & np.uint64(self.mask)
        other = first ^ ((mark * np.uint64(0x5BD1E995)) & np.uint64(self.mask))
        mark = mark.astype(np.uint16)[:, None]
        return (self.table[first] == mark).any(1) | (self.table[other] == mark).any(1)


def _key(digest: str) -> int:
    return int(digest[16:32], 16)


class Shard:
    """The live digests of one shard: a filter in front of the stored keys."""

    def __init__(self, entries: dict[str, tuple[tuple[int, int], int]] | None = None, table: np.ndarray | None = None):
        self.entries = entries or {}
        self.filter = CuckooFilter(table=table)

    def _grow(self) -> None:
        """Rebuild the filter from the stored keys, doubling it until all fit."""
        buckets = 2 * len(self.filter.table)
        while True:
            self.filter = CuckooFilter(buckets)
            if all(self.filter.add(_key(d)) for d in self.entries):
                return
            buckets *= 2

    def insert(self, digests: list[str], keep: list[tuple[int, int]], sizes: list[int]) -> None:
        """Add documents; digests must be distinct within a call."""
        hits = self.filter.may_contain(np.array([_key(d) for d in digests], np.uint64))
        for digest, who, size, hit in zip(digests, keep, sizes, hits.tolist()):
            known = self.entries.get(digest) if hit else None
            if known is not None:
                self.entries[digest] = (max(known[0], who), known[1] + size)
                continue
            self.entries[digest] = (who, size)
            if not self.filter.add(_key(digest)):
                self._grow()

    def delete(self, digests: list[str]) -> None:
        """Take texts out of the index; unknown ones are ignored."""
        if digests:
            hits = self.filter.may_contain(np.array([_key(d) for d in digests], np.uint64))
            for digest, hit in zip(digests, hits.tolist()):
                if hit and self.entries.pop(digest, None) is not None:
                    self.filter.remove(_key(digest))

    def row(self, shard: int) -> pd.DataFrame:
        return pd.DataFrame({
            "shard": [shard], "filter": [self.filter.table.tobytes()], "digests": [list(self.entries)],
            "keep": [[{"id": k[0], "row": k[1]} for k, _ in self.entries.values()]],
            "sizes": [[n for _, n in self.entries.values()]]})

    @classmethod
    def of(cls, row) -> Shard:
        keep = [(k["id"], k["row"]) for k in row.keep]
        table = np.frombuffer(row.filter, np.uint16).reshape(-1, CuckooFilter.SLOTS).copy()
        return cls(dict(zip(row.digests, zip(keep, (int(n) for n in row.sizes)))), table)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, row, text_sha256)`` of every row; ``row`` tells repeated ids apart. A null text counts as empty."""
    digests = docs.select(F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"),
                          F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"))
    return written(digests, "text-digests")


def _merge_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        b = b.sort_values(["id", "row"])
        g = b.groupby("text_sha256", sort=False)
        last = g.tail(1).set_index("text_sha256")
        yield pd.DataFrame({"text_sha256": last.index, "id": last["id"].to_numpy(), "row": last["row"].to_numpy(),
                            "size": g.size().reindex(last.index).to_numpy()})


def shard_count(rows: int) -> int:
    """Shards for so many documents, at most ``KEYS_PER_SHARD`` distinct texts in each on average."""
    return max(1, -(-rows // KEYS_PER_SHARD))


def _shard_of(shards: int):
    return F.pmod(F.conv(F.substring("text_sha256", 1, 12), 16, 10).cast("long"), F.lit(shards)).cast("int")


def build_index(digests: DataFrame, shards: int) -> DataFrame:
    """An index of all texts in ``digests`` (see ``text_digests``), one row per shard."""

    def build(key, part):
        shard = Shard()
        # Rows come from many batches; those of one pass hold each digest once.
        part["pass"] = part.groupby("text_sha256").cumcount()
        for _, rows in part.groupby("pass"):
            shard.insert(rows["text_sha256"].tolist(), list(zip(rows["id"].tolist(), rows["row"].tolist())), rows["size"].tolist())
        return shard.row(int(key[0]))

    merged = digests.select("text_sha256", F.coalesce("id", F.lit(NO_ID)).alias("id"), "row").mapInPandas(_merge_copies, "text_sha256 string, id long, row long, size long")
    return merged.withColumn("shard", _shard_of(shards)).groupBy("shard").applyInPandas(build, INDEX_SCHEMA)


def remove_texts(index: DataFrame, digests: DataFrame, shards: int) -> DataFrame:
    """The index without the texts whose digests the column ``text_sha256`` lists."""

    def drop(key, old, gone):
        if old.empty:
            return pd.DataFrame(columns=["shard", "filter", "digests", "keep", "sizes"])
        shard = Shard.of(next(old.itertuples(index=False)))
        shard.delete(gone["text_sha256"].tolist())
        return shard.row(int(key[0]))

    gone = digests.select("text_sha256").distinct().withColumn("shard", _shard_of(shards))
    return index.groupBy("shard").cogroup(gone.groupBy("shard")).applyInPandas(drop, INDEX_SCHEMA)


def live_texts(index: DataFrame) -> DataFrame:
    """The stored keys as rows ``(text_sha256, keep_id, keep_row, group_size)``."""
    e = index.select(F.explode(F.arrays_zip("digests", "keep", "sizes")).alias("e"))
    return e.select(F.col("e.digests").alias("text_sha256"), F.col("e.keep.id").alias("keep_id"),
                    F.col("e.keep.row").alias("keep_row"), F.col("e.sizes").alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the document that stands for its text: the one with the largest id.

    Returns ``(<id_col>, keep_id, group_size, kept, text_sha256)``, one row per
    input row. Null and empty texts are equal. When whole rows repeat, one of
    them is kept. A null id ranks below all others. Other columns are ignored,
    and an empty table gives an empty result.
    """
    digests = text_digests(docs, id_col, text_col)
    live = written(live_texts(build_index(digests, shard_count(digests.count()))), "live-texts")
    return digests.join(live, "text_sha256").select(
        F.col("id").alias(id_col), F.when(F.col("keep_id") != NO_ID, F.col("keep_id")).alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")
