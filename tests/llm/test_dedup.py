"""Exact and near deduplication against brute force, on small made-up texts."""

import hashlib
import random

import numpy as np
import xxhash

from wingspan.llm import exact_dedup, simhash
from wingspan.llm.components import components

DOCS = "doc_id long, text string, id string, row int, fp int"  # the last columns clash with names the operators use


def test_exact_duplicates(spark):
    rows = [(1, "same", "x", 0, 0), (5, "same", None, 0, 0), (3, None, "x", 0, 0), (2, "", "x", 0, 0), (9, "Same", "x", 0, 0),
            (5, "same", None, 0, 0), (7, "long " * 50_000, "x", 0, 0)]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == [(1, 5, 3), (2, 3, 2), (3, 3, 2), (5, 5, 3), (5, 5, 3), (7, 7, 1), (9, 9, 1)]
    assert sorted(r.doc_id for r in got if r.kept) == [3, 5, 7, 9]
    assert {r.text_sha256 for r in got if r.doc_id == 2} == {hashlib.sha256(b"").hexdigest()}
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_index_forgets_removed_texts(spark):
    digests = exact_dedup.text_digests(spark.createDataFrame([(i, f"text {i % 40}") for i in range(100)], "doc_id long, text string"))
    index = exact_dedup.build_index(digests, shards=3)
    gone = digests.filter("id < 10")
    left = exact_dedup.live_texts(exact_dedup.remove_texts(index, gone, shards=3)).collect()
    assert len(left) == 30 and sum(r.group_size for r in left) == 70


def test_filter_grows_and_never_misses():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    shard = exact_dedup.Shard()
    digests = [f"{k:064x}"[-32:].rjust(64, "0") for k in keys.tolist()]
    digests = [d[:16] + f"{k:016x}" + d[32:] for d, k in zip(digests, keys.tolist())]
    shard.insert(digests, [(i, 0) for i in range(5000)], [1] * 5000)
    assert len(shard.filter.table) * 4 >= 5000 and shard.filter.may_contain(keys).all()
    shard.delete(digests[:2500])
    assert len(shard.entries) == 2500 and shard.filter.may_contain(keys[2500:]).all()
    assert shard.filter.may_contain(keys[:2500]).mean() < 0.05


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint_by_definition():
    for text in ["", " \t", "One", "a b c", "A b\u00a0c d É e", "x y z w " * 300, "one two three four five six"]:
        assert simhash.fingerprint(text) == (plain_fingerprint(text) if text.split() else 0)


def test_near_links_join_all_close_fingerprints(spark):
    random.seed(3)
    seeds = [random.getrandbits(64) for _ in range(40)]
    prints = {0, 1, (1 << 63) | 3} | set(seeds)
    for s in seeds[:15]:  # chains whose ends are far apart
        for _ in range(6):
            for bit in random.sample(range(64), random.choice([1, 3, 4, 5])):
                s ^= 1 << bit
            prints.add(s)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    root = {p: p for p in signed}
    for _ in signed:
        for a in signed:
            for b in signed:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[p]] == root[p] for p in signed):
            break
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), max_bits=4)
    got = {r.id: r.root for r in components(links).collect()}
    def groups(f):
        return {frozenset(p for p in signed if f(p) == f(q)) for q in signed}

    assert groups(lambda p: got.get(p, p)) == groups(root.get)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(4, None, "x", 0, 0), (2, "", "x", 0, 0), (8, "a b c d e", None, 0, 0), (6, "A B C D E", "x", 0, 0), (6, "A B C D E", "x", 0, 0)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(2, 2), (4, 2), (6, 6), (6, 6), (8, 6)]
    assert {r.fingerprint for r in got if r.component_id == 2} == {"0" * 16}
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
