"""Documents scored by the masked pseudo-likelihood of a small bidirectional network.

The network predicts every token from the two tokens on each side of it. A word
that makes up at least one ``MOST_WORDS``-th of the corpus is one token, so at most
so many words are. Rarer words are spelled in tokens of two UTF-8 bytes, the last
of which tells that the word ends; no two words look the same. The tokens
are the leaves of a Huffman tree with 32 branches at a node, and a token is
predicted by the branches that lead to it, each knowing the node it leaves.
The sum of the log-probabilities of a document's tokens, each given its
neighbours, is the document's score.

Word counts and training cover the whole corpus: every task trains a copy of
the network on all its documents, and the copies are averaged, each row of
weights by how often a copy used it.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingspan.llm.tables import written

BRANCHES = 32
MOST_WORDS = 100_000
ENDS = 1 << 16     # added to the last two bytes of a spelled word
PAD = 0            # stands beyond both ends of a text
WIDTH = 16
WINDOW = (-2, -1, 1, 2)
BATCH = 8192
TOKENS_AT_ONCE = 1 << 18
WORDS_HELD = 1 << 19
ROWS_AT_ONCE = 1 << 17
RATE = 0.1
# The weights that all tokens share; they follow those of the tree's nodes in one table of rows of ``WIDTH``.
SHAPES = {"mix": (len(WINDOW), WIDTH), "bias": (WIDTH,), "first": (WIDTH, BRANCHES), "first_bias": (BRANCHES,),
          "second": (WIDTH, BRANCHES), "second_bias": (BRANCHES,)}
SHARED_ROWS = sum(int(np.prod(s)) for s in SHAPES.values()) // WIDTH


def spelled(word: str) -> list[int]:
    """A word as numbers of two bytes each; 0xFF, which UTF-8 never uses, fills the last."""
    data = word.encode()
    pairs = memoryview(data + b"\xff" if len(data) % 2 else data).cast("H").tolist()
    pairs[-1] += ENDS
    return pairs


@dataclass
class Vocabulary:
    """The tokens and their Huffman tree. Leaves are numbered like their tokens, then come the inner nodes, the root last."""

    tokens: dict[str | int, int]  # words, and byte pairs of spelled ones
    parent: np.ndarray
    branch: np.ndarray            # which of its parent's branches leads to a node
    top: np.ndarray               # which of the root's branches leads to a leaf

    @classmethod
    def of(cls, counts: dict[str | int, int]) -> Vocabulary:
        heap = [(0, PAD), *((n, i) for i, n in enumerate(counts.values(), 1))]
        leaves = len(heap)
        nodes = leaves + -(-(leaves - 1) // (BRANCHES - 1))
        parent, branch = np.full(nodes, nodes - 1, np.int32), np.zeros(nodes, np.int32)
        heapq.heapify(heap)
        take = (leaves - 2) % (BRANCHES - 1) + 2  # so that all later nodes, the root too, are full
        for node in range(leaves, nodes):
            least = [heapq.heappop(heap) for _ in range(take)]
            below = [i for _, i in least]
            parent[below], branch[below] = node, np.arange(take)
            heapq.heappush(heap, (sum(n for n, _ in least), node))
            take = BRANCHES
        at = np.arange(leaves)
        while (parent[at] != nodes - 1).any():
            at = np.where(parent[at] != nodes - 1, parent[at], at)
        return cls({t: i for i, t in enumerate(counts, 1)}, parent, branch, branch[at])

    def encode(self, words: list[str]) -> list[int]:
        get, ids = self.tokens.get, []
        for w in words:
            i = get(w)
            if i is None:
                ids += [self.tokens[pair] for pair in spelled(w)]
            else:
                ids.append(i)
        return ids

    def steps(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(places, node, branch)`` of the choices below the root that lead to the tokens."""
        rows, at = np.arange(len(ids)), ids
        while True:
            up = self.parent[at]
            below = np.flatnonzero(up != len(self.parent) - 1)
            if not len(below):
                return
            rows, node = rows[below], up[below]
            yield rows, node, self.branch[at[below]]
            at = node


def vocabulary(docs: DataFrame, text_col: str = "text") -> Vocabulary:
    """All words of the documents that are frequent enough, and the byte pairs of all others."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for b in batches:
            for text in b["text"]:
                seen.update((text or "").lower().split())
                if len(seen) >= WORDS_HELD:
                    yield pd.DataFrame({"w": list(seen), "n": list(seen.values())})
                    seen = Counter()
        yield pd.DataFrame({"w": list(seen), "n": list(seen.values())}, columns=["w", "n"])

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for b in batches:
            for w, n in zip(b["w"], b["n"].tolist()):
                for pair in spelled(w):
                    seen[pair] += n
        yield pd.DataFrame({"w": list(seen), "n": list(seen.values())}, columns=["w", "n"])

    counts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "w string, n long")
    counts = written(counts.groupBy("w").agg(F.sum("n").alias("n")), "word-counts")
    least = max(2, -(-(counts.agg(F.sum("n")).first()[0] or 0) // MOST_WORDS))
    pairs = counts.filter(F.col("n") < least).mapInPandas(spell, "w int, n long").groupBy("w").agg(F.sum("n").alias("n"))
    found = {}
    for part in (counts.filter(F.col("n") >= least), pairs):
        rows = part.toArrow().sort_by("w")
        found.update(zip(rows["w"].to_pylist(), rows["n"].to_pylist()))
    return Vocabulary.of(found)


def encoded(texts: pd.Series, vocab: Vocabulary) -> tuple[list[int], list[np.ndarray]]:
    """How many words each text has, and its tokens."""
    words = [(t or "").lower().split() for t in texts]
    return [len(w) for w in words], [np.array(vocab.encode(w), np.int32) for w in words]


def joined(documents: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (tokens with padding around each text, the text each belongs to or -1). Long texts are cut, keeping their neighbours."""
    ids, owner, held = [], [], 0
    pad, none = np.full(2, PAD, np.int32), np.full(2, -1)
    for i, tokens in enumerate(documents):
        row = np.concatenate([pad, tokens, pad])
        for at in range(0, len(row) - 4, TOKENS_AT_ONCE):
            part = row[at:at + TOKENS_AT_ONCE + 4]
            ids.append(part)
            owner += [none, np.full(len(part) - 4, i), none]
            held += len(part)
            if held >= TOKENS_AT_ONCE:
                yield np.concatenate(ids), np.concatenate(owner)
                ids, owner, held = [], [], 0
    if ids:
        yield np.concatenate(ids), np.concatenate(owner)


def _softmax(z: np.ndarray) -> np.ndarray:
    np.exp(np.clip(z, -80, 80, out=z), out=z)
    z /= (z @ np.ones(z.shape[1], z.dtype))[:, None]
    return z


def _blocks(ids: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of about ``BATCH`` places with their neighbours on both sides, and who owns the places."""
    for i in range(0, len(ids) - 4, BATCH):
        yield ids[i:i + BATCH + 4], owner[i + 2:i + BATCH + 2][:len(ids) - 4 - i]


class Network:
    """A table of weights: a row for each node of the tree, then those that all tokens share."""

    def __init__(self, vocab: Vocabulary):
        """The same starting weights in every task, so that copies can be averaged."""
        self.vocab, self.nodes = vocab, len(vocab.parent)
        self.table = np.random.default_rng(11).standard_normal((self.nodes + SHARED_ROWS, WIDTH), np.float32) * np.float32(0.1)
        self.shared(self.table)["mix"] += 1

    def shared(self, table: np.ndarray) -> dict[str, np.ndarray]:
        """The shared weights by name, as views of the table."""
        flat, views = table[self.nodes:].reshape(-1), {}
        for name, shape in SHAPES.items():
            views[name], flat = flat[:np.prod(shape)].reshape(shape), flat[np.prod(shape):]
        return views

    def _hidden(self, net: dict[str, np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens' rows of weights, and what the network makes of the neighbours at every place of ``ids`` but the outer two on each side."""
        n = len(ids) - 4
        context = self.table[ids]
        return context, np.tanh(sum(context[2 + d:2 + d + n] * m for d, m in zip(WINDOW, net["mix"])) + net["bias"])

    def log_probabilities(self, ids: np.ndarray) -> np.ndarray:
        """For each place but the outer two the log-probability of its token, given the tokens on both sides."""
        net, own = self.shared(self.table), ids[2:-2]
        _, hidden = self._hidden(net, ids)
        total = np.log(_softmax(hidden @ net["first"] + net["first_bias"])[np.arange(len(own)), self.vocab.top[own]] + 1e-12)
        for rows, node, branch in self.vocab.steps(own):
            q = _softmax((hidden[rows] + self.table[node]) @ net["second"] + net["second_bias"])
            total[rows] += np.log(q[np.arange(len(rows)), branch] + 1e-12)
        return total


class Training(Network):
    """A network that learns by gradient descent with per-weight rates."""

    def __init__(self, vocab: Vocabulary):
        super().__init__(vocab)
        self.seen = np.zeros_like(self.table)
        self.uses = np.zeros(len(self.table), np.int64)

    def step(self, ids: np.ndarray, owner: np.ndarray) -> None:
        """Learn from a block of places."""
        net, own = self.shared(self.table), ids[2:-2]
        context, hidden = self._hidden(net, ids)
        n, words = len(own), int((owner >= 0).sum())
        used = (owner >= 0).astype(np.float32)[:, None] / np.float32(max(1, words))
        p = _softmax(hidden @ net["first"] + net["first_bias"])
        p[np.arange(n), self.vocab.top[own]] -= 1
        p *= used
        d = p @ net["first"].T
        second, second_bias = np.zeros_like(net["second"]), np.zeros_like(net["second_bias"])
        at, moves = [ids], [None]
        for rows, node, branch in self.vocab.steps(own):
            joint = hidden[rows] + self.table[node]
            q = _softmax(joint @ net["second"] + net["second_bias"])
            q[np.arange(len(rows)), branch] -= 1
            q *= used[rows]
            move = q @ net["second"].T
            d[rows] += move
            second += joint.T @ q
            second_bias += q.sum(0)
            at.append(node)
            moves.append(move)
        d *= 1 - hidden * hidden
        moves[0] = np.zeros_like(context)
        for w, m in zip(WINDOW, net["mix"]):
            moves[0][2 + w:2 + w + n] += d * m
        mix = np.stack([np.einsum("bh,bh->h", context[2 + w:2 + w + n], d) for w in WINDOW])
        grads = {"mix": mix, "bias": d.sum(0), "first": hidden.T @ p, "first_bias": p.sum(0), "second": second, "second_bias": second_bias}
        self._learn(slice(self.nodes, None), np.concatenate([grads[k].ravel() for k in SHAPES]).reshape(-1, WIDTH), words)
        at = np.concatenate(at)
        order = np.argsort(at)
        at = at[order]
        begins = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        self._learn(at[begins], np.add.reduceat(np.concatenate(moves)[order], begins, axis=0), np.diff(begins, append=len(at)))

    def _learn(self, rows: np.ndarray | slice, grad: np.ndarray, uses: np.ndarray | int) -> None:
        seen = self.seen[rows] + grad * grad
        self.seen[rows] = seen
        self.table[rows] -= RATE * grad / (np.sqrt(seen) + 1e-6)
        self.uses[rows] += uses


def train(docs: DataFrame, vocab: Vocabulary, text_col: str = "text") -> Network:
    """Train on all documents: one pass in every task, then the average weighted by use."""
    shared = docs.sparkSession.sparkContext.broadcast(vocab)
    columns = [f"w{i}" for i in range(WIDTH)]

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = Training(shared.value)
        for b in batches:
            for ids, owner in joined(encoded(b["text"], net.vocab)[1]):
                for block, owned in _blocks(ids, owner):
                    net.step(block, owned)
        used = np.flatnonzero(net.uses)
        for at in range(0, len(used), ROWS_AT_ONCE):
            rows = used[at:at + ROWS_AT_ONCE]
            part = pd.DataFrame(net.table[rows], columns=columns)
            part.insert(0, "uses", net.uses[rows])
            part.insert(0, "row", rows)
            yield part

    copies = docs.select(F.col(text_col).alias("text")).mapInPandas(fit, "row long, uses long, " + ", ".join(f"{c} float" for c in columns))
    means = copies.groupBy("row").agg(*[(F.sum(F.col(c) * F.col("uses")) / F.sum("uses")).cast("float").alias(c) for c in columns]).toArrow()
    net = Network(vocab)
    net.table[means["row"].to_numpy()] = np.stack([means[c].to_numpy() for c in columns], 1)
    return net


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on all ``docs`` and score each: ``<id_col>, n_words, log_likelihood, mean_log_likelihood``.

    Words are runs without white space, in lower case. A null text or one
    without words has log-likelihood 0 and a null mean. Repeated rows are scored
    each; other columns are ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, vocabulary(docs, text_col), text_col))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = shared.value
        for b in batches:
            total = np.zeros(len(b))
            words, tokens = encoded(b["text"], net.vocab)
            for ids, owner in joined(tokens):
                for block, owned in _blocks(ids, owner):
                    total += np.bincount(owned[owned >= 0], net.log_probabilities(block)[owned >= 0], len(b))
            yield pd.DataFrame({"id": b["id"], "n_words": words, "log_likelihood": total})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInPandas(score, "id long, n_words long, log_likelihood double")
    return scored.select(F.col("id").alias(id_col), "n_words", "log_likelihood",
                         F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("mean_log_likelihood"))
