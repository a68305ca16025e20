"""Byte-level BPE as a finite-state transducer that is made while it runs, and a streaming decoder.

Merging byte pairs by rank gives every text one sequence of tokens, and a
sequence is the right one exactly if each two neighbours are: merging their
bytes alone gives these two. So the merges compile into a machine that reads
byte by byte and guesses where tokens end. A guess is (last token, bytes since,
tokens not yet written); every beginning of a text has one right sequence, so at
most one guess ends there, and only as many are open as the longest token has
bytes. All guesses together are one state of the deterministic machine. What
they agree on is written at once. States and moves are made when first needed.
"""

from __future__ import annotations

import base64
import codecs
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level BPE vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode's white space, written out since libraries differ in what they take for it.
BLANK = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
HELD = 500_000
TEXTS_AT_ONCE = 256
LONG = 64
IDS_AT_ONCE = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a file with a base64 token and its rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, f)}


class Merges:
    """The vocabulary, and which two tokens each longer one is merged from."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.whole: dict[bytes, int] = {}
        for token, i in sorted(ranks.items(), key=lambda r: r[1]):
            if len(token) == 1:
                continue
            for at in range(1, len(token)):
                pair = ranks.get(token[:at], i), ranks.get(token[at:], i)
                if max(pair) < i and self.adjacent(*pair):
                    self.parts[i], self.merged[pair] = pair, i
                    break
            else:
                self.whole[token] = i  # merging never gives this token; it stands only for a piece equal to it
        self.merged_rank = {token: i for token, i in ranks.items() if token not in self.whole}

    def adjacent(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side.

        Undoes the merges on both sides of the border, the latest first. If two
        parts that met there could have merged before either grew, they would have.
        """
        grown_left = grown_right = float("inf")
        merged, parts = self.merged.get, self.parts.get
        while True:
            joint = merged((left, right))
            # The pair further left goes first among equals, so a left part yields to an equal rank.
            if joint is not None and joint < grown_left and joint <= grown_right:
                return False
            split_left, split_right = parts(left), parts(right)
            if split_left is None and split_right is None:
                return True
            if split_right is None or (split_left is not None and left > right):
                grown_left, left = left, split_left[1]
            else:
                grown_right, right = right, split_right[0]


class State(dict):
    """What the machine may still guess. Its items are the moves found so far: byte -> (next state, tokens to write)."""

    __slots__ = ("machine", "guesses", "rest")

    def __missing__(self, byte: int) -> tuple[State, tuple[int, ...]]:
        move = self[byte] = self.machine.move(self.guesses, byte)
        return move


class Encoder(dict):
    """The machine. Its items are words and what it wrote for them; it forgets its states when it holds ``HELD``, and the words when they are half as many."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.words, self.pieces = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+").findall, regex.compile(SPLIT).findall
        self.beginnings = {token[:i] for token in merges.ranks for i in range(1, len(token))}
        self.forget()

    def forget(self) -> None:
        self.states: dict[tuple, State] = {}
        self.start = self.state(((-1, b"", ()),))

    def state(self, guesses: tuple) -> State:
        state = self.states.get(guesses)
        if state is None:
            state = self.states[guesses] = State()
            state.machine, state.guesses = self, guesses
            state.rest = guesses[-1][2]
        return state

    def move(self, guesses: tuple, byte: int) -> tuple[State, tuple[int, ...]]:
        """The state after ``byte``, and the tokens that all its guesses begin with. The guess that ends here comes last."""
        rank, beginnings, byte = self.merges.merged_rank, self.beginnings, bytes((byte,))
        after, ends = [], []
        for last, since, tokens in guesses:
            since += byte
            if since in beginnings:
                after.append((last, since, tokens))
            if since in rank:
                ends.append((last, rank[since], tokens))
        while len(ends) > 1 and ends[0][0] >= 0 and not self.merges.adjacent(*ends[0][:2]):
            ends.pop(0)  # one of them is right, so the last needs no check
        _, token, tokens = ends[0]
        after.append((token, b"", (*tokens, token)))
        if not after[0][2]:
            return self.state(tuple(after)), ()
        sure = commonprefix([tokens for *_, tokens in after])
        return self.state(tuple([(last, since, tokens[len(sure):]) for last, since, tokens in after])), sure

    def __missing__(self, word: str) -> tuple[int, ...]:
        pieces = self.pieces(word)
        if len(pieces) > 1:
            ids = tuple(chain.from_iterable(map(self.__getitem__, pieces)))
        else:
            ids = self.run(word.encode())
        if len(word) < LONG:
            self[word] = ids
        return ids

    def run(self, piece: bytes) -> tuple[int, ...]:
        """The machine's way through one piece of a text."""
        if piece in self.merges.whole:
            return (self.merges.whole[piece],)
        state, ids = self.start, []
        for byte in piece:
            state, sure = state[byte]
            if sure:
                ids += sure
        return (*ids, *state.rest)

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, without special tokens."""
        ids = list(chain.from_iterable(map(self.__getitem__, self.words(text))))
        if len(self) > HELD // 2:
            self.clear()
        if len(self.states) > HELD:
            self.forget()
        return ids


def decode(chunks: Iterable[list[int]], tokens: dict[int, bytes]) -> Iterator[str]:
    """The text of a stream of ids, chunk by chunk. A character spread over several tokens comes with its last byte."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in chunks:
        yield machine.decode(b"".join([tokens[i] for i in ids]))
    yield machine.decode(b"", final=True)


def whole_text(ids: list[int], tokens: dict[int, bytes]) -> str:
    """What the ids of one text decode to."""
    return "".join(decode((ids[at:at + IDS_AT_ONCE] for at in range(0, len(ids), IDS_AT_ONCE)), tokens))


def encoded(batches: Iterable[pa.RecordBatch], encode: Callable[[str], list[int]], tokens: dict[int, bytes] | None = None) -> Iterator[pa.RecordBatch]:
    """``(id, ids)`` for batches of (id, text), ``TEXTS_AT_ONCE`` at most, so that a task holds the ids of few texts.

    With ``tokens`` a third column has what the ids decode to.
    """
    for b in batches:
        for part in (b.slice(at, TEXTS_AT_ONCE) for at in range(0, len(b), TEXTS_AT_ONCE)):
            ids = [encode(t.as_py() or "") for t in part.column(1)]
            columns = {"id": part.column(0), "ids": pa.array(ids, pa.list_(pa.int32()))}
            if tokens is not None:
                columns["decoded"] = pa.array([whole_text(i, tokens) for i in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)


@lru_cache(maxsize=1)
def _encoder(shared) -> Encoder:
    """One machine per Python worker, which keeps its states from task to task."""
    return Encoder(shared.value)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", decode_too: bool = False) -> DataFrame:
    """``(<id_col>, ids)``: the token ids of every whole text, without special tokens.

    ``ranks`` must hold every single byte. The ids are those that merging by rank
    gives for each piece of the text; letters and digits are what the ``regex``
    library takes for them, which may know newer characters than other encoders.
    Null and empty texts give no ids. Repeated rows are encoded each, other
    columns are ignored, and an empty table gives an empty result.

    With ``decode_too`` a column ``decoded`` has the text that the ids decode to,
    made by the same Python worker; ``decoded()`` needs another beside it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Merges(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _encoder(shared)
        tokens = {i: token for token, i in machine.merges.ranks.items()} if decode_too else None
        yield from encoded(batches, machine.encode, tokens)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>" + ", decoded string" * decode_too).withColumnRenamed("id", id_col)


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The text of a column of token ids; null where they are null. Bytes that are no UTF-8 give replacement characters."""
    tokens = {i: token for token, i in ranks.items()}

    def whole(ids: pa.ListScalar) -> str | None:
        return whole_text(ids.values.to_numpy().tolist(), tokens) if ids.is_valid else None

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        return pa.array(map(whole, lists), pa.string())

    return text(ids)
