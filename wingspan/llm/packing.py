"""Cost-balanced packing of tokenised documents into training sequences.

The time a sequence takes in training grows with its tokens and, through
attention inside each document, with the square of its pieces. Each task
packs its documents in windows of a few million tokens: whole sequences are
cut from long documents, then the rest go, most costly first, to the
sequence with the lowest cost that still has room for them. What fits
nowhere whole is cut into the gaps, so only the last sequence of a window
can have padding. Nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingspan.llm.tokens import encoder

WINDOW_TOKENS = 4_000_000
LINEAR_COST, QUADRATIC_COST = 1.0, 1.0 / 2048
SCHEMA = ("id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def assign(lengths: np.ndarray, room: int) -> list[tuple[int, int, int, int]]:
    """Pieces ``(document, start, length, sequence)`` that cover every token once, in the fewest sequences of ``room`` tokens."""
    pieces, sequence = [], 0
    rest = []
    for d, n in enumerate(lengths.tolist()):
        for at in range(0, n - room + 1, room):
            pieces.append((d, at, room, sequence))
            sequence += 1
        if n % room:
            rest.append((n % room, d))
    if not rest:
        return pieces
    rest.sort(key=lambda r: (-r[0], r[1]))
    total = sum(n for n, _ in rest)
    free = np.full(-(-total // room), room)
    free[-1] = total - room * (len(free) - 1)
    cost = np.zeros(len(free))
    for n, d in rest:
        at = int(lengths[d]) - n
        while n:
            fits = free >= n
            to = int(np.argmin(np.where(fits, cost, np.inf))) if fits.any() else int(np.argmax(free))
            size = min(n, int(free[to]))
            pieces.append((d, at, size, sequence + to))
            free[to] -= size
            cost[to] += LINEAR_COST * size + QUADRATIC_COST * size * size
            at, n = at + size, n - size
    return pieces


def _packed(ids: list[int], tokens: list[np.ndarray], room: int, first: int, keep_ids: bool) -> tuple[pa.RecordBatch, int]:
    lengths = np.array([len(t) for t in tokens])
    pieces = sorted(assign(lengths, room), key=lambda p: p[3])
    offset, last, rows = 0, -1, []
    for d, at, n, sequence in pieces:
        offset = offset if sequence == last else 0
        raw = tokens[d][at:at + n].astype("<u4", copy=False).tobytes()
        rows.append((ids[d], at, n, zlib.crc32(raw), int(lengths[d]), first + sequence, offset, raw if keep_ids else None))
        offset, last = offset + n, sequence
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    columns = [pa.array(c, pa.binary() if k == "ids" else pa.int64()) for k, c in zip(names, zip(*rows))]
    return pa.RecordBatch.from_arrays(columns, names), first + last + 1


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, room: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of at most ``room`` tokens.

    ``tokenizer_json`` is the content of a byte-level BPE file. Returns a row per
    piece: ``<id_col>, start, length, ids_crc32, doc_tokens, sequence_id, offset``
    and ``ids`` (little-endian unsigned 32-bit numbers; null without
    ``keep_ids``). A document may be cut; every token is in exactly one piece,
    and the pieces of a sequence follow each other without gaps.

    A null or empty text is one ``end_id``. Repeated rows are packed once each.
    An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        ids, tokens, held = [], [], 0
        sequence = TaskContext.get().partitionId() << 40
        for b in batches:
            for i, text in zip(b.column(0).to_pylist(), b.column(1)):
                ids.append(i)
                tokens.append(np.array([*encode(text.as_py() or ""), end_id], np.uint32))
                held += len(tokens[-1])
                if held >= WINDOW_TOKENS:
                    batch, sequence = _packed(ids, tokens, room, sequence, keep_ids)
                    yield batch
                    ids, tokens, held = [], [], 0
        if ids:
            yield _packed(ids, tokens, room, sequence, keep_ids)[0]

    packed = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, SCHEMA)
    return packed.withColumnRenamed("id", id_col)
