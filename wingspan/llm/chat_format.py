r"""Conversations as training text with a loss mask, assembled column by column.

A turn is written as ``### role: text`` and closed by a line ``</turn>``. Where
a text itself holds ``###`` or ``</turn>``, a backslash is put before it and
before the backslashes that lead up to it. So a marker without a backslash is
always the template's, and taking one backslash away gives the text back.

A batch of turns becomes one Arrow buffer: the lengths of headers, texts and
ends give every segment's offset, and the bytes are scattered to their places
in three copies, whatever the number of turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "\n</turn>\n"
ESCAPED = re.compile(r"\\(\\*(?:###|</turn>))")
TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)\n</turn>\n", re.S)
PART_BYTES = 64 << 20
NO_ID = -(2**63)  # stands for a null id
SCHEMA = "conv_id long, part int, n_turns long, text string, loss array<struct<start:long,end:long>>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without gaps, and each string's length."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    return np.frombuffer(data or b"", np.uint8)[at[0]:at[-1]], np.diff(at)


def _scatter(out: np.ndarray, begins: np.ndarray, strings: pa.Array) -> None:
    """Copy each string to its place in ``out``."""
    data, sizes = _bytes(strings)
    out[np.arange(len(data)) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)] = data


def assemble(turns: pa.Table, starts: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    """One row per conversation from its turns; ``starts`` are the rows at which a conversation begins."""
    role = pc.replace_substring_regex(turns["role"].combine_chunks(), r"([\\:])", r"\\\1")
    head = pc.binary_join_element_wise("### ", role, ": ", "")
    body = pc.replace_substring_regex(turns["text"].combine_chunks(), r"(\\*)(###|</turn>)", r"\\\1\2")
    tail = pa.array([END] * len(turns), pa.string())
    sizes = np.stack([_bytes(s)[1] for s in (head, body, tail)], 1)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    buffer = pa.allocate_buffer(int(begins[-1]))
    out = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate((head, body, tail)):
        _scatter(out, begins[i:-1:3], segment)
    ends = np.append(starts[1:], len(turns))
    text = pa.StringArray.from_buffers(len(starts), pa.py_buffer(begins[np.append(starts, len(turns)) * 3].astype(np.int32)), buffer)

    chars = np.stack([pc.utf8_length(s).to_numpy(zero_copy_only=False) for s in (head, body, tail)], 1)
    begins = np.concatenate([[0], np.cumsum(chars)])
    begins = begins[:-1].reshape(-1, 3) - np.repeat(begins[starts * 3], ends - starts)[:, None]
    trained = pc.equal(turns["role"], "assistant").to_numpy()
    spans = pa.StructArray.from_arrays([pa.array(begins[trained, 1]), pa.array(begins[trained, 2])], ["start", "end"])
    cuts = np.concatenate([[0], np.cumsum(trained)])[np.append(starts, len(turns))]
    loss = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), spans)
    conv = turns["conv_id"].combine_chunks().take(pa.array(starts))
    conv = pc.if_else(pc.equal(conv, NO_ID), pa.scalar(None, pa.int64()), conv)
    return pa.RecordBatch.from_arrays([conv, pa.array(parts.astype(np.int32)), pa.array(ends - starts), text, loss],
                                      ["conv_id", "part", "n_turns", "text", "loss"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Formats whole conversations. The last of a batch waits for the next batch, unless too much is held already."""
    held, unfinished = None, (None, 0)
    for b in chain(batches, [None]):
        if b is not None:
            turns = pa.Table.from_batches([b])
            held = turns if held is None else pa.concat_tables([held, turns])
        if held is None or not len(held):
            continue
        conv = held["conv_id"].to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(conv[1:] != conv[:-1]) + 1])
        whole = len(held) if b is None or held.nbytes > PART_BYTES else int(starts[-1])
        if not whole:
            continue
        starts = starts[starts < whole]
        parts = np.zeros(len(starts), int)
        if conv[0] == unfinished[0]:
            parts[0] = unfinished[1]
        yield assemble(held.slice(0, whole), starts, parts)
        unfinished, held = (conv[whole - 1], parts[-1] + 1), held.slice(whole)


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Each conversation as one text with the spans to train on.

    Returns ``conv_id, part, n_turns, text, loss``: ``loss`` lists the code-point
    spans of the assistant's texts. Turns are in the order of ``turn``, ties by
    role and text, nulls first. Null roles and texts count as empty, repeated
    rows are turns of their own, and other columns are ignored. A conversation
    of over ``PART_BYTES`` comes as several rows of whole turns, numbered by
    ``part``. An empty table gives an empty result.
    """
    rows = turns.select(F.coalesce(F.col(conv_col).cast("long"), F.lit(NO_ID)).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_format, SCHEMA)


def parse(text: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn of a formatted conversation."""
    return [(re.sub(r"\\(.)", r"\1", role, flags=re.S), ESCAPED.sub(r"\1", body)) for role, body in TURN.findall(text)]


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    open_row, turns, loss = None, None, None
    for b in batches:
        rows = []
        for r in b.itertuples(index=False):
            if r.part == 0:
                if open_row:
                    rows.append((*open_row[:2], turns.hexdigest(), open_row[2], loss.hexdigest(), open_row[3]))
                open_row, turns, loss = [r.conv_id, 0, 0, 0], hashlib.sha256(), hashlib.sha256()
            for role, text in parse(r.text):
                turns.update(f"{role}\n{text}\n".encode())
                open_row[1] += 1
            for span in r.loss:
                text = ESCAPED.sub(r"\1", r.text[span["start"]:span["end"]])
                loss.update(text.encode())
                open_row[2] += len(text)
            open_row[3] += len(r.text)
        if rows:
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in DIGESTS.split(", ")])
    if open_row:
        yield pd.DataFrame([(*open_row[:2], turns.hexdigest(), open_row[2], loss.hexdigest(), open_row[3])],
                           columns=[c.split()[0] for c in DIGESTS.split(", ")])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests per conversation, all read back from the formatted texts.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_sha256`` the unescaped texts under the loss mask. Takes the result of
    ``format_conversations`` as it is, with the parts of a conversation in order.
    """
    return formatted.mapInPandas(_digests, DIGESTS)
