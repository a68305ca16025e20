"""Token ids of whole texts under a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _ranks(content: str) -> dict[bytes, int]:
    """Each token's bytes and id. Byte-level files write a byte as itself where it prints, else as a letter from U+0100 on."""
    model = json.loads(content)["model"]
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - printed))}
    vocab = model["vocab"]
    for i, pair in enumerate(model["merges"]):
        if vocab["".join(pair if isinstance(pair, list) else pair.split(" "))] != 256 + i:
            raise ValueError("the tokenizer's ids don't follow the order of its merges")
    return {bytes(byte_of[c] for c in t): i for t, i in vocab.items() if i < 256 + len(model["merges"])}


def _added(content: str) -> dict[str, int]:
    """The file's added tokens, which stand for their strings wherever these occur in a text."""
    added = json.loads(content).get("added_tokens") or []
    if any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip")):
        raise ValueError("an added token of the tokenizer depends on the characters around it")
    return {t["content"]: t["id"] for t in added}


@lru_cache(maxsize=2)
def byte_bpe(content: str) -> tiktoken.Encoding:
    """The encoder of a ``tokenizers`` byte-level BPE file, given its content; made once per Python worker.

    It gives the ids that the ``tokenizers`` library gives, in a quarter of the
    time, if called as ``encode(text, allowed_special="all")``: the strings of
    added tokens, such as an end mark, then give the ids of these tokens.
    """
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=_ranks(content), special_tokens=_added(content))


def encoder(content: str) -> Callable[[str], list[int]]:
    """The ids of whole texts, as the ``tokenizers`` library gives them for the file's ``content``.

    The fast encoder gives up on very long runs of white space; such texts go to
    ``tokenizers`` itself.
    """
    fast, plain = byte_bpe(content), lru_cache(maxsize=1)(lambda: Tokenizer.from_str(content))

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return plain().encode(text, add_special_tokens=False).ids

    return encode
