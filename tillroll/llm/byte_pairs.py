"""Byte-level BPE vocabularies and the pieces of a text that are encoded separately."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable
from functools import lru_cache

import regex
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = regex.compile(SPLIT_PATTERN)
WORD_START = re.compile(r" (?=\S)")
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """The rank file `name` of `folder` (default: the folder in TOKENIZER_DIR), at most a few MB."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Rank of every token of a vocabulary file: a base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=4)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "byte-pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks(vocabulary), special_tokens={}
    )


def stretches(text: str) -> list[str]:
    """Cut a text at each space that a visible character follows.

    Such a space always starts a piece, so every stretch but the first stands for
    itself with one space before it, and natural text repeats stretches often.
    """
    return WORD_START.split(text) if LOOSE_SPACE.search(text) else text.split(" ")


def distinct_pieces(texts: Iterable[str]) -> set[str]:
    """Every piece that the split pattern finds in the texts, once."""
    pieces, seen = set(), set()
    for text in texts:
        first, *rest = stretches(text)
        pieces.update(PIECES.findall(first))
        seen.update(rest)
    for stretch in seen:
        if stretch.isalpha():
            pieces.add(" " + stretch)
        else:
            pieces.update(PIECES.findall(" " + stretch))
    return pieces


class Assembler:
    """Put texts together from values of their pieces, in order."""

    def __init__(self, values: dict[str, bytes]):
        self.values = values
        self.after_space = _AfterSpace(values)

    def __call__(self, text: str) -> bytes:
        first, *rest = stretches(text)
        return b"".join(map(self.values.__getitem__, PIECES.findall(first))) + b"".join(
            map(self.after_space.__getitem__, rest)
        )


class _AfterSpace(dict):
    """The joined values of a stretch with a space before it, worked out at first use."""

    def __init__(self, values: dict[str, bytes]):
        self.values = values

    def __missing__(self, stretch: str) -> bytes:
        pieces = [" " + stretch] if stretch.isalpha() else PIECES.findall(" " + stretch)
        self[stretch] = joined = b"".join(map(self.values.__getitem__, pieces))
        return joined
