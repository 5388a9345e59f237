"""Best-fit packing of tokenized documents into sequences of a fixed length.

A piece asks for tokens, one document and attention cost (the square of its length),
and all three follow from its length.  So the plan for the whole corpus comes from one
count for each length, at most as many rows as a sequence has tokens; the pieces then
take their places by their rank among the pieces of the same length.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_pairs import encoding
from tillroll.llm.ranking import with_rank, with_stable_rows

END_OF_DOCUMENT = 0
RANKS = 1 << 44


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold; None: no limit beside the tokens."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


def token_pieces(docs: DataFrame, vocabulary: bytes, length: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids_crc32): the pieces of every document's ids.

    A document is the ids of its whole text and the end-of-document id, so a null or
    empty text has one.  Only documents longer than `length` are cut; the first piece
    takes the remainder and all others are full.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(vocabulary).encode_to_numpy
        end = np.uint32(END_OF_DOCUMENT).astype("<u4").tobytes()
        for batch in batches:
            rows = []
            for row, content in enumerate(batch.column(1)):
                ids = encode(content.as_py() or "", disallowed_special=()).astype("<u4", copy=False).tobytes() + end
                total = len(ids) // 4
                cuts = [0, *range(total % length or length, total + 1, length)] if total > length else [0, total]
                rows += [
                    (row, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]))
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
                ]
            row, piece, start, size, crc = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.record_batch(
                [batch.column(0).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, size, crc))],
                [key, "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long"
    )


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """`pieces` with sequence_id and offset, filling few sequences under every limit.

    `pieces` has a column `length` of 1 to capacity.tokens.  Every piece keeps its row;
    equal rows get places of their own.  No pieces give no sequences.
    """
    rows = with_stable_rows(pieces)
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    places = best_fit(counts, capacity)
    keys = np.array([length * RANKS + rank for length, rank, _, _ in places], np.int64)
    ranks, first, offsets = (np.array([p[i] for p in places], np.int64) for i in (1, 2, 3))
    own = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, length * RANKS + rank, side="right") - 1
            kept = batch.select(own)
            yield pa.record_batch(
                [*kept.columns, pa.array(first[at] + rank - ranks[at]), pa.array(offsets[at])],
                [*kept.schema.names, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return with_rank(rows, ["length"], "rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def best_fit(counts: dict[int, int], capacity: Capacity) -> list[tuple[int, int, int, int]]:
    """Places for `counts[length]` pieces: (length, first rank, first sequence, offset), sorted.

    Longest pieces first, each goes to the sequence that is left with the smallest
    residual over all limits.  Sequences with equal contents are handled as one class
    with a count, so the work follows the number of lengths and not of pieces.
    """
    limits = capacity.limits()
    classes: list[tuple[np.ndarray, int, int]] = []  # what is left, first sequence, sequences
    sequences, places = 0, []
    for length in sorted(counts, reverse=True):
        need, left, rank = np.array([length, 1, length**2], float), counts[length], 0
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens exceeds what a sequence can hold")
        while left:
            rest = np.array([c[0] for c in classes]).reshape(-1, 3)
            fits = np.flatnonzero((rest >= need).all(axis=1))
            if len(fits):
                norms = (((rest[fits] - need) / limits) ** 2).sum(axis=1)
                room, first, count = classes.pop(int(fits[norms.argmin()]))
            else:
                room, first = limits, sequences
                count = math.ceil(left / int((limits // need).min()))
                sequences += count
            copies = min(int((room // need).min()), left)
            used = min(count, left // copies)
            for copy in range(copies):
                places.append((length, rank, first, int(limits[0] - room[0]) + copy * length))
                rank += used
            left -= copies * used
            classes.append((room - copies * need, first, used))
            if count > used:
                classes.append((room, first + used, count - used))
            classes = [c for c in classes if c[0][0] > 0]
    return sorted(places)
