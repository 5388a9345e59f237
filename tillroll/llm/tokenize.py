"""Byte-level BPE encoding and decoding of a corpus.

Encoding merges every distinct piece of text once for the whole corpus.  Texts are
dealt into blocks of limited size; each block sends its distinct pieces, grouped by
a hash of the piece, to the task that encodes them, gets their ids back, and puts
its texts together by position.  A piece with many occurrences travels once a block.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_pairs import Assembler, distinct_pieces, encoding, token_ranks

BLOCK_BYTES = 8 << 20
MOST_GROUPS = 4096
MOST_PARTITIONS = 50_000  # beyond that, a partition holds several blocks, one after the other
KNOWN_PIECES = 300_000
DECODED_ROWS = 256
PACKED = "block int, piece_group int, packed binary"


def encode(docs: DataFrame, vocabulary: bytes, key: str, text: str = "text") -> DataFrame:
    """(key, ids) for every row of `docs`: the ids of its whole text, without special tokens.

    A null or empty text has no ids.  Repeated rows and keys keep one result each;
    other columns of `docs` are left out.  `key` may be null.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(content))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    groups = min(blocks, MOST_GROUPS)
    kind = docs.schema[key].dataType.simpleString()
    block = F.pmod(F.xxhash64("key", "content"), F.lit(blocks)).cast("int")

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(2).to_numpy()
            order = np.argsort(own, kind="stable")
            starts = np.flatnonzero(np.diff(own[order], prepend=-1)).tolist()
            table = pa.table(batch).drop(["block"])
            yield packed_rows([(int(own[order[a]]), 0, table.take(pa.array(order[a:b]))) for a, b in zip(starts, [*starts[1:], len(own)], strict=True)])

    def send_pieces(own: tuple, rows: pa.Table) -> pa.Table:
        parts = defaultdict(list)
        for piece in distinct_pieces(unpack(rows)["content"].to_pylist()):
            parts[zlib.crc32(piece.encode()) % groups].append(piece)
        lists = [(own[0].as_py(), group, pa.table({"piece": sorted(part)})) for group, part in parts.items()]
        return pa.table(packed_rows(lists))

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = encoding(vocabulary).encode_ordinary
        known: dict[str, bytes] = {}
        for batch in batches:
            lists = []
            for own, group, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                pieces, ids = unpack_one(packed), []
                for piece in pieces["piece"].to_pylist():
                    if (found := known.get(piece)) is None:
                        if len(known) >= KNOWN_PIECES:
                            known.clear()
                        found = known[piece] = array("I", merge(piece)).tobytes()
                    ids.append(found)
                lists.append((own, group, pieces.append_column("ids", pa.array(ids, pa.binary()))))
            yield packed_rows(lists)

    def assemble(texts: pa.Table, pieces: pa.Table) -> pa.Table:
        documents, values = unpack(texts), {}
        for packed in pieces["packed"]:
            known = unpack_one(packed.as_py())
            values.update(zip(known["piece"].to_pylist(), known["ids"].to_pylist(), strict=True))
        found = list(map(Assembler(values), documents["content"].to_pylist()))
        return pa.table({"key": documents["key"], "ids": id_lists(found)})

    texts = (
        docs.select(F.col(key).alias("key"), content.alias("content")).withColumn("block", block)
        .mapInArrow(pack_texts, PACKED).repartition(min(blocks, MOST_PARTITIONS), "block")
    )
    pieces = texts.groupBy("block").applyInArrow(send_pieces, PACKED)
    encoded = pieces.repartition(groups, "piece_group").mapInArrow(encode_pieces, PACKED)
    return (
        texts.groupBy("block").cogroup(encoded.groupBy("block"))
        .applyInArrow(assemble, f"key {kind}, ids array<int>")
        .withColumnRenamed("key", key)
    )


def packed_rows(parts: list[tuple[int, int, pa.Table]]) -> pa.RecordBatch:
    """Rows of PACKED; each table is compressed as a whole, which halves what is shuffled."""
    packed, codec = [], pa.Codec("zstd", compression_level=6)
    for _, _, table in parts:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=codec)) as stream:
            stream.write_table(table.combine_chunks())
        packed.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        [pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.int32()), pa.array(packed, pa.binary())],
        ["block", "piece_group", "packed"],
    )


def unpack_one(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


def unpack(rows: pa.Table) -> pa.Table:
    return pa.concat_tables(unpack_one(packed.as_py()) for packed in rows["packed"])


def id_lists(documents: list[bytes]) -> pa.ListArray:
    """One list of ids for each document, given as 32-bit numbers in bytes."""
    offsets = np.cumsum([0, *map(len, documents)]) // 4
    flat = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(documents))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def decode(encoded: DataFrame, vocabulary: bytes, ids: str = "ids") -> DataFrame:
    """`encoded` with the column `decoded`: the bytes that its ids stand for.

    The token table has a row for each id of the vocabulary, so it goes to every task
    and is joined by position.  No ids give empty bytes, null ids give null; an id
    outside the table fails the job.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in encoded.schema)}, decoded binary"

    def join_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_table(vocabulary)
        # A few documents at a time: joined tokens take several times the room of their ids.
        for batch in (b.slice(at, DECODED_ROWS) for b in batches for at in range(0, b.num_rows, DECODED_ROWS)):
            lists = batch.column(ids)
            found = tokens.take(lists.flatten())
            ends = np.concatenate([[0], np.cumsum(np.diff(lists.offsets.to_numpy()))])
            place = found.buffers()[1]
            starts = np.frombuffer(place, np.int64, len(found) + 1) if len(found) else np.zeros(1, np.int64)
            data = memoryview(found.buffers()[2] or b"")
            bounds = starts[ends]
            decoded = [
                None if missing else bytes(data[a:b])
                for a, b, missing in zip(bounds, bounds[1:], lists.is_null().to_pylist(), strict=False)
            ]
            yield pa.record_batch([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(join_tokens, schema)


def token_table(vocabulary: bytes) -> pa.LargeBinaryArray:
    """The bytes of every token, at the position of its id."""
    ranks = token_ranks(vocabulary)
    by_id = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        by_id[rank] = token
    return pa.array(by_id, pa.large_binary())
