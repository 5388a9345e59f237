"""Binary files of token ids for training loaders, as a Spark data source.

Every id takes the fewest bits that hold the vocabulary.  A dataset is a folder with

- `part-*.ids`: blocks of packed ids, lowest bit first.  Blocks hold whole documents and
  start at a full byte;
- `part-*.arrow`: an Arrow file with a record batch for each block and a row for each
  document: key, the byte at which its block starts, its place in the block, n_tokens;
- `files.json`: the bits of an id, and the parts in order with the number of ids before each.

A loader maps the ids file into memory and unpacks any stretch with `unpack`.  Parts only
count once `files.json` names them, so what a lost or repeated task leaves is never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from tillroll.llm.byte_pairs import encoding, token_ranks

FORMAT = "packed_ids"
MANIFEST = "files.json"
BLOCK_IDS = 1 << 16


def pack(ids: np.ndarray, bits: int) -> bytes:
    """`ids` one after another in `bits` bits each, lowest bit first, filled up to a full byte."""
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(spread, bitorder="little").tobytes()


def unpack(data: bytes | np.ndarray, bits: int, start: int, count: int) -> np.ndarray:
    """`count` ids of a block, from its id number `start`; reads no other bytes of `data`."""
    first, last = start * bits, (start + count) * bits
    raw = np.frombuffer(data, np.uint8)[first // 8 : -(-last // 8)]
    spread = np.unpackbits(raw, bitorder="little")[first % 8 :][: count * bits].reshape(count, bits)
    wide = np.packbits(spread, axis=1, bitorder="little")
    return np.pad(wide, ((0, 0), (0, 4 - wide.shape[1]))).view("<u4").reshape(count)


def write_documents(docs: DataFrame, vocabulary: bytes, end: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, add the id `end` to it, and write the ids in ascending order of `key`.

    Null keys come first, and rows with equal keys stay next to each other in any order.
    A null or empty text is `end` alone.  Other columns of `docs` are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = encoding(vocabulary).encode_to_numpy
        for batch in batches:
            found = [np.append(merge(t.as_py(), disallowed_special=()), end) for t in batch.column(1)]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            flat = np.concatenate(found).astype(np.int32) if found else np.zeros(0, np.int32)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(offsets, flat)], ["key", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    # The row number lets a key with many rows be sorted in several tasks.
    ordered = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"),
    ).orderBy("key", "row").drop("row")
    write_ids(ordered.select("key", "text").mapInArrow(encode, f"key {kind}, ids array<int>"), max(token_ranks(vocabulary).values()) + 1, path)


def write_ids(documents: DataFrame, vocabulary_size: int, path: str) -> None:
    """Write (key, ids) in the order of `documents`, to a new folder."""
    documents.sparkSession.dataSource.register(PackedIds)
    documents.write.format(FORMAT).mode("append").option("bits", max(1, (vocabulary_size - 1).bit_length())).save(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, ids) of every document in the files; `start` counts the ids of all documents before it."""
    spark.dataSource.register(PackedIds)
    return spark.read.format(FORMAT).load(path)


@dataclass
class Part(WriterCommitMessage):
    number: int
    name: str
    ids: int


@dataclass
class PartToRead(InputPartition):
    name: str
    start: int


class PackedIds(DataSource):
    """Reads and writes the folders described above; `bits` is the only option, for writing."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        files, folder = open_folder(self.options["path"])
        with files.open_input_stream(f"{folder}/{MANIFEST}") as file:
            return f"key {json.load(file)['key']}, start bigint, ids array<int>"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("packed ids are written to a new folder; nothing is replaced")
        return IdWriter(self.options["path"], int(self.options["bits"]), schema["key"].dataType.simpleString())

    def reader(self, schema: StructType) -> DataSourceReader:
        return IdReader(self.options["path"])


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and folder behind a local path or a URI that Arrow knows (file, hdfs, s3, gs, abfs)."""
    files, folder = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return files, folder.rstrip("/")


class IdWriter(DataSourceArrowWriter):
    def __init__(self, path: str, bits: int, key: str):
        self.path, self.bits, self.key = path, bits, key
        files, folder = open_folder(path)
        if files.get_file_info(f"{folder}/{MANIFEST}").type != fs.FileType.NotFound:
            raise ValueError(f"{path} holds packed ids already")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Part:
        files, folder = open_folder(self.path)
        files.create_dir(folder)
        name, total, place = f"part-{uuid.uuid4().hex}", 0, 0
        with files.open_output_stream(f"{folder}/{name}.ids") as blocks:
            index = None
            for keys, lists in whole_documents(iterator):
                sizes = np.diff(lists.offsets.to_numpy())
                block = pa.record_batch(
                    [keys, pa.array(np.full(len(keys), place)), pa.array(np.cumsum(sizes) - sizes, pa.int64()), pa.array(sizes, pa.int64())],
                    ["key", "block", "place", "n_tokens"],
                )
                index = index or pa.ipc.new_file(files.open_output_stream(f"{folder}/{name}.arrow"), block.schema)
                index.write_batch(block)
                packed = pack(lists.flatten().to_numpy(), self.bits)
                blocks.write(packed)
                place, total = place + len(packed), total + int(sizes.sum())
            if index:
                index.close()
        return Part(TaskContext.get().partitionId(), name if index else "", total)

    def commit(self, messages: list[Part | None]) -> None:
        files, folder = open_folder(self.path)
        parts, start = [], 0
        for part in sorted((m for m in messages if m and m.name), key=lambda m: m.number):
            parts.append({"name": part.name, "start": start})
            start += part.ids
        files.create_dir(folder)
        with files.open_output_stream(f"{folder}/{MANIFEST}") as file:
            file.write(json.dumps({"bits": self.bits, "key": self.key, "ids": start, "parts": parts}).encode())


def whole_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Keys and ids of the documents, in stretches of about BLOCK_IDS ids or a single document."""
    for batch in batches:
        lists, at = batch.column("ids"), 0
        ends = lists.offsets.to_numpy()[1:]
        while at < len(lists):
            before = ends[at - 1] if at else lists.offsets[0].as_py()
            end = max(at + 1, int(np.searchsorted(ends, before + BLOCK_IDS, side="right")))
            part = lists.slice(at, end - at)
            offsets = part.offsets.to_numpy()
            yield batch.column("key").slice(at, end - at), pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), part.flatten())
            at = end


class IdReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def manifest(self) -> dict:
        files, folder = open_folder(self.path)
        with files.open_input_stream(f"{folder}/{MANIFEST}") as file:
            return json.load(file)

    def partitions(self) -> list[PartToRead]:
        self.bits = self.manifest()["bits"]
        return [PartToRead(**part) for part in self.manifest()["parts"]] or [PartToRead("", 0)]

    def read(self, partition: PartToRead) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        bits, (files, folder), start = self.manifest()["bits"], open_folder(self.path), partition.start
        with (
            files.open_input_file(f"{folder}/{partition.name}.ids") as blocks,
            pa.ipc.open_file(files.open_input_file(f"{folder}/{partition.name}.arrow")) as index,
        ):
            for number in range(index.num_record_batches):
                rows = index.get_batch(number)
                sizes = rows.column("n_tokens").to_numpy()
                count = int(sizes.sum())
                blocks.seek(rows.column("block")[0].as_py())
                ids = unpack(blocks.read(-(-count * bits // 8)), bits, 0, count)
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.record_batch(
                    [rows.column("key"), pa.array(start + offsets[:-1]),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))],
                    ["key", "start", "ids"],
                )
                start += count
