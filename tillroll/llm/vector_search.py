"""Nearest vectors by scanning few dimensions of most candidates.

Vectors are rotated at random and lie in small cells around sample centres.  Cells that
lie close together form a list, the unit that is shuffled.  A query goes to the lists
that hold its nearest cells and reads only these cells there.  Distances grow by one
block of columns at a time; a candidate whose partial distance is already too large for
its number of columns, by a test with a set error, is given up.  Those left get their
exact distance on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

SAMPLE_ROWS = 20_000
CELL_ROWS = 10  # of the sample
LIST_ROWS = 2048
TARGET_RECALL = 0.95
CHUNK_ROWS = 4096
CHUNK_QUERIES = 512
SLICE = 1024
BLOCK = 16
CAUTION = 2.1


@dataclass(frozen=True)
class Index:
    """cells: their centres; lists: the list of each cell; rotation: an orthogonal matrix; probes: cells read for each query, at least."""

    cells: np.ndarray
    lists: np.ndarray
    rotation: np.ndarray
    probes: int


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector): rows with a key and a vector that is not null, empty or zero and has finite components only."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def fit_index(vectors: DataFrame, nearest: int, sample_rows: int = SAMPLE_ROWS) -> Index | None:
    """Fit cells, lists, rotation and probes on at most `sample_rows` vectors, picked by a hash; None without vectors.

    One half of the sample gives the cells.  The probes are as many as reach TARGET_RECALL
    of the nearest neighbours within the other half, whose vectors lie in the cells as all
    others do, and farther apart.  There are more
    lists the more vectors there are, up to one for each cell.
    """
    rows = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(sample_rows).toArrow()["vector"].to_pylist()
    if not rows:
        return None
    size = max(set(map(len, rows)), key=lambda n: sum(len(r) == n for r in rows))
    sample = np.array([r for r in rows if len(r) == size])
    random = np.random.default_rng(7)
    rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
    random.shuffle(sample)
    others, sample = np.array_split(sample, 2) if len(sample) > 1 else (sample, sample)
    cells = centres(others, len(others) // CELL_ROWS, random)
    around = centres(cells, min(len(cells), vectors.count() // LIST_ROWS), random)
    home = nearest_centre(sample, cells)
    ranks = []
    for tried in np.array_split(sample[:500], 10):
        near = np.argsort(squared_distances(tried, sample), axis=1)[:, 1 : nearest + 1]
        order = np.argsort(np.argsort(squared_distances(tried, cells), axis=1), axis=1)
        ranks.append(np.take_along_axis(order, home[near], axis=1).ravel())
    ranks = np.concatenate(ranks)
    probes = int(np.quantile(ranks, TARGET_RECALL, method="higher")) + 1 if ranks.size else 1
    return Index(cells, nearest_centre(cells, around), rotation, min(len(cells), probes))


def centres(points: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    """At most `count` centres of groups of neighbouring points, at least one."""
    found = points[random.permutation(len(points))[: max(1, count)]]
    for _ in range(10):
        home = nearest_centre(points, found)
        sums, held = np.zeros_like(found), np.bincount(home, minlength=len(found))[:, None]
        np.add.at(sums, home, points)
        found = np.where(held > 0, sums / np.maximum(held, 1), found)
    return found


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of each point's nearest centre, for a few points at a time to bound memory."""
    parts = [squared_distances(points[at : at + SLICE], centres).argmin(axis=1) for at in range(0, len(points), SLICE)]
    return np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int32)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1), 0)


def search(table: DataFrame, queries: DataFrame, nearest: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the nearest rows of `table` for each row of `queries`, itself left out.

    score is the Euclidean distance in double precision; ties go to the smaller id.
    Both tables have `key` and `vector`; rows without a usable vector take no part, nor
    do vectors of another length than most.  Of repeated keys one row takes part.  A
    query gets fewer rows only if there are fewer candidates.

    Equal vectors are searched once.  Their smallest ids, one more than `nearest`, stand
    for all of them, since no others can be among the nearest.
    """
    vectors = usable_vectors(table, key, vector).groupBy("id").agg(F.min("vector").alias("vector"))
    same = Window.partitionBy("vector").orderBy("id")
    first = vectors.withColumn("place", F.row_number().over(same)).where(F.col("place") <= nearest + 1)
    distinct = materialize(first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    index = fit_index(distinct, nearest)
    asked = usable_vectors(queries, key, vector).groupBy("id").agg(F.min("vector").alias("vector"))
    if index is None:
        return asked.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    size = index.rotation.shape[0]
    listed = materialize(_to_list(distinct.where(F.size("vector") == size), index))
    rows = listed.groupBy("list").count()
    split = listed.join(rows, "list").select(
        "list", "cell", "ids", "vector", F.pmod(F.xxhash64("vector"), F.ceil(F.col("count") / CHUNK_ROWS)).cast("int").alias("chunk"))
    held = np.zeros(len(index.cells), np.int64)
    for r in listed.groupBy("cell").agg(F.sum(F.size("ids")).alias("ids")).collect():
        held[r["cell"]] = r["ids"]
    probes = materialize(_to_probed_lists(asked.where(F.size("vector") == size), index, held, nearest + 1))
    wanted = probes.groupBy("list").count().select("list", F.ceil(F.col("count") / CHUNK_QUERIES).cast("int").alias("parts"))
    # A crowded list is read in pieces: each piece of its vectors meets each piece of its queries.
    left = split.join(wanted, "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    chunks = rows.select("list", F.ceil(F.col("count") / CHUNK_ROWS).cast("int").alias("chunks"))
    right = (
        probes.join(wanted, "list").join(chunks, "list")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("list", "chunk", "part", "id", "vector", "reach")
    )

    def scan(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        points = _matrix(queries["vector"], size)
        cells, cell = np.unique(candidates["cell"].to_numpy(), return_inverse=True)
        reach = queries["reach"].to_numpy()[:, None] * (1 + 1e-9) + 1e-9
        read = (squared_distances(points, index.cells[cells]) <= reach)[:, cell]
        found = scan_list(points, _matrix(candidates["vector"], size), index.rotation, nearest + 1, read)
        query = [q for q, (at, _) in enumerate(found) for _ in at]
        return pa.table({
            "query_id": queries["id"].take(pa.array(query, pa.int64())),
            "ids": candidates["ids"].take(pa.array(np.concatenate([np.empty(0, np.int64), *(at for at, _ in found)]).astype(np.int64))),
            "score": np.concatenate([np.empty(0), *(scores for _, scores in found)]),
        })

    keys = ["list", "chunk", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(scan, "query_id long, ids array<long>, score double")
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        found.select("query_id", "score", F.explode("ids").alias("id")).where("id <> query_id")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
        .select("query_id", "rank", "id", "score")
    )


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.concatenate([np.empty(0), *(c.flatten().to_numpy() for c in vectors.chunks)]).reshape(-1, size)


def _to_list(vectors: DataFrame, index: Index) -> DataFrame:
    """(list, cell, ids, vector): each vector in its nearest cell."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = nearest_centre(_matrix(pa.chunked_array([batch.column(1)]), index.rotation.shape[0]), index.cells)
            yield pa.record_batch([pa.array(index.lists[cells]), pa.array(cells), *batch.columns], ["list", "cell", "ids", "vector"])

    return vectors.select("ids", "vector").mapInArrow(assign, "list int, cell int, ids array<long>, vector array<double>")


def _to_probed_lists(queries: DataFrame, index: Index, held: np.ndarray, least: int) -> DataFrame:
    """(list, id, vector, reach): each query once for each list with one of its nearest cells.

    reach is the squared distance of the farthest cell to read.  Where the nearest cells
    hold fewer than `least` candidates, by the counts in `held`, more cells follow.
    """

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE)):
            away = squared_distances(_matrix(pa.chunked_array([batch.column(1)]), index.rotation.shape[0]), index.cells)
            near = np.argsort(away, axis=1)
            before = np.cumsum(held[near], axis=1) - held[near]
            probed = (np.arange(near.shape[1]) < index.probes) | (before < least)
            reach = np.take_along_axis(away, np.take_along_axis(near, probed.sum(axis=1, keepdims=True) - 1, axis=1), axis=1)[:, 0]
            rows, places = np.nonzero(probed)
            wanted = np.zeros((len(near), index.lists.max() + 1), bool)
            wanted[rows, index.lists[near[rows, places]]] = True
            rows, lists = np.nonzero(wanted)
            yield pa.record_batch([pa.array(lists.astype(np.int32)), *batch.take(pa.array(rows)).columns, pa.array(reach[rows])],
                                  ["list", "id", "vector", "reach"])

    return queries.select("id", "vector").mapInArrow(assign, "list int, id long, vector array<double>, reach double")


def scan_list(queries: np.ndarray, candidates: np.ndarray, rotation: np.ndarray, nearest: int,
              read: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the places and exact distances of the nearest candidates, nearest first.

    `read` says for each query which candidates to look at; without it, all.

    After every block of columns, a candidate is kept only while its partial distance,
    scaled to all columns, could belong to the nearest found so far.  The nearest of the
    first candidates always stay, so that none of the `nearest` places is left empty.
    """
    size = rotation.shape[0]
    turned, asked = np.ascontiguousarray((candidates @ rotation).T), queries @ rotation
    found = []
    for number, (query, point) in enumerate(zip(queries, asked, strict=True)):
        kept = np.arange(len(candidates)) if read is None else np.flatnonzero(read[number])
        first, partial = kept[: 2 * nearest], np.zeros(len(kept))
        start = np.sqrt(((candidates[first] - query) ** 2).sum(axis=1))
        limit = np.sort(start)[nearest - 1] ** 2 if len(start) >= nearest else math.inf
        for done in range(0, size, BLOCK):
            block = slice(done, done + BLOCK)
            partial = partial + ((turned[block, kept] - point[block, None]) ** 2).sum(axis=0)
            seen = min(done + BLOCK, size)
            allowed = limit * (seen / size) * (1 + CAUTION / math.sqrt(seen)) ** 2 if seen < size else limit * (1 + 1e-9)
            close = partial <= allowed
            kept, partial = kept[close], partial[close]
        kept = np.union1d(kept, first[np.argsort(start, kind="stable")[:nearest]])
        scores = np.sqrt(((candidates[kept] - query) ** 2).sum(axis=1))
        # Ties at the end are all kept; the smaller id decides later.
        last = np.sort(scores)[nearest - 1] if len(scores) > nearest else math.inf
        best = np.flatnonzero(scores <= last)
        best = best[np.argsort(scores[best], kind="stable")]
        found.append((kept[best], scores[best]))
    return found
