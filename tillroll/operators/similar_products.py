"""Summed similarities of the products nearest to what a sale or customer holds.

Every held product brings its whole neighbour list, a hundred candidates for one row.
To move few bytes, a list travels as one packed value with similarities rounded down to
two bytes, and rows of one product leave a task together, so the shuffle's compression
stores a repeated list about once.  The rounded sums bound the true ones, so they tell which candidates can be
among the best; only these are summed again from the model's exact similarities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

# An owner with more products than this is summed in many tasks instead of one.
LARGE_OWNER = 1000
# Neighbour lists that a task unpacks at a time.
LISTS_AT_ONCE = 20_000
# Two bytes of a float keep seven bits after the leading one; the rest allows for float rounding.
ROUNDING = 1 + 2 ** -7 + 1e-5


def pack(neighbors: np.ndarray, sims: np.ndarray, bonuses: np.ndarray) -> bytes:
    """Gaps between ascending ids and rounded numbers, equal bytes of all entries side by side."""
    order = np.argsort(neighbors)
    gaps = np.diff(neighbors[order], prepend=0).astype("<i8")
    rounded = [(x[order].astype("<f4").view("<u4") >> 16).astype("<u2") for x in (sims, bonuses)]
    return zlib.compress(b"".join(x.view("u1").reshape(len(order), -1).T.tobytes() for x in (gaps, *rounded)), 1)


def unpack(lists: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(entries of each list, ids, rounded similarities, rounded bonuses) of several lists."""
    parts = [np.frombuffer(zlib.decompress(x), "u1").reshape(12, -1) for x in lists]
    sizes = np.array([p.shape[1] for p in parts], dtype=np.int64)
    data = np.concatenate([*parts, np.empty((12, 0), "u1")], axis=1)
    ids = np.cumsum(np.ascontiguousarray(data[:8].T).view("<i8").ravel())
    ends = np.cumsum(sizes)
    before = np.concatenate([[0], ids[ends - 1]])[:-1] if len(ends) else ids
    numbers = [(np.ascontiguousarray(data[a:a + 2].T).view("<u2").ravel().astype("<u4") << 16).view("<f4") for a in (8, 10)]
    return sizes, ids - np.repeat(before, sizes), *numbers


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(batch["neighbors"].value_lengths().to_numpy())[:-1]
        columns = [np.split(batch[c].flatten().to_numpy(), ends) for c in ("neighbors", "sims", "bonuses")]
        packed = [pack(*x) for x in zip(*columns)] if batch.num_rows else []
        yield pa.RecordBatch.from_arrays([batch["product_id"], pa.array(packed, pa.binary())], ["product_id", "packed"])


def promising(owner: np.ndarray, held: np.ndarray, lists: list[bytes | None], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, item, neighbor) of all list entries of candidates that can be among an owner's k best."""
    listed = np.array([x is not None for x in lists], dtype=bool)
    sizes, ids, sims, bonuses = unpack([x for x in lists if x is not None])
    # What the owner holds is no candidate: its sum is minus infinity.
    who = np.concatenate([np.repeat(owner[listed], sizes), owner])
    item = np.concatenate([np.repeat(held[listed], sizes), held])
    neighbor = np.concatenate([ids, held])
    sim = np.concatenate([sims.astype(float), np.full(len(held), -np.inf)])
    bonus = np.concatenate([bonuses.astype(float), np.zeros(len(held))])
    order = np.lexsort((neighbor, who))
    who, item, neighbor = who[order], item[order], neighbor[order]
    first = np.flatnonzero(np.concatenate([[True], (who[1:] != who[:-1]) | (neighbor[1:] != neighbor[:-1])]))
    total = np.add.reduceat(sim[order], first) + np.maximum.reduceat(bonus[order], first)
    owners, starts, inverse, counts = np.unique(who[first], return_index=True, return_inverse=True, return_counts=True)
    ranked = total[np.lexsort((-total, who[first]))]
    least = np.where(counts >= k, ranked[starts + np.minimum(counts, k) - 1], -np.inf)[inverse]
    keep = np.repeat((total > -np.inf) & (total * ROUNDING + 1e-8 >= least), np.diff(np.append(first, len(who))))
    return who[keep], item[keep], neighbor[keep]


def _promising_batches(k: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["held"].value_lengths().to_numpy()
            ends, start = np.cumsum(lengths), 0
            while start < batch.num_rows:
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + LISTS_AT_ONCE, side="right")))
                rows = batch["held"].slice(start, stop - start).flatten()
                who, item, neighbor = promising(np.repeat(np.arange(start, stop), lengths[start:stop]),
                                                rows.field("product_id").to_numpy(), rows.field("packed").to_pylist(), k)
                yield pa.RecordBatch.from_arrays([batch["owner"].take(pa.array(who)), pa.array(item, pa.int64()), pa.array(neighbor, pa.int64())], ["owner", "item", "neighbor"])
                start = stop
    return find


def packed_lists(model: DataFrame) -> DataFrame:
    """(product_id, packed): the packed neighbour list of each item of the model."""
    bonus = F.col("bonus") if "bonus" in model.columns else F.lit(0.0)
    entry = F.struct("neighbor", F.col("sim").cast("float").alias("sim"), bonus.cast("float").alias("bonus"))
    lists = model.groupBy(F.col("item").alias("product_id")).agg(F.collect_list(entry).alias("l")).select(
        "product_id", F.col("l.neighbor").alias("neighbors"), F.col("l.sim").alias("sims"), F.col("l.bonus").alias("bonuses"))
    return lists.mapInArrow(_pack_batches, "product_id long, packed binary")


def similar_products(own: DataFrame, model: DataFrame, k: int, packed: DataFrame | None = None) -> DataFrame:
    """(owner, product_id, sim): summed similarity of products that an owner does not hold, the k best among them.

    `own` has distinct (owner, product_id) and is read more than once, `model` (item, neighbor, sim) with no negative sim.
    A column `bonus` of the model, the same for all rows of a neighbor, counts towards being
    among the best, but is not part of `sim`.  `packed` may pass the stored packed_lists of the model.
    """
    packed = packed_lists(model) if packed is None else packed
    # At most one row for each thousand of `own`, so it can go to every task.
    large = F.broadcast(materialize(own.groupBy("owner").agg(F.count("*").alias("n")).where(F.col("n") > LARGE_OWNER).select("owner")))
    any_large = not large.isEmpty()

    few = own.join(large, "owner", "left_anti") if any_large else own
    # A merge join leaves its rows in the order of the products; a broadcast would leave equal lists scattered.
    held = few.join(packed.hint("merge"), "product_id", "left").repartition("owner").groupBy("owner").agg(
        F.collect_list(F.struct("product_id", "packed")).alias("held"))
    entries = held.mapInArrow(_promising_batches(k), f"owner {own.schema['owner'].dataType.simpleString()}, item long, neighbor long")
    exact = model.select("item", "neighbor", "sim")
    sums = entries.join(exact, ["item", "neighbor"]).select("owner", F.col("neighbor").alias("product_id"), "sim")

    if any_large:
        many = own.join(large, "owner", "left_semi")
        row = lambda df, product, sim, holds: df.select("owner", F.col(product).alias("product_id"), sim.alias("sim"), F.lit(holds).alias("holds"))
        many_sums = row(many.join(exact.withColumnRenamed("item", "product_id"), "product_id"), "neighbor", F.col("sim"), False).unionByName(
            row(many, "product_id", F.lit(0.0), True)).groupBy("owner", "product_id").agg(F.sum("sim").alias("sim"), F.max("holds").alias("holds"))
        sums = sums.unionByName(many_sums.where("NOT holds").drop("holds"))
    # Partitioned by owner alone, the result can be ranked for each owner without another shuffle.
    return sums.repartition("owner").groupBy("owner", "product_id").agg(F.sum("sim").alias("sim"))
