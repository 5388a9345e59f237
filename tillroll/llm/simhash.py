"""Near-duplicates by SimHash: fingerprints within a few bits, found by probing bit groups.

Bits that vary together form one group, and every group gets a distance of its own
such that two fingerprints within `distance` bits agree in at least one group up to
its distance.  Dynamic programming picks the distances with the fewest expected
candidates.  Fingerprints that meet in a probe are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.session import materialize

BITS = 64
SEED = 42
BUCKET_LIMIT = 4096


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """`docs` with `fingerprint`, the SimHash of its whole text as a signed long, in place of the text.

    A-Z count as a-z and words end at ASCII white space.  Every shingle of `shingle`
    words votes for the bits of its XXH64, repeats included; a bit is set by over half
    the votes.  Shorter texts vote once as a whole; null texts and texts without words
    get 0.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [simhash(t.as_py() or b"", shingle) for t in batch.column(text).cast(pa.binary())]
            found = pa.array(np.array(marks, np.uint64).view(np.int64))
            yield pa.record_batch([*batch.select(own).columns, found], [*own, "fingerprint"])

    own = [c for c in docs.columns if c not in (text, "fingerprint")]
    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in own)
    return docs.select(*own, text).mapInArrow(vote, f"{schema}fingerprint long")


def simhash(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    votes = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def duplicate_groups(marks: DataFrame, distance: int = 2, key: str = "doc_id") -> DataFrame:
    """`marks` with component_id, the smallest key a row can reach, and root, the group's own number.

    Rows are linked when their fingerprints differ in at most `distance` bits.  Equal
    fingerprints are handled once, however many rows share them.  A group whose keys
    are all null has a null component_id, but a root.
    """
    marks = materialize(marks)
    distinct = materialize(marks.groupBy("fingerprint").agg(F.min(key).alias("least")))
    roots = connected_components(near_links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return marks.join(named, "fingerprint").select(*marks.columns, "component_id", "root")


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest key of every near-duplicate group, with all columns of `docs`.

    Of repeated rows one stays.  Null keys come last and are told apart by their text.
    """
    marked = docs.withColumn("_text", F.xxhash64(text))
    groups = duplicate_groups(fingerprints(marked.select(key, "_text", text), shingle), distance, key)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), "_text")).alias("first"))
    stays = first.select("first.key", F.col("first._text").alias("kept"))
    same = marked[key].eqNullSafe(stays["key"]) & (marked["_text"] == stays["kept"])
    return marked.join(stays, same, "left_semi").dropDuplicates([key, "_text"]).select(*docs.columns)


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all of the distinct fingerprints within `distance` bits.

    Every probe bucket reports a star for each of its connected sets instead of all
    pairs.  The members of buckets over BUCKET_LIMIT are dealt out again by eight minus
    `distance` of their eight bytes, since that many bytes have no differing bit.  With a
    distance of 2, at most 65,536 distinct fingerprints share the other six bytes.
    """
    groups, allowed = probe_plan(bit_counts(distinct), distinct.count(), distance)
    probes = [
        (number, sum(1 << b for b in group), flip)
        for number, (group, most) in enumerate(zip(groups, allowed, strict=True))
        for flip in bit_flips(group, most)
    ]
    buckets = _dealt(distinct, probes)
    full = buckets.groupBy("probe", "bucket").count().where(F.col("count") > BUCKET_LIMIT).drop("count")
    full = materialize(full)
    links = _stars(buckets.join(full, ["probe", "bucket"], "left_anti"), distance)
    if full.isEmpty():
        return links
    crowded = buckets.join(full, ["probe", "bucket"], "left_semi").select("fingerprint").distinct()
    kept = [(n, sum(0xFF << 8 * b for b in own), 0) for n, own in enumerate(combinations(range(8), 8 - distance))]
    return links.union(_stars(_dealt(crowded, kept), distance))


def _dealt(distinct: DataFrame, probes: list[tuple[int, int, int]]) -> DataFrame:
    """(probe, bucket, fingerprint): each fingerprint under its masked and flipped bits."""
    keys = F.array(*[
        F.struct(F.lit(n).alias("probe"), F.col("fingerprint").bitwiseAND(_signed(mask)).bitwiseXOR(_signed(flip)).alias("bucket"))
        for n, mask, flip in probes
    ])
    return distinct.select("fingerprint", F.inline(keys))


def _signed(bits: int):
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("long")


def _stars(buckets: DataFrame, distance: int) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [linked(np.unique(m.values.to_numpy()), distance) for m in batch.column(0)]
            found = np.concatenate([np.empty((0, 2), np.int64), *pairs])
            yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    members = buckets.groupBy("probe", "bucket").agg(F.collect_list("fingerprint").alias("members"))
    return members.where(F.size("members") > 1).select("members").mapInArrow(verify, "a long, b long")


def linked(members: np.ndarray, distance: int) -> np.ndarray:
    """(member, centre) for each connected set of two or more; the centre is any one of its members."""
    left, pairs = members, []
    while len(left) > 1:
        centre, left = left[0], left[1:]
        reached = [centre]
        while reached and len(left):
            near = np.bitwise_count((left ^ reached.pop()).view(np.uint64)) <= distance
            if near.any():
                found, left = left[near], left[~near]
                reached.extend(found)
                pairs.append(np.column_stack([found, np.full(len(found), centre)]))
    return np.concatenate([np.empty((0, 2), np.int64), *pairs])


def bit_counts(distinct: DataFrame) -> np.ndarray:
    """How many fingerprints set both of two bits, for all pairs of the 64 bits; [b, b]: set b."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            total += bits.T @ bits
        yield pa.record_batch([pa.array(range(BITS), pa.int32()), pa.array(total.tolist())], ["bit", "counts"])

    sums = [F.sum(F.col("counts")[b]).alias(f"b{b}") for b in range(BITS)]
    rows = distinct.select("fingerprint").mapInArrow(count, "bit int, counts array<double>").groupBy("bit").agg(*sums)
    found = np.zeros((BITS, BITS))
    for row in rows.collect():
        found[row[0]] = row[1:]
    return found


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def probe_plan(counts: np.ndarray, rows: int, distance: int) -> tuple[list[list[int]], list[int]]:
    """Bit groups and the distance allowed in each (-1: never probed), with the least expected work.

    For m groups the distances add up to distance - m + 1, which leaves no pair
    within `distance` bits unseen.
    """
    rows = max(1, rows)
    plans = []
    for parts in range(1, distance + 3):
        groups = correlated_groups(counts, rows, parts)
        work = [_work(np.diag(counts)[group] / rows, distance, rows) for group in groups]
        plans.append((*_allot(work, distance - parts + 1), groups))
    _, allowed, groups = min(plans, key=lambda plan: plan[0])
    return groups, list(allowed)


def correlated_groups(counts: np.ndarray, rows: int, parts: int) -> list[list[int]]:
    """Deal the bits into groups of equal size; each takes the free bit most correlated with it."""
    share = np.diag(counts) / rows
    spread = np.sqrt(np.outer(share * (1 - share), share * (1 - share)))
    correlation = np.abs(counts / rows - np.outer(share, share)) / np.maximum(spread, 1e-9)
    free, groups = list(range(BITS)), []
    for part in range(parts):
        group = [free.pop(0)]
        while len(group) < (BITS - part + parts - 1) // parts:
            group.append(free.pop(int(correlation[np.ix_(free, group)].mean(axis=1).argmax())))
        groups.append(group)
    return groups


def _work(share: np.ndarray, distance: int, rows: int) -> dict[int, float]:
    """Expected probes and candidates for each distance allowed in a group, by how often its bits are set."""
    differ = np.array([1.0])  # chance of each number of differing bits
    for p in 2 * share * (1 - share):
        differ = np.convolve(differ, [1 - p, p])
    probes = np.cumsum([math.comb(len(share), d) for d in range(distance + 1)])
    meet = np.cumsum(differ)[: distance + 1]
    return {-1: 0.0} | {d: rows * probes[d] + rows * rows * meet[d] / 2 for d in range(min(distance, len(share)) + 1)}


def _allot(work: list[dict[int, float]], total: int) -> tuple[float, tuple[int, ...]]:
    """The cheapest choice of one distance for each group that adds up to `total`."""

    @lru_cache(maxsize=None)
    def best(group: int, left: int) -> tuple[float, tuple[int, ...]]:
        if group == len(work):
            return (0.0 if left == 0 else math.inf), ()
        choices = []
        for allowed, cost in work[group].items():
            rest, others = best(group + 1, left - allowed)
            choices.append((cost + rest, (allowed, *others)))
        return min(choices)

    return best(0, total)


def bit_flips(group: list[int], most: int) -> list[int]:
    """Every set of at most `most` bits of a group, as a number; none for -1."""
    return [sum(1 << b for b in flips) for size in range(most + 1) for flips in combinations(group, size)]
