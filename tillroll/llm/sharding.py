"""Balanced label propagation: equal texts gather in shards of equal row counts.

Texts that are equal are linked.  All copies of a text that lie in one shard move as
one counted row, so a text with any number of copies is at most as many rows as there
are shards.  In every round, copies move to the shards that already hold most of their
text, as far as these have rows left that can give way.  A text that is still split
after that, though one shard could hold it, is then put into a shard with room for all
of it.  Texts without copies fill up the shards in the end, so that row counts differ by
one at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.ranking import filled, with_rank, with_stable_rows
from tillroll.session import materialize

TEXT = ["text_hash", "text_crc32", "size"]
ROUNDS = 10
NEARLY_FULL = 20  # a shard with less than this part of its rows free takes no more copies
SMALL_MOVE = 8


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, size, text_crc32, shard, slot) for every row; slots are gapless from 0 in a shard.

    size: UTF-8 bytes of the text plus 16.  Null texts count as empty ones, and empty
    texts equal each other.  Repeated rows and null keys keep their rows.  With fewer
    rows than shards, some shards stay empty.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = with_stable_rows(docs.select(
        F.col(key).alias("key"),
        (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(content).alias("text_hash"),
    ))
    rows = with_rank(rows.withColumn("all", F.lit(0)), ["all"], "position").drop("all")
    total = rows.count()
    limits = [total // shards + (shard < total % shards) for shard in range(shards)]
    held = unite_copies(gather_copies(_first_shards(rows, shards), limits), limits)
    taken = _sums(held, "shard", "copies")

    ends = F.sum("copies").over(Window.partitionBy(*TEXT).orderBy("shard"))
    homes = held.withColumn("end", ends).groupBy(*TEXT).agg(F.sort_array(F.collect_list(F.struct("end", "shard"))).alias("homes"))
    known = rows.join(homes, TEXT, "left")
    linked = with_rank(known.where("homes is not null"), TEXT, "rank")
    home = F.filter("homes", lambda h: h["end"] > F.col("rank"))[0]["shard"]
    alone = with_rank(known.where("homes is null").withColumn("all", F.lit(0)), ["all"], "rank")
    room = [limit - taken.get(shard, 0) for shard, limit in enumerate(limits)]
    free = filled(_dealt_out(F.col("rank"), sum(room)), [sum(room[: i + 1]) for i in range(shards)])
    columns = ["key", "size", "text_crc32", "row", "part"]
    placed = linked.select(*columns, home.alias("shard")).union(alone.select(*columns, free.alias("shard")))
    return with_rank(placed, ["shard"], "slot").select(
        F.col("key").alias(key), "size", "text_crc32", F.col("shard").cast("int"), F.col("slot").cast("long")
    )


def _dealt_out(rank: Column, total: int) -> Column:
    """Each rank below `total` at a place of its own, neighbours far apart, so that no part of the table fills one shard."""
    step = max(1, min(int(total * 0.618), (1 << 62) // max(1, total)))
    while math.gcd(step, total) > 1:
        step -= 1
    return rank * step % F.lit(max(1, total))


def _first_shards(rows: DataFrame, shards: int) -> DataFrame:
    """(text, shard, copies) of the texts with copies, with all rows dealt out in turn."""
    start = (F.col("position") % shards).cast("int")
    counted = rows.groupBy(*TEXT, start.alias("shard")).agg(F.count("*").alias("copies"))
    copies = F.sum("copies").over(Window.partitionBy(*TEXT))
    return counted.withColumn("all", copies).where("all > 1").drop("all")


def gather_copies(held: DataFrame, limits: list[int]) -> DataFrame:
    """Move the copies in `held` (text, shard, copies) together, at most limits[shard] to a shard."""
    held = materialize(held)
    inside = _sums(held, "shard", "copies")
    for number in range(ROUNDS):
        room = [limit - inside.get(shard, 0) for shard, limit in enumerate(limits)]
        room = [free if free * NEARLY_FULL > limit else 0 for free, limit in zip(room, limits, strict=True)]
        wishes = materialize(_wishes(held, room, max(1, min(limits)), number))
        moving = wishes.where("shard <> wish")
        asked = {r["wish"]: (r["copies"], r["moves"]) for r in moving.groupBy("wish").agg(
            F.sum("copies").alias("copies"), F.count("*").alias("moves")).collect()}
        if not asked:
            break
        quota = [_quota(room[shard], *asked.get(shard, (0, 0))) for shard in range(len(limits))]
        if not any(quota[shard] for shard in asked):
            break
        # Rounding small moves by a hash keeps single copies moving when a shard takes only a part of them.
        share = F.array(*map(F.lit, quota))[F.col("wish")]
        small = F.array(*[F.lit(_is_small(*asked.get(shard, (0, 0)))) for shard in range(len(limits))])[F.col("wish")]
        chance = F.when(small, F.pmod(F.xxhash64(*TEXT, "shard", "wish", F.lit(number)), F.lit(1 << 20)) / (1 << 20)).otherwise(0)
        moved = F.when(F.col("shard") == F.col("wish"), 0).when(share >= 1, F.col("copies")).otherwise(
            F.least("copies", F.floor(F.col("copies") * share + chance)))
        flows = wishes.withColumn("moved", F.when(share > 0, moved).otherwise(0).cast("long"))
        parts = F.array(
            F.struct("shard", (F.col("copies") - F.col("moved")).alias("copies")),
            F.struct(F.col("wish").alias("shard"), F.col("moved").alias("copies")),
        )
        after = materialize(flows.select(*TEXT, F.inline(parts)).where("copies > 0")
                            .groupBy(*TEXT, "shard").agg(F.sum("copies").alias("copies")))
        now = _sums(after, "shard", "copies")
        if any(now.get(shard, 0) > limit for shard, limit in enumerate(limits)):
            break
        held, inside = after, now
    return held


def unite_copies(held: DataFrame, limits: list[int]) -> DataFrame:
    """Put each text in `held` (text, shard, copies) that is split but fits into a shard into one.

    The other texts stay where they are, unless no shard has room for one of those that
    move; then all texts are placed anew.
    """
    texts = with_stable_rows(held.groupBy(*TEXT).agg(F.sum("copies").alias("all"), (F.count("*") > 1).alias("split")))
    split = F.col("split") & (F.col("all") <= max(limits))
    if texts.where(split).isEmpty():
        return held
    for moving in (split, F.lit(True)):
        moved = texts.where(moving)
        stay = held.join(moved.select(*TEXT), TEXT, "left_anti")
        inside = _sums(stay, "shard", "copies")
        counts = {r["all"]: r["count"] for r in moved.groupBy("all").count().collect()}
        places, cut = place_texts(counts, [limit - inside.get(shard, 0) for shard, limit in enumerate(limits)])
        if not any(copies <= max(limits) for copies in cut):
            break
    plan = held.sparkSession.createDataFrame(places, "all long, first long, end long, shard int, copies long")
    ranked = with_rank(moved, ["all"], "rank").join(F.broadcast(plan), "all").where("rank >= first and rank < end")
    return materialize(stay.union(ranked.select(*TEXT, "shard", "copies")))


def place_texts(counts: dict[int, int], room: list[int]) -> tuple[list[tuple[int, int, int, int, int]], list[int]]:
    """Places for counts[n] texts of n copies each, and the copies of every text that had to be cut.

    A place (n, first, end, shard, copies) puts so many copies of each of the texts
    `first` to `end` (exclusive) of n copies into a shard.  Texts with most copies come
    first, each into the fullest shard that can hold it.  A text that no shard can hold
    fills up the emptiest ones; as each cut fills a shard, there are few.
    """
    room, places, cut = list(room), [], []
    for size in sorted(counts, reverse=True):
        first = 0
        while first < counts[size]:
            left, many = size, 1
            while left > max(room):
                shard = room.index(max(room))
                places.append((size, first, first + 1, shard, room[shard]))
                left, room[shard] = left - room[shard], 0
            shard = min((s for s, free in enumerate(room) if free >= left), key=room.__getitem__)
            if left < size:
                cut.append(size)
            else:
                many = min(counts[size] - first, room[shard] // size)
            places.append((size, first, first + many, shard, left))
            room[shard] -= many * left
            first += many
    return places, cut


def _wishes(held: DataFrame, room: list[int], largest: int, number: int) -> DataFrame:
    """(text, shard, copies, wish): where the copies in each shard would go.

    A text wishes for the open shards that hold most of it, as many as its copies
    there fill.  Copies in those stay, as do those in full shards that hold more of it.
    """
    is_open = F.array(*[F.lit(r > 0) for r in room])[F.col("shard")]
    text = Window.partitionBy(*TEXT)
    order = text.orderBy(F.col("open").desc(), F.col("copies").desc(), F.xxhash64(*TEXT, "shard"))
    ranked = (
        held.withColumn("open", is_open)
        .withColumn("place", F.row_number().over(order))
        .withColumn("wanted", F.greatest(F.lit(1), F.floor(F.sum(F.when(F.col("open"), F.col("copies"))).over(text) / largest)))
        .withColumn("most", F.max(F.when(F.col("open"), F.col("copies"))).over(text))
        .withColumn("homes", F.collect_list(F.when(F.col("open") & (F.col("place") <= F.col("wanted")), F.col("shard"))).over(text))
    )
    stays = (~F.col("open") & (F.col("copies") > F.coalesce("most", F.lit(0)))) | (F.col("open") & (F.col("place") <= F.col("wanted"))) | (F.size("homes") == 0)
    targets: Column = F.when(stays, F.array("shard")).otherwise(F.col("homes"))
    spread = ranked.select(*TEXT, "shard", F.col("copies").alias("own"), F.size(targets).alias("targets"), F.posexplode(targets).alias("at", "wish"))
    copies = F.floor((F.col("own") + F.pmod(F.col("at") + F.xxhash64(*TEXT, "shard"), F.col("targets"))) / F.col("targets"))
    return spread.select(*TEXT, "shard", copies.alias("copies"), "wish").where("copies > 0")


def _quota(room: int, copies: int, moves: int) -> float:
    """The part of the copies asking for a shard that it takes; 6 sigma stay free where moves are rounded by a hash."""
    if copies <= room:
        return 1.0
    return max(0.0, (room - 3 * moves**0.5 * _is_small(copies, moves)) / copies)


def _is_small(copies: int, moves: int) -> bool:
    return copies < SMALL_MOVE * moves


def _sums(df: DataFrame, key: str, value: str) -> dict[int, int]:
    return {r[0]: r[1] for r in df.groupBy(key).agg(F.sum(value)).collect()}
