"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b): root is the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Both are one
    aggregate and one join, the number of links never grows, and a node with very many
    links is only ever a join key.  Each round is checkpointed.  Nulls take no part.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = materialize(_hand_on(_hand_on(both, "b > a"), "b < a"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _hand_on(links: DataFrame, moved: str) -> DataFrame:
    """Link the neighbours b of a that `moved` picks to the smallest of a and its neighbours."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    handed = links.where(moved).join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if moved == "b < a":
        handed = handed.union(smallest.select("a", F.col("least").alias("b")))
    return handed.where("a <> b").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
