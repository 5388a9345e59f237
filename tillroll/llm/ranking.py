"""Gapless numbers for the rows of a key, without sorting a whole key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


def with_stable_rows(df: DataFrame) -> DataFrame:
    """Write `df` to the checkpoint folder with a unique `row` per row and its `part`.

    `part` is the partition that held the row when it was written.  Both are data
    from then on, so a recomputed task or another partitioning cannot change them.
    """
    row = F.monotonically_increasing_id()
    return materialize(df.withColumn("row", row)).withColumn("part", F.shiftright("row", 33).cast("int"))


def with_rank(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number the rows of every key from 0 without gaps, in the order of `part`, then `row`.

    A key is numbered one `part` at a time and shifted by the sizes of the parts
    before it, so a key with most of the rows is sorted in as many tasks as it has
    parts.  `df` comes from `with_stable_rows`; its keys hold no nulls.
    """
    by_part = Window.partitionBy(*keys, "part").orderBy("row")
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        df.groupBy(*keys, "part").agg(F.count("*").alias("rows"))
        .select(*keys, "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("shift"))
    )
    return (
        df.withColumn("place", F.row_number().over(by_part) - 1)
        .join(shifts, [*keys, "part"])
        .withColumn(name, F.col("place") + F.col("shift"))
        .drop("place", "shift")
    )


def filled(value: Column, ends: list[int]) -> Column:
    """The number of the first range that `value` lies in; range i ends before ends[i]."""
    bounds = F.array(*[F.lit(int(e)).cast("long") for e in ends])
    return F.size(F.filter(bounds, lambda end: end <= value))
