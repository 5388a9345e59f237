"""Every state that a table's rows have been in, with the time it was in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import changes as ch
from tillroll.sources.messages import classify, distinct_records


def row_history(table: DataFrame, messages: DataFrame, entity: ch.Entity) -> DataFrame:
    """(keys, version, valid_from, valid_to, other columns) of every row of `table` and every change to it.

    Records with the same time act as one change.  A field that a change does not carry
    keeps its value, and a change that alters nothing opens no version.  Rows of `table`
    are the first version, valid from null.  The changes of one time are combined before
    the rows of a key meet, and replays add nothing.
    """
    keys = list(entity.keys)
    changes = ch.keyed_changes(classify(distinct_records(messages)), entity, F.col("timestamp").alias("valid_from"))
    at_once = ch.reduce_changes(changes, entity, "valid_from")
    # A carried value stands in a struct, so that an explicit null differs from no value.
    carried = [
        F.when(F.col(f"_set_{c}").isNotNull(), F.struct(ch.CASTS[kind](F.col(f"_val_{c}")).cast(entity.spark_type(kind)).alias("v"))).alias(c)
        for c, kind in entity.value_columns]
    start = [F.struct(F.col(c).cast(entity.spark_type(kind)).alias("v")).alias(c) for c, kind in entity.value_columns]
    steps = at_once.select(*keys, "valid_from", *carried).unionByName(
        table.select(*keys, F.lit(None).cast("timestamp").alias("valid_from"), *start))

    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    names = [c for c, _ in entity.value_columns]
    states = steps.select(*keys, "valid_from", F.struct(*[F.last(c, ignorenulls=True).over(so_far)["v"].alias(c) for c in names]).alias("state"))
    opened = states.withColumn("_before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("_before")))
    return opened.select(
        *keys, F.row_number().over(in_time).cast("int").alias("version"), "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"), "state.*")
