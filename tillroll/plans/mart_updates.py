"""Bring the stored tables and their marts up to date with new change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import changes as ch
from tillroll.operators import marts
from tillroll.plans.publish import ranked_marts, read_mart, refresh_marts
from tillroll.session import new_run_dir
from tillroll.sources import messages as msg
from tillroll.sources.tables import read_table, table_path
from tillroll.streaming.state import VersionedTable

CHANGED = {"sale_headers": ch.SALES, "sales_items": ch.SALES_ITEMS, "products": ch.PRODUCTS}
FIGURES = {"sales": "total_sales", "orders": "total_orders", "customers": "total_customers", "items": "total_items"}


def update_marts(spark: SparkSession, root: str, messages: DataFrame, mart_dir: str, new_root: str) -> DataFrame:
    """Apply `messages` to the tables of `root`, write them to `new_root`, and add a version of every mart.

    Days and stores are summed again only where a changed sale stands or stood; the ranked
    marts depend on all sales and are computed anew.  Returns the days whose figures
    changed, with the figures before and after.
    """
    for table, entity in CHANGED.items():
        ch.merge_changes(read_table(spark, root, table), messages, entity).write.mode("errorifexists").parquet(table_path(new_root, table))
    old, new = read_table(spark, root, "sale_headers"), read_table(spark, new_root, "sale_headers")
    classified = msg.classify(messages.where(F.col("topic") == ch.SALES.topic))
    touched = ch.keyed_changes(classified, ch.SALES).select("sale_id").distinct()
    moved = [sales.join(touched, "sale_id", "left_semi") for sales in (old, new)]

    def summed_again(name: str, summary, key: F.Column, column: str) -> tuple[DataFrame, DataFrame]:
        """The mart before and after, the latter with the groups of moved sales replaced."""
        before = read_mart(spark, mart_dir, name)
        groups = moved[0].select(key.alias("_group")).union(moved[1].select(key.alias("_group"))).distinct()
        fresh = summary(new.join(groups, key.eqNullSafe(F.col("_group")), "left_semi"))
        kept = before.join(groups, before[column].eqNullSafe(F.col("_group")), "left_anti")
        return before, _add_version(spark, mart_dir, name, kept.unionByName(fresh))

    before, after = summed_again("daily_sales_summary", marts.daily_sales_summary, F.to_date("sale_datetime"), "date")
    summed_again("store_analysis", marts.store_analysis, F.col("store_id"), "store_id")
    for name, mart in ranked_marts(new, *(read_table(spark, new_root, t) for t in ("sales_items", "products"))).items():
        _add_version(spark, mart_dir, name, mart)
    return changed_days(before, after)


def _add_version(spark: SparkSession, mart_dir: str, name: str, mart: DataFrame) -> DataFrame:
    table = VersionedTable(spark, f"{mart_dir}/{name}")
    table.write(mart, table.versions()[-1] + 1)
    return table.latest()


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row for each date whose figures differ between two daily summaries, revenue to the cent."""
    side = lambda daily, name: daily.select("date", F.struct(*[
        (F.round(c, 2) if c == "total_sales" else F.col(c)).alias(f) for f, c in FIGURES.items()]).alias(name))
    b, a = side(before, "before").alias("b"), side(after, "after").alias("a")
    joined = b.join(a, F.col("b.date").eqNullSafe(F.col("a.date")), "full_outer").where(~F.col("before").eqNullSafe(F.col("after")))
    change = F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "gone").otherwise("changed")
    return joined.select(
        F.coalesce("b.date", "a.date").alias("date"), change.alias("change"),
        *[F.col(f"{when}.{f}").alias(f"{f}_{when}") for f in FIGURES for when in ("before", "after")])


def incremental_mart_update(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change records to the stored tables and their marts; returns the days that changed."""
    out = new_run_dir(spark, "mart_update")
    refresh_marts(spark, root, f"{out}/marts")
    days = update_marts(spark, root, msg.read_messages(spark, root), f"{out}/marts", f"{out}/store")
    days.write.mode("errorifexists").parquet(f"{out}/changed_days")
    return spark.read.parquet(f"{out}/changed_days")
