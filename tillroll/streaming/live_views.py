"""Running figures of the streamed sales, each sale counted once in its latest state.

A changed sale is taken out of the sums it stood in and added to those it belongs to now.
So a batch reads the sales it changed and the view it updates, which has a row for each
store, hour or day, and never the sales themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.calendar import weekday_name
from tillroll.operators import changes as ch
from tillroll.streaming.sales_state import HEADER, changed_sales, typed
from tillroll.streaming.state import VersionedTable
from tillroll.streaming.upserts import start

SUMS = {"s_total": "decimal(38,2)", "n_total": "bigint", "n": "bigint", "s_items": "bigint"}


def hour_start(t: Column) -> Column:
    """Start of the hour of a zone-less time, built from its parts (no time zone involved)."""
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


# What each view sums by; sales without one of the values in the second list are left out.
VIEWS = {
    "stores": ({"store_id": F.col}, ["store_id"]),
    "hours": ({"window_start": lambda _: hour_start(F.col("sale_datetime")), "store_id": F.col}, ["sale_datetime", "store_id"]),
    "days": ({"date": lambda _: F.to_date("sale_datetime"), "payment_type": F.col}, []),
}


def moved_sales(changed: DataFrame) -> DataFrame:
    """The header of every changed sale as it was, with sign -1, and as it is, with sign 1."""
    states = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(c)[HEADER].alias("header")) for c, sign in (("before", -1), ("after", 1))])
    return changed.select(F.inline(states)).where(F.col("header").isNotNull()).select("sign", *typed(F.col("header"), ch.SALES))


def signed_sums(moved: DataFrame, view: str) -> DataFrame:
    keys, needed = VIEWS[view]
    for column in needed:
        moved = moved.where(F.col(column).isNotNull())
    sign = F.col("sign")
    values = {
        "s_total": F.sum(F.col("total_amount") * sign), "n_total": F.sum(F.when(F.col("total_amount").isNotNull(), sign)),
        "n": F.sum(sign), "s_items": F.sum(F.col("items_count") * sign),
    }
    return moved.groupBy(*[make(name).alias(name) for name, make in keys.items()]).agg(
        *[F.coalesce(v, F.lit(0)).cast(SUMS[name]).alias(name) for name, v in values.items()])


class LiveSales:
    """Views by name (see VIEWS), kept under `out_dir`; a view's latest version holds its current sums."""

    def __init__(self, spark: SparkSession, out_dir: str, *views: str):
        self.spark, self.out_dir = spark, out_dir.rstrip("/")
        self.views = {view: VersionedTable(spark, f"{self.out_dir}/{view}") for view in views}

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        return start(changed_sales(messages, ch.SALES), self.update, f"{self.out_dir}/checkpoint", "update", every)

    def update(self, changed: DataFrame, batch_id: int) -> None:
        moved = moved_sales(changed).persist()
        try:
            for view, table in self.views.items():
                sums, known = signed_sums(moved, view), table.read_before(batch_id)
                if known is not None:
                    sums = known.unionByName(sums).groupBy(*VIEWS[view][0]).agg(*[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()])
                table.write(sums.where("n <> 0"), batch_id)
        finally:
            moved.unpersist()

    def sums(self, view: str) -> DataFrame:
        """The view's sums; empty before the first batch."""
        found = self.views[view].latest()
        if found is not None:
            return found
        types = {"window_start": "timestamp_ntz", "date": "date"}
        return self.spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in ({k: types.get(k, "string") for k in VIEWS[view][0]} | SUMS).items()))


def store_metrics(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", *_figures(), F.col("s_items").alias("items_total"))


def hourly_store_sales(hours: DataFrame) -> DataFrame:
    return hours.select("window_start", "store_id", F.col("s_total").cast("double").alias("sales_total"), F.col("n").alias("sales_count"))


def sales_breakdown(days: DataFrame) -> DataFrame:
    """Sales by day, by weekday and by payment type, as (view_name, bucket, ...) rows.

    Days count every sale, the other two those with an amount.  A sale without a time or
    payment type is left out of that view alone.
    """
    buckets = {"day": F.col("date").cast("string"), "weekday": weekday_name(F.col("date")), "payment": F.col("payment_type")}
    rows = F.array(*[F.struct(F.lit(name).alias("view_name"), value.alias("bucket")) for name, value in buckets.items()])
    summed = days.select(*SUMS, F.inline(rows)).where("bucket IS NOT NULL").groupBy("view_name", "bucket").agg(
        *[F.sum(c).alias(c) for c in SUMS])
    counted = F.when(F.col("view_name") == "day", F.col("n")).otherwise(F.col("n_total"))
    return summed.select("view_name", "bucket", *_figures(counted))


def _figures(counted: Column | None = None) -> list[Column]:
    total = F.col("s_total").cast("double")
    return [total.alias("sales_total"), (F.col("n") if counted is None else counted).alias("sales_count"),
            F.try_divide(total, F.col("n_total")).alias("avg_order_value")]
