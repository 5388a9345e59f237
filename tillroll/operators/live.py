"""Recent-sales reports: the newest sales by insertion order and their summaries.

`recent_sales` takes the n most recently inserted sales (a top-n by ingest_seq,
which Spark runs as a per-task top-n followed by one small merge).  The other
reports summarise that bounded set; null groups are left out, as the live
dashboard does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import weekday_name, weekday_number

RECENT_COLUMNS = [
    "sale_id", "sale_datetime", "customer_id", "store_id", "payment_type", "items_count",
    "total_amount", "date", "hour", "weekday", "month", "year",
]
NUMERIC_COLUMNS = ["sale_id", "customer_id", "items_count", "total_amount", "hour", "month", "year"]


def recent_sales(sales: DataFrame, n: int | None = 5000) -> DataFrame:
    """The n sales with the highest ingest_seq (all when n is None), with calendar fields."""
    picked = sales.orderBy(F.desc("ingest_seq")).limit(n) if n is not None else sales
    t = F.col("sale_datetime")
    return picked.select(
        "sale_id", "sale_datetime", "customer_id", "store_id", "payment_type", "items_count",
        F.col("total_amount").cast("double").alias("total_amount"),
        F.to_date(t).alias("date"),
        F.hour(t).cast("int").alias("hour"),
        weekday_name(F.to_date(t)).alias("weekday"),
        F.month(t).cast("int").alias("month"),
        F.year(t).cast("int").alias("year"),
    )


def filter_sales(recent: DataFrame, start: dt.date | str | None = None,
                 end: dt.date | str | None = None, store_id: str | None = None,
                 payment_type: str | None = None) -> DataFrame:
    """Rows whose date is in [start, end] and whose store and payment equal the given values."""
    out = recent
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end).cast("date"))
    if store_id is not None:
        out = out.where(F.col("store_id") == F.lit(store_id))
    if payment_type is not None:
        out = out.where(F.col("payment_type") == F.lit(payment_type))
    return out


def sales_kpis(recent: DataFrame) -> DataFrame:
    return recent.agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_sales"),
        F.count(F.lit(1)).alias("sales_count"),
        F.avg("total_amount").alias("avg_order_value"),
        F.coalesce(F.sum("items_count"), F.lit(0)).cast("bigint").alias("total_items"),
    )


def sales_by_day(recent: DataFrame) -> DataFrame:
    return (
        recent.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_sales"),
            F.count(F.lit(1)).alias("sales_count"),
        )
        .orderBy("date")
    )


def sales_by_hour_store(recent: DataFrame) -> DataFrame:
    return (
        recent.where(F.col("hour").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("hour", "store_id")
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_sales"))
        .orderBy("hour", "store_id")
    )


def hour_store_grid(recent: DataFrame) -> DataFrame:
    """Every (hour present, store present) cell with its revenue, 0 for empty cells.

    Each store row is expanded over the 24 hours of the day and then restricted
    to the hours present, so the grid needs no cross join.
    """
    rows = recent.where(F.col("hour").isNotNull() & F.col("store_id").isNotNull())
    cells = rows.groupBy("hour", "store_id").agg(F.sum("total_amount").alias("s"))
    hours = rows.select("hour").distinct()
    stores = rows.select("store_id").distinct()
    grid = stores.select("store_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return (
        grid.join(hours, "hour", "left_semi")
        .join(cells, ["hour", "store_id"], "left")
        .select(
            F.col("hour").cast("int"),
            "store_id",
            F.round(F.coalesce(F.col("s"), F.lit(0.0)), 2).alias("total_sales"),
        )
        .orderBy("hour", "store_id")
    )


def _value_summary(recent: DataFrame, key: str) -> DataFrame:
    return recent.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_sales"),
        F.count("total_amount").alias("sales_count"),
        F.avg("total_amount").alias("avg_order_value"),
    )


def store_summary(recent: DataFrame) -> DataFrame:
    """Per store: revenue, sales with an amount, mean, items and share of revenue."""
    per = recent.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_sales"),
        F.count("total_amount").alias("sales_count"),
        F.avg("total_amount").alias("avg_order_value"),
        F.coalesce(F.sum("items_count"), F.lit(0)).cast("bigint").alias("total_items"),
    )
    # One row per store, so the share's total is a window over a bounded set.
    total = F.sum("total_sales").over(Window.partitionBy())
    return per.withColumn(
        "share_pct", F.try_divide(F.col("total_sales") * 100, F.nullif(total, F.lit(0.0)))
    ).orderBy(F.desc("total_sales"))


def payment_summary(recent: DataFrame) -> DataFrame:
    per = _value_summary(recent, "payment_type")
    return per.select(
        "payment_type",
        F.round("total_sales", 2).alias("total_sales"),
        "sales_count",
        F.round("avg_order_value", 2).alias("avg_order_value"),
    ).orderBy(F.desc("total_sales"))


def weekday_summary(recent: DataFrame) -> DataFrame:
    dated = recent.where(F.col("date").isNotNull())
    return (
        dated.groupBy(F.col("weekday"), weekday_number(F.col("date")).alias("weekday_number"))
        .agg(
            F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_sales"),
            F.count("total_amount").alias("sales_count"),
            F.avg("total_amount").alias("avg_order_value"),
        )
        .orderBy("weekday_number")
    )


def latest_sales(recent: DataFrame, n: int = 100) -> DataFrame:
    """The n newest rows by sale time, for a detail table."""
    order = [F.desc_nulls_last("sale_datetime"), F.desc("sale_id")]
    top = recent.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "sale_id", "sale_datetime", "store_id", "payment_type", "total_amount", "items_count",
    )
