"""Days on which a store's revenue departs sharply from what it took before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_revenue(sales: DataFrame) -> DataFrame:
    """(store_id, date, revenue) of every store and calendar date from its first sale to the latest sale of any store.

    Days without sales are there, with revenue 0.  The sales are summed per store and
    date first, so the calendar is laid over a table of stores and dates.
    """
    sold = (
        sales.where(F.col("store_id").isNotNull() & F.col("sale_datetime").isNotNull())
        .groupBy("store_id", F.to_date("sale_datetime").alias("date"))
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue"))
    )
    calendar = sold.groupBy("store_id").agg(F.min("date").alias("first")).select(
        "store_id", F.explode(F.sequence("first", sold.agg(F.max("date")).scalar())).alias("date"))
    return calendar.join(sold, ["store_id", "date"], "left").fillna(0, "revenue")


def revenue_alerts(sales: DataFrame, window: int = 28, threshold: float = 3.0) -> DataFrame:
    """Store days whose revenue lies more than `threshold` standard deviations off the mean of the `window` days before.

    Days with fewer days before them are not judged, nor are days after equal revenues,
    where any change at all would count as sharp.
    """
    before = Window.partitionBy("store_id").orderBy("date").rowsBetween(-window, -1)
    revenue = F.col("revenue").cast("double")
    judged = daily_revenue(sales).select(
        "store_id", "date", revenue.alias("revenue"),
        F.avg(revenue).over(before).alias("baseline_mean"), F.stddev_samp(revenue).over(before).alias("baseline_sd"),
        (F.count("*").over(before) == window).alias("_full"),
        (F.min("revenue").over(before) < F.max("revenue").over(before)).alias("_varied"),
    )
    off = F.col("revenue") - F.col("baseline_mean")
    return judged.where(F.col("_full") & F.col("_varied") & (F.abs(off) > threshold * F.col("baseline_sd"))).select(
        "store_id", "date", "revenue", "baseline_mean", "baseline_sd",
        F.when(off > 0, "high").otherwise("low").alias("direction"),
    )
