"""Historical reports over the daily and store marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import ENGLISH_MONTHS, month_name

DAILY_METRICS = ["total_sales", "total_orders", "avg_order_value", "total_customers", "total_items"]


def daily_trend_period(daily: DataFrame, year: int | None = None,
                       month: int | None = None) -> DataFrame:
    """The daily series with calendar fields, optionally for one year and month."""
    out = daily.select(
        "date",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        month_name(F.month("date"), ENGLISH_MONTHS).alias("month_name"),
        F.quarter("date").cast("int").alias("quarter"),
        *DAILY_METRICS,
    )
    if year is not None:
        out = out.where(F.col("year") == year)
    if month is not None:
        out = out.where(F.col("month") == month)
    return out


def period_kpis(daily: DataFrame) -> DataFrame:
    """Headline figures of a period of the daily mart.

    The mean order value is the unweighted mean of the daily means and the
    customer figure adds up daily distinct counts, as the dashboard shows them.
    """
    return daily.agg(
        F.coalesce(F.sum("total_sales"), F.lit(0.0)).alias("total_sales"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.avg("avg_order_value").alias("mean_daily_avg_order_value"),
        F.coalesce(F.sum("total_customers"), F.lit(0)).cast("bigint").alias("sum_daily_customers"),
    )


def quarterly_sales(daily: DataFrame) -> DataFrame:
    """Revenue per quarter pooled across years, with each quarter's share."""
    q = (
        daily.where(F.col("date").isNotNull())
        .groupBy(F.quarter("date").cast("int").alias("quarter"))
        .agg(F.sum("total_sales").alias("total_sales"))
    )
    # At most four rows, so the un-partitioned window is bounded.
    total = F.sum("total_sales").over(Window.partitionBy())
    return q.select(
        "quarter",
        F.concat(F.lit("Q"), F.col("quarter").cast("string")).alias("quarter_label"),
        "total_sales",
        F.try_divide(F.col("total_sales") * 100, F.nullif(total, F.lit(0.0))).alias("share_pct"),
    ).orderBy("quarter")


def store_metric_matrix(stores: DataFrame) -> DataFrame:
    """Metric by store cells in long form: sales, orders and mean order value."""
    return stores.select(
        "store_id",
        F.inline(
            F.array(
                F.struct(F.lit("total_sales").alias("metric"),
                         F.col("total_sales").cast("double").alias("value")),
                F.struct(F.lit("total_orders").alias("metric"),
                         F.col("total_orders").cast("double").alias("value")),
                F.struct(F.lit("avg_order_value").alias("metric"),
                         F.col("avg_order_value").cast("double").alias("value")),
            )
        ),
    ).select("metric", "store_id", "value")


def top_stores(stores: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the highest revenue."""
    order = [F.desc(F.round("total_sales", 2)), F.asc_nulls_last("store_id")]
    top = stores.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "store_id", "total_sales", "total_orders", "avg_order_value",
    )


def long_form(df: DataFrame, columns: list[str], name: str = "column_name",
              value: str = "x") -> DataFrame:
    """One row per (column, value) of the given numeric columns, as doubles."""
    return df.select(
        F.inline(
            F.array(*[
                F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                for c in columns
            ])
        )
    )


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column, to 2 places."""
    columns = columns or DAILY_METRICS
    long = long_form(df, columns)
    stats = long.groupBy("column_name").agg(
        F.count("x").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max("x").alias("max"),
    )

    def r(c: F.Column) -> F.Column:
        return F.round(c, 2)

    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    return names.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).alias("count"),
        r(F.col("mean")).alias("mean"),
        r(F.when(F.col("count") >= 2, F.col("std"))).alias("std"),
        r(F.col("min")).alias("min"),
        r(F.col("_q")[0]).alias("q25"),
        r(F.col("_q")[1]).alias("q50"),
        r(F.col("_q")[2]).alias("q75"),
        r(F.col("max")).alias("max"),
    )


def filter_domains(sales: DataFrame) -> DataFrame:
    """Value lists for report filters, each numbered 1.. ascending."""
    t = F.col("sale_datetime")
    values = sales.select(
        F.inline(
            F.array(
                F.struct(F.lit("year").alias("domain"), F.year(t).cast("bigint").alias("n"),
                         F.lit(None).cast("string").alias("s")),
                F.struct(F.lit("month").alias("domain"), F.month(t).cast("bigint").alias("n"),
                         F.lit(None).cast("string").alias("s")),
                F.struct(F.lit("store_id").alias("domain"), F.lit(None).cast("bigint").alias("n"),
                         F.col("store_id").alias("s")),
                F.struct(F.lit("payment_type").alias("domain"), F.lit(None).cast("bigint").alias("n"),
                         F.col("payment_type").alias("s")),
            )
        )
    ).where(F.col("n").isNotNull() | F.col("s").isNotNull()).distinct()
    # Each domain holds few values (years, 12 months, stores, payment types).
    numbered = values.select(
        "domain",
        F.coalesce(F.col("n").cast("string"), F.col("s")).alias("value"),
        F.row_number().over(
            Window.partitionBy("domain").orderBy("n", F.col("s").cast("binary"))
        ).cast("int").alias("ordinal"),
    )
    bounds = sales.agg(
        F.min(F.to_date(t)).alias("lo"), F.max(F.to_date(t)).alias("hi")
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("min_date").alias("domain"),
                         F.date_format("lo", "yyyy-MM-dd").alias("value"),
                         F.lit(1).alias("ordinal")),
                F.struct(F.lit("max_date").alias("domain"),
                         F.date_format("hi", "yyyy-MM-dd").alias("value"),
                         F.lit(1).alias("ordinal")),
            )
        )
    ).where(F.col("value").isNotNull())
    return numbered.unionByName(bounds)
