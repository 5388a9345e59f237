"""Mart, historical, live and profiling report jobs over the store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import alerts, demand, history, integrity, live, marts, profile
from tillroll.session import materialize, new_run_dir
from tillroll.sources.tables import read_table, table_exists


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_headers")


def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.daily_sales_summary(_sales(spark, root))


def store_analysis(spark: SparkSession, root: str) -> DataFrame:
    return marts.store_analysis(_sales(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return marts.top_products(read_table(spark, root, "sales_items"), _sales(spark, root))


def customer_analysis(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_analysis(_sales(spark, root))


def category_analysis(spark: SparkSession, root: str) -> DataFrame:
    return marts.category_analysis(
        read_table(spark, root, "sales_items"), _sales(spark, root),
        read_table(spark, root, "products"),
    )


def monthly_sales_by_store(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    return marts.monthly_sales_by_store(_sales(spark, root), year)


def require_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales table, failing when it is missing or empty."""
    if not table_exists(spark, root, "sale_headers"):
        raise RuntimeError("sale_headers is missing")
    sales = _sales(spark, root)
    if sales.isEmpty():
        raise RuntimeError("sale_headers is empty")
    return sales


def table_audit(spark: SparkSession, root: str) -> DataFrame:
    sales = require_sales(spark, root)
    return marts.table_audit(
        sales, read_table(spark, root, "sales_items"), read_table(spark, root, "products"),
        read_table(spark, root, "customers"),
    )


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    sales = _sales(spark, root)
    return marts.mart_reconciliation(
        sales, marts.daily_sales_summary(sales), marts.store_analysis(sales)
    )


def daily_trend_period(spark: SparkSession, root: str, year: int | None = None,
                       month: int | None = None) -> DataFrame:
    return history.daily_trend_period(daily_sales_summary(spark, root), year, month)


def period_kpis(spark: SparkSession, root: str) -> DataFrame:
    return history.period_kpis(daily_sales_summary(spark, root))


def quarterly_sales(spark: SparkSession, root: str) -> DataFrame:
    return history.quarterly_sales(daily_sales_summary(spark, root))


def store_metric_matrix(spark: SparkSession, root: str) -> DataFrame:
    return history.store_metric_matrix(store_analysis(spark, root))


def top_stores(spark: SparkSession, root: str) -> DataFrame:
    return history.top_stores(store_analysis(spark, root))


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return history.describe_numeric(daily_sales_summary(spark, root))


def filter_domains(spark: SparkSession, root: str) -> DataFrame:
    return history.filter_domains(_sales(spark, root))


def recent_sales(spark: SparkSession, root: str, n: int | None = 5000) -> DataFrame:
    return live.recent_sales(_sales(spark, root), n)


def filter_sales(spark: SparkSession, root: str, start: str | None = "2024-01-01",
                 end: str | None = "2025-12-31", store_id: str | None = "STORE-CE",
                 payment_type: str | None = "Tarjeta") -> DataFrame:
    return live.filter_sales(recent_sales(spark, root), start, end, store_id, payment_type)


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    return live.sales_kpis(recent_sales(spark, root))


def sales_by_day(spark: SparkSession, root: str) -> DataFrame:
    return live.sales_by_day(recent_sales(spark, root))


def sales_by_hour_store(spark: SparkSession, root: str) -> DataFrame:
    return live.sales_by_hour_store(recent_sales(spark, root))


def hour_store_grid(spark: SparkSession, root: str) -> DataFrame:
    return live.hour_store_grid(recent_sales(spark, root))


def store_summary(spark: SparkSession, root: str) -> DataFrame:
    return live.store_summary(recent_sales(spark, root))


def payment_summary(spark: SparkSession, root: str) -> DataFrame:
    return live.payment_summary(recent_sales(spark, root))


def weekday_summary(spark: SparkSession, root: str) -> DataFrame:
    return live.weekday_summary(recent_sales(spark, root))


def latest_sales(spark: SparkSession, root: str) -> DataFrame:
    return live.latest_sales(recent_sales(spark, root))


def column_statistics(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_statistics(recent_sales(spark, root), live.NUMERIC_COLUMNS)


def completeness_report(spark: SparkSession, root: str) -> DataFrame:
    return profile.completeness(recent_sales(spark, root), live.RECENT_COLUMNS,
                                live.NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profile.correlation_matrix(recent_sales(spark, root), live.NUMERIC_COLUMNS)


def daily_distinct_customers_approx(spark: SparkSession, root: str,
                                    rsd: float = 0.01) -> DataFrame:
    """Distinct customers per day by HyperLogLog++ sketches, mergeable map-side."""
    sales = _sales(spark, root)
    return (
        sales.where(F.col("sale_datetime").isNotNull())
        .groupBy(F.to_date("sale_datetime").alias("date"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_estimate"))
        .orderBy("date")
    )


def store_sales_quantiles_approx(spark: SparkSession, root: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per store from quantile sketches."""
    sales = _sales(spark, root)
    q = F.percentile_approx(
        F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        sales.where(F.col("store_id").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy("store_id")
        .agg(q.alias("q"))
        .select("store_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def store_performance_alerts(spark: SparkSession, root: str, window: int = 28, threshold: float = 3.0) -> DataFrame:
    """Store days with revenue far off the four weeks before, days without sales included."""
    return alerts.revenue_alerts(_sales(spark, root), window, threshold)


def store_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every check that a sale's header, lines, customer or products fail."""
    return integrity.integrity_faults(*(read_table(spark, root, t) for t in ("sale_headers", "sales_items", "customers", "products")))


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    """What to order of each active product for the next four weeks.

    The forecast's error on the last four weeks is written under the run folder, beside
    that of repeating the four weeks before.
    """
    active = read_table(spark, root, "products").where("active = 1").select("product_id", "supplier_code", "stock")
    units = materialize(demand.units_by_period(active, _sales(spark, root), read_table(spark, root, "sales_items")))
    weights = demand.fit(units)
    demand.forecast_error(units, weights).write.mode("errorifexists").parquet(new_run_dir(spark, "forecast_error"))
    return demand.replenishment(units, weights)
