"""Publishing, export and mart refresh jobs."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import live, marts
from tillroll.plans.reports import require_sales
from tillroll.session import new_run_dir, work_root
from tillroll.sources.entities import publish_messages, to_keyed_messages
from tillroll.sources.tables import read_table
from tillroll.streaming.state import VersionedTable


def entity_change_messages(spark: SparkSession, root: str) -> DataFrame:
    """The store tables as keyed JSON change records, written as JSON files per topic."""
    tables = {n: read_table(spark, root, n)
              for n in ("products", "customers", "sale_headers", "sales_items")}
    path = new_run_dir(spark, "messages")
    publish_messages(to_keyed_messages(tables), path=path)
    return spark.read.schema("key string, value string, topic string").json(path).select(
        "topic", "key", "value")


def select_sales(sales: DataFrame, start: dt.date | str | None = None,
                 end: dt.date | str | None = None, store_id: str | None = None,
                 payment_type: str | None = None) -> DataFrame:
    """Sales whose date lies in [start, end] and whose store and payment match."""
    d = F.to_date("sale_datetime")
    out = sales
    if start is not None:
        out = out.where(d >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(d <= F.lit(end).cast("date"))
    if store_id is not None:
        out = out.where(F.col("store_id") == F.lit(store_id))
    if payment_type is not None:
        out = out.where(F.col("payment_type") == F.lit(payment_type))
    return out


def export_sales_report(sales: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the selected sales and their daily, store and payment reports as CSV."""
    listing = sales.select("sale_id", "sale_datetime", "store_id", "payment_type",
                           "total_amount", "items_count")
    shaped = live.recent_sales(sales, None)
    reports = {
        "sales": listing,
        "sales_by_day": live.sales_by_day(shaped),
        "store_summary": live.store_summary(shaped).drop("total_items"),
        "payment_summary": live.payment_summary(shaped),
    }
    paths = {}
    for name, df in reports.items():
        paths[name] = f"{out_dir}/{name}"
        (df.write.mode("errorifexists").option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(paths[name]))
    return paths


def sales_report_export(spark: SparkSession, root: str, start: str | None = None,
                        end: str | None = None, store_id: str | None = None,
                        payment_type: str | None = None) -> DataFrame:
    """Export the selected sales and their reports; returns the selection."""
    selected = select_sales(read_table(spark, root, "sale_headers"), start, end, store_id,
                            payment_type)
    export_sales_report(selected, new_run_dir(spark, "sales_report"))
    return selected.select("sale_id", "sale_datetime", "store_id", "payment_type",
                           "total_amount", "items_count")


MART_NAMES = ["daily_sales_summary", "store_analysis", "top_products", "customer_analysis",
              "category_analysis"]


def read_mart(spark: SparkSession, mart_dir: str, name: str) -> DataFrame | None:
    """The current version of a stored mart, or None before its first refresh."""
    return VersionedTable(spark, f"{mart_dir}/{name}").latest()


def ranked_marts(sales: DataFrame, items: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    return {
        "top_products": marts.top_products(items, sales),
        "customer_analysis": marts.customer_analysis(sales),
        "category_analysis": marts.category_analysis(items, sales, products),
    }


def refresh_marts(spark: SparkSession, root: str, mart_dir: str) -> DataFrame:
    """Recompute the five marts and replace each stored one when its result is non-empty.

    Fails before writing anything when sale_headers is missing or empty.  Each
    mart is a sequence of versions; a refresh with rows adds the next version,
    which readers then take as current, and an empty result adds none, so the
    previous mart stays in place.  Nothing is deleted, and a failed refresh never
    leaves a half-written current mart.  The audit counts of each run are kept
    beside the marts.
    """
    sales = require_sales(spark, root)
    items = read_table(spark, root, "sales_items")
    products = read_table(spark, root, "products")
    results = {
        "daily_sales_summary": marts.daily_sales_summary(sales),
        "store_analysis": marts.store_analysis(sales),
    } | ranked_marts(sales, items, products)
    stage = new_run_dir(spark, "mart_stage")
    counts = []
    for name, df in results.items():
        df.write.mode("errorifexists").parquet(f"{stage}/{name}")
        staged = spark.read.parquet(f"{stage}/{name}")
        rows = staged.count()
        if rows > 0:
            table = VersionedTable(spark, f"{mart_dir}/{name}")
            known = table.versions()
            table.write(staged, (known[-1] + 1) if known else 0)
        counts.append((name, rows))
    audit = marts.table_audit(sales, items, products, read_table(spark, root, "customers"))
    audit.withColumn("refreshed_at", F.current_timestamp()).write.mode("append").parquet(
        f"{mart_dir}/_audit")
    return spark.createDataFrame(counts, "mart string, rows bigint")


def mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the marts kept for this data root; each root has a folder of its own."""
    own = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return refresh_marts(spark, root, f"{work_root(spark)}/marts/{own}")
