"""Batch jobs over the stored change records: routing, field-wise merges, sale events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import changes as ch
from tillroll.operators.versions import row_history
from tillroll.session import new_run_dir
from tillroll.sources import messages as msg
from tillroll.sources.tables import read_table


def decode_and_route_messages(spark: SparkSession, root: str) -> DataFrame:
    """Status of every distinct record; rejected records are written with their bytes."""
    records = msg.distinct_records(msg.read_messages(spark, root))
    classified = msg.classify(records)
    msg.rejected(classified).write.mode("errorifexists").parquet(new_run_dir(spark, "rejects"))
    return classified.select("topic", "partition", "offset", "entity", "status", "reason")


def _merge(spark: SparkSession, root: str, table: str, entity: ch.Entity) -> DataFrame:
    merged = ch.merge_changes(read_table(spark, root, table), msg.read_messages(spark, root),
                              entity)
    path = new_run_dir(spark, f"current_{table}")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def merge_product_changes(spark: SparkSession, root: str) -> DataFrame:
    return _merge(spark, root, "products", ch.PRODUCTS)


def merge_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    return _merge(spark, root, "customers", ch.CUSTOMERS)


def merge_sale_line_changes(spark: SparkSession, root: str) -> DataFrame:
    return _merge(spark, root, "sales_items", ch.SALES_ITEMS)


def valid_sale_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid sale records; the count of invalid sale records is written beside them."""
    messages = msg.read_messages(spark, root)
    path = new_run_dir(spark, "sale_events")
    ch.valid_sale_events(messages).write.mode("errorifexists").parquet(f"{path}/events")
    events = spark.read.parquet(f"{path}/events")
    sale_records = msg.distinct_records(messages.where(F.col("topic") == ch.SALES.topic))
    invalid = sale_records.join(events.select("partition", "offset"), ["partition", "offset"],
                                "left_anti")
    invalid.agg(F.count(F.lit(1)).alias("invalid_sale_records")).write.mode("errorifexists").parquet(
        f"{path}/invalid_count")
    return events


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each product with its period of validity, written under the work folder."""
    path = new_run_dir(spark, "product_history")
    row_history(read_table(spark, root, "products"), msg.read_messages(spark, root), ch.PRODUCTS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
