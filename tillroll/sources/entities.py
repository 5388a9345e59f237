"""Entity rows as text exports and as keyed JSON change messages.

`type_entity_columns` types an exported table by column name, leniently, the way
rows are prepared before they are published.  `to_keyed_messages` turns the store
tables into keyed change records, one topic per entity, and `publish_messages`
writes them to Kafka or to JSON files of the same shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import strip_white

# Whole-number and floating columns of each exported table; the rest are text.
INTEGER_COLUMNS = {
    "sale_headers": ["sale_id", "customer_id", "items_count"],
    "products": ["product_id", "stock", "active"],
    "customers": ["customer_id", "age"],
    "sales_items": ["sale_id", "line_n", "product_id"],
}
FLOAT_COLUMNS = {
    "sale_headers": ["gross_amount", "discount_header", "tax", "total_amount"],
    "products": ["unit_price", "unit_cost"],
    "customers": [],
    "sales_items": ["quantity", "unit_price", "gross_amount", "line_discount", "net_amount"],
}

# Topic and message key column of each store table.
TOPICS = {
    "products": ("erp.products", "product_id"),
    "customers": ("erp.customers", "customer_id"),
    "sale_headers": ("erp.sales", "sale_id"),
    "sales_items": ("erp.sales_items", "sale_id"),
}


def read_entity_csv(spark: SparkSession, path: str) -> DataFrame:
    """An exported table with header, every value as text; empty fields are null."""
    return (spark.read.option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path))


def _number(c: Column) -> Column:
    return F.coalesce(c.try_cast("decimal(38,10)"), c.try_cast("double").try_cast("decimal(38,10)"))


def lenient_integer(c: Column) -> Column:
    """null for an empty value, the number truncated toward zero, 0 when unreadable."""
    n = strip_white(c)
    whole = F.coalesce(_number(n).try_cast("bigint"), n.try_cast("double").try_cast("bigint"))
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(whole, F.lit(0).cast("bigint")))


def lenient_float(c: Column) -> Column:
    """null for an empty value, the number as a double, 0.0 when unreadable."""
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("double")).otherwise(
        F.coalesce(strip_white(c).try_cast("double"), F.lit(0.0)))


def type_entity_columns(df: DataFrame, table: str) -> DataFrame:
    """Type a text export by column name: integers and floats leniently, text stripped."""
    ints, floats = set(INTEGER_COLUMNS[table]), set(FLOAT_COLUMNS[table])
    out = []
    for name in df.columns:
        c = F.col(name).cast("string")
        if name in ints:
            out.append(lenient_integer(c).alias(name))
        elif name in floats:
            out.append(lenient_float(c).alias(name))
        else:
            out.append(F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))
                       .otherwise(strip_white(c)).alias(name))
    return df.select(out)


JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def to_keyed_messages(tables: dict[str, DataFrame]) -> DataFrame:
    """(topic, key, value) change records, one per row of each store table.

    value is a JSON object with one field per column (nulls written as null,
    the insertion sequence left out); key is the entity id as decimal text.
    """
    out = None
    for name, df in tables.items():
        topic, key = TOPICS[name]
        cols = [c for c in df.columns if c != "ingest_seq"]
        msgs = df.select(
            F.lit(topic).alias("topic"),
            F.col(key).cast("string").alias("key"),
            F.to_json(F.struct(*cols), JSON_OPTIONS).alias("value"),
        )
        out = msgs if out is None else out.unionByName(msgs)
    return out


def publish_messages(messages: DataFrame, bootstrap_servers: str | None = None,
                     path: str | None = None) -> None:
    """Send the records to Kafka, or write them as JSON files of the same shape."""
    if bootstrap_servers:
        (messages.selectExpr("topic", "CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())
    elif path:
        messages.write.mode("errorifexists").partitionBy("topic").json(path)
    else:
        raise ValueError("give bootstrap_servers or path")
