"""Streams over stored tables: scoring, and baskets that stay away.  All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from tillroll.operators import changes as ch
from tillroll.sources.messages import MESSAGE_SCHEMA
from tillroll.streaming.baskets import OverdueBaskets
from tillroll.streaming.sales_state import changed_sales
from tillroll.streaming.scoring import SaleScorer
from tillroll.streaming.upserts import start


def _folder(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{name}-{uuid.uuid4().hex}"


def test_streamed_header_is_scored_with_its_stored_lines(spark):
    sales = spark.createDataFrame([(1, 77)], "sale_id long, customer_id long")
    for name, kind in ch.SALES.columns:
        if name not in sales.columns:
            sales = sales.withColumn(name, F.lit(None).cast(ch.SALES.spark_type(kind)))
    items = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (2, 1, 10)], "sale_id long, line_n long, product_id long")
    for name, kind in ch.SALES_ITEMS.columns:
        if name not in items.columns:
            items = items.withColumn(name, F.lit(None).cast(ch.SALES_ITEMS.spark_type(kind)))
    model = spark.createDataFrame([(10, 12, 0.5, 1), (11, 13, 0.4, 1)], "item long, neighbor long, sim double, rank int")
    products = spark.createDataFrame([(12, "Lamp", "Home")], "product_id long, name string, category string")
    out = _folder(spark, "scoring")
    sink = SaleScorer(spark, out, model, products, sales, items)
    assert sink.recommendations().count() == 0 and "recommendations" in sink.recommendations().columns

    def send(topic, offset, record):
        row = (b"1", json.dumps(record).encode(), topic, 0, offset, None, 0)
        spark.createDataFrame([row], MESSAGE_SCHEMA).write.mode("append").parquet(f"{out}/messages")
        messages = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{out}/messages")
        start(changed_sales(messages, ch.SALES, ch.SALES_ITEMS), sink, f"{out}/checkpoint", "update").awaitTermination()

    send("erp.sales", 0, {"sale_id": 1, "store_id": "STORE-CE"})
    first = sink.recommendations().collect()
    assert [(d["sale_id"], d["customer_id"], d["basket_products"]) for d in first] == [(1, 77, [10, 11])]
    assert [r["product_id"] for r in first[0]["recommendations"]] == [12, 13]
    send("erp.sales_items", 1, {"sale_id": 1, "line_n": 3, "product_id": 13})
    second = sink.recommendations().collect()
    assert [(d["basket_products"], [r["product_id"] for r in d["recommendations"]]) for d in second] == [([10, 11, 13], [12])]
    assert [json.loads(r["value"])["sale_id"] for r in sink.published.latest().collect()] == [1]


def test_overdue_baskets_follow_the_records_own_time(spark):
    out = _folder(spark, "overdue")
    at = lambda minute: dt.datetime(2024, 5, 1, 10, minute, tzinfo=dt.timezone.utc)
    sale = lambda n, minute, offset: (None, json.dumps({"sale_id": n}).encode(), "erp.sales", 0, offset, at(minute), 0)
    line = lambda n, minute, offset: (None, json.dumps({"sale_id": n, "line_n": 1}).encode(), "erp.sales_items", 0, offset, at(minute), 0)

    def read(*rows):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/messages")
        messages = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{out}/messages")
        overdue = OverdueBaskets(spark, f"{out}/jobs")
        overdue.start(messages).awaitTermination()
        return sorted(r.sale_id for r in overdue.result().collect())

    assert read(sale(1, 10, 0), sale(2, 10, 1), line(2, 20, 0), line(3, 0, 1), sale(3, 10, 2), sale(4, 11, 3)) == []
    # Bytes that are no record still show that time has passed; sale 4 has one more minute.
    assert read((None, b"?", "erp.sales", 0, 4, at(21), 0)) == [1]
    assert read(line(1, 30, 2), sale(1, 5, 5), line(4, 21, 3)) == [1]
    # A line that was published in time but is read late takes its sale out again.
    assert read(line(1, 14, 4), sale(5, 31, 6), sale(1, 10, 0)) == []
