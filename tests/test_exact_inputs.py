"""Odd records, numbers and lists that are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.functions.text import is_plain_number
from tillroll.operators.history import describe_numeric
from tillroll.operators.marts import mart_reconciliation
from tillroll.operators.recommend import percentages
from tillroll.sources.feed_csv import read_feed_csv
from tillroll.sources.messages import classify


@pytest.mark.parametrize(("text", "status"), [
    ('{"sale_id":1}', "routed"), ('{"a":1,"a":2}', "routed"), ('{"init": true}', "init"), ('{"init": "true"}', "routed"),
    ('{"sale_id":1} trailing', "rejected"), ('{"sale_id":1}{"sale_id":2}', "rejected"), ('{"sale_id":1}]', "rejected"),
    ("[1]", "rejected"), ('{"a":', "rejected"), ("", "rejected"),
])
def test_only_whole_json_objects_are_routed(spark, text, status):
    record = spark.createDataFrame([("erp.sales", text)], "topic string, text string")
    found = classify(record.select("topic", F.col("text").cast("binary").alias("value"))).first()
    assert found["status"] == status


@pytest.mark.parametrize(("text", "amount"), [
    ('{"total_amount":12345678901234.565}', "12345678901234.565"), ('{"a":1,"a":2,"total_amount":1.5}', "1.5"),
    ('{"total_amount":"1.50"}', "1.50"), ('{"total_amount":null}', None),
])
def test_amounts_keep_their_digits(spark, text, amount):
    record = spark.createDataFrame([("erp.sales", text)], "topic string, text string")
    found = classify(record.select("topic", F.col("text").cast("binary").alias("value"))).first()
    assert found["fields"]["total_amount"] == amount


def test_marts_one_cent_off_are_found_at_any_size(spark):
    sales = spark.sql("SELECT CAST('30000000000000.01' AS decimal(18,2)) AS total_amount FROM range(5)")
    mart = lambda total: spark.sql(f"SELECT CAST({total} AS double) AS total_sales, 1L AS total_orders FROM range(5)")
    found = mart_reconciliation(sales, mart("30000000000000.01"), mart("30000000000000.02")).collect()
    assert {r["check_name"]: r["ok"] for r in found} == {
        "daily_sales": True, "store_sales": False, "daily_orders": True, "store_orders": True}


def test_number_before_a_line_break_is_not_plain(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "x string").select(is_plain_number(F.col("x"))).collect()
    assert [r[0] for r in rows] == [True, False]


def test_sums_in_another_order_have_no_relevance(spark):
    recs = [(1, 1, 7, 0.1 + 0.2 + 0.3), (1, 2, 8, 0.3 + 0.2 + 0.1)]
    found = percentages(spark.createDataFrame(recs, "sale_id long, rank int, product_id long, score double")).collect()
    assert [r["relevancia_percentage"] for r in found] == [0.0, 0.0]


def test_accented_header_and_mark_survive(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes('\ufeff"id",región\n1,Córdoba\n'.encode())
    for encoding in (None, "utf-8"):
        rows, _ = read_feed_csv(spark, str(tmp_path / "feed.csv"), encoding)
        assert rows.columns == ["id", "región"] and rows.first()["región"] == "Córdoba"


def test_an_empty_table_is_described_by_empty_columns(spark):
    empty = spark.createDataFrame([], "a double, b double")
    assert sorted((r["column_name"], r["count"], r["mean"]) for r in describe_numeric(empty, ["a", "b"]).collect()) == [("a", 0, None), ("b", 0, None)]
