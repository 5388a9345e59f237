"""Recommendation feed, ingest quality, keyed messages, mart refresh and exports."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.test_changes_brute_force import _classify, _records
from tillroll.plans import publish
from tillroll.streaming import jobs as streams
from tillroll.streaming.feeds import stored_feed
from tillroll.streaming.state import VersionedTable


def _feed_replay(root, n=50):
    latest, loose, seen = {}, [], set()
    for r in pq.read_table(f"{root}/erp_messages.parquet").to_pylist():
        if r["topic"] != "erp.recommendations" or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        status, _, obj = _classify(r["value"])
        if status != "routed" or not ("sale_id" in obj or "recommendations" in obj):
            continue
        sid = obj.get("sale_id")
        if isinstance(sid, bool) or not isinstance(sid, (int, str)):
            sid = None
        elif isinstance(sid, str):
            sid = int(sid) if sid.strip().lstrip("+-").isdigit() else None
        row = (r["timestamp"], r["offset"], r["partition"], sid)
        if sid is None:
            loose.append(row)
        elif sid not in latest or (row[0], row[1]) > (latest[sid][0], latest[sid][1]):
            latest[sid] = row
    rows = list(latest.values()) + loose
    rows.sort(key=lambda x: (-x[0].timestamp(), -x[1], x[2]))
    return [(p, o, s) for _, o, p, s in rows[:n]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recommendation_feed_matches_replay(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = [(r.partition, r.offset, r.sale_id) for r in streams.recommendation_feed_stream(spark, root).collect()]
    assert got == _feed_replay(root)


def test_stored_documents_stand_in_for_an_empty_topic(spark):
    created = dt.datetime(2024, 7, 1, 12)
    docs = spark.createDataFrame(
        [(1, 5, created, created, [7, 7, 8], [(7,)]), (2, None, created, None, [], []), (3, None, None, None, None, None)],
        "sale_id long, customer_id long, timestamp timestamp_ntz, created_at timestamp_ntz, basket_products array<long>, "
        "recommendations array<struct<product_id:long>>").withColumn("algo", F.lit("a"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = stored_feed(docs).select("sale_id", F.unix_seconds("arrival"), "basket_size", "recommendation_count").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    noon = int(created.replace(tzinfo=dt.timezone.utc).timestamp())
    assert sorted(map(tuple, found)) == [(1, noon, 3, 1), (2, noon, 0, 0), (3, None, 0, 0)]


KEYS = {"erp.products": [["product_id"]], "erp.customers": [["customer_id"]],
        "erp.sales": [["sale_id"], ["id"]], "erp.sales_items": [["sale_id", "line_n"]],
        "erp.recommendations": [["sale_id"], ["recommendations"]]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_quality_matches_replay(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    expected = Counter()
    for r in pq.read_table(f"{root}/erp_messages.parquet").to_pylist():
        status, _, obj = _classify(r["value"])
        if status == "routed":
            ok = any(all(obj.get(k) is not None for k in alt) for alt in KEYS.get(r["topic"], []))
            status = "processed" if ok else "failed"
        elif status == "rejected":
            status = "failed"
        expected[(r["topic"], r["partition"], status)] += 1
    got = {(r.topic, r.partition, r.status): r.messages
           for r in streams.stream_ingest_quality(spark, root).collect()}
    assert got == dict(expected)
    assert len(_records(root)) <= sum(expected.values())


def test_keyed_messages_round_trip(spark, data_dir):
    root = f"{data_dir}/odd"
    msgs = publish.entity_change_messages(spark, root).collect()
    sales = {r["sale_id"]: r for r in pq.read_table(f"{root}/sale_headers.parquet").to_pylist()}
    sent = [m for m in msgs if m.topic == "erp.sales"]
    assert len(sent) == len(sales)
    for m in sent:
        obj = json.loads(m.value)
        row = sales[int(m.key)]
        assert "ingest_seq" not in obj and set(obj) == set(row) - {"ingest_seq"}
        for c, v in obj.items():
            want = row[c]
            if isinstance(want, Decimal):
                assert v is not None and Decimal(str(v)) == want
            elif isinstance(want, dt.datetime):
                assert v == want.strftime("%Y-%m-%d %H:%M:%S")
            else:
                assert v == want
    counts = Counter(m.topic for m in msgs)
    assert counts["erp.sales_items"] == pq.ParquetFile(f"{root}/sales_items.parquet").metadata.num_rows


def test_mart_refresh_guards(spark, data_dir):
    marts_dir = f"{tempfile.mkdtemp(prefix='run-')}/marts"
    out = {r.mart: r.rows for r in publish.refresh_marts(spark, f"{data_dir}/sf0.01", marts_dir).collect()}
    assert set(out) == set(publish.MART_NAMES) and all(v > 0 for v in out.values())
    assert publish.read_mart(spark, marts_dir, "top_products").count() == 50
    empty_root = tempfile.mkdtemp(prefix="run-")
    sales = spark.read.parquet(f"{data_dir}/sf0.01/sale_headers.parquet")
    sales.limit(0).write.parquet(f"{empty_root}/sale_headers.parquet")
    with pytest.raises(RuntimeError):
        publish.refresh_marts(spark, empty_root, marts_dir)
    with pytest.raises(RuntimeError):
        publish.refresh_marts(spark, tempfile.mkdtemp(prefix="run-"), marts_dir)
    assert publish.read_mart(spark, marts_dir, "daily_sales_summary").count() == out["daily_sales_summary"]
    again = {r.mart: r.rows for r in publish.refresh_marts(spark, f"{data_dir}/sf0.01", marts_dir).collect()}
    assert again == out
    assert VersionedTable(spark, f"{marts_dir}/store_analysis").versions() == [0, 1]


def test_sales_report_export(spark, data_dir, tmp_path):
    sales = spark.read.parquet(f"{data_dir}/odd/sale_headers.parquet")
    picked = publish.select_sales(sales, "2024-01-01", "2024-12-31", "STORE-CE", None)
    paths = publish.export_sales_report(picked, str(tmp_path))
    listing = spark.read.option("header", True).csv(paths["sales"])
    assert listing.count() == picked.count() > 0
    stores = spark.read.option("header", True).csv(paths["store_summary"])
    assert "total_items" not in stores.columns and stores.count() == 1
    days = spark.read.option("header", True).csv(paths["sales_by_day"])
    assert all("2024-01-01" <= r.date <= "2024-12-31" for r in days.collect())


def test_per_batch_ingest_counts(spark):
    updates = spark.createDataFrame(
        [(0, "erp.sales", 0, "processed", 5), (1, "erp.sales", 0, "processed", 9),
         (1, "erp.sales", 0, "failed", 2), (3, "erp.sales", 0, "processed", 10)],
        "batch_id int, topic string, partition int, status string, messages bigint")
    got = {(r.batch_id, r.status): r.messages for r in streams.per_batch_counts(updates).collect()}
    assert got == {(0, "processed"): 5, (1, "processed"): 4, (1, "failed"): 2, (3, "processed"): 1}
