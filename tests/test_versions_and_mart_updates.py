"""Product history and mart updates, against a plain replay and a full refresh.  All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import compare_rows
from tillroll.operators import changes as ch
from tillroll.operators.versions import row_history
from tillroll.plans import mart_updates, publish
from tillroll.sources.messages import MESSAGE_SCHEMA, read_messages
from tillroll.sources.tables import table_path


def test_history_equals_a_replay(spark):
    rng, at = random.Random(11), lambda n: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=n)
    records = []
    for offset in range(300):
        fields = {"product_id": rng.randint(1, 12)}
        for name, values in (("name", ["a", "b", None]), ("stock", [1, "2", None]), ("category", ["c"])):
            if rng.random() < 0.4:
                fields[name] = rng.choice(values)
        records.append((rng.randint(0, 40), offset, fields))
    names = [c for c, _ in ch.PRODUCTS.value_columns]
    table = {1: {"name": "a", "stock": 1}, 99: {"name": "z"}}
    expected = {}
    for product in {f["product_id"] for *_, f in records} | set(table):
        state = table.get(product)
        versions = [(None, tuple(state.get(n) for n in names))] if state else []
        state = dict(state or {})
        own = [r for r in records if r[2]["product_id"] == product]
        for time in sorted({t for t, *_ in own}):
            for _, _, fields in sorted((r for r in own if r[0] == time), key=lambda r: r[1]):
                state |= {k: int(v) if k == "stock" and v else v for k, v in fields.items()}
            now = tuple(state.get(n) for n in names)
            if not versions or versions[-1][1] != now:
                versions.append((at(time), now))
        for i, (start, values) in enumerate(versions):
            expected[product, i + 1] = (start, versions[i + 1][0] if i + 1 < len(versions) else None, *values)

    rows = [(None, json.dumps(f).encode(), "erp.products", 0, o, at(t), 0) for t, o, f in records]
    messages = spark.createDataFrame(rows + rows[:50], MESSAGE_SCHEMA)
    start = spark.createDataFrame([(k, *(v.get(n) for n in ("name", "stock"))) for k, v in table.items()], "product_id long, name string, stock long")
    for name, kind in ch.PRODUCTS.columns:
        if name not in start.columns:
            start = start.withColumn(name, F.lit(None).cast(ch.PRODUCTS.spark_type(kind)))
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    found = {(r.product_id, r.version): (utc(r.valid_from), utc(r.valid_to), *(r[n] for n in names)) for r in row_history(start, messages, ch.PRODUCTS).collect()}
    assert found == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_updated_marts_equal_a_refresh(spark, data_dir, tmp_path, scale):
    root, messages = f"{data_dir}/{scale}", read_messages(spark, f"{data_dir}/{scale}")
    store = [str(tmp_path / name) for name in ("first", "second")]
    publish.refresh_marts(spark, root, str(tmp_path / "marts"))
    before = publish.read_mart(spark, str(tmp_path / "marts"), "daily_sales_summary")
    days = mart_updates.update_marts(spark, root, messages, str(tmp_path / "marts"), store[0])
    spark.read.parquet(table_path(root, "customers")).write.parquet(table_path(store[0], "customers"))
    publish.refresh_marts(spark, store[0], str(tmp_path / "anew"))
    for name in publish.MART_NAMES:
        a, b = (publish.read_mart(spark, str(tmp_path / d), name) for d in ("marts", "anew"))
        assert compare_rows(a.columns, a.collect(), b.columns, [tuple(r) for r in b.collect()]) == [], name
    after = {r.date: r for r in publish.read_mart(spark, str(tmp_path / "anew"), "daily_sales_summary").collect()}
    old = {r.date: r for r in before.collect()}
    figures = lambda r: r and (round(r.total_sales, 2), r.total_orders, r.total_customers, r.total_items)
    assert {r.date for r in days.collect()} == {d for d in old.keys() | after.keys() if figures(old.get(d)) != figures(after.get(d))}
    assert mart_updates.update_marts(spark, store[0], messages, str(tmp_path / "marts"), store[1]).isEmpty()
