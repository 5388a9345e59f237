"""Change records: classification, field-wise merges, and streams equal to batch.

The records below are made up for the test: start markers, broken JSON, bytes
that are not UTF-8, partial updates, explicit nulls and replays.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import uuid

from pyspark.sql import functions as F

from tillroll.operators import changes as ch
from tillroll.sources import messages as msg
from tillroll.streaming import live_views
from tillroll.streaming.upserts import StoreStream

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _rec(topic, partition, offset, value, key=None):
    if isinstance(value, dict):
        value = json.dumps(value).encode()
    elif isinstance(value, str):
        value = value.encode()
    return (key.encode() if key else None, value, topic, partition, offset,
            T0 + dt.timedelta(minutes=offset), 0)


def _messages(spark, rows):
    return spark.createDataFrame(rows, msg.MESSAGE_SCHEMA)


SALES_RECORDS = [
    _rec("erp.sales", 0, 0, {"init": True}),
    _rec("erp.sales", 0, 1, {"sale_id": 10, "sale_datetime": "2024-05-01 10:00:00", "store_id": "STORE-CE",
                             "total_amount": 12.345, "items_count": "3", "payment_type": "QR"}),
    _rec("erp.sales", 0, 2, {"sale_id": 10, "store_id": "STORE-NO"}),
    _rec("erp.sales", 0, 3, {"sale_id": 10, "payment_type": None}),
    _rec("erp.sales", 0, 2, {"sale_id": 10, "store_id": "STORE-NO"}),
    _rec("erp.sales", 1, 0, {"sale_id": 0, "total_amount": 5, "sale_datetime": "2024-05-01 11:30:00",
                             "store_id": "STORE-NO", "items_count": 1}),
    _rec("erp.sales", 1, 1, {"id": 11, "fecha_venta": "2024-05-02 09:00:00"}),
    _rec("erp.sales", 1, 2, '{"sale_id": 12, "total_amount": '),
    _rec("erp.sales", 1, 3, "[1, 2]"),
    _rec("erp.sales", 1, 4, None),
    _rec("erp.sales", 1, 5, b"\xff\xfe{}"),
    _rec("erp.sales", 1, 6, {"sale_id": 13, "sale_datetime": "2024-13-45 10:00:00", "total_amount": "x"}),
]


def test_classification(spark):
    out = {(r.partition, r.offset): (r.status, r.reason)
           for r in msg.decode_and_route(_messages(spark, SALES_RECORDS)).collect()}
    assert out[(0, 0)] == ("init", None)
    assert out[(0, 1)] == ("routed", None)
    assert out[(1, 2)] == ("rejected", "bad_json")
    assert out[(1, 3)] == ("rejected", "not_object")
    assert out[(1, 4)] == ("rejected", "null_value")
    assert out[(1, 5)] == ("rejected", "not_utf8")
    assert len(out) == len(SALES_RECORDS) - 1


def test_only_strict_json_is_routed(spark):
    texts = {"{'sale_id': 1}": "bad_json", '{"store_id": "a\nb"}': "bad_json", '{"a": {\'b\': 1}}': "bad_json", '{"sale_id": 1} x': "bad_json",
             '{"sale_id": 1, "sale_id": 2}': None, ' {"a": "it\'s"} ': None, "3": "not_object", '"{}"': "not_object", "": "bad_json"}
    rows = [_rec("erp.sales", 0, i, text) for i, text in enumerate(texts)]
    found = {r.offset: r.reason for r in msg.decode_and_route(_messages(spark, rows)).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_sale_ids_are_whole_numbers(spark):
    ids = {"12": 12, "12.0": 12, '"12"': 12, "1.2e1": 12, "0": 0, "-3": -3, "12.0000001": None, "12.000000000000000000001": None,
           '"x"': None, "null": None, "1e-1": None, "99999999999999999999": None}
    rows = [_rec("erp.sales", 0, i, f'{{"sale_id": {text}}}') for i, text in enumerate(ids)]
    found = {r.offset: r.sale_id for r in ch.valid_sale_events(_messages(spark, rows)).collect()}
    assert found == {i: n for i, n in enumerate(ids.values()) if n is not None}


def test_field_wise_sale_merge(spark):
    start = spark.createDataFrame(
        [(10, None, 5, "STORE-SO", "Efectivo", 2, None, None, None, None),
         (99, None, 7, "STORE-EA", "QR", 1, None, None, None, None)],
        "sale_id bigint, sale_datetime timestamp_ntz, customer_id bigint, store_id string, payment_type string, "
        "items_count bigint, gross_amount decimal(18,2), discount_header decimal(18,2), tax decimal(18,2), "
        "total_amount decimal(18,2)")
    got = {r.sale_id: r for r in ch.merge_changes(start, _messages(spark, SALES_RECORDS), ch.SALES).collect()}
    s10 = got[10]
    assert s10.store_id == "STORE-NO"            # the highest offset carrying the field wins
    assert s10.payment_type is None              # an explicit null overwrites
    assert s10.customer_id == 5                  # a field no record carries keeps its value
    assert s10.items_count == 3                  # a numeric string becomes a number
    assert float(s10.total_amount) == 12.35      # money rounds half-up to cents
    assert s10.sale_datetime == dt.datetime(2024, 5, 1, 10)
    assert got[99].store_id == "STORE-EA"        # nothing is deleted
    assert got[0].store_id == "STORE-NO"         # sale id 0 is a valid key
    assert 11 not in got                         # the legacy id field is not the key here
    assert got[13].sale_datetime is None and got[13].total_amount is None
    assert set(got) == {0, 10, 13, 99}


def test_replay_changes_nothing(spark):
    once = ch.merge_changes(None, _messages(spark, SALES_RECORDS), ch.SALES)
    twice = ch.merge_changes(None, _messages(spark, SALES_RECORDS + SALES_RECORDS), ch.SALES)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_valid_sale_events(spark):
    ev = {r.offset if r.partition == 0 else 100 + r.offset: r
          for r in ch.valid_sale_events(_messages(spark, SALES_RECORDS)).collect()}
    assert ev[101].sale_id == 11 and ev[101].sale_time == dt.datetime(2024, 5, 2, 9)
    assert ev[100].sale_id == 0
    assert 102 not in ev and 103 not in ev and 0 not in ev


def _write_chunks(df, folder: str, chunks: int, which: list[int]) -> None:
    parts = df.withColumn("_c", F.pmod(F.col("offset"), F.lit(chunks)))
    for c in which:
        parts.where(F.col("_c") == c).drop("_c").coalesce(1).write.parquet(f"{folder}/chunk-{c}")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_with_restart(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    messages = msg.read_messages(spark, root)
    folder = f"{tempfile.mkdtemp(prefix='run-')}/messages"
    _write_chunks(messages, folder, 4, [0, 1])
    out = f"{spark.conf.get('spark.checkpoint.dir')}/stream-{uuid.uuid4().hex}"
    stream = (spark.readStream.schema(msg.MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(folder))

    def run():
        store, live = StoreStream(spark, f"{out}/store"), live_views.LiveSales(spark, f"{out}/live", "stores", "hours", "days")
        store.run(stream)
        live.start(stream).awaitTermination()
        return store, live

    run()
    # The queries stop; more records arrive; a new run restarts from the checkpoints.
    _write_chunks(messages, folder, 4, [2, 3])
    store, live = run()

    batch_sales = ch.merge_changes(None, messages, ch.SALES)
    assert _sorted(store.current(ch.SALES.topic)) == _sorted(batch_sales)
    batch_lines = ch.merge_changes(None, messages, ch.SALES_ITEMS)
    assert _sorted(store.current(ch.SALES_ITEMS.topic)) == _sorted(batch_lines)

    expected = batch_sales.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("sales_total"),
        F.count(F.lit(1)).alias("sales_count"))
    got = live_views.store_metrics(live.sums("stores")).select("store_id", "sales_total", "sales_count")
    assert _sorted(got) == _sorted(expected)

    hourly = batch_sales.where(F.col("store_id").isNotNull() & F.col("sale_datetime").isNotNull()).groupBy(
        F.date_trunc("hour", "sale_datetime").cast("timestamp_ntz").alias("window_start"), "store_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("sales_total"),
        F.count(F.lit(1)).alias("sales_count"))
    assert _sorted(live_views.hourly_store_sales(live.sums("hours"))) == _sorted(hourly)

    keys = {"day": F.to_date("sale_datetime").cast("string"), "payment": F.col("payment_type"),
            "weekday": F.date_format("sale_datetime", "EEEE")}
    broken_down = [
        tuple(r) for name, key in keys.items()
        for r in batch_sales.where(key.isNotNull()).groupBy(F.lit(name), key).agg(
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double"), F.count("*" if name == "day" else "total_amount")).collect()]
    breakdown = live_views.sales_breakdown(live.sums("days"))
    assert breakdown.columns == ["view_name", "bucket", "sales_total", "sales_count", "avg_order_value"]
    assert _sorted(breakdown.drop("avg_order_value")) == sorted(broken_down)

    unusable = msg.distinct_records(messages).count() - msg.decode_and_route(messages).where("status <> 'rejected'").count()
    rejects = store.rejects.every_batch()
    assert rejects.where("reason <> 'missing_key'").count() == unusable
    assert rejects.count() == rejects.select("topic", "partition", "offset").distinct().count()
