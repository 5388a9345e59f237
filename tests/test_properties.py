"""Properties that must hold on the stored tables, whatever the data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators import changes as ch
from tillroll.operators import recommend as rec
from tillroll.sources import messages as msg

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_similarity_symmetric_and_bounded(spark, data_dir, scale):
    items = spark.read.parquet(f"{data_dir}/{scale}/sales_items.parquet")
    sim = rec.item_similarity(rec.weighted_baskets(items))
    back = sim.select(F.col("item").alias("neighbor"), F.col("neighbor").alias("item"), F.col("sim").alias("s2"))
    joined = sim.join(back, ["item", "neighbor"], "full_outer")
    assert joined.where(F.col("sim").isNull() | F.col("s2").isNull()).count() == 0
    assert joined.where(F.abs(F.col("sim") - F.col("s2")) > 1e-12).count() == 0
    assert sim.where((F.col("sim") <= 0) | (F.col("sim") > 1)).count() == 0
    assert sim.where(F.col("item") == F.col("neighbor")).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_recommendations_exclude_basket_and_are_ranked(spark, data_dir, scale):
    items = spark.read.parquet(f"{data_dir}/{scale}/sales_items.parquet")
    model, _ = rec.train(items)
    recs = rec.recommend(items, model)
    basket = rec.baskets(items)
    assert recs.join(basket, ["sale_id", "product_id"]).count() == 0
    per_sale = recs.groupBy("sale_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"))
    assert per_sale.where((F.col("n") != F.col("top")) | (F.col("n") > 5)).count() == 0


def test_merge_ignores_order_and_batch_split(spark, data_dir):
    root = f"{data_dir}/odd"
    messages = msg.read_messages(spark, root).where(F.col("topic") == ch.SALES.topic)
    rows = messages.collect()
    whole = ch.merge_changes(None, messages, ch.SALES)
    rnd = random.Random(7)
    for _ in range(2):
        rnd.shuffle(rows)
        cut = rnd.randrange(1, len(rows))
        first = spark.createDataFrame(rows[:cut], msg.MESSAGE_SCHEMA).repartition(3)
        second = spark.createDataFrame(rows[cut:], msg.MESSAGE_SCHEMA).repartition(5)

        def reduced(df):
            return ch.reduce_changes(ch.keyed_changes(msg.classify(msg.distinct_records(df)), ch.SALES),
                                     ch.SALES)

        combined = ch.apply_reduced(None, ch.merge_reduced(reduced(second), reduced(first), ch.SALES),
                                    ch.SALES)
        assert whole.exceptAll(combined).count() == 0 and combined.exceptAll(whole).count() == 0
