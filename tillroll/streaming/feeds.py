"""Streaming views that need no store state: the recommendation feed and ingest quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.reco_reports import latest_recommendations
from tillroll.sources.messages import RECOMMENDATION_TOPIC, classify
from tillroll.streaming.state import VersionedTable

FEED_COLUMNS = ["partition", "offset", "sale_id", "customer_id", "arrival", "basket_size",
                "recommendation_count"]


def feed_records(messages: DataFrame) -> DataFrame:
    """Recommendation records holding a JSON object with sale_id or recommendations."""
    c = classify(messages.where(F.col("topic") == RECOMMENDATION_TOPIC))
    f = F.col("fields")
    has = F.map_contains_key(f, F.lit("sale_id")) | F.map_contains_key(f, F.lit("recommendations"))

    def arr_len(name: str) -> F.Column:
        return F.coalesce(F.json_array_length(f[name]), F.lit(0)).cast("int")

    return c.where((F.col("status") == "routed") & has).select(
        "partition", "offset",
        f["sale_id"].try_cast("bigint").alias("sale_id"),
        f["customer_id"].try_cast("bigint").alias("customer_id"),
        F.col("timestamp").alias("arrival"),
        arr_len("basket_products").alias("basket_size"),
        arr_len("recommendations").alias("recommendation_count"),
    )


def newest(records: DataFrame, n: int) -> DataFrame:
    """Latest record per sale (ties: highest offset), key-less records kept, newest n."""
    dedup = records.dropDuplicates(["partition", "offset"])
    keyed = dedup.where(F.col("sale_id").isNotNull()).groupBy("sale_id").agg(
        F.max_by(F.struct(*FEED_COLUMNS), F.struct("arrival", "offset")).alias("r")
    ).select("r.*")
    loose = dedup.where(F.col("sale_id").isNull())
    order = [F.desc("arrival"), F.desc("offset"), F.asc("partition")]
    return keyed.unionByName(loose).orderBy(*order).limit(n)


class RecommendationFeed:
    """foreachBatch handler keeping the newest n payloads.

    The kept set only ever gets newer, so a bounded state of n rows is exact:
    a record that falls out can never return.
    """

    def __init__(self, spark: SparkSession, out_dir: str, n: int = 50):
        self.spark, self.n = spark, n
        self.table = VersionedTable(spark, f"{out_dir.rstrip('/')}/views/recommendation_feed")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        current = feed_records(batch)
        prev = self.table.read_before(batch_id)
        if prev is not None:
            current = prev.unionByName(current)
        self.table.write(newest(current, self.n), batch_id)

    def result(self) -> DataFrame | None:
        kept = self.table.latest()
        if kept is None:
            return None
        order = [F.desc("arrival"), F.desc("offset"), F.asc("partition")]
        return kept.orderBy(*order)


def stored_feed(docs: DataFrame, n: int = 50) -> DataFrame:
    """The newest stored documents in the feed's shape, for when the topic is empty; their times are read as UTC."""
    products = docs.select("sale_id", F.size("basket_products").alias("products"))
    arrival = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("created_at"))
    size = F.when(F.col("products") > 0, F.col("products")).otherwise(0)
    return latest_recommendations(docs, n).join(products, "sale_id").select(
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"), "sale_id", "customer_id",
        arrival.cast("timestamp").alias("arrival"), size.alias("basket_size"), "recommendation_count")


# Key fields whose presence makes a record processable, per topic.
TOPIC_KEYS = {
    "erp.products": [["product_id"]],
    "erp.customers": [["customer_id"]],
    "erp.sales": [["sale_id"], ["id"]],
    "erp.sales_items": [["sale_id", "line_n"]],
    "erp.recommendations": [["sale_id"], ["recommendations"]],
}


def ingest_status(messages: DataFrame) -> DataFrame:
    """'init', 'processed' or 'failed' for every record, replays included."""
    c = classify(messages)
    f = F.col("fields")
    ok = F.lit(False)
    for topic, alternatives in TOPIC_KEYS.items():
        any_alt = F.lit(False)
        for fields in alternatives:
            all_present = F.lit(True)
            for k in fields:
                all_present = all_present & F.coalesce(f[k].isNotNull(), F.lit(False))
            any_alt = any_alt | all_present
        ok = ok | ((F.col("topic") == topic) & any_alt)
    status = (
        F.when(F.col("status") == "init", F.lit("init"))
        .when((F.col("status") == "routed") & ok, F.lit("processed"))
        .otherwise(F.lit("failed"))
    )
    return c.select("topic", "partition", status.alias("status"))


def ingest_counts(messages: DataFrame) -> DataFrame:
    return ingest_status(messages).groupBy("topic", "partition", "status").agg(
        F.count(F.lit(1)).alias("messages"))

