"""Streaming jobs of (spark, data_root) over the stored change records.

Each job streams `erp_messages` from the data root with the file source, runs
until the available records are processed (`availableNow`) and returns the
maintained result.  The same classes run continuously when their `start` gets a Kafka
or file stream and an interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import changes as ch
from tillroll.operators.recommend import train
from tillroll.session import new_run_dir
from tillroll.sources.messages import classify, stream_message_table
from tillroll.sources.tables import read_table
from tillroll.streaming import baskets, live_views
from tillroll.streaming.feeds import RecommendationFeed, ingest_counts, stored_feed
from tillroll.streaming.sales_state import changed_sales
from tillroll.streaming.scoring import SaleScorer
from tillroll.streaming.state import VersionedTable
from tillroll.streaming.upserts import StoreStream, start

LIVE_REFRESH = "5 seconds"


def _messages_stream(spark: SparkSession, root: str, *entities: ch.Entity) -> DataFrame:
    """The stored change records as a stream, of the given entities only if there are any."""
    stream = stream_message_table(spark, root)
    return stream.where(F.col("topic").isin([e.topic for e in entities])) if entities else stream


def start_live_sales_metrics(spark: SparkSession, stream: DataFrame,
                             out_dir: str) -> tuple[StreamingQuery, live_views.LiveSales]:
    """Keep store metrics and sales by day, payment and weekday current, refreshed every five seconds."""
    live = live_views.LiveSales(spark, out_dir, "stores", "days")
    return live.start(stream, LIVE_REFRESH), live


def change_stream_sink(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change stream to the store tables; returns the current sales table."""
    out = new_run_dir(spark, "change_sink")
    store = StoreStream(spark, out)
    store.run(_messages_stream(spark, root))
    tables = {ch.SALES: "sale_headers", ch.PRODUCTS: "products", ch.CUSTOMERS: "customers", ch.SALES_ITEMS: "sales_items"}
    for entity, table in tables.items():
        store.current(entity.topic, read_table(spark, root, table)).write.mode("errorifexists").parquet(f"{out}/current/{table}")
    return spark.read.parquet(f"{out}/current/sale_headers")


def _live_view(spark: SparkSession, root: str, view: str) -> DataFrame:
    live = live_views.LiveSales(spark, new_run_dir(spark, "live"), view)
    live.start(_messages_stream(spark, root)).awaitTermination()
    return live.sums(view)


def live_sales_metrics_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-store metrics of the sales' latest states, updated by every batch."""
    return live_views.store_metrics(_live_view(spark, root, "stores"))


def hourly_store_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly revenue and count per store by sale time, late records included."""
    return live_views.hourly_store_sales(_live_view(spark, root, "hours"))


def live_sales_breakdown_stream(spark: SparkSession, root: str) -> DataFrame:
    """Sales by day, weekday and payment type, each sale counted once in its latest state."""
    return live_views.sales_breakdown(_live_view(spark, root, "days"))


def attach_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Baskets of the streamed sales from their streamed lines.

    Sales whose lines never arrive are written to `dropped_sales` under the run
    folder.
    """
    out = new_run_dir(spark, "baskets")
    lines = StoreStream(spark, out, (ch.SALES_ITEMS,))
    announced = VersionedTable(spark, f"{out}/announced/sales")
    sales = ch.sale_events(classify(_messages_stream(spark, root, ch.SALES))).select("sale_id").dropDuplicates()
    queries = [*lines.start(_messages_stream(spark, root)), start(sales, announced.write, f"{out}/announced/checkpoint")]
    for query in queries:
        query.awaitTermination()
    known = announced.every_batch()
    known = spark.createDataFrame([], "sale_id bigint") if known is None else known.select("sale_id")
    found, dropped = baskets.attach(known, lines.current(ch.SALES_ITEMS.topic))
    dropped.write.mode("errorifexists").parquet(f"{out}/dropped_sales")
    found.write.mode("errorifexists").parquet(f"{out}/baskets")
    return spark.read.parquet(f"{out}/baskets")


def overdue_baskets_stream(spark: SparkSession, root: str, wait: str = "10 minutes") -> DataFrame:
    """Announced sales without a line within `wait`, each reported by the batch that sees its wait end."""
    overdue = baskets.OverdueBaskets(spark, new_run_dir(spark, "overdue_baskets"), wait)
    overdue.start(_messages_stream(spark, root)).awaitTermination()
    return overdue.result()


def recommendation_feed_stream(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Newest n recommendation payloads; the stored documents when the topic is empty."""
    out = new_run_dir(spark, "reco_feed")
    feed = RecommendationFeed(spark, out, n)
    start(_messages_stream(spark, root), feed, f"{out}/checkpoint").awaitTermination()
    result = feed.result()
    if result is None or result.isEmpty():
        return stored_feed(read_table(spark, root, "reco_documents"), n)
    return result


def stream_ingest_quality(spark: SparkSession, root: str) -> DataFrame:
    """Received records per topic, partition and status, as a streaming aggregate.

    Spark keeps the running counts in its checkpointed state; each micro-batch
    writes the groups it changed, with their running counts, under the run folder.
    """
    out = new_run_dir(spark, "ingest_quality")
    counts = ingest_counts(_messages_stream(spark, root))

    updates = VersionedTable(spark, f"{out}/updates")

    def publish(batch: DataFrame, batch_id: int) -> None:
        updates.write(batch.withColumn("batch_id", F.lit(batch_id)), batch_id)

    start(counts, publish, f"{out}/checkpoint", "update").awaitTermination()
    updates_df = updates.every_batch()
    if updates_df is None:
        updates_df = spark.createDataFrame([], "topic string, partition int, status string, messages bigint, batch_id bigint")
    per_batch_counts(updates_df).write.mode("errorifexists").parquet(f"{out}/batch_counts")
    return updates_df.groupBy("topic", "partition", "status").agg(
        F.max_by("messages", "batch_id").alias("messages"))


def per_batch_counts(updates: DataFrame) -> DataFrame:
    """Records of each micro-batch per (topic, partition, status).

    The streaming aggregate publishes running totals of the groups a batch
    changed; a batch's own count is its total minus the group's previous total.
    Groups are few (topics x partitions x statuses) and each holds one row per
    batch that touched it.
    """
    w = Window.partitionBy("topic", "partition", "status").orderBy("batch_id")
    return updates.select(
        "batch_id", "topic", "partition", "status",
        (F.col("messages") - F.coalesce(F.lag("messages").over(w), F.lit(0))).alias("messages"),
    )


def recommend_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score streamed sales with the trained model; one document per sale with lines.

    The model is trained from the stored sale lines; the streamed sales and lines
    change the stored ones as they arrive and every changed sale is scored again.
    Each micro-batch also writes its documents as keyed records for the
    recommendations topic.
    """
    out = new_run_dir(spark, "scoring")
    items = read_table(spark, root, "sales_items")
    model, support = train(items)
    model.write.mode("errorifexists").parquet(f"{out}/model/item_sim")
    support.write.mode("errorifexists").parquet(f"{out}/model/item_support")
    scorer = SaleScorer(spark, out, spark.read.parquet(f"{out}/model/item_sim"),
                        read_table(spark, root, "products"), read_table(spark, root, "sale_headers"), items)
    changed = changed_sales(_messages_stream(spark, root), ch.SALES, ch.SALES_ITEMS)
    start(changed, scorer, f"{out}/checkpoint", "update").awaitTermination()
    return scorer.recommendations()
