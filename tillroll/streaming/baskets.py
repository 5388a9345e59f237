"""Baskets of streamed sales, and sales whose lines stay away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import changes as ch
from tillroll.sources.messages import classify
from tillroll.streaming.state import VersionedTable
from tillroll.streaming.upserts import start


def attach(announced: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(baskets of the announced sales that have lines, announced sales without any).

    basket_products follows the line numbers, repeats kept; line_count counts all lines.
    """
    per_sale = lines.groupBy("sale_id").agg(
        F.array_sort(F.collect_list(F.struct("line_n", "product_id"))).alias("_l"),
        F.count("*").cast("int").alias("line_count"),
    )
    products = F.filter(F.transform("_l", lambda x: x["product_id"]), lambda p: p.isNotNull())
    found = announced.join(per_sale, "sale_id").select("sale_id", products.alias("basket_products"), "line_count")
    return found, announced.join(per_sale, "sale_id", "left_anti")


def first_records(messages: DataFrame) -> DataFrame:
    """Per sale its announcement, its first line and the newest record; the null sale stands for all other records.

    A streaming aggregate: its state is one row for each sale, and replays change nothing.
    """
    topics = (ch.SALES.topic, ch.SALES_ITEMS.topic)
    classified = classify(messages.where(F.col("topic").isin(*topics)))
    line_of = F.when((F.col("topic") == topics[1]) & ~ch.lacks_key(ch.SALES_ITEMS) & (F.col("status") == "routed"), ch.whole_number(F.col("fields")["sale_id"]))
    announced = F.when((F.col("topic") == topics[0]) & (F.col("status") == "routed"), ch.event_sale_id(F.col("fields")))
    event = F.struct(F.col("timestamp").alias("announced_at"), "partition", "offset", ch.event_time(F.col("fields")).alias("sale_time"))
    return (
        classified.select("timestamp", line_of.alias("line_of"), announced.alias("announced"), event.alias("event"))
        .groupBy(F.coalesce("announced", "line_of").alias("sale_id")).agg(
            F.min(F.when(F.col("announced").isNotNull(), F.col("event"))).alias("announcement"),
            F.min(F.when(F.col("line_of").isNotNull(), F.col("timestamp"))).alias("first_line"),
            F.max("timestamp").alias("newest"))
    )


class OverdueBaskets:
    """Reports announced sales without a line once the records' own time has passed their wait.

    Beside the aggregate's state it carries the sales that still wait, as many as are
    announced within one wait.  A line that was published in time but is read late takes
    its sale out of the report again.
    """

    def __init__(self, spark: SparkSession, out_dir: str, wait: str = "10 minutes"):
        self.spark, self.out_dir, self.wait = spark, out_dir.rstrip("/"), F.expr(f"INTERVAL {wait}")
        self.clock, self.waiting, self.decided = (VersionedTable(spark, f"{self.out_dir}/{t}") for t in ("clock", "waiting", "decided"))

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        return start(first_records(messages), self.update, f"{self.out_dir}/checkpoint", "update", every)

    def update(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            clock, waiting = self.clock.read_before(batch_id), self.waiting.read_before(batch_id)
            seen = changed.select("newest") if clock is None else changed.select("newest").unionByName(clock)
            self.clock.write(seen.agg(F.max("newest").alias("newest")), batch_id)
            now = self.spark.read.parquet(self.clock.version_path(batch_id)).first()["newest"]
            sales = changed.where("sale_id IS NOT NULL AND announcement IS NOT NULL").select(
                "sale_id", "announcement.announced_at", "announcement.sale_time", "first_line")
            if waiting is not None:
                sales = sales.unionByName(waiting.join(sales, "sale_id", "left_anti"))
            ends = F.col("announced_at") + self.wait
            in_time = F.coalesce(F.col("first_line") <= ends, F.lit(False))
            judged = sales.withColumn("overdue", F.when(in_time, False).when(ends < F.lit(now), True))
            self.decided.write(judged.where("overdue IS NOT NULL").drop("first_line"), batch_id)
            self.waiting.write(judged.where("overdue IS NULL").drop("overdue"), batch_id)
        finally:
            changed.unpersist()

    def result(self) -> DataFrame:
        """(sale_id, announced_at, sale_time) of every sale that is overdue as far as the stream was read."""
        decided = self.decided.every_batch()
        if decided is None:
            return self.spark.createDataFrame([], "sale_id bigint, announced_at timestamp, sale_time timestamp_ntz")
        last = decided.groupBy("sale_id").agg(F.max_by(F.struct("announced_at", "sale_time", "overdue"), "batch").alias("last"))
        return last.where("last.overdue").select("sale_id", "last.announced_at", "last.sale_time")
