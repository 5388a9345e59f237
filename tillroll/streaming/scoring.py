"""Streaming scorer: keeps one recommendation document per sale current.

Every batch brings the sales whose header or lines changed, with all that the stream has
said about them (see sales_state).  Laid over their stored rows, that gives their current
basket and customer, so a header that arrives alone still meets its stored lines.  Each
batch writes the documents it made, and the same documents as records for the
recommendations topic; the newest document of a sale is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import changes as ch
from tillroll.operators import recommend as rec
from tillroll.streaming.sales_state import HEADER
from tillroll.streaming.state import VersionedTable


class SaleScorer:
    """foreachBatch handler; `sales` and `items` are the stored tables that the stream changes."""

    def __init__(self, spark: SparkSession, out_dir: str, model: DataFrame, products: DataFrame,
                 sales: DataFrame, items: DataFrame, k: int = rec.TOP_RECOMMENDATIONS):
        self.spark, self.model, self.products, self.k = spark, model, products, k
        self.sales, self.items = sales, items
        self.documents = VersionedTable(spark, f"{out_dir.rstrip('/')}/views/recommendations")
        self.published = VersionedTable(spark, f"{out_dir.rstrip('/')}/published")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            low, high = changed.agg(F.min("sale_id"), F.max("sale_id")).first()
            # New sales have high ids, so the range lets the reader skip most of a stored table.
            stored = [t.where(F.col("sale_id").between(low, high)).join(changed, "sale_id", "left_semi") for t in (self.sales, self.items)]
            parts = changed.select("sale_id", F.explode("after").alias("part", "fields"))
            headers = parts.where(F.col("part") == HEADER).drop("part")
            lines = parts.where(F.col("part") != HEADER).withColumn("line_n", F.col("part").cast("bigint")).drop("part")
            sales, items = ch.overlay(stored[0], headers, ch.SALES), ch.overlay(stored[1], lines, ch.SALES_ITEMS)
            self.documents.write(self._score(sales, items), batch_id)
            made = self.spark.read.parquet(self.documents.version_path(batch_id))
            self.published.write(published_documents(made), batch_id)
        finally:
            changed.unpersist()

    def _score(self, sales: DataFrame, items: DataFrame) -> DataFrame:
        return rec.recommendation_documents(sales, items, rec.recommend(items, self.model, self.k), self.products)

    def recommendations(self) -> DataFrame:
        """The newest document of every scored sale."""
        docs = self.documents.every_batch()
        if docs is None:
            return self._score(self.sales.limit(0), self.items.limit(0))
        document = F.struct(*[c for c in docs.columns if c != "batch"])
        return docs.groupBy("sale_id").agg(F.max_by(document, "batch").alias("newest")).select("newest.*")


def published_documents(docs: DataFrame) -> DataFrame:
    """Documents as keyed JSON records for the recommendations topic."""
    return docs.select(
        F.lit("erp.recommendations").alias("topic"),
        F.col("sale_id").cast("string").alias("key"),
        F.to_json(F.struct(*docs.columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}).alias("value"),
    )
