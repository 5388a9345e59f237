"""Keep the store tables current from the change topics.

Every entity has a streaming aggregate: per key and column the latest value that a record
carried, held in Spark's state store.  A batch publishes only the keys it changed, each
with all its latest values, and the current table is the starting one with the last
published values applied.  Replays change no value, and a restart goes on from the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import changes as ch
from tillroll.sources.messages import RECORD_ID, classify
from tillroll.streaming.state import VersionedTable


def start(df: DataFrame, handler, checkpoint: str, mode: str = "append", every: str | None = None) -> StreamingQuery:
    """Run `handler` on every batch; without an interval the query ends once it has read what is there."""
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


class EntityStream:
    """The latest values of one entity's records, published under `out_dir`."""

    def __init__(self, spark: SparkSession, entity: ch.Entity, out_dir: str):
        self.spark, self.entity = spark, entity
        self.folder = f"{out_dir}/{entity.topic.split('.', 1)[1]}"
        self.published = VersionedTable(spark, f"{self.folder}/changed")

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        own = classify(messages.where(F.col("topic") == self.entity.topic))
        latest = ch.reduce_changes(ch.keyed_changes(own, self.entity), self.entity)
        return start(latest, self.published.write, f"{self.folder}/checkpoint", "update", every)

    def current(self, table: DataFrame | None = None) -> DataFrame:
        """`table` (default: none) with every published change applied."""
        changed = self.published.every_batch()
        if changed is None:
            empty = self.spark.createDataFrame([], ", ".join(f"{c} {self.entity.spark_type(t)}" for c, t in self.entity.columns))
            return empty if table is None else table.select(*self.entity.names)
        return ch.apply_reduced(table, ch.combine_reduced(changed, self.entity), self.entity)


def unusable_records(messages: DataFrame) -> DataFrame:
    """Records that update no table, once each, with their bytes and the reason."""
    classified = classify(messages)
    why = F.when(F.col("status") == "rejected", F.col("reason"))
    for entity in ch.ENTITIES.values():
        why = why.when(ch.lacks_key(entity), F.lit("missing_key"))
    rejected = classified.withColumn("reason", why).where(F.col("reason").isNotNull())
    return rejected.select(*RECORD_ID, "timestamp", "key", "value", "reason").dropDuplicates(RECORD_ID)


class StoreStream:
    """All entities and the reject table, each a query of its own on the same records."""

    def __init__(self, spark: SparkSession, out_dir: str, entities: tuple[ch.Entity, ...] = tuple(ch.ENTITIES.values())):
        self.out_dir = out_dir.rstrip("/")
        self.entities = {e.topic: EntityStream(spark, e, self.out_dir) for e in entities}
        self.rejects = VersionedTable(spark, f"{self.out_dir}/rejects/records")

    def start(self, messages: DataFrame, every: str | None = None) -> list[StreamingQuery]:
        queries = [e.start(messages, every) for e in self.entities.values()]
        return [*queries, start(unusable_records(messages), self.rejects.write, f"{self.out_dir}/rejects/checkpoint", every=every)]

    def run(self, messages: DataFrame) -> None:
        """Read what is there, then stop."""
        for query in self.start(messages):
            query.awaitTermination()

    def current(self, topic: str, table: DataFrame | None = None) -> DataFrame:
        return self.entities[topic].current(table)
