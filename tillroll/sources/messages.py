"""Change messages: the entity topics as a Kafka source delivers them.

Records have the Kafka source's shape (key, value as bytes; topic, partition,
offset, timestamp, timestampType).  Offline the same records are read from
Parquet files, as a batch or as a file stream.  `classify` decodes each record
once: it checks the bytes are UTF-8, that they hold a JSON object, and parses
the object into a map of field name to JSON text, keeping explicit nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TOPIC_PREFIX = "erp."
ENTITY_TOPICS = ["erp.products", "erp.customers", "erp.sales", "erp.sales_items"]
RECOMMENDATION_TOPIC = "erp.recommendations"
RECORD_ID = ["topic", "partition", "offset"]


def read_messages(spark: SparkSession, root: str, table: str = "erp_messages") -> DataFrame:
    """Batch read of stored change records."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{root.rstrip('/')}/{table}.parquet")


def stream_message_files(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream change records from Parquet files arriving in a folder."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_message_table(spark: SparkSession, root: str, table: str = "erp_messages") -> DataFrame:
    """Stream stored change records, whether the table is one Parquet file or a folder of them."""
    # A file source takes a single file only by a pattern; the braces match just this name.
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{root.rstrip('/')}/{{{table}}}.parquet")


def stream_topics(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                  starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream change records from Kafka (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


INIT_MARKER = r'''^\s*\{\s*"init"\s*:\s*true\s*\}\s*\z'''


def classify(messages: DataFrame) -> DataFrame:
    """Add text, fields (map of field to JSON text), status and reason to each record.

    status is 'init' for the {"init": true} start marker, 'routed' for any other
    JSON object and 'rejected' otherwise, with reason 'null_value', 'not_utf8',
    'bad_json' or 'not_object' (checked in that order).
    """
    v = F.col("value")
    text = F.when(F.is_valid_utf8(v), v.cast("string"))
    keys = F.json_object_keys(F.col("text"))
    is_init = F.col("text").rlike(INIT_MARKER)
    # Inside another object, text with anything after its value breaks that object.
    wrapped = F.concat(F.lit('{"value":'), F.col("text"), F.lit(',"end":1}'))
    whole = F.json_object_keys(wrapped) == F.array(F.lit("value"), F.lit("end"))
    # Other JSON functions also take single quotes and raw line breaks inside strings.
    strict = F.from_json(wrapped, T.MapType(T.StringType(), T.StringType()), {"allowSingleQuotes": "false"}).isNotNull()
    # A variant keeps all digits of a number, but takes no object with a repeated field.
    exact = F.try_variant_get(F.try_parse_json(F.col("text")), "$", "map<string,string>")
    reason = (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.col("text").isNull(), F.lit("not_utf8"))
        .when(~F.coalesce(whole & strict, F.lit(False)), F.lit("bad_json"))
        .when(keys.isNull(), F.lit("not_object"))
    )
    return (
        messages.withColumn("text", text)
        .withColumn("reason", reason)
        .withColumn(
            "status",
            F.when(F.col("reason").isNotNull(), F.lit("rejected"))
            .when(is_init, F.lit("init"))
            .otherwise(F.lit("routed")),
        )
        .withColumn(
            "fields",
            F.when(F.col("status") == "routed",
                   F.coalesce(exact, F.from_json(F.col("text"), T.MapType(T.StringType(), T.StringType())))),
        )
        .withColumn("entity", F.regexp_replace(F.col("topic"), r"^erp\.", ""))
    )


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); replayed copies are identical."""
    return messages.dropDuplicates(RECORD_ID)


def decode_and_route(messages: DataFrame) -> DataFrame:
    """Status and reason of every distinct record, with its entity."""
    return classify(distinct_records(messages)).select(
        "topic", "partition", "offset", "entity", "status", "reason"
    )


def rejected(classified: DataFrame) -> DataFrame:
    """Unusable records with their bytes, for the reject table."""
    return classified.where(F.col("status") == "rejected").select(
        "topic", "partition", "offset", "timestamp", "key", "value", "reason"
    )
