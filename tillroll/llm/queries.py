"""Jobs of (spark, data_root) over whole tables, with results that are easy to compare.

Long results such as token ids, formatted texts and spans are given as digests; the
operators return them in full.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillroll.llm import (
    chat_format, fill_in_middle, packing, quality_rules, repetition, secret_scan, sharding, simhash, token_files,
    tokenize, toxicity, url_filter, vector_search,
)
from tillroll.llm.byte_pairs import read_vocabulary
from tillroll.session import new_run_dir
from tillroll.sources.tables import read_table

URL_RULES = [
    url_filter.Rule("com", "/", block=False),
    url_filter.Rule("example.com", "/en/", block=True),
    url_filter.Rule("www.example.com", "/en/", block=False),
    url_filter.Rule("net", "/es/", block=True),
    url_filter.Rule("net", "/fr/", block=True),
]
SHARDS = 40
SEQUENCE_TOKENS = 2048


def page_verdicts(spark: SparkSession, data_root: str) -> DataFrame:
    """Host, path, rule and verdict (allow or block) of every page's URL."""
    return url_filter.judge_urls(read_table(spark, data_root, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, data_root: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from two thirds of the labels."""
    docs, labels = (read_table(spark, data_root, t) for t in ("documents", "labels"))
    lexicon = toxicity.learn_lexicon(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.score_documents(docs.select("doc_id", "text"), lexicon).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        F.col("toxic").cast("int").alias("predicted"),
    )


def document_tokens(spark: SparkSession, data_root: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded ids of every document."""
    vocabulary = read_vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = tokenize.encode(read_table(spark, data_root, "documents"), vocabulary, "doc_id")
    return tokenize.decode(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    table = read_table(spark, data_root, "embeddings")
    return vector_search.search(table, table.where("vec_id % 100 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_quality(spark: SparkSession, data_root: str) -> DataFrame:
    """Measurements of every document and the verdicts of the base and the standard policy."""
    ledger = quality_rules.build_ledger(read_table(spark, data_root, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STANDARD).alias("kept"), "failed",
    )


def packed_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Every piece of the tokenized documents with its place in a training sequence."""
    return pack_pieces(read_table(spark, data_root, "documents"))


def pack_pieces(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, read_vocabulary("byte_bpe_50k.tiktoken"), SEQUENCE_TOKENS)
    return packing.pack(pieces, packing.Capacity(SEQUENCE_TOKENS))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the trained texts, read back from every formatted conversation."""
    parts = turns.withColumn("parts", chat_format.text_part(F.col("text")))
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join("trained", "")
    return chat_format.read_back(chat_format.format_conversations(parts)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def sharded_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Shard and slot of every document: equal texts together, row counts at most one apart."""
    return sharding.shard_documents(read_table(spark, data_root, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.duplicate_groups(simhash.fingerprints(read_table(spark, data_root, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, data_root: str) -> DataFrame:
    """Secrets of every document: counts and digest of the known forms, and all spans."""
    docs = read_table(spark, data_root, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train_models(docs))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]],
        F.sha2(secret_scan.spell("known"), 256).alias("base_sha256"), secret_scan.spell("secrets").alias("spans"))


def rearranged_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and the digest of the text restored from that."""
    docs = fill_in_middle.rearrange(read_table(spark, data_root, "documents"))
    return docs.select(
        "doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def stored_document_ids(spark: SparkSession, data_root: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from binary files."""
    folder = new_run_dir(spark, "document-ids")
    docs = read_table(spark, data_root, "documents")
    token_files.write_documents(docs, read_vocabulary("byte_bpe_50k.tiktoken"), packing.END_OF_DOCUMENT, folder)
    return token_files.read_ids(spark, folder).select(
        F.col("key").alias("doc_id"), "start", F.size("ids").cast("long").alias("n_tokens"), _ids_crc32("ids").alias("ids_crc32"))


@F.arrow_udf(LongType())
def _ids_crc32(ids: pa.Array) -> pa.Array:
    """Checksum of each list of ids as little-endian 32-bit numbers."""
    flat, offsets = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)], pa.int64())


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the text without their repetitions."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return repetition.find_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
