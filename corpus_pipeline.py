"""From raw documents to packed training sequences, in stages that each write a table.

Every stage is a function of (spark, docs, data_root) and works on what the one before
it kept.  All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import quality_rules, secret_scan, simhash, toxicity
from tillroll.llm.queries import pack_pieces
from tillroll.session import new_run_dir
from tillroll.sources.tables import read_table


def set_apart(docs: DataFrame) -> DataFrame:
    """doc_id and text, and all other columns in one, so that none clashes with an operator's own."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))


def put_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs`, in their order."""
    return rows.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Documents that the lexicon learned from the labels doesn't find toxic.

    Null and empty texts stay, and so do all copies of a row that stays.
    """
    labels = read_table(spark, data_root, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score_documents(set_apart(docs), toxicity.learn_lexicon(docs, labels))
    return put_back(scored.where(~F.col("toxic")), docs)


def drop_poor(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Documents that pass every rule of the standard policy; null and empty texts fail for their length."""
    ledger = quality_rules.build_ledger(set_apart(docs))
    return put_back(ledger.where(quality_rules.passes(quality_rules.STANDARD)), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """One document of each group with fingerprints within two bits.

    Texts without a word, null ones included, have one fingerprint and so form one group.
    """
    return put_back(simhash.one_of_each_group(set_apart(docs), shingle=3, distance=2), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """All documents, with every secret replaced by a mark and n_chars counted again; null texts stay null."""
    found = secret_scan.redact(secret_scan.find_secrets(set_apart(docs), secret_scan.train_models(docs)))
    clean = put_back(found, docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences; null texts are an end mark alone."""
    return pack_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near-duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """Apply all stages to the table documents; each result is written and read again."""
    docs, folder = read_table(spark, data_root, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
