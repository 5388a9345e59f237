"""The stages of the corpus pipeline on small tables with odd rows; all texts and secrets are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

WORDS = [a + b for a in ("har", "lum", "tev", "son", "pra", "mil", "dor", "ket") for b in ("in", "ola", "est", "ure", "ant", "ikel")]
KEY = "AKIA" + "Q7Z2" * 5
# Names that operators use for their own columns.
CLASHING = ("toxicity", "toxic", "n_words", "failed", "known", "secrets", "fingerprint", "component_id", "key", "length", "row", "part", "others")


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(" ".join(rng.sample(WORDS, 9)).capitalize() + "." for _ in range(20))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(i, prose(i)) for i in range(60)]
    rows += [(60, None), (61, ""), (62, prose(1)), (63, prose(2)), (63, prose(2)), (64, f"{prose(64)} {KEY} end"), (None, prose(65)), (66, "short")]
    rows += [(100 + i, f"{prose(100 + i)} vilegrub vilegrub scum vilegrub") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    for name in CLASHING:
        docs = docs.withColumn(name, F.lit(f"own {name}"))
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i in (*range(40), *range(100, 150))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_keep_columns_and_good_documents(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = docs
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root).cache()
        assert kept.schema.names == docs.schema.names, name
        assert kept.select(*CLASHING).distinct().collect() == [tuple(f"own {c}" for c in CLASHING)], name
    rows = kept.collect()
    ids = [r.doc_id for r in rows]
    # 1 and 62 are copies, as are 2 and both rows of 63; one of each group stays.
    assert sorted(i for i in ids if i not in (None, 1, 2, 62, 63)) == [0, *range(3, 60), 64]
    assert len(ids) == 62 and None in ids and len({r.text for r in rows}) == len(rows)
    text = next(r for r in rows if r.doc_id == 64)
    assert KEY not in text.text and "[secret]" in text.text and text.n_chars == len(text.text)


def test_whole_run_packs_every_kept_document(spark, root):
    pieces = pipeline.run(spark, root).collect()
    assert {r.doc_id for r in pieces if r.doc_id is not None} >= {0, *range(3, 60), 64}
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_every_stage_takes_no_rows(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs, root).collect() == [], name
