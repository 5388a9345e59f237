"""Rearranged documents against a plain Python version, and the learned rank index."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tillroll.llm.fill_in_middle import Layout, rearrange, restored
from tillroll.llm.rank_index import RankIndex

TEXTS = [
    None, "", "a", "über", "naïve 日本 🙂 text", "one two  three\nfour", " leading", "ends with <", "holds <M> itself", "<", "x" * 5000,
    "aé" * 3000 + "日" * 4000 + "b" * 9000, "one two  three\nfour",
]


def rearranged(key, text, layout):
    text = text or ""
    digest = hashlib.sha256(f"{layout.seed}:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    starts = list(range(len(text))) if layout.unit is None else [0, *[m.start() for m in regex.finditer(layout.unit, text)][1:]] if text else []
    n, bounds = len(starts), [*starts, len(text)]
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(m in text for m in layout.marks) or h3 % 100 >= layout.percent:
        return key, n, "plain", None, None, text, text
    prefix, middle, suffix = text[: bounds[a]], text[bounds[a] : bounds[b]], text[bounds[b] :]
    p, s, m = layout.marks
    if h4 % 100 < layout.suffix_first:
        return key, n, "spm", a, b - a, s + suffix + p + prefix + m + middle, text
    return key, n, "psm", a, b - a, p + prefix + s + suffix + m + middle, text


@pytest.mark.parametrize("layout", [
    Layout(), Layout(percent=100, suffix_first=50, seed=7), Layout(unit=r"\S+\s*"), Layout("[A]", "[B]", "[C]", 100, 100, unit=r"(?m)^"),
])
def test_equals_plain_python_and_restores_every_text(spark, layout):
    rows = [(None if i == 5 else i % 40, TEXTS[i % len(TEXTS)], "kept out") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    found = rearrange(docs, layout).withColumn("restored", restored(F.col("output"), F.col("form"), layout))
    order = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found.collect()), key=order) == sorted((rearranged(k, t, layout) for k, t, _ in rows), key=order)


def test_no_rows(spark):
    assert rearrange(spark.createDataFrame([], "doc_id string, text string")).collect() == []


def test_marks_that_could_merge_with_text_are_refused():
    with pytest.raises(ValueError):
        Layout("<P>", "P>", "<M>")


def test_rank_index_is_exact_and_small():
    steps = np.random.default_rng(3).choice([1, 1, 1, 1, 2, 3, 400], 200_000, p=[0.2, 0.2, 0.2, 0.2, 0.1, 0.0999, 0.0001])
    offsets, index = np.cumsum(steps), RankIndex()
    for part in np.array_split(offsets, 5):
        index.add(part)
    ranks = np.random.default_rng(4).permutation(len(offsets))
    assert (index.lookup(ranks) == offsets[ranks]).all()
    assert len(index.segments) < 1000
