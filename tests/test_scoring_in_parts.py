"""Scoring sales in parts gives the same recommendations, and finished steps leave no shuffles on disk."""

from __future__ import annotations

import time

import pytest

from tillroll.plans import recommender


def shuffle_files(spark) -> int:
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = manager.getAllFiles().mkString("\n")
    return files.count("/shuffle_")


@pytest.mark.parametrize("query", [recommender.recommend_for_baskets, recommender.recommendation_percentages])
def test_parts_equal_one_run_and_free_their_disk(spark, data_dir, monkeypatch, query):
    rows = lambda: sorted((r.sale_id, r["rank"], r.product_id, *(round(x, 6) for x in r[3:])) for r in query(spark, f"{data_dir}/sf0.001").collect())
    whole = rows()
    monkeypatch.setattr(recommender, "PART_ROWS", 500)
    before = shuffle_files(spark)
    assert rows() == whole and whole
    for _ in range(20):
        if shuffle_files(spark) <= before:
            break
        time.sleep(0.5)
    assert shuffle_files(spark) <= before
