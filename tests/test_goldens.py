"""Worked examples of the formulas, on small rows built here."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest

from tillroll.operators import  profile
from tillroll.operators import recommend as rec


def _lines(spark, baskets: dict[int, list[int]]):
    rows = [(s, i + 1, p, 1.0) for s, ps in baskets.items() for i, p in enumerate(ps)]
    return spark.createDataFrame(rows, "sale_id bigint, line_n bigint, product_id bigint, quantity double")


def test_recency_weights(spark):
    sales = spark.createDataFrame(
        [(1, dt.datetime(2024, 12, 31, 10)), (2, dt.datetime(2024, 9, 1)), (3, dt.datetime(2024, 6, 30)),
         (4, dt.datetime(2023, 12, 1)), (5, None), (6, dt.datetime(2024, 11, 30))],
        "sale_id bigint, sale_datetime timestamp_ntz")
    items = _lines(spark, {1: [1], 2: [1], 3: [1], 4: [1], 5: [1], 6: [2], 7: [3]})
    w = {r.sale_id: (r.months, r.weight) for r in rec.recency_weights(items, sales, 6).collect()}
    assert w[1] == (0, 1.0)
    assert w[2][0] == 3 and math.isclose(w[2][1], 0.707107, abs_tol=1e-6)
    assert w[3] == (6, 0.5)
    assert w[4] == (12, 0.25)
    assert w[5] == (None, 1.0) and w[7] == (None, 1.0)
    assert w[6][0] == 1


def test_cooccurrence_pairs(spark):
    items = _lines(spark, {1: [101, 205], 2: [101, 305], 3: [205, 305, 401]})
    got = {(r.item, r.other): r.together for r in rec.item_cooccurrence(rec.weighted_baskets(items)).collect()}
    expected = {(101, 205), (101, 305), (205, 305), (205, 401), (305, 401)}
    assert set(got) == expected | {(b, a) for a, b in expected}
    assert set(got.values()) == {1.0}


def test_cosine_of_supports_10_and_8():
    assert math.isclose(3 / (math.sqrt(10) * math.sqrt(8) + 1e-9), 0.335410, abs_tol=1e-6)


def test_six_baskets(spark):
    a, b, c, d, e, f = range(1, 7)
    items = _lines(spark, {1: [a, b], 2: [a, c], 3: [d, e], 4: [a, b, c], 5: [d, f], 6: [a, d]})
    wb = rec.weighted_baskets(items)
    sim = {(r.item, r.neighbor): r.sim for r in rec.item_similarity(wb, 1).collect()}
    assert math.isclose(sim[(a, b)], 0.707107, abs_tol=1e-6) and math.isclose(sim[(a, c)], 0.707107, abs_tol=1e-6)
    assert math.isclose(sim[(d, e)], 0.577350, abs_tol=1e-6) and math.isclose(sim[(d, f)], 0.577350, abs_tol=1e-6)
    assert math.isclose(sim[(b, c)], 0.5, abs_tol=1e-6) and math.isclose(sim[(a, d)], 0.288675, abs_tol=1e-6)
    assert all(math.isclose(sim[(x, y)], sim[(y, x)]) for x, y in sim)
    assert rec.train(items, None, None, 5)[0].count() == 0


def test_scoring_and_percentages(spark):
    model = spark.createDataFrame(
        [(101, 205, .336, 1), (101, 305, .245, 2), (101, 150, .198, 3),
         (205, 305, .412, 1), (205, 401, .389, 2), (205, 101, .336, 3)],
        "item bigint, neighbor bigint, sim double, rank int")
    items = _lines(spark, {9: [101, 205, 205]})
    recs = rec.percentages(rec.recommend(items, model)).orderBy("rank").collect()
    assert [r.product_id for r in recs] == [305, 401, 150]
    assert [round(r.score, 3) for r in recs] == [0.657, 0.389, 0.198]
    assert [r.relevancia_percentage for r in recs] == [100.0, 41.61, 0.0]
    assert [r.confidence_percentage for r in recs] == [100.0, 49.93, 0.0]
    assert [r.ranking_percentage for r in recs] == [100.0, 66.67, 33.33]


def test_lone_recommendation_gets_zero(spark):
    recs = spark.createDataFrame([(1, 1, 7, 0.4)], "sale_id bigint, rank int, product_id bigint, score double")
    r = rec.percentages(recs).first()
    assert (r.relevancia_percentage, r.confidence_percentage, r.ranking_percentage) == (0.0, 0.0, 100.0)


def test_bias_corrected_moments(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 10)], "x double")
    r = profile.column_statistics(df, ["x"]).first()
    assert math.isclose(r.skewness, 1.697056, abs_tol=1e-6)
    assert math.isclose(r.kurtosis, 3.152, abs_tol=1e-6)
    const = spark.createDataFrame([(2.0,), (2.0,), (2.0,), (2.0,)], "x double")
    c = profile.column_statistics(const, ["x"]).first()
    assert c.skewness is None and c.kurtosis is None and c.std == 0.0


def test_chunked_pairs_equal_brute_force(spark):
    # A basket far larger than the chunk size is split; the pair counts must not change.
    baskets = {1: list(range(1, 41)), 2: [3, 5, 7], 3: [5, 6], 4: list(range(30, 60))}
    wb = rec.weighted_baskets(_lines(spark, baskets))
    got = {(r.item, r.other): r.together for r in rec.pair_counts(wb, chunk=4).collect()}
    expected = {}
    for ps in baskets.values():
        for x, y in itertools.combinations(sorted(set(ps)), 2):
            expected[(x, y)] = expected.get((x, y), 0) + 1
    assert got == expected


@pytest.mark.parametrize("parts", [1, 7])
def test_top_neighbours_ties_and_limit(spark, parts):
    sim = spark.createDataFrame([(1, n, 0.5) for n in range(2, 12)], "item bigint, neighbor bigint, sim double")
    top = rec.top_neighbors(sim.repartition(parts), 3).orderBy("rank").collect()
    assert [r.neighbor for r in top] == [2, 3, 4] and [r.rank for r in top] == [1, 2, 3]
