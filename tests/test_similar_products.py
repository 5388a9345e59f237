"""Summed similarities against plain Python, and how little a neighbour list takes."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import similar_products as sp


def test_packed_lists_come_back_small():
    rng = np.random.default_rng(1)
    lists = [(rng.choice(300_000, n, replace=False), rng.random(n), np.zeros(n)) for n in (100, 1, 7)]
    packed = [sp.pack(*x) for x in lists]
    sizes, ids, sims, _ = sp.unpack(packed)
    assert sizes.tolist() == [100, 1, 7] and len(packed[0]) < 500
    assert ids.tolist() == [i for x in lists for i in sorted(x[0])]
    exact = np.concatenate([x[1][np.argsort(x[0])] for x in lists])
    assert (sims <= exact * (1 + 1e-6)).all() and (sims * sp.ROUNDING >= exact).all()


@pytest.mark.parametrize("large", [3, 1000])
def test_best_sums_are_exact(spark, monkeypatch, large):
    monkeypatch.setattr(sp, "LARGE_OWNER", large)
    monkeypatch.setattr(sp, "LISTS_AT_ONCE", 10)
    rng = random.Random(3)
    held = {o: set(rng.sample(range(60), rng.randint(1, 8))) for o in range(40)}
    # Coarse similarities make many ties; products from 50 on have no neighbours.
    sims = {(i, n): rng.randint(1, 20) / 20 for i in range(50) for n in rng.sample(range(60), 15) if i != n}
    own = spark.createDataFrame([(o, p) for o, ps in held.items() for p in ps], "owner long, product_id long")
    model = spark.createDataFrame([(i, n, s) for (i, n), s in sims.items()], "item long, neighbor long, sim double")
    found = defaultdict(dict)
    for r in sp.similar_products(own, model, 5).collect():
        found[r.owner][r.product_id] = round(r.sim, 9)
    for o, ps in held.items():
        total = defaultdict(float)
        for (i, n), s in sims.items():
            if i in ps and n not in ps:
                total[n] += s
        best = lambda d: sorted(d.items(), key=lambda x: (-x[1], x[0]))[:5]
        assert best(found[o]) == best({p: round(s, 9) for p, s in total.items()})


def test_lists_travel_in_product_order_and_ranking_needs_no_shuffle(spark):
    own = spark.createDataFrame([(o, p) for o in range(20) for p in range(3)], "owner long, product_id long")
    model = spark.createDataFrame([(i, n, 0.5) for i in range(3) for n in range(3, 9)], "item long, neighbor long, sim double")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    scored = sp.similar_products(own, model, 5)
    # However small the lists are, equal ones must lie side by side for the shuffle to compress them.
    joins = [line for line in plan(scored).splitlines() if "Join [product_id" in line and "LeftOuter" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("owner").orderBy(F.desc("sim"), "product_id")))
    assert plan(ranked).count("Exchange hashpartitioning") == plan(scored).count("Exchange hashpartitioning")
