"""Recommendations to customers: rows, ranks and hits on stored and made-up sales."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tillroll.operators import campaigns
from tillroll.plans.recommender import customer_recommendations


def test_small_store_against_plain_python(spark):
    bought = {1: {1, 2, 3}, 2: {1, 2}, 3: {1}, 4: {4}, 5: {1, 2, 3, 4}}
    sims = {(1, 4): 1.0, (2, 3): 0.5}
    rows = spark.createDataFrame([(c, p, None) for c, products in bought.items() for p in products], "customer_id long, product_id long, month date")
    model = spark.createDataFrame([(i, n, s) for (i, n), s in sims.items()], "item long, neighbor long, sim double")
    found = defaultdict(list)
    for r in sorted(campaigns.recommend_to_customers(rows, model, k=2, weight=0.3).collect(), key=lambda r: r["rank"]):
        found[r.customer_id].append(r.product_id)
    buyers = {p: sum(p in b for b in bought.values()) for p in range(1, 5)}
    for customer, own in bought.items():
        score = lambda p: buyers[p] / 5 + 0.3 * sum(s for (i, n), s in sims.items() if i in own and n == p)
        assert found[customer] == sorted(buyers.keys() - own, key=lambda p: (-round(score(p), 9), p))[:2]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_customer_gets_ten_new_products(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    sales, items = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("sale_headers", "sales_items"))
    bought = defaultdict(set)
    for r in campaigns.purchases(sales, items).collect():
        bought[r.customer_id].add(r.product_id)
    catalogue, found = set().union(*bought.values()), defaultdict(list)
    for r in customer_recommendations(spark, root).where("run = 'current'").collect():
        found[r.customer_id].append((r["rank"], r.product_id))
    assert found.keys() == {c for c, own in bought.items() if catalogue - own}
    for customer, rows in found.items():
        products = {p for _, p in rows}
        assert sorted(r for r, _ in rows) == list(range(1, min(10, len(catalogue - bought[customer])) + 1))
        assert len(products) == len(rows) and products <= catalogue - bought[customer]
