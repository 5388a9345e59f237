"""Integrity faults, revenue alerts, uptake and evaluation on small made-up stores, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest

from tillroll.operators import evaluation, recommend
from tillroll.operators.alerts import revenue_alerts
from tillroll.operators.integrity import integrity_faults
from tillroll.operators.uptake import uptake

HEADERS = ("sale_id long, customer_id long, items_count long, gross_amount decimal(18,2), discount_header decimal(18,2), "
           "tax decimal(18,2), total_amount decimal(18,2)")
LINES = "sale_id long, product_id long, gross_amount decimal(18,2), line_discount decimal(18,2)"
D = Decimal


def faults(spark, header=None, lines=((1, D(60), D(10)), (2, D(50), D(0)))):
    """Faults of sale 7; as it stands, N is 100 and everything fits."""
    whole = {"customer_id": 5, "items_count": 2, "gross_amount": D(110), "discount_header": D(0), "tax": D(13), "total_amount": D(113)}
    rows = [] if header is None else [(7, *(whole | header).values())]
    found = integrity_faults(
        spark.createDataFrame(rows, HEADERS), spark.createDataFrame([(7, *line) for line in lines], LINES),
        spark.createDataFrame([(5,)], "customer_id long"), spark.createDataFrame([(1,), (2,)], "product_id long"))
    return sorted((r.check_name, r.stored, r.expected) for r in found.collect())


@pytest.mark.parametrize(("header", "lines", "expected"), [
    ({}, None, []),
    (None, None, [("no_header", None, None)]),
    ({}, (), [("no_lines", None, None)]),
    ({"customer_id": 6}, None, [("unknown_customer", None, None)]),
    ({"customer_id": None}, None, []),
    ({}, ((1, D(60), D(10)), (3, D(50), D(0))), [("unknown_product", None, None)]),
    (None, ((3, D(1), D(0)), (3, D(1), D(0))), [("no_header", None, None), ("unknown_product", None, None)]),
    ({"items_count": 3}, None, [("items_count", 3, 2)]),
    ({"items_count": None}, None, [("items_count", None, 2)]),
    ({"gross_amount": D("110.01")}, None, [("gross_amount", D("110.01"), 110)]),
    ({"tax": D("13.01"), "total_amount": D("113.01")}, None, []),
    ({"tax": D("13.02"), "total_amount": D("113.02")}, None, [("tax", D("13.02"), 13)]),
    ({"total_amount": None}, None, [("total_amount", None, 113)]),
    ({"total_amount": D(112)}, None, [("total_amount", 112, 113)]),
])
def test_each_fault_is_found_alone(spark, header, lines, expected):
    assert faults(spark, header, *([] if lines is None else [lines])) == expected


def test_alerts_judge_silent_days(spark):
    rng, start = random.Random(3), dt.datetime(2024, 1, 1, 9)
    rows = []
    for store, days in (("A", 120), ("B", 60), ("quiet", 1), ("steady", 80)):
        for day in range(days):
            if store == "steady" and day > 40:
                continue  # falls silent after equal revenues: nothing to compare with until zeros come in
            for _ in range(rng.choice([0, 1, 1, 2]) if store in "AB" else 1):
                amount = 10 if store == "steady" else rng.choice([100, 110, 120, 900])
                rows.append((store, start + dt.timedelta(days=day), D(amount)))
    rows += [(None, start, D(5)), ("A", None, D(5)), ("B", start, None)]
    sold = defaultdict(lambda: defaultdict(float))
    for store, at, amount in rows:
        if store and at:
            sold[store][at.date()] += float(amount or 0)
    last, expected = max(d for s in sold.values() for d in s), {}
    for store, days in sold.items():
        day = min(days) + dt.timedelta(days=28)
        while day <= last:
            before = [days.get(day - dt.timedelta(days=i), 0) for i in range(1, 29)]
            off = days.get(day, 0) - statistics.mean(before)
            if len(set(before)) > 1 and abs(off) > 3 * statistics.stdev(before):
                expected[store, day] = "high" if off > 0 else "low"
            day += dt.timedelta(days=1)
    sales = spark.createDataFrame(rows, "store_id string, sale_datetime timestamp_ntz, total_amount decimal(18,2)")
    found = {(r.store_id, r.date): r.direction for r in revenue_alerts(sales).collect()}
    assert found == expected and {"A", "B"} <= {s for s, _ in expected}


def test_uptake_takes_the_first_later_purchase(spark):
    rng, day = random.Random(4), lambda n: dt.datetime(2024, 1, 30) + dt.timedelta(hours=n)
    # Customer 1 is busy: most sales are theirs.
    sales = [(i, day(rng.randint(0, 3000)) if i % 17 else None, rng.choice([1, 1, 1, 1, 2, 3, None])) for i in range(400)]
    items = [(i, rng.randint(1, 6)) for i in range(410) for _ in range(rng.randint(0, 3))]
    documents = [
        (i, rng.choice([1, 2, None]), rng.choice([None, day(rng.randint(0, 3000))]), sales[i][1], [(rng.choice([1, 2, 3, 9, None]),) for _ in range(rng.randint(0, 4))])
        for i in range(0, 400, 3)
    ]
    lines, expected = set(items), {}
    for sale, customer, created, sold_at, entries in documents:
        customer, at = customer or sales[sale][2], created or sold_at
        for product in {p for (p,) in entries if p}:
            later = [(t, s) for s, t, c in sales if customer and at and t and c == customer and t > at and (s, product) in lines]
            expected[sale, product] = (customer, at, *(min(later) if later else (None, None)))
    found = uptake(
        spark.createDataFrame(documents, "sale_id long, customer_id long, created_at timestamp_ntz, timestamp timestamp_ntz, recommendations array<struct<product_id:long>>"),
        spark.createDataFrame(sales, "sale_id long, sale_datetime timestamp_ntz, customer_id long"),
        spark.createDataFrame(items, "sale_id long, product_id long")).collect()
    assert {(r.sale_id, r.product_id): (r.customer_id, r.recommended_at, r.bought_at, r.bought_sale_id) for r in found} == expected
    assert len(found) == len(expected)


def test_hidden_products_equal_a_plain_recomputation(spark):
    rng = random.Random(5)
    items = spark.createDataFrame([(s, p) for s in range(120) for p in rng.choices(range(12), k=rng.randint(1, 6))], "sale_id long, product_id long")
    model = recommend.train(items, min_support=1, k=6)[0]
    neighbours = defaultdict(dict)
    for r in model.collect():
        neighbours[r.item][r.neighbor] = r.sim
    baskets = defaultdict(set)
    for r in items.collect():
        baskets[r.sale_id].add(r.product_id)
    expected = {}
    for sale, basket in baskets.items():
        for hidden in basket if len(basket) > 1 else ():
            scores = defaultdict(float)
            for item in basket - {hidden}:
                for other, sim in neighbours[item].items():
                    scores[other] += sim
            best = sorted((-round(s, 9), p) for p, s in scores.items() if p not in basket - {hidden})[:3]
            expected[sale, hidden] = next((i for i, (_, p) in enumerate(best, 1) if p == hidden), None)
    ranks = evaluation.hidden_product_ranks(items, model, k=3)
    assert {(r.sale_id, r.product_id): r.hit_rank for r in ranks.collect()} == expected
    summary = evaluation.hit_summary(ranks).first()
    assert summary.hidden_products == len(expected)
    assert summary.mean_reciprocal_rank == pytest.approx(sum(1 / r for r in expected.values() if r) / len(expected))
