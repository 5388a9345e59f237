"""Basket lines behind a document: totals of sales with lines, stored products of the others, one join of the lines."""

from __future__ import annotations

from decimal import Decimal

from tillroll.operators.reco_reports import basket_detail


def test_totals_come_with_the_lines(spark):
    docs = spark.createDataFrame([(1, [7]), (2, [8, 9]), (3, [])], "sale_id long, basket_products array<long>")
    items = spark.createDataFrame(
        [(1, 1, 7, 2.0, Decimal(5), Decimal(9)), (1, 2, 8, 3.0, Decimal(4), None), (4, 1, 7, 1.0, Decimal(1), Decimal(1))],
        "sale_id long, line_n long, product_id long, quantity double, unit_price decimal(18,2), net_amount decimal(18,2)")
    products = spark.createDataFrame([(7, "Pen", "Office")], "product_id long, name string, category string")
    detail = basket_detail(docs, items, products)
    rows = {(r.sale_id, r.line_n): (r.product_id, r.product_name, r.subtotal, r.basket_total) for r in detail.collect()}
    assert rows == {(1, 1): (7, "Pen", 9.0, 9.0), (1, 2): (8, "Producto #8", 12.0, 9.0),
                    (2, 1): (8, "Producto #8", None, None), (2, 2): (9, "Producto #9", None, None)}
    # Each further join by sale holds another sorted copy of the lines in the same task.
    assert detail._jdf.queryExecution().optimizedPlan().toString().count("Join") == 3
