"""Demand periods, forecasts and orders on made-up sales."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.operators import demand
from tillroll.plans import reports


def test_periods_end_with_the_latest_sale(spark):
    day = lambda n: dt.datetime(2024, 3, 1, 23) - dt.timedelta(days=n)
    sales = spark.createDataFrame([(1, day(0)), (2, day(27)), (3, day(28)), (4, day(90)), (5, None)], "sale_id long, sale_datetime timestamp_ntz")
    items = spark.createDataFrame([(1, 7, 2.0), (2, 7, None), (2, 7, 3.0), (3, 7, 4.0), (4, 8, 1.0), (5, 7, 9.0), (6, 7, 9.0)], "sale_id long, product_id long, quantity double")
    products = spark.createDataFrame([(7, "S", 1), (8, "S", None), (9, "S", 3)], "product_id long, supplier_code string, stock long")
    history = demand.units_by_period(products, sales, items)
    assert {r.product_id: r.units for r in history.collect()} == {7: [5, 4, 0, 0], 8: [0, 0, 0, 1], 9: [0, 0, 0, 0]}
    plan = {r.product_id: r for r in demand.replenishment(history, demand.Fit(1.0, 0.5)).collect()}
    assert (plan[7].sold, plan[7].sold_forecast, plan[7].demand_forecast, plan[7].order_quantity) == (5, 4, 3.5, 3)
    assert plan[8].order_quantity == 1 and plan[9].order_quantity == 0
    empty = demand.units_by_period(products, sales.limit(0), items)
    assert {r.demand_forecast for r in demand.replenishment(empty, demand.fit(empty)).collect()} == {0.0}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_period(spark, data_dir, scale):
    rows = reports.replenishment_plan(spark, f"{data_dir}/{scale}").collect()
    root = f"{data_dir}/{scale}"
    units = demand.units_by_period(*(spark.read.parquet(f"{root}/{t}.parquet") for t in ("products", "sale_headers", "sales_items")))
    error = demand.forecast_error(units.where("active = 1"), demand.fit(units.where("active = 1"))).first()
    assert sum((r.sold - r.sold_forecast) ** 2 for r in rows) == pytest.approx(error.forecast)
    assert error.forecast <= error.repeated
