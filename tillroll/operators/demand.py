"""Demand forecasts of products and what to order for them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 28
TESTED_PERIODS = 3
# How much of a forecast comes from the newest period; 1 repeats that period.
WEIGHTS = (1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1, 0.05)


@dataclass(frozen=True)
class Fit:
    """The weights that forecast best, without and with the last period as a test."""

    tested: float
    current: float


def units_by_period(products: DataFrame, sales: DataFrame, items: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """`products` with `units`: what each sold in every period of `days`, the one that ends with the latest sale first.

    Quantities are summed per product and period before they meet in a row, which has a
    number for each period.
    """
    dated = sales.where("sale_datetime IS NOT NULL").select("sale_id", F.to_date("sale_datetime").alias("date"))
    first, last = dated.agg(F.min("date"), F.max("date")).first()
    periods = 0 if last is None else (last - first).days // days + 1
    period = F.floor(F.datediff(F.lit(last).cast("date"), "date") / days).cast("int")
    sold = items.join(dated, "sale_id").groupBy("product_id", period.alias("period")).agg(F.sum("quantity").alias("units"))
    known = sold.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("period", F.coalesce("units", F.lit(0.0))))).alias("known"))
    units = F.array(*[F.coalesce(F.col("known")[p], F.lit(0.0)) for p in range(max(periods, 1))])
    return products.join(known, "product_id", "left").withColumn("units", units).drop("known")


def forecast(units: Column, after: int, weight: float) -> Column:
    """Units of the period before number `after`, smoothed over all older ones; the oldest starts the level."""
    older = F.reverse(F.slice(units, after + 1, F.greatest(F.size(units) - after, F.lit(0))))
    level = F.aggregate(older, F.lit(None).cast("double"), lambda level, now: F.coalesce(level + weight * (now - level), now))
    return F.greatest(F.coalesce(level, F.lit(0.0)), F.lit(0.0))


def fit(history: DataFrame) -> Fit:
    """Choose weights by the squared errors of forecasts for earlier periods, over all products."""
    error = lambda period, weight: F.sum(F.pow(F.get("units", F.lit(period)) - forecast(F.col("units"), period + 1, weight), 2))
    errors = history.agg(*[
        F.coalesce(error(period, weight), F.lit(0.0)).alias(f"{period}:{i}") for period in range(TESTED_PERIODS + 1) for i, weight in enumerate(WEIGHTS)]).first()
    best = lambda periods: WEIGHTS[min(range(len(WEIGHTS)), key=lambda i: sum(errors[f"{p}:{i}"] for p in periods))]
    return Fit(best(range(1, TESTED_PERIODS + 1)), best(range(TESTED_PERIODS)))


def replenishment(history: DataFrame, weights: Fit) -> DataFrame:
    """Units sold in the last period, their forecast from before, the next period's forecast and what to order."""
    units = F.col("units")
    demand = forecast(units, 0, weights.current)
    return history.select(
        "product_id", "supplier_code", "stock", F.get(units, F.lit(0)).alias("sold"), forecast(units, 1, weights.tested).alias("sold_forecast"),
        demand.alias("demand_forecast"), F.greatest(F.ceil(demand - F.coalesce("stock", F.lit(0))), F.lit(0)).cast("bigint").alias("order_quantity"))


def forecast_error(history: DataFrame, weights: Fit) -> DataFrame:
    """Summed squared error of the last period's forecast, beside that of repeating the period before."""
    units = F.col("units")
    sold, repeated = F.get(units, F.lit(0)), F.coalesce(F.get(units, F.lit(1)), F.lit(0.0))
    return history.agg(F.sum(F.pow(forecast(units, 1, weights.tested) - sold, 2)).alias("forecast"), F.sum(F.pow(repeated - sold, 2)).alias("repeated"))
