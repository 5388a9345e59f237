"""Summary marts over the store tables: daily, store, product, customer, category.

Money is summed as exact decimals, so results do not depend on partition order,
and converted to double only on output.  Null group keys are kept as their own
group; distinct counts ignore null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import SPANISH_MONTHS, month_name


def _sum0(c: str | F.Column, to: str = "double") -> F.Column:
    """Sum that skips nulls and is 0 when every value is null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(to)


def _mean(c: str) -> F.Column:
    """Mean of the non-null values from an exact sum; null when there are none."""
    return (F.sum(F.col(c)).cast("double") / F.count(F.col(c))).cast("double")


def daily_sales_summary(sales: DataFrame) -> DataFrame:
    """Revenue, orders, mean order value, distinct customers and items per day."""
    return (
        sales.groupBy(F.to_date("sale_datetime").alias("date"))
        .agg(
            _sum0("total_amount").alias("total_sales"),
            F.count(F.lit(1)).alias("total_orders"),
            _mean("total_amount").alias("avg_order_value"),
            F.count_distinct("customer_id").alias("total_customers"),
            _sum0("items_count", "bigint").alias("total_items"),
        )
        .orderBy("date")
    )


def store_analysis(sales: DataFrame) -> DataFrame:
    """Revenue, orders, mean order value, items and distinct customers per store."""
    return (
        sales.groupBy("store_id")
        .agg(
            _sum0("total_amount").alias("total_sales"),
            F.count(F.lit(1)).alias("total_orders"),
            _mean("total_amount").alias("avg_order_value"),
            _sum0("items_count", "bigint").alias("total_items"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .orderBy(F.desc("total_sales"))
    )


def _line_revenue() -> F.Column:
    """quantity * unit_price as an exact decimal, null unless both are present."""
    return F.col("quantity").cast("decimal(20,6)") * F.col("unit_price")


def _lines_with_header(items: DataFrame, sales: DataFrame) -> DataFrame:
    return items.join(sales.select("sale_id"), "sale_id", "left_semi")


def _ranked(df: DataFrame, order: list[F.Column], k: int) -> DataFrame:
    """The first k rows in `order` with rank = 1..k (a top-k report)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(items: DataFrame, sales: DataFrame, k: int = 50) -> DataFrame:
    """The k products with the highest revenue before discount and tax."""
    per_product = _lines_with_header(items, sales).groupBy("product_id").agg(
        F.sum("quantity").cast("double").alias("total_quantity"),
        _sum0(_line_revenue()).alias("total_revenue"),
        F.count_distinct("sale_id").alias("total_orders"),
    )
    order = [F.desc(F.round("total_revenue", 2)), F.asc("product_id")]
    return _ranked(per_product, order, k).select(
        "rank", "product_id", "total_quantity", "total_revenue", "total_orders"
    )


def customer_analysis(sales: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the highest spend, with orders, mean, dates and stores."""
    per_customer = sales.groupBy("customer_id").agg(
        _sum0("total_amount").alias("total_spent"),
        F.count(F.lit(1)).alias("total_orders"),
        _mean("total_amount").alias("avg_order_value"),
        F.min("sale_datetime").alias("first_purchase"),
        F.max("sale_datetime").alias("last_purchase"),
        F.count_distinct("store_id").alias("stores_visited"),
    )
    order = [F.desc(F.round("total_spent", 2)), F.asc_nulls_last("customer_id")]
    return _ranked(per_customer, order, k).select(
        "rank", "customer_id", "total_spent", "total_orders", "avg_order_value",
        "first_purchase", "last_purchase", "stores_visited",
    )


def category_analysis(items: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, quantity and orders per (category, subcategory) of known products."""
    lines = _lines_with_header(items, sales).join(
        products.select("product_id", "category", "subcategory"), "product_id"
    )
    return (
        lines.groupBy("category", "subcategory")
        .agg(
            _sum0(_line_revenue()).alias("total_revenue"),
            _sum0("quantity").alias("total_quantity"),
            F.count_distinct("sale_id").alias("total_orders"),
        )
        .orderBy(F.desc("total_revenue"))
    )


def monthly_sales_by_store(sales: DataFrame, year: int | None = None) -> DataFrame:
    """Revenue per (year, month, store) with Spanish month names."""
    dated = sales.where(F.col("sale_datetime").isNotNull()).withColumns(
        {"year": F.year("sale_datetime"), "month": F.month("sale_datetime")}
    )
    if year is not None:
        dated = dated.where(F.col("year") == year)
    return (
        dated.groupBy("year", "month", "store_id")
        .agg(_sum0("total_amount").alias("total_sales"))
        .select(
            F.col("year").cast("int"),
            F.col("month").cast("int"),
            month_name(F.col("month"), SPANISH_MONTHS).alias("month_name"),
            "store_id",
            "total_sales",
        )
        .orderBy("year", "month", "store_id")
    )


def table_audit(sales: DataFrame, items: DataFrame, products: DataFrame,
                customers: DataFrame) -> DataFrame:
    """Row counts and control totals of the store tables."""
    def audit(name, df, revenue, orders):
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            (F.sum(revenue).cast("double") if revenue else F.lit(None).cast("double")).alias(
                "revenue"),
            (F.count_distinct(orders) if orders else F.lit(None).cast("bigint")).alias("orders"),
        )

    parts = [
        audit("sale_headers", sales, "total_amount", "sale_id"),
        audit("sales_items", items, "net_amount", "sale_id"),
        audit("products", products, None, None),
        audit("customers", customers, None, None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_reconciliation(sales: DataFrame, daily: DataFrame, stores: DataFrame) -> DataFrame:
    """Checks that daily and store marts add up to the sales table.

    Sums are exact decimals, so `ok` means equal to the cent whatever their size.
    """
    total = F.sum(F.col("total_sales").cast("decimal(28,2)"))
    d = daily.agg(total.alias("ds"), F.sum("total_orders").alias("do"))
    s = stores.agg(total.alias("ss"), F.sum("total_orders").alias("so"))
    t = sales.agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("ts"),
        F.count(F.lit(1)).alias("tn"),
    )
    one = _one_row(d, s, t)
    def check(name: str, left: str, right: str) -> F.Column:
        return F.struct(F.lit(name).alias("check_name"),
                        F.col(left).cast("double").alias("left"),
                        F.col(right).cast("double").alias("right"),
                        F.coalesce(F.col(left) == F.col(right), F.lit(False)).alias("ok"))

    checks = F.array(
        check("daily_sales", "ds", "ts"),
        check("store_sales", "ss", "ts"),
        check("daily_orders", "do", "tn"),
        check("store_orders", "so", "tn"),
    )
    return one.select(F.inline(checks))


def _one_row(*aggs: DataFrame) -> DataFrame:
    """Put single-row aggregates side by side (each side has exactly one row)."""
    tagged = [a.withColumn("_k", F.lit(1)) for a in aggs]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.join(F.broadcast(t), "_k")
    return out.drop("_k")
