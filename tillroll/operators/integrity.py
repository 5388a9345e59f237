"""Sales whose header, lines, customer or products do not fit together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import MONEY, money
from tillroll.operators.dimensions import TAX_RATE


def integrity_faults(sales: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """(check_name, sale_id, stored, expected) for every check that a sale fails.

    `no_header`, `no_lines`, `unknown_customer` and `unknown_product` name what is
    missing.  `items_count`, `gross_amount`, `tax` (a cent off passes) and
    `total_amount` compare the header with its lines.  The lines are summed once per
    sale and meet their header in one join; each sale then runs through all checks.
    """
    known = products.select("product_id", F.lit(True).alias("_product")).distinct()
    lines = items.join(known, "product_id", "left").groupBy("sale_id").agg(
        F.count("*").alias("_lines"), F.sum("gross_amount").alias("_gross"),
        F.sum(F.col("gross_amount") - F.col("line_discount")).alias("_net"),
        F.max(F.col("_product").isNull()).alias("_unknown"),
    )
    buyers = customers.select("customer_id", F.lit(True).alias("_customer")).distinct()
    headers = sales.join(buyers, "customer_id", "left").withColumn("_header", F.lit(True))
    joined = headers.join(lines, "sale_id", "full_outer")

    has_header, has_lines = F.col("_header").isNotNull(), F.col("_lines").isNotNull()
    taxed = F.col("_net") - F.col("discount_header")
    expected_tax = money(F.lit(TAX_RATE).cast("decimal(3,2)") * taxed)

    def missing(name: str, failed: Column) -> Column:
        return _check(name, failed, F.lit(None), F.lit(None))

    def differs(name: str, expected: Column, allowed: str = "0.00") -> Column:
        off = F.abs(F.col(name) - expected) > F.lit(allowed).cast("decimal(3,2)")
        return _check(name, has_header & has_lines & F.coalesce(off, F.lit(True)), F.col(name), expected)

    checks = F.array(
        missing("no_header", ~has_header), missing("no_lines", ~has_lines),
        missing("unknown_customer", F.col("customer_id").isNotNull() & F.col("_customer").isNull()),
        missing("unknown_product", F.coalesce(F.col("_unknown"), F.lit(False))),
        differs("items_count", F.col("_lines")), differs("gross_amount", F.col("_gross")),
        differs("tax", expected_tax, "0.01"), differs("total_amount", taxed + F.col("tax")),
    )
    return joined.select("sale_id", F.inline(F.filter(checks, lambda c: c["failed"]))).select(
        "check_name", "sale_id", "stored", "expected")


def _check(name: str, failed: Column, stored: Column, expected: Column) -> Column:
    return F.struct(F.lit(name).alias("check_name"), failed.alias("failed"), stored.cast(MONEY).alias("stored"), expected.cast(MONEY).alias("expected"))
