"""What customers bought after it was recommended to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHO_AND_WHAT = ["customer_id", "product_id"]


def recommended_products(documents: DataFrame, sales: DataFrame) -> DataFrame:
    """(sale_id, product_id, customer_id, recommended_at): every product of a document's recommendations, once.

    A document without a customer takes that of its sale; one without a scoring time
    takes the time of the sale.
    """
    owners = sales.select("sale_id", F.col("customer_id").alias("_owner"))
    product_ids = F.array_distinct(F.transform("recommendations", lambda r: r["product_id"]))
    return documents.join(owners, "sale_id", "left").select(
        "sale_id", F.coalesce("customer_id", "_owner").alias("customer_id"),
        F.coalesce("created_at", "timestamp").alias("recommended_at"), F.explode(product_ids).alias("product_id"),
    ).where(F.col("product_id").isNotNull())


def uptake(documents: DataFrame, sales: DataFrame, items: DataFrame) -> DataFrame:
    """The first purchase of each recommended product by the same customer, after it was recommended.

    Recommendations and purchases stand in one table, read from the latest time back, so
    a recommendation finds the purchase it passed last.  A customer and product are read
    month by month, with the first purchase of the next month that has one carried over.
    So a busy customer spreads over tasks by product and month, and nothing is paired.
    """
    recommended = recommended_products(documents, sales)
    bought = (
        items.select("sale_id", "product_id")
        .join(sales.where(F.col("customer_id").isNotNull() & F.col("sale_datetime").isNotNull()), "sale_id")
        .groupBy(*WHO_AND_WHAT, F.col("sale_datetime").alias("at")).agg(F.min("sale_id").alias("bought_sale_id"))
    )
    purchase = F.struct(F.col("at").alias("bought_at"), "bought_sale_id")
    waiting = F.col("customer_id").isNotNull() & F.col("recommended_at").isNotNull()
    events = recommended.where(waiting).select(
        *WHO_AND_WHAT, F.col("recommended_at").alias("at"), "sale_id", F.lit(None).cast(bought.select(purchase.alias("p")).schema["p"].dataType).alias("purchase"),
    ).unionByName(bought.select(*WHO_AND_WHAT, "at", F.lit(None).cast("long").alias("sale_id"), purchase.alias("purchase")))
    events = events.withColumn("month", F.year("at") * 12 + F.month("at"))

    # At equal times a recommendation comes first here, and so misses the purchase.
    back = Window.partitionBy(*WHO_AND_WHAT, "month").orderBy(F.desc("at"), F.col("purchase").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    in_month = events.withColumn("next", F.last("purchase", ignorenulls=True).over(back)).where("purchase IS NULL")
    months = events.groupBy(*WHO_AND_WHAT, "month").agg(F.min("purchase").alias("first"))
    later = Window.partitionBy(*WHO_AND_WHAT).orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    carried = months.withColumn("later", F.last("first", ignorenulls=True).over(later)).drop("first")
    answered = in_month.join(carried, [*WHO_AND_WHAT, "month"]).withColumn("found", F.coalesce("next", "later"))
    return answered.select("sale_id", "product_id", "customer_id", F.col("at").alias("recommended_at"), "found.bought_at", "found.bought_sale_id").unionByName(
        recommended.where(~waiting).select(
            "sale_id", "product_id", "customer_id", "recommended_at",
            F.lit(None).cast("timestamp_ntz").alias("bought_at"), F.lit(None).cast("long").alias("bought_sale_id")))
