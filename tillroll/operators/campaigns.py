"""Products to recommend to each customer from all they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.similar_products import similar_products
from tillroll.session import materialize

PRODUCTS_EACH = 10
# What a summed similarity of 1 counts, against being bought by every customer.
SIMILARITY_WEIGHT = 0.1


def purchases(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (customer_id, product_id, month) of sales with a customer and a time."""
    known = sales.where("customer_id IS NOT NULL AND sale_datetime IS NOT NULL")
    month = F.trunc(F.to_date("sale_datetime"), "month")
    return items.where("product_id IS NOT NULL").join(known.select("sale_id", "customer_id", month.alias("month")), "sale_id").select(
        "customer_id", "product_id", "month").distinct()


def most_bought(bought: DataFrame) -> DataFrame:
    """(product_id, buyers, place): products by their number of customers; a row for each product of the catalogue."""
    buyers = bought.groupBy("product_id").agg(F.count_distinct("customer_id").alias("buyers"))
    return buyers.withColumn("place", F.row_number().over(Window.orderBy(F.desc("buyers"), "product_id")))


def recommend_to_customers(bought: DataFrame, model: DataFrame, k: int = PRODUCTS_EACH, weight: float = SIMILARITY_WEIGHT) -> DataFrame:
    """(customer_id, rank, product_id): k products that others bought and the customer did not, likeliest first.

    Products are scored by the share of customers who bought them and by their similarity
    to all that the customer bought.  A customer with n products is offered the n + k most
    bought ones beside the similar ones, so k new ones are among them if there are as many.
    """
    own = materialize(bought.select("customer_id", "product_id").distinct())
    products = materialize(most_bought(own))
    customers = own.groupBy("customer_id").agg(F.count("*").alias("n"))
    total = customers.count()
    share = F.col("buyers") / total
    popular = customers.select("customer_id", F.explode(F.sequence(F.lit(1), (F.col("n") + k).cast("int"))).alias("place")).join(
        products.select("place", "product_id"), "place").join(own, ["customer_id", "product_id"], "left_anti")
    # Of these, the k most bought are enough: any other needs a similarity to come before them.
    most = Window.partitionBy("customer_id").orderBy("place")
    candidates = popular.withColumn("new", F.row_number().over(most)).where(F.col("new") <= k).select("customer_id", "product_id", F.lit(0.0).alias("sim"))
    if weight:
        near = model.join(products.select(F.col("product_id").alias("neighbor"), share.alias("bonus")), "neighbor").select(
            "item", "neighbor", (weight * F.col("sim")).alias("sim"), "bonus")
        similar = similar_products(own.withColumnRenamed("customer_id", "owner"), near, k).withColumnRenamed("owner", "customer_id")
        candidates = candidates.unionByName(similar).groupBy("customer_id", "product_id").agg(F.sum("sim").alias("sim"))
    scored = candidates.join(products, "product_id").withColumn("score", F.round(share + F.col("sim"), 9))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("customer_id", "rank", "product_id")


def hits(recommended: DataFrame, later: DataFrame) -> int:
    """How many recommended products their customer bought later."""
    return recommended.join(later.select("customer_id", "product_id").distinct(), ["customer_id", "product_id"], "left_semi").count()
