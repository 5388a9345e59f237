"""Report jobs over the stored recommendation documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import reco_reports as rr
from tillroll.operators import uptake
from tillroll.sources.tables import read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reco_documents")


def latest_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return rr.latest_recommendations(_docs(spark, root))


def recommendation_sale_context(spark: SparkSession, root: str) -> DataFrame:
    return rr.sale_context(_docs(spark, root), read_table(spark, root, "sale_headers"),
                           read_table(spark, root, "customers"))


def recommendation_basket_detail(spark: SparkSession, root: str) -> DataFrame:
    return rr.basket_detail(_docs(spark, root), read_table(spark, root, "sales_items"),
                            read_table(spark, root, "products"))


def flatten_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return rr.flatten_recommendations(_docs(spark, root))


def sale_recommendation_stats(spark: SparkSession, root: str) -> DataFrame:
    return rr.sale_recommendation_stats(flatten_recommendations(spark, root))


def recommendation_stats(spark: SparkSession, root: str) -> DataFrame:
    return rr.recommendation_stats(_docs(spark, root))


def recommendation_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return rr.score_histogram(flatten_recommendations(spark, root))


def most_recommended_products(spark: SparkSession, root: str) -> DataFrame:
    return rr.most_recommended(flatten_recommendations(spark, root),
                               read_table(spark, root, "products"))


def uncovered_sales(spark: SparkSession, root: str) -> DataFrame:
    return rr.uncovered_sales(_docs(spark, root))


def recommendation_uptake(spark: SparkSession, root: str) -> DataFrame:
    """The first later purchase, if any, of each recommended product by the same customer."""
    return uptake.uptake(_docs(spark, root), read_table(spark, root, "sale_headers"), read_table(spark, root, "sales_items")).select(
        "sale_id", "product_id", "customer_id", "recommended_at", "bought_at", "bought_sale_id")
