"""How well the recommender finds a product that is hidden from its basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import recommend as rec


def split_newest_month(items: DataFrame, sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines to learn from, lines to test on): those of sales in the newest calendar month are the test."""
    month = F.date_trunc("month", F.to_date("sale_datetime"))
    timed = items.join(sales.select("sale_id", month.alias("_month")), "sale_id", "left")
    newest = timed.agg(F.max("_month")).scalar()
    in_test = F.coalesce(F.col("_month") == newest, F.lit(False))
    return tuple(timed.where(which).drop("_month") for which in (~in_test, in_test))


def hidden_product_ranks(items: DataFrame, model: DataFrame, k: int = rec.TOP_RECOMMENDATIONS) -> DataFrame:
    """(sale_id, product_id, hit_rank): each product of each basket of two or more, hidden in turn.

    hit_rank is its place among the k best products for the rest of the basket, null if
    it is not among them.  A basket is scored once: hiding a product only takes its own
    share off the scores of its neighbours.  The products ahead of the hidden one are
    counted by full scores first, and those that lose their place without its share are
    taken off.
    """
    own = rec.baskets(items)
    several = own.groupBy("sale_id").agg(F.count("*").alias("n")).where("n > 1")
    own = own.join(several, "sale_id", "left_semi")
    shares = own.join(model.select(F.col("item").alias("product_id"), "neighbor", "sim"), "product_id").select(
        "sale_id", F.col("product_id").alias("giver"), F.col("neighbor").alias("product_id"), "sim")
    scored = (
        shares.select("sale_id", "product_id", "sim", F.lit(1).alias("givers"), F.lit(False).alias("in_basket"))
        .unionByName(own.select("sale_id", "product_id", F.lit(0.0).alias("sim"), F.lit(0).alias("givers"), F.lit(True).alias("in_basket")))
        .groupBy("sale_id", "product_id")
        .agg(F.sum("sim").alias("score"), F.sum("givers").alias("givers"), F.max("in_basket").alias("in_basket"))
    )
    # A sale has at most one row for each product of the catalogue here.
    best_first = Window.partitionBy("sale_id").orderBy(F.desc(F.round("score", 9)), "product_id")
    placed = scored.withColumn("ahead", F.sum(F.when(F.col("in_basket"), 0).otherwise(1)).over(best_first.rowsBetween(Window.unboundedPreceding, 0)))
    hidden = placed.where("in_basket").select("sale_id", F.col("product_id").alias("giver"), F.round("score", 9).alias("hidden_score"), "ahead", "givers")

    others = scored.where("NOT in_basket").select("sale_id", "product_id", "score", F.col("givers").alias("n"))
    left = F.round(F.col("score") - F.col("sim"), 9)
    beats = lambda score: (score > F.col("hidden_score")) | ((score == F.col("hidden_score")) & (F.col("product_id") < F.col("giver")))
    overtaken = (
        shares.join(others, ["sale_id", "product_id"]).join(hidden.drop("ahead", "givers"), ["sale_id", "giver"])
        .where(beats(F.round("score", 9)) & ((F.col("n") == 1) | ~beats(left)))
        .groupBy("sale_id", "giver").agg(F.count("*").alias("overtaken"))
    )
    rank = F.col("ahead") - F.coalesce("overtaken", F.lit(0)) + 1
    return hidden.join(overtaken, ["sale_id", "giver"], "left").select(
        "sale_id", F.col("giver").alias("product_id"), F.when((F.col("givers") > 0) & (rank <= k), rank).cast("int").alias("hit_rank"))


def hit_summary(ranks: DataFrame) -> DataFrame:
    """Number of hidden products, the share found, and the mean of 1 / rank with misses as 0."""
    return ranks.agg(
        F.count("*").alias("hidden_products"), F.avg(F.col("hit_rank").isNotNull().cast("int")).alias("hit_rate"),
        F.avg(F.coalesce(1 / F.col("hit_rank"), F.lit(0.0))).alias("mean_reciprocal_rank"))
