"""Recommender jobs: baskets, support, co-occurrence, training and scoring."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import campaigns, evaluation
from tillroll.operators import recommend as rec
from tillroll.operators.similar_products import packed_lists
from tillroll.session import materialize, new_run_dir, short_lived_shuffles
from tillroll.sources.tables import read_table

# Sales are scored in parts of about so many basket rows, but in no more parts than this.
PART_ROWS = 1_000_000
MOST_PARTS = 16


def _items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_items")


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_headers")


def sale_baskets(spark: SparkSession, root: str) -> DataFrame:
    return rec.sale_baskets(_items(spark, root), _sales(spark, root))


def recency_weights(spark: SparkSession, root: str) -> DataFrame:
    return rec.recency_weights(_items(spark, root), _sales(spark, root), rec.HALF_LIFE_MONTHS)


def item_support(spark: SparkSession, root: str) -> DataFrame:
    return rec.item_support(rec.weighted_baskets(_items(spark, root)))


def item_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    out = rec.item_cooccurrence(rec.weighted_baskets(_items(spark, root)))
    return out.select("item", "other", F.col("together").cast("bigint").alias("together"))


def item_similarity(spark: SparkSession, root: str) -> DataFrame:
    return rec.item_similarity(rec.weighted_baskets(_items(spark, root)))


def save_model(model: DataFrame, support: DataFrame, path: str) -> dict[str, str]:
    """Write the model's neighbour and support tables; returns their paths."""
    paths = {"item_sim": f"{path}/item_sim", "item_support": f"{path}/item_support"}
    model.write.mode("errorifexists").parquet(paths["item_sim"])
    support.write.mode("errorifexists").parquet(paths["item_support"])
    return paths


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return (spark.read.parquet(f"{path}/item_sim"), spark.read.parquet(f"{path}/item_support"))


def _train_and_save(spark: SparkSession, root: str, half_life: float | None,
                    min_support: float, name: str) -> DataFrame:
    model, support = rec.train(_items(spark, root), _sales(spark, root), half_life, min_support)
    path = new_run_dir(spark, name)
    save_model(model, support, path)
    return load_model(spark, path)[0]


def recommender_training(spark: SparkSession, root: str) -> DataFrame:
    """Train without decay, write item_sim and item_support, return item_sim."""
    return _train_and_save(spark, root, None, rec.MIN_SUPPORT, "model")


def recommender_training_decayed(spark: SparkSession, root: str) -> DataFrame:
    """Train with a six-month half-life on basket weights."""
    return _train_and_save(spark, root, rec.HALF_LIFE_MONTHS, rec.MIN_SUPPORT, "model_decayed")


def _recommended(spark: SparkSession, root: str,
                 finish: Callable[[DataFrame], DataFrame] = lambda recs: recs) -> DataFrame:
    """Train on the sale lines, score every sale and write what `finish` makes of the recommendations.

    `finish` may look at all recommendations of a sale at once, but not at several sales.
    Sales are scored in parts, one after the other, so the neighbour lists on
    their way to the sales take disk for one part only.
    """
    path = new_run_dir(spark, "recommended")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    with short_lived_shuffles(spark):
        items = _items(spark, root)
        basket_rows = stored("baskets", rec.baskets(items))
        model = stored("item_sim", rec.train(items, basket_rows=basket_rows)[0].select("item", "neighbor", "sim"))
        packed = stored("neighbours", packed_lists(model))
        parts = min(MOST_PARTS, 1 + basket_rows.count() // PART_ROWS)
        for part in range(parts):
            own = basket_rows.where(F.pmod(F.xxhash64("sale_id"), F.lit(parts)) == part)
            recs = rec.recommend(items, model, basket_rows=own, packed=packed)
            finish(recs).write.mode("append").parquet(f"{path}/sales")
    return spark.read.parquet(f"{path}/sales")


def recommend_for_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Top-5 recommendations per sale from a model trained on the same lines."""
    return _recommended(spark, root)


def recommendation_percentages(spark: SparkSession, root: str) -> DataFrame:
    return _recommended(spark, root, rec.percentages)


def enrich_recommendations(spark: SparkSession, root: str) -> DataFrame:
    recs = recommend_for_baskets(spark, root).select("sale_id", "rank", "product_id")
    return rec.enrich(recs, read_table(spark, root, "products"))


def recommendation_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Score every sale with lines and write one recommendation document per sale."""
    items, sales = _items(spark, root), _sales(spark, root)
    model = recommender_training(spark, root)
    docs = rec.recommendation_documents(sales, items, rec.recommend(items, model),
                                        read_table(spark, root, "products"))
    path = new_run_dir(spark, "recommendations")
    docs.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def recommender_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Hide each product of the newest month's baskets from a model trained without that month.

    The ranks and their summary (hit rate, mean reciprocal rank) are written under the
    run folder.
    """
    learned, tested = evaluation.split_newest_month(_items(spark, root), _sales(spark, root))
    path = new_run_dir(spark, "evaluation")
    save_model(*rec.train(learned), path)
    evaluation.hidden_product_ranks(tested, load_model(spark, path)[0]).write.mode("errorifexists").parquet(f"{path}/ranks")
    ranks = spark.read.parquet(f"{path}/ranks")
    evaluation.hit_summary(ranks).write.mode("errorifexists").parquet(f"{path}/summary")
    return ranks


def customer_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten new products for each customer: run 'current' from all sales, run 'test' without the newest month.

    Both models are saved under the run folder, with the number of products of run
    'test' that were bought in the newest month, beside that of the most-bought ones.
    """
    sales, items = _sales(spark, root), _items(spark, root)
    path = new_run_dir(spark, "campaigns")
    bought = materialize(campaigns.purchases(sales, items))
    newest = F.lit(bought.agg(F.max("month")).first()[0]).cast("date")
    early = sales.where(F.to_date("sale_datetime") < newest).select("sale_id")
    runs = {"test": (bought.where(F.col("month") < newest), items.join(early, "sale_id", "left_semi")), "current": (bought, items)}
    for run, (known, lines) in runs.items():
        save_model(*rec.train(lines), f"{path}/{run}")
        model = load_model(spark, f"{path}/{run}")[0]
        campaigns.recommend_to_customers(known, model).select(F.lit(run).alias("run"), "*").write.mode("append").parquet(f"{path}/recommended")
    found = spark.read.parquet(f"{path}/recommended")
    later = bought.where(F.col("month") == newest)
    most_bought = campaigns.recommend_to_customers(runs["test"][0], load_model(spark, f"{path}/test")[0], weight=0.0)
    counts = [(campaigns.hits(found.where("run = 'test'"), later), campaigns.hits(most_bought, later))]
    spark.createDataFrame(counts, "hits long, most_bought_hits long").write.mode("errorifexists").parquet(f"{path}/hits")
    return found
