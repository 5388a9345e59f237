"""Reports over stored recommendation documents.

A document is one row holding its entries as an array, so per-document work
(ranking, percentages, counts) is done with array functions inside the row and
needs no shuffle; only cross-document summaries aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import strip_white
from tillroll.operators.recommend import UNKNOWN_CATEGORY, product_label


def _entry_score(e: F.Column) -> F.Column:
    return F.coalesce(e["relevancia"], e["score"])


def latest_recommendations(docs: DataFrame, n: int = 50) -> DataFrame:
    """The n most recently created documents; a missing creation time is filled after sorting."""
    order = [F.desc_nulls_last("created_at"), F.desc("sale_id")]
    top = docs.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "sale_id", "customer_id", "timestamp",
        F.coalesce(F.col("created_at"), F.col("timestamp")).alias("created_at"),
        F.coalesce(F.size("recommendations"), F.lit(0)).cast("int").alias("recommendation_count"),
        "algo",
    )


def sale_context(docs: DataFrame, sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Store, payment, total, items and customer name and e-mail of each document's sale."""
    h = sales.select(
        "sale_id", "store_id", "payment_type", "total_amount", "items_count",
        F.col("customer_id").alias("_hc"),
    )
    d = docs.select("sale_id", F.col("customer_id").alias("_dc"), "basket_products").join(
        h, "sale_id", "left"
    ).withColumn("customer_id", F.coalesce(F.col("_dc"), F.col("_hc")))
    c = customers.select("customer_id", "first_name", "last_name", F.col("email").alias("_e"))
    full = strip_white(
        F.concat_ws(" ", strip_white(F.col("first_name")), strip_white(F.col("last_name")))
    )
    name = F.when(F.col("customer_id").isNull(), F.lit(None).cast("string")).when(
        F.coalesce(full, F.lit("")) == "", F.concat(F.lit("Cliente #"), F.col("customer_id").cast("string"))
    ).otherwise(full)
    return d.join(c, "customer_id", "left").select(
        "sale_id",
        F.coalesce(F.col("store_id"), F.lit("N/A")).alias("store_id"),
        F.coalesce(F.col("payment_type"), F.lit("N/A")).alias("payment_type"),
        F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.col("items_count"), F.size("basket_products").cast("bigint")).alias("items_count"),
        "customer_id",
        name.alias("customer_name"),
        F.coalesce(F.col("_e"), F.lit("N/A")).alias("email"),
    )


def basket_detail(docs: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Priced lines behind each document, or its stored product ids when it has no lines."""
    d = docs.select("sale_id", "basket_products")
    # A fixed number of partitions keeps each task's sorted lines few; adaptive coalescing would merge them.
    n = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = items.repartition(n, "sale_id").join(d.select("sale_id").repartition(n, "sale_id"), "sale_id", "left_semi")
    # The join leaves the lines ordered by sale, so the window adds no sort of its own.
    total = F.sum(F.coalesce(F.col("net_amount"), F.lit(0))).over(Window.partitionBy("sale_id")).cast("double")
    priced = lines.select(
        "sale_id", "line_n", "product_id", "quantity",
        F.col("unit_price").cast("double").alias("unit_price"),
        F.coalesce(F.col("net_amount").cast("double"),
                   F.col("quantity") * F.col("unit_price").cast("double")).alias("subtotal"),
        total.alias("basket_total"),
    )
    missing = d.join(items.select("sale_id"), "sale_id", "left_anti").select(
        "sale_id", F.posexplode("basket_products").alias("pos", "product_id")
    ).select(
        "sale_id", (F.col("pos") + 1).cast("bigint").alias("line_n"), "product_id",
        F.lit(None).cast("double").alias("quantity"), F.lit(None).cast("double").alias("unit_price"),
        F.lit(None).cast("double").alias("subtotal"), F.lit(None).cast("double").alias("basket_total"),
    )
    p = products.select("product_id", F.col("name").alias("_n"), F.col("category").alias("_c"))
    return priced.unionByName(missing).join(p, "product_id", "left").select(
        "sale_id", "line_n", "product_id",
        F.coalesce(F.col("_n"), product_label(F.col("product_id"))).alias("product_name"),
        F.coalesce(F.col("_c"), F.lit(UNKNOWN_CATEGORY)).alias("category"),
        "quantity", "unit_price", "subtotal", "basket_total",
    )


def flatten_recommendations(docs: DataFrame) -> DataFrame:
    """One row per stored entry, reconciling field names and filling missing percentages.

    Entries are re-ranked inside each document by score rounded to 4 places
    (descending, ties by stored position); the percentages that are missing are
    recomputed from the document's scores and these ranks.
    """
    e = F.col("recommendations")
    keyed = docs.select(
        "sale_id",
        "recommendations",
        F.transform(e, lambda x, i: F.struct(
            _entry_score(x).isNull().alias("missing"),
            (-F.round(_entry_score(x), 4)).alias("neg"),
            i.alias("pos"),
            x.alias("e"),
        )).alias("_k"),
    ).select(
        "sale_id",
        F.array_sort("_k").alias("_k"),
        F.array_min(F.transform(e, _entry_score)).alias("_lo"),
        F.array_max(F.transform(e, _entry_score)).alias("_hi"),
        F.size(e).alias("_n"),
    )
    rows = keyed.select(
        "sale_id", "_lo", "_hi", "_n", F.posexplode("_k").alias("_r", "k")
    )
    score = _entry_score(F.col("k.e"))
    rng = F.when(F.col("_hi") == F.col("_lo"), F.lit(1.0)).otherwise(F.col("_hi") - F.col("_lo"))
    x = F.lit(100.0) * (score - F.col("_lo")) / rng
    rank = (F.col("_r") + 1).cast("int")
    n = F.col("_n")
    pid = F.col("k.e.product_id")
    return rows.select(
        "sale_id",
        rank.alias("rank"),
        pid.alias("product_id"),
        F.coalesce(F.col("k.e.product_name"), F.col("k.e.name"), product_label(pid)).alias(
            "product_name"),
        score.alias("score"),
        F.coalesce(F.col("k.e.relevancia_percentage"), F.round(x, 2)).alias(
            "relevancia_percentage"),
        F.coalesce(F.col("k.e.confidence_percentage"),
                   F.round(F.least(F.lit(100.0), F.lit(1.2) * x), 2)).alias("confidence_percentage"),
        F.coalesce(F.col("k.e.ranking_percentage"),
                   F.round(F.lit(100.0) * (n - rank + 1) / n, 2)).alias("ranking_percentage"),
    )


def sale_recommendation_stats(flat: DataFrame) -> DataFrame:
    return flat.groupBy("sale_id").agg(
        F.avg("relevancia_percentage").alias("mean_relevance_pct"),
        F.max("relevancia_percentage").alias("max_relevance_pct"),
        F.avg("confidence_percentage").alias("mean_confidence_pct"),
        F.count(F.lit(1)).alias("recommendation_count"),
    )


def recommendation_stats(docs: DataFrame) -> DataFrame:
    """Score mean and range, distinct products, entries and documents."""
    entries = docs.select(F.explode("recommendations").alias("e"))
    return _stats_with_sales(entries, docs)


def _stats_with_sales(entries: DataFrame, docs: DataFrame) -> DataFrame:
    s = _entry_score(F.col("e"))
    entry_stats = entries.agg(
        F.avg(s).alias("mean_score"),
        F.max(s).alias("max_score"),
        F.min(s).alias("min_score"),
        F.count_distinct(F.col("e.product_id")).alias("distinct_products"),
        F.count(F.lit(1)).alias("entries"),
    ).withColumn("_k", F.lit(1))
    sales = docs.agg(F.count(F.lit(1)).alias("sales")).withColumn("_k", F.lit(1))
    # Both sides are single-row aggregates.
    return entry_stats.join(F.broadcast(sales), "_k").drop("_k")


def score_histogram(flat: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of scores in `bins` equal-width bins between the lowest and highest score."""
    scores = flat.where(F.col("score").isNotNull()).select("score")
    bounds = scores.agg(F.min("score").alias("lo"), F.max("score").alias("hi"), F.count("score").alias("n"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor((F.col("score") - F.col("lo")) / width).cast("int") + 1)
    )
    # bounds is a single row, broadcast to every task of the score scan.
    counted = scores.withColumn("_k", F.lit(1)).join(
        F.broadcast(bounds.withColumn("_k", F.lit(1))), "_k")
    per_bin = counted.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("entries"))
    grid = bounds.where(F.col("n") > 0).select(
        "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return grid.join(per_bin, "bin", "left").select(
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        (F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
    ).orderBy("bin")


def most_recommended(flat: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    counts = flat.groupBy("product_id").agg(F.count(F.lit(1)).alias("times"))
    order = [F.desc("times"), F.asc("product_id")]
    top = counts.orderBy(*order).limit(k)
    p = products.select("product_id", F.col("name").alias("_n"), F.col("category").alias("_c"))
    return top.join(p, "product_id", "left").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id", "times",
        F.coalesce(F.col("_n"), product_label(F.col("product_id"))).alias("product_name"),
        F.coalesce(F.col("_c"), F.lit(UNKNOWN_CATEGORY)).alias("category"),
    )


def uncovered_sales(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.size("basket_products"), F.lit(0)).cast("int")
    return docs.where(F.coalesce(F.size("recommendations"), F.lit(0)) == 0).select(
        "sale_id",
        size.alias("basket_size"),
        F.when(size == 0, F.lit("empty_basket")).otherwise(F.lit("no_neighbours")).alias("reason"),
    )
