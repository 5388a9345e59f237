"""Item-to-item cosine recommender: baskets, support, co-occurrence, similarity,
top neighbours and scoring of baskets.

A basket is the set of distinct products of one sale.  Support s(i) is the
(weighted) number of baskets holding i, co-occurrence c(i, j) the (weighted)
number holding both, and sim(i, j) = c / (sqrt(s_i) * sqrt(s_j) + 1e-9).

Pairs are enumerated per basket, which is quadratic in basket size.  Large
baskets are split into chunks of products by a hash of the product, and the pair
join is keyed by (sale, chunk of the first item, chunk of the second item), so a
single huge basket is spread over many tasks instead of one.  Items below the
support threshold are removed before pairing; that leaves every similarity
unchanged because support itself is counted on the full baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.similar_products import similar_products
from tillroll.session import materialize

MIN_SUPPORT = 5
TOP_NEIGHBOURS = 100
TOP_RECOMMENDATIONS = 5
HALF_LIFE_MONTHS = 6
EPSILON = 1e-9
# Products per chunk when a basket is split for pair enumeration.
PAIR_CHUNK = 64


def baskets(items: DataFrame) -> DataFrame:
    """Distinct (sale_id, product_id) of the sale lines; quantity plays no part.

    The lines are hash-partitioned by (sale, product), so a sale holding a large
    share of all lines is spread over many tasks.  The partition count is fixed
    to the session's shuffle partitions: baskets are small but every later step
    multiplies them (pairs, candidates), so adaptive coalescing of this shuffle
    into a few partitions would serialise that work.
    """
    lines = items.where(F.col("product_id").isNotNull()).select("sale_id", "product_id")
    n = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(n, "sale_id", "product_id").dropDuplicates(["sale_id", "product_id"])


def sale_baskets(items: DataFrame, sales: DataFrame) -> DataFrame:
    """Baskets with their sale's time; sales without a header keep a null time."""
    return baskets(items).join(
        sales.select("sale_id", "sale_datetime"), "sale_id", "left"
    )


def recency_weights(items: DataFrame, sales: DataFrame,
                    half_life_months: float | None = HALF_LIFE_MONTHS) -> DataFrame:
    """Weight 0.5^(months / half_life) of each sale with lines.

    months counts whole calendar months before the newest sale with lines (days
    are ignored); a sale without a time, or a half-life of None or <= 0, has weight 1.
    """
    sale_ids = items.select("sale_id").distinct()
    timed = sale_ids.join(sales.select("sale_id", "sale_datetime"), "sale_id", "left")
    t = F.col("sale_datetime")
    if half_life_months is None or half_life_months <= 0:
        return timed.select("sale_id", F.lit(None).cast("int").alias("months"),
                            F.lit(1.0).alias("weight"))
    # The newest time is one scalar; it is computed once and inlined as a literal.
    ref = timed.agg(F.max(t).alias("ref")).first()["ref"]
    if ref is None:
        months = F.lit(None).cast("int")
    else:
        months = ((F.lit(ref.year) - F.year(t)) * 12 + F.lit(ref.month) - F.month(t)).cast("int")
    weight = F.coalesce(F.pow(F.lit(0.5), months / F.lit(float(half_life_months))), F.lit(1.0))
    return timed.select("sale_id", months.alias("months"), weight.alias("weight"))


def weighted_baskets(items: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """(sale_id, product_id, w); w = 1 without weights."""
    return _weighted(baskets(items), weights)


def _weighted(b: DataFrame, weights: DataFrame | None) -> DataFrame:
    if weights is None:
        return b.withColumn("w", F.lit(1.0))
    return b.join(weights.select("sale_id", F.col("weight").alias("w")), "sale_id", "left") \
        .withColumn("w", F.coalesce(F.col("w"), F.lit(1.0)))


def item_support(wb: DataFrame) -> DataFrame:
    """Σw per product, single-product baskets included."""
    return wb.groupBy("product_id").agg(F.sum("w").cast("double").alias("support"))


def _chunked(wb: DataFrame, chunk: int) -> DataFrame:
    """Add the basket's chunk count and each product's chunk within its basket."""
    sizes = wb.groupBy("sale_id").agg(F.count(F.lit(1)).alias("_size"))
    # Fewer than one row for each `chunk` rows of baskets, so it can go to every task.
    large = F.broadcast(sizes.where(F.col("_size") > chunk))
    return wb.join(large, "sale_id", "left").withColumn(
        "_chunks", F.coalesce(F.ceil(F.col("_size") / F.lit(chunk)).cast("int"), F.lit(1))
    ).withColumn("_chunk", F.pmod(F.xxhash64("product_id"), F.col("_chunks")).cast("int"))


def pair_counts(wb: DataFrame, chunk: int = PAIR_CHUNK) -> DataFrame:
    """Σw per unordered pair (item < other) of products sharing a basket.

    Each product row is repeated once per chunk of its basket, on the left as
    (chunk, any) and on the right as (any, chunk), so every pair of chunks of a
    basket meets under one join key.  Baskets of at most `chunk` products have a
    single chunk and are not repeated at all.

    A column `support` of the baskets comes along as `si` and `so`, so that the pairs, far more
    than the baskets, need no join with the products.
    """
    c = _chunked(wb, chunk)
    supports = ["si", "so"] if "support" in wb.columns else []
    left = c.select(
        "sale_id", F.col("product_id").alias("item"), "w", *[F.col("support").alias(x) for x in supports[:1]],
        F.col("_chunk").alias("ca"),
        F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("cb"),
    )
    right = c.select(
        "sale_id", F.col("product_id").alias("other"), *[F.col("support").alias(x) for x in supports[1:]],
        F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("ca"),
        F.col("_chunk").alias("cb"),
    )
    pairs = left.join(right, ["sale_id", "ca", "cb"]).where(F.col("item") < F.col("other"))
    return pairs.groupBy("item", "other").agg(F.sum("w").alias("together"), *[F.max(x).alias(x) for x in supports])


def mirror(pairs: DataFrame, value: str) -> DataFrame:
    """Both directions of each unordered pair."""
    return pairs.select(
        F.inline(F.array(
            F.struct(F.col("item").alias("item"), F.col("other").alias("other"),
                     F.col(value).alias(value)),
            F.struct(F.col("other").alias("item"), F.col("item").alias("other"),
                     F.col(value).alias(value)),
        ))
    )


def item_cooccurrence(wb: DataFrame) -> DataFrame:
    """c(item, other) for every ordered pair of different products sharing a basket."""
    return mirror(pair_counts(wb), "together")


def item_similarity(wb: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """sim(item, neighbor) of co-occurring pairs whose products both reach min_support."""
    support = item_support(wb)
    frequent = support.where(F.col("support") >= min_support)
    sims = pair_counts(wb.join(frequent, "product_id")).select(
        "item", "other",
        (F.col("together") / (F.sqrt("si") * F.sqrt("so") + F.lit(EPSILON))).alias("sim"),
    )
    return mirror(sims, "sim").withColumnRenamed("other", "neighbor")


def top_neighbors(sim: DataFrame, k: int = TOP_NEIGHBOURS) -> DataFrame:
    """Each item's k best neighbours by sim rounded to 9 places, ties by neighbour id."""
    w = Window.partitionBy("item").orderBy(F.desc(F.round("sim", 9)), F.asc("neighbor"))
    return (
        sim.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("item", "neighbor", "sim", "rank")
    )


def train(items: DataFrame, sales: DataFrame | None = None,
          half_life_months: float | None = None, min_support: float = MIN_SUPPORT,
          k: int = TOP_NEIGHBOURS, basket_rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(item_sim, item_support) of the recommender; decay only with a half-life.

    `basket_rows` may pass the materialized baskets of `items`.
    """
    weights = None
    if half_life_months is not None and half_life_months > 0:
        weights = recency_weights(items, sales, half_life_months)
    # The weighted baskets feed support, pairing and sizes; they are written once.
    wb = _weighted(baskets(items) if basket_rows is None else basket_rows, weights)
    if basket_rows is None or weights is not None:
        wb = materialize(wb)
    model = top_neighbors(item_similarity(wb, min_support), k)
    support = item_support(wb).select(F.col("product_id").alias("item"), "support")
    return model, support


def recommend(items: DataFrame, model: DataFrame, k: int = TOP_RECOMMENDATIONS,
              basket_rows: DataFrame | None = None, packed: DataFrame | None = None) -> DataFrame:
    """Top k products per sale by summed similarity to its basket, basket items excluded.

    `basket_rows` may pass the materialized baskets of `items`, `packed` the stored packed_lists of the model.
    """
    b = materialize(baskets(items)) if basket_rows is None else basket_rows
    own = b.select(F.col("sale_id").alias("owner"), "product_id")
    scored = similar_products(own, model, k, packed).select(F.col("owner").alias("sale_id"), "product_id", F.col("sim").alias("score"))
    w = Window.partitionBy("sale_id").orderBy(F.desc(F.round("score", 9)), F.asc("product_id"))
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("sale_id", "rank", "product_id", "score")
    )


def percentages(recs: DataFrame) -> DataFrame:
    """Relevance, confidence and ranking percentages within each sale's list."""
    w = Window.partitionBy("sale_id")
    lo, hi, n = F.min("score").over(w), F.max("score").over(w), F.count(F.lit(1)).over(w)
    # Scores tie at nine places, as in the ranking; an all-tied list has no relevance.
    tied = F.round(hi, 9) == F.round(lo, 9)
    x = F.when(tied, F.lit(0.0)).otherwise(F.lit(100.0) * (F.col("score") - lo) / F.when(~tied, hi - lo))
    return recs.select(
        "sale_id", "rank", "product_id", "score",
        F.round(x, 2).alias("relevancia_percentage"),
        F.round(F.least(F.lit(100.0), F.lit(1.2) * x), 2).alias("confidence_percentage"),
        F.round(F.lit(100.0) * (n - F.col("rank") + 1) / n, 2).alias("ranking_percentage"),
    )


UNKNOWN_CATEGORY = "Sin categoría"


def product_label(product_id: F.Column) -> F.Column:
    return F.concat(F.lit("Producto #"), product_id.cast("string"))


def enrich(recs: DataFrame, products: DataFrame) -> DataFrame:
    """Attach product name and category, with defaults for unknown products."""
    p = products.select("product_id", F.col("name").alias("_n"), F.col("category").alias("_c"))
    return recs.join(p, "product_id", "left").select(
        *[c for c in recs.columns],
        F.coalesce(F.col("_n"), product_label(F.col("product_id"))).alias("product_name"),
        F.coalesce(F.col("_c"), F.lit(UNKNOWN_CATEGORY)).alias("category"),
    )


ALGO = "itemcf_cosine_v1"


def recommendation_documents(sales: DataFrame, items: DataFrame, recs: DataFrame,
                             products: DataFrame, algo: str = ALGO) -> DataFrame:
    """One recommendation document per sale that has lines; customer and time are null without a header.

    `recs` are a sale's ranked recommendations (recommend).  basket_products
    lists the sale's lines in line order, repeats kept; entries carry name,
    category, score, percentages and ranking, best first; a sale without
    candidates gets an empty list.
    """
    scored = enrich(percentages(recs), products)
    entry = F.struct(
        F.col("rank").alias("_rank"),
        F.col("product_id"), F.col("product_name"), F.col("category"),
        F.col("score").alias("relevancia"), F.col("score"),
        F.col("relevancia_percentage"), F.col("relevancia_percentage").alias("score_percentage"),
        F.col("confidence_percentage"), F.col("rank").alias("ranking"),
        F.col("ranking_percentage"),
    )
    # At most k entries per sale, so the collected list is bounded.
    entries = scored.groupBy("sale_id").agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    baskets_by_line = items.groupBy("sale_id").agg(
        F.array_sort(F.collect_list(F.struct("line_n", "product_id"))).alias("_b"))
    headers = sales.select("sale_id", "customer_id", F.col("sale_datetime").alias("timestamp"))
    docs = (
        baskets_by_line.join(headers, "sale_id", "left")
        .join(entries, "sale_id", "left")
    )
    fields = [f for f in scored.select(entry.alias("e")).schema["e"].dataType.names if f != "_rank"]
    return docs.select(
        "sale_id", "customer_id", "timestamp",
        F.filter(F.transform("_b", lambda x: x["product_id"]), lambda p: p.isNotNull()).alias(
            "basket_products"),
        F.transform(F.coalesce(F.col("_e"), F.array()), lambda x: F.struct(*[x[f].alias(f) for f in fields])
                    ).alias("recommendations"),
        F.lit(algo).alias("algo"),
        F.localtimestamp().alias("created_at"),
    )
