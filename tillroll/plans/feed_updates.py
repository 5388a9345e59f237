"""Load a newer, longer export of the order-line feed into a store that holds an earlier one.

Only the rows that the export gained are priced and numbered.  Everything else comes from
the stored tables: ids continue from the highest issued, an order's totals grow by its
new lines, and a stored customer or product keeps its attributes.  So the result equals a
load of the whole export, and no id ever changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import MONEY
from tillroll.functions.text import strip_blanks
from tillroll.operators import dimensions, feed, keys
from tillroll.plans.normalize import sale_lines

CHANGES = ("order_code string, sale_id bigint, change string, lines_added bigint, items_count bigint, "
           "gross_amount decimal(18,2)")


def extend_star_schema(raw: DataFrame, store: dict[str, str], out_dir: str) -> tuple[dict[str, str], DataFrame]:
    """Write the store with the rows that `raw` has after the last one loaded.

    `store` holds the table paths that load_star_schema or an earlier call returned; the
    tables there are left as they are, and a failed run leaves them current.  Returns the
    new paths and one row (CHANGES) for each order that gained lines.  An export without
    newer rows changes nothing: the paths stay the same.
    """
    spark = raw.sparkSession
    old = {name: spark.read.parquet(path) for name, path in store.items()}
    paths = {name: f"{out_dir}/{name}" for name in store}

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(paths[name])
        return spark.read.parquet(paths[name])

    last = old["progress"].first()["last_row"]
    row = strip_blanks(F.col("row_id")).try_cast("decimal(38,0)")
    newer = raw if last is None else raw.where(row > F.lit(last).cast("decimal(38,0)"))
    checked_path = f"{out_dir}/checked"
    feed.with_validation(feed.clean_feed(newer)).write.mode("errorifexists").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    if checked.isEmpty():
        return store, spark.createDataFrame([], CHANGES)

    write("progress", checked.agg(F.max("row_seq").alias("last_row")))
    write("rejects", old["rejects"].unionByName(checked.where("reason IS NOT NULL").drop("row_seq")))
    kept = feed.with_order_date(checked.where("reason IS NULL").drop("reason"))
    lines = write("lines", _numbered_on(feed.price_lines(kept), old["sales"]))
    new_keys = keys.continue_surrogate_keys(old["keys"], lines).withColumn("new", F.lit(True))
    all_keys = write("keys", old["keys"].drop("new").withColumn("new", F.lit(False)).unionByName(new_keys))
    new_keys = all_keys.where("new")

    write("products", old["products"].unionByName(dimensions.build_products(lines, new_keys)))
    seen = feed.first_order_dates(checked.select("customer_id", "order_date").unionByName(old["rejects"].select("customer_id", "order_date")))
    write("customers", _registered_earlier(old["customers"], seen).unionByName(dimensions.build_customers(lines, new_keys, seen)))
    sales = write("sales", _grown(old["sales"], lines).unionByName(
        dimensions.build_sale_headers(lines, all_keys.where("new OR kind <> 'sale'"))))
    write("sales_items", old["sales_items"].unionByName(sale_lines(lines, all_keys)))

    added = lines.groupBy(F.col("order_id").alias("order_code")).agg(F.count("*").alias("lines_added"), F.min("line_n").alias("first_line"))
    changes = sales.join(added, "order_code").select(
        "order_code", "sale_id", F.when(F.col("first_line") == 1, "new").otherwise("extended").alias("change"),
        "lines_added", "items_count", "gross_amount")
    return paths, changes


def _numbered_on(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Line numbers that continue where the stored order ends."""
    stored = sales.select(F.col("order_code").alias("order_id"), F.col("items_count").alias("_stored"))
    numbered = feed.number_lines(lines).join(stored, "order_id", "left")
    return numbered.withColumn("line_n", F.col("line_n") + F.coalesce("_stored", F.lit(0))).drop("_stored")


def _registered_earlier(customers: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Stored customers; the registration date moves back if an earlier order has appeared."""
    dates = first_dates.withColumnRenamed("customer_code", "_code")
    earlier = dimensions.registration_before(F.col("customer_code"), F.col("first_order_date"))
    return customers.join(dates, F.col("customer_code").eqNullSafe(F.col("_code")), "left").withColumn(
        "registration_date", F.least("registration_date", earlier)).select(*customers.columns)


def _grown(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored sale headers, with the amounts of orders that gained lines worked out again."""
    added = lines.groupBy(F.col("order_id").alias("order_code")).agg(
        F.count("*").alias("_n"), F.sum("gross_amount").alias("_gross"), F.sum("net_amount").alias("_added"))
    joined = sales.join(added, "order_code", "left")
    grown = joined.where("_n IS NOT NULL").withColumns({
        "items_count": F.col("items_count") + F.col("_n"),
        "gross_amount": (F.col("gross_amount") + F.col("_gross")).cast(MONEY),
        "_net": F.col("total_amount") - F.col("tax") + F.col("discount_header") + F.col("_added"),
    })
    same = joined.where("_n IS NULL")
    return same.select(*sales.columns).unionByName(dimensions.with_header_amounts(grown).select(*sales.columns))
