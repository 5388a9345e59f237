"""Feed normalisation on made-up export rows with the usual defects."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
CENT = Decimal("0.01")


ROWS = [
    dict(row_id="1", order_id=" O1\t", order_date="10/1/2017", customer_id="C1", customer_name="Ana  María Pérez",
         product_id="P1", product_name="Desk", category="Furniture", region="West", ship_mode="Same Day",
         sales="80", quantity="4", discount="0.2"),
    dict(row_id="2", order_id="O1", order_date="10/1/2017", customer_id="C1", customer_name="Ana María Pérez",
         product_id="P2", product_name="Chair, \"big\"", category="Furniture", region="West", ship_mode="Same Day",
         sales="50", quantity="3.0", discount="0"),
    dict(row_id="2", order_id="O1", order_date="10/1/2017", customer_id="C1", customer_name="Ana María Pérez",
         product_id="P2", product_name="Chair, \"big\"", category="Furniture", region="West", ship_mode="Same Day",
         sales="50", quantity="3.0", discount="0"),
    dict(row_id="3", order_id="O2", order_date="9/1/2014", customer_id="C1", customer_name="Ana",
         product_id="P1", product_name="Desk renamed", category="Furniture", region="East", ship_mode="express air",
         sales="10", quantity="1", discount="0"),
    dict(row_id="4", order_id="O3", order_date="2025-13-45", customer_id="C2", customer_name="Bo",
         product_id="P3", sales="1", quantity="1", discount="0"),
    dict(row_id="5", order_id="O3", order_date="1/2/2020", customer_id="C2", customer_name="Bo",
         product_id="P3", sales="1,131.62", quantity="1", discount="0"),
    dict(row_id="6", order_id="O3", order_date="1/2/2020", customer_id="C2", customer_name="Bo",
         product_id="P3", sales="1", quantity="two", discount="0"),
    dict(row_id="7", order_id="O3", order_date="1/2/2020", customer_id="C2", customer_name="Bo",
         product_id="P3", sales="1", quantity="1", discount="1"),
    dict(row_id="8", order_id="O4", order_date="2/29/2021", customer_id="C3", customer_name="   ",
         product_id="P4", sales="1", quantity="1", discount="0"),
    dict(row_id="9", order_id="O5", order_date="3/1/2021", customer_id="C3", customer_name="   ",
         product_id="P4", category="Toys", region="South", sales="7", quantity="0", discount="0"),
    dict(row_id="10", order_id="O1", order_date="10/1/2017", customer_id="C1", customer_name="Ana",
         product_id="P1", category="Furniture", region="West", ship_mode="Same Day",
         sales="5", quantity="1", discount="0"),
]


def test_write_tables_round_trip(spark, tmp_path, data_dir):
    from tillroll.sources.tables import TABLE_COLUMNS, read_table, scan, write_tables

    root = f"{data_dir}/sf0.001"
    tables = {n: read_table(spark, root, n) for n in TABLE_COLUMNS}
    paths = write_tables(tables, str(tmp_path / "csv"), fmt="csv")
    back = spark.read.option("header", True).csv(paths["products"])
    assert back.columns == TABLE_COLUMNS["products"] and back.count() == tables["products"].count()
    ids = spark.createDataFrame([(1,), (2,), (2,)], "product_id bigint")
    picked = scan(spark, root, "products", ["product_id", "name"], ids=ids)
    assert sorted(r.product_id for r in picked.collect()) == [1, 2]
