"""Typing of exported entity text by column name, on made-up export rows."""

from __future__ import annotations

from tillroll.sources.entities import to_keyed_messages, type_entity_columns


def test_products_typing(spark):
    rows = [("7", " Lamp ", "Home", "Lights", "12.50", "x", "SUP-HOM", "3.9", "2024-01-02", "1"),
            ("", "", None, "  ", "", "", "", "", "", ""),
            ("-2.7", "Desk", "Office", "Desks", "1e2", "8", "SUP-OFF", "two", " ", "0")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [
        "product_id", "name", "category", "subcategory", "unit_price", "unit_cost", "supplier_code",
        "stock", "created_at", "active"]))
    got = type_entity_columns(df, "products").collect()
    assert dict(type_entity_columns(df, "products").dtypes)["stock"] == "bigint"
    assert (got[0].product_id, got[0].name, got[0].unit_price, got[0].unit_cost, got[0].stock) == (7, "Lamp", 12.5, 0.0, 3)
    assert got[0].created_at == "2024-01-02"
    assert (got[1].product_id, got[1].name, got[1].category, got[1].subcategory, got[1].unit_price) == (None, None, None, "", None)
    assert (got[2].product_id, got[2].unit_price, got[2].stock, got[2].created_at) == (-2, 100.0, 0, "")


def test_customers_and_lines_typing(spark):
    cust = spark.createDataFrame([("5", "\tAna ", "44.0"), ("6", "Bo", "old")],
                                 "customer_id string, first_name string, age string")
    c = type_entity_columns(cust, "customers").collect()
    assert (c[0].customer_id, c[0].first_name, c[0].age) == (5, "Ana", 44)
    assert c[1].age == 0
    lines = spark.createDataFrame([("1", "2", "3", "2.5", "4.10", "10.25", "0", "10.25")],
                                  "sale_id string, line_n string, product_id string, quantity string, "
                                  "unit_price string, gross_amount string, line_discount string, net_amount string")
    li = type_entity_columns(lines, "sales_items").first()
    assert (li.sale_id, li.line_n, li.product_id, li.quantity, li.unit_price) == (1, 2, 3, 2.5, 4.1)


def test_keyed_messages_keep_nulls_and_text(spark):
    df = spark.createDataFrame([(1, 'Say "hi", José', None)], "customer_id bigint, first_name string, age bigint")
    m = to_keyed_messages({"customers": df}).first()
    assert m.topic == "erp.customers" and m.key == "1"
    assert m.value == '{"customer_id":1,"first_name":"Say \\"hi\\", José","age":null}'
