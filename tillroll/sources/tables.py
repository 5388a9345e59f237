"""Stored tables, one Parquet dataset per table under a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_TABLES = ("products", "customers", "sale_headers", "sales_items")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


# Column order of each store table as it is written.
TABLE_COLUMNS = {
    "products": ["product_id", "name", "category", "subcategory", "unit_price", "unit_cost",
                 "supplier_code", "stock", "created_at", "active"],
    "customers": ["customer_id", "first_name", "last_name", "email", "phone", "city", "state",
                  "country", "segment", "age", "registration_date"],
    "sale_headers": ["sale_id", "sale_datetime", "customer_id", "store_id", "payment_type",
                     "items_count", "gross_amount", "discount_header", "tax", "total_amount"],
    "sales_items": ["sale_id", "line_n", "product_id", "quantity", "unit_price", "gross_amount",
                    "line_discount", "net_amount"],
}


def scan(spark: SparkSession, root: str, name: str, columns: list[str] | None = None,
         where=None, ids: DataFrame | None = None, id_column: str | None = None) -> DataFrame:
    """Projected scan with an optional filter, and an optional lookup of many ids.

    The projection and filter reach the Parquet reader; a lookup of many ids is a
    semi join (Spark broadcasts the id list when AQE finds it small).
    """
    df = read_table(spark, root, name)
    if where is not None:
        df = df.where(where)
    if ids is not None:
        key = id_column or ids.columns[0]
        df = df.join(ids.select(key).distinct(), key, "left_semi")
    return df.select(*columns) if columns else df


def write_tables(tables: dict[str, DataFrame], path: str, fmt: str = "parquet") -> dict[str, str]:
    """Write store tables in their fixed column order, as Parquet or as UTF-8 CSV with header."""
    out = {}
    for name, df in tables.items():
        cols = [c for c in TABLE_COLUMNS.get(name, df.columns) if c in df.columns]
        writer = df.select(*cols).write.mode("errorifexists")
        out[name] = f"{path.rstrip('/')}/{name}"
        if fmt == "csv":
            (writer.option("header", True).option("escape", '"').option("encoding", "UTF-8")
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(out[name]))
        else:
            writer.parquet(out[name])
    return out


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    jsc = spark.sparkContext._jsc
    path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = path.getFileSystem(jsc.hadoopConfiguration())
    return fs.exists(path)
