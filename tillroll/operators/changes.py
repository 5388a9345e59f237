"""Field-wise keyed upserts of change records into store tables.

Each used record carries a key and some fields; an explicit null is a value.
For every key and column the current value is the one of the highest-offset
record that carried the field; a column no record carried keeps the starting
value, new keys start all-null and nothing is deleted.

The change log is first reduced to one row per key holding, for every column,
the highest (offset, partition) that carried it and the text it carried.  The
reduction is an aggregate of `max` and `max_by`, which Spark combines map-side
(a hot key costs one partial row per task) and which is associative,
commutative and idempotent: reducing a batch onto an earlier reduction gives
the same result as reducing everything at once, and replaying records changes
nothing.  Typing and the merge with the starting table happen after the
reduction, in one full outer join on the key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import MONEY
from tillroll.functions.text import parse_iso_date, parse_local_timestamp
from tillroll.sources.messages import classify, distinct_records


def whole_number(s: Column) -> Column:
    """JSON text of a number or a numeric string to bigint; fractions and other text are null."""
    digits = F.regexp_extract(s, r"^\s*([+-]?[0-9]+)(?:\.0*)?\s*$", 1).try_cast("bigint")
    power = F.when(s.rlike("^[^a-zA-Z]*[eE][^a-zA-Z]*$"), s.try_cast("decimal(38,18)"))
    return F.coalesce(digits, F.when(power == F.floor(power), power.try_cast("bigint")))


CASTS = {
    "bigint": whole_number,
    "money": lambda s: s.try_cast(MONEY),
    "double": lambda s: s.try_cast("double"),
    "date": parse_iso_date,
    "timestamp_ntz": parse_local_timestamp,
    "string": lambda s: s,
}


@dataclass(frozen=True)
class Entity:
    """A store table fed by one topic: its key and its typed columns."""

    topic: str
    keys: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]

    @property
    def value_columns(self) -> list[tuple[str, str]]:
        return [(c, t) for c, t in self.columns if c not in self.keys]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def spark_type(self, kind: str) -> str:
        return {"money": MONEY}.get(kind, kind)


PRODUCTS = Entity("erp.products", ("product_id",), (
    ("product_id", "bigint"), ("name", "string"), ("category", "string"),
    ("subcategory", "string"), ("unit_price", "money"), ("unit_cost", "money"),
    ("supplier_code", "string"), ("stock", "bigint"), ("created_at", "date"),
    ("active", "bigint"),
))
CUSTOMERS = Entity("erp.customers", ("customer_id",), (
    ("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
    ("email", "string"), ("phone", "string"), ("city", "string"), ("state", "string"),
    ("country", "string"), ("segment", "string"), ("age", "bigint"),
    ("registration_date", "date"),
))
SALES = Entity("erp.sales", ("sale_id",), (
    ("sale_id", "bigint"), ("sale_datetime", "timestamp_ntz"), ("customer_id", "bigint"),
    ("store_id", "string"), ("payment_type", "string"), ("items_count", "bigint"),
    ("gross_amount", "money"), ("discount_header", "money"), ("tax", "money"),
    ("total_amount", "money"),
))
SALES_ITEMS = Entity("erp.sales_items", ("sale_id", "line_n"), (
    ("sale_id", "bigint"), ("line_n", "bigint"), ("product_id", "bigint"),
    ("quantity", "double"), ("unit_price", "money"), ("gross_amount", "money"),
    ("line_discount", "money"), ("net_amount", "money"),
))
ENTITIES = {e.topic: e for e in (PRODUCTS, CUSTOMERS, SALES, SALES_ITEMS)}


def _set(c: str) -> str:
    return f"_set_{c}"


def _val(c: str) -> str:
    return f"_val_{c}"


def keyed_changes(classified: DataFrame, entity: Entity, *more: Column) -> DataFrame:
    """Routed records of the entity's topic with their typed key and `more`; key-less ones dropped."""
    routed = classified.where(
        (F.col("topic") == entity.topic) & (F.col("status") == "routed")
    )
    keyed = routed.select(
        *[whole_number(F.col("fields")[k]).alias(k) for k in entity.keys],
        "fields",
        F.struct("offset", "partition").alias("_order"),
        *more,
    )
    present = F.lit(True)
    for k in entity.keys:
        present = present & F.col(k).isNotNull()
    return keyed.where(present)


def lacks_key(entity: Entity) -> Column:
    """True for a routed record of the entity's topic without a usable key."""
    missing = F.lit(False)
    for k in entity.keys:
        missing = missing | whole_number(F.col("fields")[k]).isNull()
    return (F.col("topic") == entity.topic) & (F.col("status") == "routed") & missing


def reduce_changes(changes: DataFrame, entity: Entity, *more: str) -> DataFrame:
    """One row per key (and value of `more`): for every column the latest order that carried it and its text."""
    aggs = []
    for c, _ in entity.value_columns:
        carried = F.when(F.map_contains_key(F.col("fields"), F.lit(c)), F.col("_order"))
        aggs.append(F.max(carried).alias(_set(c)))
        aggs.append(F.max_by(F.col("fields")[c], carried).alias(_val(c)))
    return changes.groupBy(*entity.keys, *more).agg(*aggs)


def combine_reduced(reductions: DataFrame, entity: Entity) -> DataFrame:
    """One row per key from the rows of several reductions, as if their changes were reduced together."""
    aggs = []
    for c, _ in entity.value_columns:
        aggs.append(F.max(_set(c)).alias(_set(c)))
        aggs.append(F.max_by(F.col(_val(c)), F.col(_set(c))).alias(_val(c)))
    return reductions.groupBy(*entity.keys).agg(*aggs)


def merge_reduced(older: DataFrame, newer: DataFrame, entity: Entity) -> DataFrame:
    """Combine two reductions; the result equals reducing both change sets together."""
    return combine_reduced(older.unionByName(newer), entity)


def apply_reduced(start: DataFrame | None, reduced: DataFrame, entity: Entity) -> DataFrame:
    """The current table: starting rows with the reduced changes applied field by field."""
    if start is None:
        merged = reduced
        base = {c: F.lit(None).cast(entity.spark_type(t)) for c, t in entity.value_columns}
    else:
        cols = [F.col(k) for k in entity.keys] + [
            F.col(c).alias(f"_old_{c}") for c, _ in entity.value_columns
        ]
        merged = start.select(*cols).join(reduced, list(entity.keys), "full_outer")
        base = {c: F.col(f"_old_{c}") for c, _ in entity.value_columns}
    out = [F.col(k).cast("bigint").alias(k) for k in entity.keys]
    for c, kind in entity.value_columns:
        typed = CASTS[kind](F.col(_val(c))).cast(entity.spark_type(kind))
        out.append(
            F.when(F.col(_set(c)).isNotNull(), typed).otherwise(base[c]).alias(c)
        )
    return merged.select(*out).select(*entity.names)


def overlay(start: DataFrame, changed: DataFrame, entity: Entity) -> DataFrame:
    """`start` with the field texts of `changed` (the keys and `fields`, a map) set on the rows of their keys."""
    old = start.select(*entity.keys, *[F.col(c).alias(f"_old_{c}") for c, _ in entity.value_columns])
    fields = F.col("fields")
    return old.join(changed, list(entity.keys), "full_outer").select(*entity.keys, *[
        F.when(F.coalesce(F.map_contains_key(fields, F.lit(c)), F.lit(False)), CASTS[kind](fields[c]).cast(entity.spark_type(kind)))
        .otherwise(F.col(f"_old_{c}")).alias(c) for c, kind in entity.value_columns]).select(*entity.names)


def merge_changes(start: DataFrame | None, messages: DataFrame, entity: Entity) -> DataFrame:
    """Batch form: apply every distinct change record of the entity's topic to `start`."""
    classified = classify(distinct_records(messages))
    return apply_reduced(start, reduce_changes(keyed_changes(classified, entity), entity), entity)


def valid_sale_events(messages: DataFrame) -> DataFrame:
    """Sale records with a whole-number sale_id (or legacy id), with time and customer."""
    return sale_events(classify(distinct_records(messages.where(F.col("topic") == SALES.topic))))


def event_sale_id(fields: Column) -> Column:
    """The sale that a record of the sales topic announces, by its current or legacy field name."""
    return whole_number(F.coalesce(fields["sale_id"], fields["id"]))


def event_time(fields: Column) -> Column:
    return parse_local_timestamp(F.coalesce(fields["sale_datetime"], fields["fecha_venta"]))


def sale_events(classified: DataFrame) -> DataFrame:
    """The valid sale events among distinct, classified records."""
    f = F.col("fields")
    events = classified.where((F.col("topic") == SALES.topic) & (F.col("status") == "routed")).select(
        "partition", "offset",
        event_sale_id(f).alias("sale_id"),
        event_time(f).alias("sale_time"),
        whole_number(f["customer_id"]).alias("customer_id"),
        F.col("timestamp").alias("published"),
    )
    return events.where(F.col("sale_id").isNotNull())
