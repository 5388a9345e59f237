"""What the stream has said about each sale, before and after every batch.

Spark's state store keeps, for each sale, the latest value of every field of its header
and lines.  A batch yields the sales whose values changed, with the values from before,
so that running sums can take a sale out of its old place and put it into its new one.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillroll.operators import changes as ch
from tillroll.sources.messages import classify

HEADER = ""
VALUES = "map<string,map<string,string>>"  # HEADER or a line number, then field to text


def changed_sales(messages: DataFrame, *entities: ch.Entity) -> DataFrame:
    """(sale_id, before, after) for every sale that a batch changes, as VALUES; `before` is null for a new sale.

    `entities` are SALES, SALES_ITEMS or both.
    """
    classified = classify(messages.where(F.col("topic").isin([e.topic for e in entities])))
    parts = []
    for entity in entities:
        line = F.lit(HEADER) if entity is ch.SALES else F.col("line_n").cast("string")
        columns = F.array(*[F.lit(c) for c, _ in entity.value_columns])
        fields = F.map_filter("fields", lambda name, _: F.array_contains(columns, name))
        parts.append(ch.keyed_changes(classified, entity).select(
            "sale_id", line.alias("part"), F.map_keys(fields).alias("names"), F.map_values(fields).alias("texts"),
            F.col("_order.offset").alias("offset"), F.col("_order.partition").alias("partition")))
    changes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    states = changes.groupBy("sale_id").applyInPandasWithState(
        _remember, "sale_id long, before string, after string", "latest string", "update", GroupStateTimeout.NoTimeout)
    return states.select("sale_id", *[F.from_json(c, VALUES).alias(c) for c in ("before", "after")])


def _remember(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    latest = json.loads(state.get[0]) if state.exists else {}
    before = _values(latest) if state.exists else None
    for frame in frames:
        for row in frame.itertuples(index=False):
            own, order = latest.setdefault(row.part, {}), [int(row.offset), int(row.partition)]
            for name, text in zip(row.names, row.texts, strict=True):
                if name not in own or order > own[name][0]:
                    own[name] = [order, text]
    state.update((json.dumps(latest),))
    after = _values(latest)
    if after != before:
        yield pd.DataFrame({"sale_id": [key[0]], "before": [before], "after": [after]})


def _values(latest: dict) -> str:
    return json.dumps({part: {name: text for name, (_, text) in fields.items()} for part, fields in latest.items()})


def typed(values: Column, entity: ch.Entity) -> list[Column]:
    """The columns of an entity from its field texts; a field without a value is null."""
    return [ch.CASTS[kind](values[name]).cast(entity.spark_type(kind)).alias(name) for name, kind in entity.value_columns]
