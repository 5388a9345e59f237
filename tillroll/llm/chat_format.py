"""Conversations as one training text each, with marked turns and a loss mask.

A turn is written as <|im_start|>role, a line break, its content and <|im_end|> with a
line break.  Control strings inside contents are escaped and can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
PART = "struct<kind:string,text:string,source:string,tokens:int>"
MEDIA = ("image", "audio", "document")
PLACEHOLDERS = {kind: f"<|{kind}|>" for kind in MEDIA}


def text_part(text: Column) -> Column:
    """The content of a turn that is plain text: one part; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("source"), F.lit(0).alias("tokens")))


def escape(text: Column) -> Column:
    r"""Put one more backslash between < and | wherever none or some stand there, so <| never appears."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def visit(state: Column, part: Column) -> Column:
    """Add a part to `state`: finished text, and open text that the next part may continue.

    Text is escaped once no more follows it, since two parts can hold a control string
    together.  Media become the placeholder of their kind; unknown kinds are left out.
    """
    visited = F.when(part["kind"] == "text", F.struct(
        state["finished"].alias("finished"), F.concat(state["open"], F.coalesce(part["text"], F.lit(""))).alias("open")))
    for kind, mark in PLACEHOLDERS.items():
        visited = visited.when(part["kind"] == kind, F.struct(
            F.concat(state["finished"], escape(state["open"]), F.lit(mark)).alias("finished"), F.lit("").alias("open")))
    return visited.otherwise(state)


def flatten(parts: Column) -> Column:
    """The parts of a turn as one text; null: empty."""
    nothing = F.struct(F.lit("").alias("finished"), F.lit("").alias("open"))
    return F.coalesce(F.aggregate(parts, nothing, visit, lambda state: F.concat(state["finished"], escape(state["open"]))), F.lit(""))


def format_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts",
                         trained_role: str = "assistant") -> DataFrame:
    """(key, formatted, loss_spans, attachments, expanded_tokens), one row for each conversation.

    `parts` is an array of PART.  Turns are in order of `turn`, then role and content;
    null turns come first, and null roles are empty.  loss_spans are the start and length
    (code points) of the contents of `trained_role`; attachments list kind, source and
    tokens of media parts in order; expanded_tokens is the room that the media take.

    Turns are formatted before they meet, and a running sum finds their places, so only
    the finished text of a conversation is gathered in one row.
    """
    media = F.filter(parts, lambda p: p["kind"].isin(*MEDIA))
    name = F.regexp_replace(F.regexp_replace(escape(F.coalesce(F.col(role), F.lit(""))), "%", "%25"), "\n", "%0A")
    head, body = F.concat(F.lit(START), name, F.lit("\n")), flatten(F.col(parts))
    written = turns.select(
        F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        head.alias("head"), body.alias("body"), F.coalesce(media, F.array().cast(f"array<{PART}>")).alias("media"),
    )
    order = ["turn", "role", "body"]
    before = Window.partitionBy("key").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("body") + len(END)
    placed = written.withColumn("start", F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head"))
    row = F.struct("start", F.concat("head", "body", F.lit(END)).alias("text"),
                   F.when(F.col("role") == trained_role, F.length("body")).alias("trained"), "media")
    kept = placed.groupBy("key").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    media = F.flatten(F.transform("turns", lambda t: t["media"]))
    return kept.select(
        F.col("key").alias(key),
        F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"].isNotNull()),
                    lambda t: F.struct(t["start"].alias("start"), t["trained"].cast("long").alias("length"))).alias("loss_spans"),
        F.transform(media, lambda m: F.struct(m["kind"].alias("kind"), m["source"].alias("source"), m["tokens"].alias("tokens"))).alias("attachments"),
        F.aggregate(media, F.lit(0).cast("long"), lambda n, m: n + F.coalesce(m["tokens"], F.lit(0))).alias("expanded_tokens"),
    )


def read_back(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, formatted, turns, trained): roles and contents, and those under the loss mask, as they were before."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, trained = [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns.append(read_turns(text))
                trained.append([unescape(text[s["start"] : s["start"] + s["length"]]) for s in spans])
            pairs = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.record_batch([*batch.columns[:2], pa.array(turns, pairs), pa.array(trained, pa.list_(pa.string()))],
                                  [key, "formatted", "turns", "trained"])

    kind = formatted.schema[key].dataType.simpleString()
    return formatted.select(key, "formatted", "loss_spans").mapInArrow(
        parse, f"`{key}` {kind}, formatted string, turns array<struct<role:string,text:string>>, trained array<string>")


def read_turns(formatted: str) -> list[dict[str, str]]:
    turns = []
    for turn in formatted.split(START)[1:]:
        role, text = turn.removesuffix(END).split("\n", 1)
        turns.append({"role": unescape(role.replace("%0A", "\n").replace("%25", "%")), "text": unescape(text)})
    return turns
