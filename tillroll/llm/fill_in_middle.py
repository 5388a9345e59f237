"""Documents rearranged so that a model learns to fill in their middle.

A document is cut at two of its unit boundaries, drawn from a hash of its key, and
written as prefix, suffix, middle or as suffix, prefix, middle, with a mark before each
part.  The cuts are unit numbers; a learned rank index turns them into byte offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rank_index import RankIndex

SLICE_BYTES = 4 << 20
BLOCK_BYTES = 1 << 20
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


@dataclass(frozen=True)
class Layout:
    """How documents are rearranged.

    `percent` of them are, and of these `suffix_first` percent start with the suffix.
    `unit` is a pattern: a unit reaches from the start of one match to that of the next,
    and the first one starts with the text.  None: every code point is a unit.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    percent: int = 90
    suffix_first: int = 20
    seed: int = 1
    unit: str | None = None

    def __post_init__(self):
        marks = self.marks
        if len(set(marks)) < 3 or not all(marks) or {m[0] for m in marks} & set("".join(m[1:] for m in marks)):
            raise ValueError("marks must differ, and none may hold the first character of one further on")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def rearrange(docs: DataFrame, layout: Layout = Layout(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_units, form, prefix_units, middle_units, output) for every row of `docs`.

    A null text counts as empty and a null key as an empty one.  Empty texts and texts
    that hold a mark stay as they are: form plain, without unit counts of parts.  Rows
    with equal keys are cut by the same draws.  Other columns of `docs` are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{layout.seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]
    unit = regex.compile(layout.unit) if layout.unit else None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False), dtype=np.int64)
            at = 0
            while at < batch.num_rows:
                most = (sizes[at - 1] if at else 0) + SLICE_BYTES
                end = max(at + 1, int(np.searchsorted(sizes, most, side="right")))
                yield cut_slice(batch.slice(at, end - at), layout, unit)
                at = end

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), *draws)
    return rows.mapInArrow(
        cut, f"key {kind}, n_units long, form string, prefix_units long, middle_units long, output string"
    ).withColumnRenamed("key", key)


def cut_slice(rows: pa.RecordBatch, layout: Layout, unit: regex.Pattern | None) -> pa.RecordBatch:
    texts = [t.as_buffer() for t in rows.column("text").cast(pa.binary())]
    data = b"".join(texts)
    ends = np.cumsum([0, *map(len, texts)])
    units, index = index_units(data, ends, unit)
    draws = [rows.column(f"draw_{i}").to_numpy() for i in range(4)]
    cuts = np.sort([draws[0] % (units + 1), draws[1] % (units + 1)], axis=0)
    first = np.cumsum(units) - units
    a, b = index.lookup(first + cuts)
    marked = np.any([pc.match_substring(rows.column("text"), m).to_numpy(zero_copy_only=False) for m in layout.marks], axis=0)
    plain = marked | (units == 0) | (draws[2] % 100 >= layout.percent)
    suffix_first = draws[3] % 100 < layout.suffix_first
    form = np.where(plain, PLAIN, np.where(suffix_first, SUFFIX_FIRST, PREFIX_FIRST))
    prefix, suffix, middle = (m.encode() for m in layout.marks)
    output, view = [], memoryview(data)
    for start, low, high, end, kind in zip(ends, a, b, ends[1:], form, strict=False):
        if kind == PLAIN:
            output.append(bytes(view[start:end]))
            continue
        parts = [prefix, view[start:low], suffix, view[high:end]]
        if kind == SUFFIX_FIRST:
            parts = parts[2:] + parts[:2]
        output.append(b"".join([*parts, middle, view[low:high]]))
    return pa.record_batch(
        [rows.column("key"), pa.array(units), pa.array(form.tolist(), pa.string()), pa.array(cuts[0], mask=plain),
         pa.array(cuts[1] - cuts[0], mask=plain), pa.array(output, pa.binary()).cast(pa.string())],
        ["key", "n_units", "form", "prefix_units", "middle_units", "output"],
    )


def index_units(data: bytes, ends: np.ndarray, unit: regex.Pattern | None) -> tuple[np.ndarray, RankIndex]:
    """Units of every text, and the index of all their boundaries, `data` being the texts in a row."""
    index, raw = RankIndex(), np.frombuffer(data, np.uint8)
    if unit is None:
        lead = (raw & 0xC0) != 0x80
        units = np.array([np.count_nonzero(lead[a:b]) for a, b in zip(ends, ends[1:], strict=False)], np.int64)
        for at in range(0, len(raw), BLOCK_BYTES):
            index.add(at + np.flatnonzero(lead[at : at + BLOCK_BYTES]))
    else:
        units = np.zeros(len(ends) - 1, np.int64)
        for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
            if a < b:
                starts = np.array([m.start() for m in unit.finditer(data[a:b].decode())] or [0], np.int64)
                starts[0] = 0
                characters = np.flatnonzero((raw[a:b] & 0xC0) != 0x80)
                starts = starts[starts < len(characters)]  # an empty match may follow the last character
                units[i] = len(starts)
                index.add(a + characters[starts])
    index.add(ends[-1:])
    return units, index


def restored(output: Column, form: Column, layout: Layout = Layout()) -> Column:
    """The text that a rearranged `output` was made from; null if it is null."""
    after = lambda whole, mark: F.substring_index(whole, mark, -1)
    before = lambda whole, mark: F.substring_index(whole, mark, 1)
    head, middle = before(output, layout.middle), after(output, layout.middle)
    prefix = F.when(form == SUFFIX_FIRST, after(head, layout.prefix)).otherwise(after(before(head, layout.suffix), layout.prefix))
    suffix = F.when(form == SUFFIX_FIRST, after(before(head, layout.prefix), layout.suffix)).otherwise(after(head, layout.suffix))
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, middle, suffix))
