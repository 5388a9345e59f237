"""Word sequences that repeat back to back, found through Lyndon words.

Every maximal repetition has, under one of two opposite orders of the words, a root that
is the longest Lyndon word at its place.  The grouping phase of a suffix sorter gives the
length of these words for all places at once; equal stretches around a root then show
how far its repetition reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4
NARROWINGS = 8
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def find_runs(
    docs: DataFrame, key: str = "doc_id", text: str = "text",
    least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS,
) -> DataFrame:
    """(key, runs, collapsed) for every row of `docs`.

    Words are what stands between ASCII white space.  A run is a stretch of words with
    smallest period q that holds at least `least_words` words and `least_periods` (2 or
    more) times q words, and that no neighbour extends.  `runs` has start (the number of
    its first word, from 0), length and period, by start, then period.  `collapsed` is
    the text with the first q words of every run alone, joined by one space.  A null or
    empty text has no runs.  Repeated rows keep a result each; other columns are left out.
    """
    if least_periods < 2:
        raise ValueError("a repetition has two periods at least")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for content in batch.column(1).cast(pa.binary()):
                words = content.as_py().split()  # of bytes, so at ASCII white space alone
                found = word_runs(words, least_words, least_periods)
                runs.append([{"start": a, "length": n, "period": q} for a, n, q in found])
                collapsed.append(b" ".join(collapse(words, found)))
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
            yield pa.record_batch(
                [batch.column(0), pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["key", "runs", "collapsed"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return (
        docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .mapInArrow(search, f"key {kind}, runs {RUNS}, collapsed string").withColumnRenamed("key", key)
    )


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run contains after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def word_runs(words: list[bytes], least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of `words`, sorted by start, then period."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32)
    found = []
    for start, end in repetitive_stretches(ids, least_words, least_periods):
        part = np.unique(ids[start:end], return_inverse=True)[1]
        runs = {run for order in (part, part.max() - part) for run in runs_of_roots(part, lyndon_lengths(order), least_periods)}
        found += [(start + a, n, q) for a, n, q in runs if n >= max(least_words, least_periods * q)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_stretches(ids: np.ndarray, least_words: int, least_periods: int) -> Iterator[tuple[int, int]]:
    """Stretches outside of which no run can have a word.

    A run holds each of its words once a period or more often.  So a word that occurs
    fewer times in a stretch lies in no run there and parts it in two; this is repeated
    a few times, and what is left is searched in full.
    """
    open_stretches = [(0, len(ids), 0)]
    while open_stretches:
        start, end, narrowed = open_stretches.pop()
        if end - start < least_words:
            continue
        part = np.unique(ids[start:end], return_inverse=True)[1]
        rare = np.flatnonzero(np.bincount(part)[part] < least_periods)
        if narrowed == NARROWINGS or not len(rare):
            yield start, end
            continue
        cuts = np.concatenate([[-1], rare, [end - start]])
        for i in np.flatnonzero(np.diff(cuts) > least_words):
            open_stretches.append((start + int(cuts[i]) + 1, start + int(cuts[i + 1]), narrowed + 1))


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place of `ranks`, numbers from 0.

    Suffixes stand in groups that share a prefix, at first their own first letter.  From
    the highest group down, each suffix is appended to the nearest one before it that
    stands in a lower group: that one's prefix grows by the group's, and it moves to a new
    group just above its old one, the higher the more it has gained.  Nobody extends a
    prefix once its group has been passed, and it then is the longest Lyndon word.
    """
    size = len(ranks)
    by_rank = np.argsort(ranks, kind="stable")
    group = ranks.tolist()
    members = [part.tolist() for part in np.split(by_rank, np.cumsum(np.bincount(ranks))[:-1])]
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    prefix = [1] * len(members)
    lengths, lower, passed = [0] * size, [-1] * size, bytearray(size)
    current = len(members) - 1
    while current >= 0:
        gained: dict[int, int] = {}
        own = prefix[current]
        for suffix in members[current]:
            if group[suffix] != current:
                continue  # moved up since
            at = suffix - 1
            while at >= 0 and passed[at]:
                at = lower[at]
            lengths[suffix], lower[suffix], passed[suffix] = own, at, 1
            if at >= 0:
                gained[at] = gained.get(at, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for suffix, times in gained.items():
            moved.setdefault((times, group[suffix]), []).append(suffix)
        # Each new group goes just above the old one, so the one that gained most comes first.
        for times, old in sorted(moved, reverse=True):
            new, upper = len(members), above[old]
            members.append(moved[times, old])
            prefix.append(prefix[old] + times * own)
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            for suffix in members[new]:
                group[suffix] = new
        current = below[current]
    return np.array(lengths, np.int64)


def runs_of_roots(ids: np.ndarray, roots: np.ndarray, least_periods: int) -> Iterator[tuple[int, int, int]]:
    """Repetitions of the roots that start at each place; a root says its length.

    A run of three periods or more holds two whole roots in a row, a shorter one a root
    and the first word of the next.
    """
    size = len(ids)
    places = np.flatnonzero(np.arange(size) + roots < size)
    after = places + roots[places]
    likely = ids[places] == ids[after]
    if least_periods > 2:
        likely &= roots[places] == roots[after]
    reached: dict[int, int] = {}
    for start in places[likely].tolist():
        period = int(roots[start])
        if start + period <= reached.get(period, 0):
            continue  # this root lies in a run that is known
        right = common_length(ids[start:], ids[start + period :])
        left = common_length(ids[:start][::-1], ids[: start + period][::-1])
        end = start + period + right
        if left + right >= period:
            reached[period] = end
            yield start - left, end - start + left, period


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading numbers are equal, compared in stretches of growing size."""
    at, step, size = 0, 16, min(len(a), len(b))
    while at < size:
        end = min(at + step, size)
        differ = a[at:end] != b[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, 2 * step
    return size
