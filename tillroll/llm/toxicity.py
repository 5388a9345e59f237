"""Toxic documents by a weighted lexicon, matched in one pass over the folded text.

The lexicon holds beginnings of words that mark toxic documents, learned from labelled
ones.  Texts and lexicon are folded alike: case, accents, look-alike letters and digits
or symbols that stand for letters make no difference.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

# Letters of other scripts, digits and symbols that are read as a Latin letter.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "ѕ": "s", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "һ": "h", "ԁ": "d", "ӏ": "l", "ԛ": "q", "ԝ": "w",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "ł": "l", "ø": "o", "đ": "d",
    "0": "o", "1": "l", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "l", "|": "l",
}
# Harmless phrases that contain words of common toxic lexicons.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clownfish", "sore loser", "idiot proof")

# A word with signs or digits between its letters, up to the next blank.
BROKEN_WORD = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:(?!\s)[\W\d_])++[^\W\d_]\S*+")
TERM_LENGTHS = range(4, 13)
SAMPLE_ROWS = 8000
LEAST_PRECISION = 0.98
LEAST_SURPRISE = 12.0
KEPT_SUPPORT = 0.97
HIT_FACTOR = 0.9
SHORT_TEXT_WORDS = 25


@dataclass(frozen=True)
class Lexicon:
    """weights: 0 to 1 for each folded beginning of a word; chance: clean hits expected for each word of text."""

    weights: dict[str, float]
    chance: float = 0.0
    exceptions: Sequence[str] = EXCEPTIONS


@lru_cache(maxsize=1)
def _folding() -> dict[int, str]:
    table = {}
    for code in (*range(0xC0, 0x250), *range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)):
        base = unicodedata.normalize("NFKD", chr(code))[:1].lower()
        if base.isascii() and base.isalpha():
            table[code] = base
    table |= {ord(sign): letter for sign, letter in LOOK_ALIKES.items()}
    # "1" and "!" stand for i as well as for l, so these two letters count as one.
    return {code: letter.replace("i", "l") for code, letter in table.items()} | {ord("i"): "l"}


def fold(lowered: str) -> str:
    """A lower-case text in the spelling that is matched, of the same length."""
    return lowered.translate(_folding())


def learn_lexicon(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn from labelled documents; `labels` has the key and `toxic` (0 or 1).

    At most `sample_rows` labelled documents of each kind are read, picked by a hash of
    their key, so the model costs the same for any corpus.  Keys with several labels
    count as toxic if one is; null keys, labels and texts are left out, and of near
    copies one is counted.  Without toxic documents the lexicon is empty.

    A beginning of a word becomes a term if it is found almost only in toxic documents,
    and in too many of them for chance.
    """
    known = labels.where(F.col(key).isNotNull() & F.col("toxic").isNotNull()).groupBy(key).agg(F.max("toxic").alias("toxic"))
    picked = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64(key), key).limit(sample_rows) for kind in (0, 1)]
    # Two samples of a fixed number of keys: small enough to send to every task.
    sample = (
        docs.select(key, F.col(text).alias("content")).join(F.broadcast(picked[0].union(picked[1])), key)
        .select("content", "toxic").where("content IS NOT NULL")
        .mapInArrow(_mark_copies, "content string, toxic int, copy long").dropDuplicates(["copy"])
    )
    counts = materialize(
        sample.mapInArrow(_count_beginnings, "term string, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    totals = {r["term"]: r for r in counts.where("term IN ('', ' ')").collect()}
    if not totals or not totals[""]["toxic"]:
        return Lexicon({})
    toxic, clean = totals[""]["toxic"], max(1, totals[""]["clean"])
    share = toxic / (toxic + clean)
    precision = (F.col("toxic") / toxic) / (F.col("toxic") / toxic + (F.col("clean") + 0.1) / clean)
    found = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(found / share) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - found) / (1 - share))).otherwise(0)
    useful = (
        counts.where("length(trim(term)) > 0").withColumns({"precision": precision, "surprise": surprise})
        .where((F.col("precision") >= LEAST_PRECISION) & (F.col("surprise") >= LEAST_SURPRISE))
        .orderBy(F.desc("surprise"), "term")
    )
    terms = {r["term"]: r for r in useful.collect()}
    chosen = distinct_terms({term: row["toxic"] for term, row in terms.items()})
    accidents = sum(terms[term]["clean"] for term in chosen)
    return Lexicon({term: terms[term]["precision"] for term in chosen}, accidents / max(1, totals[" "]["clean"]))


def _words(text: str) -> set[str]:
    return {"".join(filter(str.isalpha, word)) for word in set(fold(text.lower()).split())}


def _mark_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest hash of a document's three-word runs, which near copies mostly share."""
    for batch in batches:
        texts = batch.column(0).to_pylist()
        runs = ((w := t.split(), zip(w, w[1:], w[2:], strict=False)) for t in texts)
        marks = [min((xxhash.xxh32_intdigest(" ".join(r)) for r in own), default=xxhash.xxh32_intdigest(" ".join(w))) for w, own in runs]
        yield pa.record_batch([*batch.columns, pa.array(marks, pa.int64())], ["content", "toxic", "copy"])


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of both kinds with each beginning of a word; under '' all documents, under ' ' all words."""
    clean, toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            kind = toxic if label == 1 else clean
            kind.update({w[:n] for w in _words(text) for n in TERM_LENGTHS if len(w) >= n})
            kind[""] += 1
            kind[" "] += len(text.split())
    terms = list(clean.keys() | toxic.keys())
    yield pa.record_batch(
        [pa.array(terms, pa.string()), *(pa.array([kind[t] for t in terms], pa.int64()) for kind in (toxic, clean))],
        ["term", "toxic", "clean"],
    )


def distinct_terms(support: dict[str, int]) -> list[str]:
    """One term for each family of terms that begin alike: the longest that keeps nearly all documents."""
    chosen, next_terms = [], defaultdict(list)
    for term in support:
        next_terms[term[:-1]].append(term)
    for term in sorted(support, key=len):
        if any(term[:n] in support for n in range(TERM_LENGTHS[0], len(term))):
            continue
        while longer := [t for t in next_terms[term] if support[t] >= KEPT_SUPPORT * support[term]]:
            term = max(longer, key=support.get)
        chosen.append(term)
    return chosen


def score_documents(docs: DataFrame, lexicon: Lexicon, text: str = "text", limit: float = 0.7) -> DataFrame:
    """`docs` with `toxicity` (0 to 1) and `toxic` (toxicity >= limit), from the whole text.

    Each word that begins with a term adds the term's weight, unless it lies in an
    exception phrase.  Signs between the letters of a word make no difference.  The sum loses the hits expected by chance in a text of that
    length and counts more in texts of few words.  Null and empty texts score 0.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _matcher(lexicon)
        for batch in batches:
            texts = batch.column(text)
            scores = [_score(find(t.as_py() or ""), lexicon.chance) for t in texts]
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "toxicity"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(match, f"{schema}, toxicity double").withColumn("toxic", F.col("toxicity") >= limit)


def _matcher(lexicon: Lexicon):
    """A function from a text to the sum of weights of its toxic words and its number of words."""
    automaton = ahocorasick.Automaton()
    for term, weight in lexicon.weights.items():
        automaton.add_word(term, (len(term), weight))
    for phrase in map(fold, lexicon.exceptions):
        automaton.add_word(phrase, (len(phrase), None))
    automaton.make_automaton()

    def find(text: str) -> tuple[float, int]:
        lowered = text.lower()
        harmless, hits = [], {}
        if len(automaton):
            folded = fold(lowered)
            for word in BROKEN_WORD.finditer(folded):
                letters = "".join(filter(str.isalpha, word[0]))
                if weight := max((lexicon.weights.get(letters[:n], 0.0) for n in TERM_LENGTHS), default=0.0):
                    hits[word.start()] = weight
            for end, (length, weight) in automaton.iter(folded):
                start = end + 1 - length
                if start and lowered[start - 1].isalpha():
                    continue
                if weight is None:
                    harmless.append((start, end))
                else:
                    hits[start] = max(weight, hits.get(start, 0.0))
        harmless.sort(reverse=True)
        weight, harmless_to = 0.0, -1
        for start in sorted(hits):
            while harmless and harmless[-1][0] <= start:
                harmless_to = max(harmless_to, harmless.pop()[1])
            if start > harmless_to:
                weight += hits[start]
        return weight, lowered.count(" ") + lowered.count("\n") + 1

    return find


def _score(found: tuple[float, int], chance: float) -> float:
    weight, words = found
    surplus = max(0.0, weight - chance * words)
    return 1 - math.exp(-HIT_FACTOR * surplus * (1 + SHORT_TEXT_WORDS / (SHORT_TEXT_WORDS + words)))


def held_out(key: Column) -> Column:
    """Rows kept for testing: the CRC-32 of the key as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))
