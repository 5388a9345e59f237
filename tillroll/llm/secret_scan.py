"""Secrets in texts: known forms by pattern, others by how random their letters are.

Two first-order character models, one of random strings and one of ordinary words and
identifiers, are trained from labelled strings.  A long string of letters and digits
is reported if the first model explains it much better than the second.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.binding import bind

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run of these letters that is too short cannot hold a longer one, so the length may stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 6
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
LONG = 20
ORDINARY = r"[A-Za-z][A-Za-z_-]{7,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
SAMPLE_ROWS = 4000
BLOCK = 4096
LEAST_RATIO = 0.5
CLEAR_RATIO = 2.0  # at 0.5, over a third of the letter-only identifiers in program code would pass for random


def matches(content: Column, pattern: str, group: int = 0) -> Column:
    """Every match from left to right, as structs of start, end (code points, exclusive) and the group's value."""
    values = F.regexp_extract_all(content, F.lit(pattern), F.lit(group))
    whole = F.regexp_extract_all(content, F.lit(pattern), F.lit(0))
    sizes = F.flatten(F.transform(
        F.arrays_zip(F.split(content, pattern).alias("gap"), whole.alias("match")),
        lambda x: F.array(F.length(x["gap"]), F.coalesce(F.length(x["match"]), F.lit(0))),
    ))
    spans = bind(running(sizes, _sum), lambda sums: F.transform(values, lambda value, i: F.struct(
        F.get(sums, 2 * i).alias("start"), F.get(sums, 2 * i + 1).alias("end"), value.alias("value"))))
    return F.when(content.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def running(numbers: Column, total: Callable[[Column], Column]) -> Column:
    """`total` of the first 1, 2, 3 ... `numbers`, whole numbers from 0 on; `total` is a sum or maximum.

    Numbers are taken in groups of about the square root of their count, so that each
    result reads the groups before its own once and then its own group alone.
    """
    def in_groups(own: Column) -> Column:
        step = F.greatest(F.sqrt(F.size(own)).cast("int"), F.lit(1))
        groups = F.transform(F.sequence(F.lit(0), _quotient(F.size(own), step)), lambda g: total(F.slice(own, g * step + 1, step)))
        before = bind(groups, lambda g: F.transform(g, lambda _, i: total(F.slice(g, 1, i))))
        return bind(before, lambda sums: F.transform(own, lambda _, i: total(F.array(
            F.get(sums, _quotient(i, step)), total(F.slice(own, i - i % step + 1, i % step + 1))))))

    return bind(numbers, in_groups)


def _quotient(a: Column, b: Column | int) -> Column:
    return F.floor(a / b).cast("int")


def _highest(numbers: Column) -> Column:
    return F.coalesce(F.array_max(numbers), F.lit(0))


def known_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `known`: spans of assigned passwords, access keys and hex strings, by start, then kind.

    A span has start, kind (its place in KINDS), end and value.  Null texts have none.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    kinds = [F.filter(matches(content, ASSIGN, 2), lambda m: F.length(m["value"]) >= LEAST_VALUE), matches(content, ACCESS), matches(content, HEX)]
    return docs.withColumn("known", F.sort_array(F.concat(*[_of_kind(m, kind) for kind, m in enumerate(kinds)])))


def _of_kind(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))


def train_models(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[float]:
    """Log-likelihood ratios of all pairs of ALPHABET, random strings over ordinary ones.

    Random strings are the values of access keys and hex strings; ordinary ones are the
    long words of texts without any.  Each come from about `sample_rows` documents, those
    with the lowest hashes of their key, and are counted where the documents lie.  Without
    samples of one sort every ratio is 0.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.xxhash64(key).alias("hash"), content.alias("content"), content.rlike(f"{ACCESS}|{HEX}").alias("secret"))
    rows = {r["secret"]: r["count"] for r in texts.groupBy("secret").count().collect()}
    strings = [
        texts.where((F.col("secret") == secret) & (F.col("hash") <= _lowest_hashes(sample_rows, rows.get(secret, 0))))
        .select(F.explode(F.regexp_extract_all("content", F.lit(pattern), F.lit(0))).alias("string"), F.lit(label).alias("random"))
        for secret, pattern, label in ((True, f"{ACCESS}|{HEX}", 1), (False, ORDINARY, 0))
    ]
    pairs = strings[0].union(strings[1]).select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("string") - 1), lambda i: F.substring(F.col("string"), i, F.lit(2)))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}
    if len({label for label, _ in counts}) < 2:
        return [0.0] * len(ALPHABET) ** 2
    after = {(label, a): 0 for label in (0, 1) for a in ALPHABET}
    for (label, pair), n in counts.items():
        after[label, pair[0]] = after.get((label, pair[0]), 0) + n
    chance = lambda label, a, b: (counts.get((label, a + b), 0) + 0.5) / (after[label, a] + 0.5 * len(ALPHABET))
    return [math.log(chance(1, a, b) / chance(0, a, b)) for a in ALPHABET for b in ALPHABET]


def _lowest_hashes(wanted: int, rows: int) -> int:
    """The 64-bit hash up to which about `wanted` of `rows` hashes lie."""
    return (1 << 63) - 1 if rows <= wanted else (wanted << 64) // rows - (1 << 63)


def randomness(string: Column, ratios: list[float]) -> Column:
    """The mean log-likelihood ratio of a string's character pairs; over 0: more likely random."""
    table = F.array(*map(F.lit, ratios))
    letter = lambda i: F.instr(F.lit(ALPHABET), F.substring(string, i, F.lit(1))) - 1
    pairs = F.transform(F.sequence(F.lit(1), F.length(string) - 1), lambda i: F.get(table, letter(i) * len(ALPHABET) + letter(i + 1)))
    return F.aggregate(pairs, F.lit(0.0), lambda a, b: a + b) / (F.length(string) - 1)


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """`docs` with `known` and `secrets`: the known spans and those that the models add.

    The models judge strings of 16 or more characters that hold a letter and touch no
    known span.  Those of under 20 characters or without a digit are often ordinary
    identifiers, so they have to be much more likely random.  Null and empty texts have
    no secrets.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lettered = F.filter(matches(content, CANDIDATE), lambda m: m["value"].rlike("[A-Za-z]"))
    scanned = known_secrets(docs, text).withColumn("_lettered", _of_kind(lettered, KINDS.index("random")))
    free = _untouched("known", "_lettered")
    least = lambda value: F.when((F.length(value) >= LONG) & value.rlike("[0-9]"), LEAST_RATIO).otherwise(CLEAR_RATIO)
    added = F.filter(free, lambda m: randomness(m["value"], ratios) >= least(m["value"]))
    return scanned.withColumn("secrets", F.sort_array(F.concat("known", added))).drop("_lettered")


def _untouched(known: str, others: str) -> Column:
    """The `others` that no `known` span overlaps; `others` do not overlap each other.

    In the order of their starts, a span is touched if a known one before it reaches into
    it or the next one is known and starts inside it.
    """
    def pick(spans: Column) -> Column:
        random = KINDS.index("random")
        ends = running(F.transform(spans, lambda s: F.when(s["kind"] != random, s["end"]).otherwise(0)), _highest)
        marked = bind(ends, lambda reached: F.transform(spans, lambda s, i: F.struct(s.alias("span"), (
            (s["kind"] == random) & (F.get(reached, i) <= s["start"]) & F.coalesce(F.get(spans, i + 1)["start"] >= s["end"], F.lit(True))
        ).alias("free"))))
        return F.transform(F.filter(marked, lambda m: m["free"]), lambda m: m["span"])

    return F.when(F.size(known) == 0, F.col(others)).when(F.size(others) == 0, F.col(others)).otherwise(
        bind(F.sort_array(F.concat(known, others)), pick))


def redact(found: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the text by `mark`; overlapping ones become one mark."""
    def clean(blocks: Column) -> Column:
        def part(a: Column, b: Column) -> Column:
            own = F.slice(blocks, _quotient(a, BLOCK) + 1, _quotient(b, BLOCK) - _quotient(a, BLOCK) + 1)
            return F.substring(F.array_join(own, ""), a % BLOCK + 1, b - a)

        ends = running(F.transform("secrets", lambda s: s["end"]), _highest)
        return bind(ends, lambda reached: F.concat(
            F.array_join(F.transform("secrets", lambda s, i: bind(
                F.when(i == 0, 0).otherwise(F.get(reached, i - 1)),
                lambda before: F.when(before > s["start"], "").otherwise(F.concat(part(before, s["start"]), F.lit(mark))))), ""),
            part(F.array_max(reached), F.length(text))))

    # Blocks of the text, so that no part is looked up from its very start.
    blocks = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return found.withColumn(text, F.when(F.size("secrets") > 0, bind(blocks, clean)).otherwise(F.col(text)))


def spell(spans: Column | str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
