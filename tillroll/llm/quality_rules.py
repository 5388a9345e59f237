"""Quality rules as a ledger: measure each document once, judge it by any policy later.

`build_ledger` keeps the measurements and one failure bit for every rule.  A policy is
a named, versioned choice of rules and becomes a bit mask; the effect of every rule
follows from counting the distinct bit patterns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.binding import bind

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 3
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Policy:
    """The rules that a document must not fail."""

    version: str
    rules: tuple[str, ...]

    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


# Each rule fails a document by its measurements; its position is its bit, so new ones go last.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 14 * m["n_words"],
}
BASE = Policy("base-1", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(RULES))


def measure(text: Column) -> Column:
    """Measurements of a whole text as a struct; a null text has no words.

    n_words, word_chars: words between ASCII white space, and their code points.
    n_symbols: characters of #*$%&|<>.  n_lines, n_dup_lines: lines with a word, and
    those equal to an earlier one.  n_repeat_words: words in windows of three words that
    the text holds twice or more.
    """
    def count(words: Column, lines: Column, content: Column) -> Column:
        size = lambda of: F.size(of).cast("long")
        return F.struct(
            size(words).alias("n_words"),
            F.length(F.regexp_replace(content, SPACE + "+", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(content, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
            size(lines).alias("n_lines"),
            (size(lines) - size(F.array_distinct(lines))).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    return bind(F.coalesce(text, F.lit("")), lambda content: bind(
        F.array_remove(F.split(content, SPACE + "+"), ""), lambda words: bind(
            F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD)), lambda lines: count(words, lines, content))))


def repeated_words(words: Column) -> Column:
    """Words covered by windows of WINDOW words that occur twice or more."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get(words, i + n) for n in range(1, WINDOW)]),
    )
    # Equal windows lie side by side once sorted; most texts have none and skip this.
    places = lambda hashes: bind(
        F.sort_array(F.transform(hashes, lambda window, i: F.struct(window.alias("hash"), i.alias("at")))),
        lambda found: F.sort_array(F.transform(F.filter(found, lambda w, i: _same(found, w, i + 1) | ((i > 0) & _same(found, w, i - 1))), lambda w: w["at"])))
    covered = lambda at: F.aggregate(
        F.transform(at, lambda a, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda a, b: a + b)
    return bind(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), bind(places(hashes), covered)).otherwise(F.lit(0).cast("long")))


def _same(found: Column, window: Column, at: Column) -> Column:
    return F.coalesce(F.get(found, at)["hash"] == window["hash"], F.lit(False))


def build_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with its measurements and `failed`: the bits of all rules that a document fails.

    Columns of `docs` with these names are replaced.
    """
    def judge(measures: Column) -> Column:
        failed = F.lit(0).cast("long")
        for bit, rule in enumerate(RULES.values()):
            failed = failed.bitwiseOR(F.when(rule(measures), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
        return F.struct(*[measures[name].alias(name) for name in MEASURES], failed.alias("failed"))

    own = [c for c in docs.columns if c not in (*MEASURES, "failed")]
    return docs.select(*own, bind(measure(F.col(text)), judge).alias("_ledger")).select(*own, "_ledger.*")


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask())) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """(policy, rule, n_failed, n_only): documents that fail a rule, and that no other rule of the policy fails.

    Leaving a rule out would keep its n_only documents.  The ledger is counted by bit
    pattern first; an empty one gives zeros.
    """
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask())).alias("bits")).count()
    sums = [
        F.struct(F.lit(policy.version).alias("policy"), F.lit(rule).alias("rule"),
                 F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(bit)) != 0, F.col("count"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == bit, F.col("count"))), F.lit(0)).alias("n_only"))
        for rule in policy.rules for bit in [1 << list(RULES).index(rule)]
    ]
    return patterns.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))
