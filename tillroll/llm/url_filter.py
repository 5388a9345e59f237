"""Allow or block pages by their URL: rules first, a model of lexical features for the rest.

URLs that a rule judges are the labelled examples.  Gradient-boosted trees learn from
them what allowed and blocked URLs look like, and judge all others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_ROWS = 20_000
SUFFIXES = 200
FEATURES = ("url_length", "host_length", "host_depth", "path_depth", "digit_ratio", "entropy", "parameters", "hyphens", "suffix_blocked", "suffix_share")


@dataclass(frozen=True)
class Rule:
    """Holds for a host and all its subdomains, for paths that start with `path`."""

    host: str
    path: str
    block: bool

    def name(self) -> str:
        return self.host + self.path


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """`pages` with host (A-Z lower-cased) and path; both empty for null URLs and those without ://."""
    after = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    return pages.withColumns({
        "host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        "path": F.regexp_extract(F.substring(after, F.length(host) + 1, F.length(after)), r"^[^?#]*", 0),
    })


def matching_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits `host` and `path`, as a struct of rule and block; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name())):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name()).alias("rule"), F.lit(rule.block).alias("block"))).otherwise(found)
    return found


def with_features(parts: DataFrame, url: str = "url") -> DataFrame:
    """Lexical features of the whole URL, all but those of its suffix."""
    text = F.coalesce(F.col(url), F.lit(""))
    letters = F.split(text, "")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    share = lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.size(letters)
    entropy = F.aggregate(F.transform(F.array_distinct(letters), lambda c: -share(c) * F.log2(share(c))), F.lit(0.0), lambda a, b: a + b)
    length = F.length(text).cast("double")
    return parts.withColumns({
        "url_length": length,
        "host_length": F.length("host").cast("double"),
        "host_depth": F.size(F.split("host", r"\.")).cast("double"),
        "path_depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digit_ratio": count("[0-9]") / F.greatest(length, F.lit(1.0)),
        "entropy": entropy,
        "parameters": count("[?&][^=&#]+="),
        "hyphens": count("-"),
        "suffix": F.regexp_extract("host", r"[^.]*$", 0),
    })


@dataclass(frozen=True)
class UrlModel:
    """trees is None if the labelled URLs were all of one sort; then `block` judges every URL."""

    suffixes: dict[str, tuple[float, float]]
    trees: PipelineModel | None
    block: bool = False


def train(judged: DataFrame, key: str = "page_id", rows: int = TRAIN_ROWS) -> UrlModel:
    """Learn from `judged`: URL parts, features and `rule` (rule, block; null: no label).

    At most `rows` labelled URLs are read, picked by a hash of their key.  The suffix
    statistics are the blocked share and the frequency of the most common host endings.
    Allowed and blocked URLs weigh the same in sum, so many rules of one sort don't
    decide about all other pages.
    """
    labelled = (
        judged.where("rule IS NOT NULL").withColumn("label", F.col("rule.block").cast("double"))
        .orderBy(F.xxhash64(key, "host", "path"), key).limit(rows)
        .select("label", "suffix", *FEATURES[:-2])
    )
    stats = labelled.groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count("*").alias("rows"))
    found = stats.orderBy(F.desc("rows"), "suffix").limit(SUFFIXES).collect()
    total, blocked = sum(r["rows"] for r in found), sum(r["blocked"] for r in found)
    suffixes = {r["suffix"]: ((r["blocked"] + 1) / (r["rows"] + 2), r["rows"] / total) for r in found}
    if blocked in (0, total):
        return UrlModel(suffixes, None, block=blocked > 0)
    weight = F.when(F.col("label") == 1, total / (2 * blocked)).otherwise(total / (2 * (total - blocked)))
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=10, maxDepth=4, seed=7)
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]
    examples = _with_suffix_statistics(labelled, suffixes).withColumn("weight", weight)
    return UrlModel(suffixes, Pipeline(stages=stages).fit(examples))


def _with_suffix_statistics(rows: DataFrame, suffixes: dict[str, tuple[float, float]]) -> DataFrame:
    """Endings without statistics count as the average labelled URL, not as rare ones."""
    known = suffixes.values()
    blocked, share = F.lit(float(sum(rate * part for rate, part in known))), F.lit(float(sum(part * part for _, part in known)))
    for suffix, (rate, part) in suffixes.items():
        blocked = F.when(F.col("suffix") == suffix, rate).otherwise(blocked)
        share = F.when(F.col("suffix") == suffix, part).otherwise(share)
    return rows.withColumns({"suffix_blocked": blocked, "suffix_share": share})


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict) for every row of `pages`.

    verdict is allow or block: the rule's if one fits, else the model's.  Without any
    labelled URL all others are allowed.  Repeated rows and null keys keep their rows.
    """
    parts = with_url_parts(pages.select(key, url), url)
    judged = with_features(parts.withColumn("rule", matching_rule(rules)), url)
    model = train(judged, key)
    if model.trees is None:
        guessed = judged.withColumn("prediction", F.lit(float(model.block)))
    else:
        guessed = model.trees.transform(_with_suffix_statistics(judged, model.suffixes))
    block = F.coalesce(F.col("rule.block"), F.col("prediction") == 1)
    return guessed.select(key, "host", "path", F.col("rule.rule").alias("rule"), F.when(block, "block").otherwise("allow").alias("verdict"))
