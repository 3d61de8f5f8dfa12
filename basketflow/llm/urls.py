"""Judge web addresses by rules, and by what they have in common with judged ones.

Given rules decide the addresses they fit.  Those verdicts are labels: FP-growth
mines combinations of address words that go with one verdict, and rules with
enough support and confidence judge the rest through an inverted index from
word to rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.rows import read_table
from basketflow.session import cut_lineage

# Verdict, host and path of the given rules.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
MIN_SUPPORT, MIN_CONFIDENCE = 0.002, 0.8
DEFAULT = "allow"
LABEL = "verdict:"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased in A-Z, and path; both empty for a null or an address without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, parts, 1), capitals, capitals.lower()), F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as ``verdict`` and ``rule``; null if none does.

    A rule fits its host and all subdomains, where the path starts with its own.
    """
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(*[
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(start),
            F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule")),
        )
        for verdict, name, start in longest_first
    ])


def url_words(host: Column, path: Column) -> Column:
    """The distinct words of an address that can be shared between sites, sorted.

    These are the parts of the host before its domain, and the words of the
    path.  The domain itself is left out: rules judge whole domains, so its
    verdicts say nothing about other domains.  So are words with digits.
    """
    labels = F.split(host, r"\.")
    names = F.transform(F.slice(labels, 1, F.greatest(F.size(labels) - 2, F.lit(0))), lambda w: F.concat(F.lit("host:"), w))
    words = F.transform(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda w: F.concat(F.lit("path:"), w))
    return F.array_sort(F.array_distinct(F.filter(F.concat(names, words), lambda w: ~w.rlike(r":$|\d"))))


def mined_rules(judged: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``words, verdict, confidence, support`` from rows of ``words`` and ``verdict``.

    Support is a share of the rows, so the number of rules is bounded however
    many rows there are.
    """
    baskets = judged.select(F.array_append("words", F.concat(F.lit(LABEL), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    verdict = F.col("consequent")[0]
    return model.associationRules.where(verdict.startswith(LABEL)).select(
        F.col("antecedent").alias("words"), F.substring_index(verdict, ":", -1).alias("verdict"), "confidence", "support"
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
    min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Every row of ``pages`` (``page_id``, ``url``) with ``host, path, rule, verdict`` and the ``reason``.

    ``reason`` lists the words of the mined rule that decided, if one did: of
    the rules whose words the address holds, the one with the highest
    confidence, then support.  Addresses that no rule fits are allowed, and so
    are null and malformed ones.
    """
    host, path = url_parts(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    given = fitting_rule(F.col("host"), F.col("path"), rules)
    split = cut_lineage(split.withColumn("given", given).withColumn("words", url_words(F.col("host"), F.col("path"))))
    judged = split.where("given is not null").select("words", "given.verdict")
    if judged.isEmpty():
        return split.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(DEFAULT).alias("verdict"), F.lit(None).cast("array<string>").alias("reason"))
    mined = cut_lineage(mined_rules(judged, min_support, min_confidence))
    index = mined.select(F.explode("words").alias("word"), "words", "verdict", "confidence", "support")
    open_ = split.where("given is null").select("words").distinct().withColumnRenamed("words", "have")
    held = (
        open_.select("have", F.explode("have").alias("word"))
        .join(index, "word")
        .groupBy("have", "words", "verdict", "confidence", "support")
        .agg(F.count(F.lit(1)).alias("held"))
        .where(F.col("held") == F.size("words"))
    )
    best = held.groupBy("have").agg(F.max(F.struct("confidence", "support", "verdict", "words")).alias("best"))
    return split.join(best, (F.col("words") == F.col("have")) & F.col("given").isNull(), "left").select(
        "page_id", "host", "path",
        F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", "best.verdict", F.lit(DEFAULT)).alias("verdict"),
        F.col("best.words").alias("reason"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the address of every page."""
    return judge_urls(read_table(spark, root, "pages"))
