"""Joint purchases by category, all levels in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.session import cut_lineage


def category_pair_rollup(counts: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """``level, category_1, category_2, n_pairs, n`` from pair counts ``x, y, n``.

    Levels are ``aisle``, ``department`` and ``total``; the pair counts are read once
    for all of them.  Products without a category, and products and departments that
    the catalogue lacks, count under the empty text, so each level has the same sums.
    """
    named = products.join(departments, "department_id", "left").select(
        "product_id", F.struct(F.coalesce("aisle", F.lit("")).alias("aisle"), F.coalesce("department", F.lit("")).alias("department")).alias("in")
    )
    named = cut_lineage(named)  # its size is then known, for a broadcast if it is small
    one, two = (named.select(F.col("product_id").alias(p), F.col("in").alias(c)) for p, c in (("x", "one"), ("y", "two")))
    pairs = counts.join(one, "x", "left").join(two, "y", "left")

    def side(order, level):
        return order(*(F.coalesce(F.col(f"{c}.{level}"), F.lit("")) for c in ("one", "two")))

    both = pairs.select("n", *(side(f, level).alias(f"{level}_{i}") for level in ("aisle", "department") for i, f in ((1, F.least), (2, F.greatest))))
    aisles, parts = ["aisle_1", "aisle_2"], ["department_1", "department_2"]
    sums = both.groupingSets([aisles, parts, []], *aisles, *parts).agg(
        F.grouping("aisle_1").alias("no_aisle"), F.grouping("department_1").alias("no_department"),
        F.count(F.lit(1)).alias("n_pairs"), F.sum("n").alias("n"),
    )
    level = F.when(F.col("no_aisle") == 0, "aisle").when(F.col("no_department") == 0, "department").otherwise("total")
    names = [F.coalesce(f"aisle_{i}", f"department_{i}", F.lit("")).alias(f"category_{i}") for i in (1, 2)]
    return sums.where("n_pairs > 0").select(level.alias("level"), *names, "n_pairs", "n")
