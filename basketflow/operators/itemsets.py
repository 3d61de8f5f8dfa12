"""Frequent itemsets of any size (level-wise Apriori) and association rules.

Level ``k + 1`` extends the occurrences of frequent ``k``-itemsets inside
their own basket by one larger product; an itemset can only be frequent if
its prefix is, so nothing else needs counting.  Occurrences stay partitioned
by order, each level shuffles only for its count, and the frequent itemsets
of a level (bounded by the orders' subsets over the support bar) are joined
back as a size-checked broadcast.  Every level's occurrences are
checkpointed to the shared checkpoint folder so a lost executor never
replays earlier levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.baskets import basket_product_counts, distinct_baskets
from basketflow.session import checkpoint_root, cut_lineage


def frequent_itemsets(items: DataFrame, min_support: float = 0.01, max_size: int | None = None) -> DataFrame:
    """``items, size, n`` for every itemset held by at least ``min_support * N`` orders."""
    spark = items.sparkSession
    checkpoint_root(spark)
    baskets = cut_lineage(distinct_baskets(items))
    n_orders = baskets.count()
    bar = min_support * n_orders
    singles = cut_lineage(basket_product_counts(baskets).where(F.col("n_orders") >= F.lit(bar)))
    frequent_ids = singles.select("product_id")
    levels = [
        singles.select(
            F.array(F.col("product_id")).alias("items"),
            F.lit(1).alias("size"),
            F.col("n_orders").cast("bigint").alias("n"),
        )
    ]
    exploded = baskets.select("order_id", F.explode("products").alias("product_id"))
    restricted = distinct_baskets(exploded.join(frequent_ids, "product_id", "left_semi"))
    occ = restricted.select(
        "order_id", F.col("products").alias("_p"), F.posexplode("products").alias("_j", "_x")
    ).select("order_id", "_p", F.array("_x").alias("items"), "_j")
    size = 1
    while max_size is None or size < max_size:
        size += 1
        nxt = occ.select(
            "order_id", "_p", "items",
            F.posexplode(F.slice("_p", F.col("_j") + 2, F.size("_p"))).alias("_o", "_x"),
            "_j",
        ).select(
            "order_id", "_p", F.concat("items", F.array("_x")).alias("items"), (F.col("_j") + F.col("_o") + 1).alias("_j")
        )
        counts = nxt.groupBy("items").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= F.lit(bar))
        counts = cut_lineage(counts)
        if counts.limit(1).count() == 0:
            break
        levels.append(counts.select("items", F.lit(size).alias("size"), "n"))
        occ = cut_lineage(nxt.join(counts.select("items"), "items", "left_semi"))
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out.select("items", F.col("size").cast("int").alias("size"), F.col("n").cast("bigint").alias("n"))


def association_rules(itemsets: DataFrame, n_orders: int, min_confidence: float = 0.3) -> DataFrame:
    """Rules ``A -> c`` from frequent itemsets: support, confidence and lift.

    For each frequent ``U`` of size two or more and each ``c`` in ``U``, the
    antecedent ``A = U - {c}`` is frequent too, so its count is a lookup in
    the (small, size-checked) itemset table.
    """
    table = cut_lineage(itemsets.select("items", "n"))
    big = itemsets.where(F.col("size") >= 2).select(F.col("items").alias("u"), F.col("n").alias("nu"))
    split = big.select("u", "nu", F.explode("u").alias("consequent")).select(
        F.array_remove("u", F.col("consequent")).alias("antecedent"), "consequent", "nu"
    )
    ante = table.select(F.col("items").alias("antecedent"), F.col("n").alias("na"))
    single = table.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("nc"))
    total = F.lit(float(n_orders))
    rules = split.join(ante, "antecedent").join(single, "consequent")
    conf = F.col("nu") / F.col("na")
    return rules.where(conf >= F.lit(min_confidence)).select(
        "antecedent",
        "consequent",
        (F.col("nu") / total).alias("support"),
        conf.alias("confidence"),
        (conf * total / F.col("nc")).alias("lift"),
    )
