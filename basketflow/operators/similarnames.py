"""Products whose names are nearly the same, found without comparing all pairs.

Names are compared by the sets of their parts, runs of three characters.  Two
similar sets have a part in common among the rarest parts of each (the prefix), so
only names that share one there are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.names import name_key
from basketflow.session import cut_lineage

PART = 3


def similar_names(products: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``x, y, similarity`` of all products ``x < y`` whose names share that much of their parts.

    Names are compared without case, padding and Unicode form.  Products with equal
    names have similarity 1.
    """
    keyed = cut_lineage(products.select("product_id", name_key(F.col("product_name")).alias("key")))
    runs = F.transform(F.sequence(F.lit(1), F.length("key") - (PART - 1)), lambda i: F.substring(F.col("key"), i, F.lit(PART)))
    parts = F.when(F.length("key") <= PART, F.array("key")).otherwise(F.array_distinct(runs))
    names = keyed.select("key").distinct().select("key", F.explode(parts).alias("part"))
    rarity = cut_lineage(names.groupBy("part").agg(F.count(F.lit(1)).alias("n")))
    # Each name's parts, the rarest first, in one order for all names.
    ranked = names.join(rarity, "part").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("n", "part"))).alias("parts"))
    ranked = cut_lineage(ranked.select("key", F.col("parts.part").alias("parts"), F.size("parts").alias("size")))
    # A partner shares at least this many parts, so one of them is among the others.
    shared = F.ceil(F.col("size") * min_similarity - 1e-9).cast("int")
    heads = ranked.select("key", "size", F.explode(F.slice("parts", 1, F.col("size") - F.greatest(shared, F.lit(1)) + 1)).alias("part"))
    heads = cut_lineage(heads)
    a, b = heads.alias("a"), heads.alias("b")
    fits = F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * min_similarity - 1e-9
    close = a.join(b, "part").where((F.col("a.key") < F.col("b.key")) & fits)
    close = cut_lineage(close.select(F.col("a.key").alias("k1"), F.col("b.key").alias("k2")).distinct())
    one, two = (ranked.select(F.col("key").alias(k), F.col("parts").alias(p)) for k, p in (("k1", "p1"), ("k2", "p2")))
    common = F.size(F.array_intersect("p1", "p2"))
    similarity = common / (F.size("p1") + F.size("p2") - common)
    pairs = close.join(one, "k1").join(two, "k2").select("k1", "k2", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)
    first, second = (keyed.select(F.col("product_id").alias(i), F.col("key").alias(k)) for i, k in (("i1", "k1"), ("i2", "k2")))
    different = pairs.join(first, "k1").join(second, "k2").select("i1", "i2", "similarity")
    equal = first.join(second, F.col("k1") == F.col("k2")).where("i1 < i2").select("i1", "i2", F.lit(1.0).alias("similarity"))
    return different.unionByName(equal).select(F.least("i1", "i2").alias("x"), F.greatest("i1", "i2").alias("y"), "similarity")
