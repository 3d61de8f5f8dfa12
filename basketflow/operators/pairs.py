"""Product pairs and their order counts.

Pairs are generated per basket with two ``Generate`` steps (``posexplode`` of
the sorted basket, then ``explode`` of the slice after each element), so the
largest value ever held for a basket of ``k`` products is the basket itself,
never a ``k * k`` array.  Counting shuffles on ``(x, y)`` with partial
aggregation first; a pair key is never hot on its own even when one product is
in most orders, because its partners spread the pairs over many keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.baskets import dedupe_basket, distinct_baskets
from basketflow.session import cut_lineage


# Products per chunk when a wide basket's pairs are split across tasks.
CHUNK = 1024
# Triples that one task counts, about as many as fit its memory.
TRIPLES_PER_TASK = 2_000_000


def basket_pairs(
    baskets: DataFrame,
    keep: Sequence[str] = ("order_id",),
    clean: bool = True,
    wide: int | None = None,
    chunk: int = CHUNK,
) -> DataFrame:
    """Every 2-element subset of each basket as ``keep..., x, y`` with ``x < y``.

    With ``clean`` the basket array is deduplicated and sorted first, so the
    result never holds a self-pair or a reversed pair whatever array it is
    given; pass ``clean=False`` only for arrays already distinct and sorted.

    A basket of ``k`` products yields ``k(k-1)/2`` pairs, generated by default
    in the basket's own task.  A basket's size is bounded by the catalogue, so
    this never fails, but one very wide basket makes one long task.  With
    ``wide`` set, baskets above that size are cut into sorted chunks of
    ``chunk`` products instead; each pair of chunks is shuffled to its own
    task (about ``k^2/chunk`` ids shipped in all) and yields its share of the
    pairs there.  The chunk pairs come from the basket row itself, so the
    split needs no join.  The split reads the basket shuffle a second time,
    so it is worth enabling only where such baskets are known to occur.
    """
    keep = list(keep)
    arr = dedupe_basket("products") if clean else F.col("products")
    b = baskets.select(*keep, arr.alias("_p")).where(F.size("_p") >= 2)
    if wide is None:
        return _pairs_in_task(b, keep)
    narrow = _pairs_in_task(b.where(F.size("_p") <= wide), keep)
    return narrow.unionByName(_pairs_by_chunk(b.where(F.size("_p") > wide), keep, chunk))


def _pairs_in_task(b: DataFrame, keep: list[str]) -> DataFrame:
    first = b.select(*keep, "_p", F.posexplode("_p").alias("_i", "x"))
    return first.select(
        *keep,
        "x",
        F.explode(F.slice("_p", F.col("_i") + 2, F.size("_p"))).alias("y"),
    )


def _pairs_by_chunk(b: DataFrame, keep: list[str], chunk: int) -> DataFrame:
    n = F.ceil(F.size("_p") / F.lit(chunk)).cast("int")
    chunk_pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.transform(F.sequence(i, n - 1), lambda j: F.struct(i.alias("ci"), j.alias("cj"))),
        )
    )
    spread = (
        b.select(*keep, "_p", F.xxhash64("_p").alias("_b"), F.explode(chunk_pairs).alias("_cp"))
        .select(
            *keep,
            "_b",
            F.col("_cp.ci").alias("_ci"),
            F.col("_cp.cj").alias("_cj"),
            (F.col("_cp.ci") == F.col("_cp.cj")).alias("_same"),
            F.slice("_p", F.col("_cp.ci") * chunk + 1, chunk).alias("_cx"),
            F.slice("_p", F.col("_cp.cj") * chunk + 1, chunk).alias("_cy"),
        )
        .repartition("_b", "_ci", "_cj")
    )
    # One path for both kinds of chunk pair: within a chunk, y runs over the
    # rest of the chunk after x; across chunks, over all of the later chunk.
    xs = spread.select(*keep, "_same", "_cx", "_cy", F.posexplode("_cx").alias("_i", "x"))
    partners = F.when(F.col("_same"), F.slice("_cx", F.col("_i") + 2, F.size("_cx"))).otherwise(F.col("_cy"))
    return xs.select(*keep, "x", F.explode(partners).alias("y"))


def basket_triples(baskets: DataFrame, keep: Sequence[str] = ("order_id",)) -> DataFrame:
    """Every 3-element subset of each basket as ``keep..., x, y, z`` ascending."""
    keep = list(keep)
    b = baskets.select(*keep, dedupe_basket("products").alias("_p")).where(F.size("_p") >= 3)
    one = b.select(*keep, "_p", F.posexplode("_p").alias("_i", "x"))
    two = one.select(
        *keep, "_p", "x", F.posexplode(F.slice("_p", F.col("_i") + 2, F.size("_p"))).alias("_j", "y"),
        "_i",
    )
    return two.select(
        *keep,
        "x",
        "y",
        F.explode(F.slice("_p", F.col("_i") + F.col("_j") + 3, F.size("_p"))).alias("z"),
    )


def canonical_pairs(pairs: DataFrame, keep: Sequence[str] = ("order_id",)) -> DataFrame:
    """Put the smaller id first so ``(a, b)`` and ``(b, a)`` are one key."""
    return pairs.select(
        *keep, F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")
    )


def partition_by_pair(pairs: DataFrame, num_partitions: int = 8) -> DataFrame:
    """Hash-partition pair rows so all occurrences of a pair share one partition."""
    return pairs.repartition(num_partitions, "x", "y")


def pair_counts(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., x, y, n``: occurrences per pair (orders, when pairs are per basket)."""
    return pairs.groupBy(*by, "x", "y").agg(F.count(F.lit(1)).alias("n"))


def co_purchase_counts(items: DataFrame, by: Sequence[str] = (), wide: int | None = None) -> DataFrame:
    """Orders per product pair from ``(order_id, product_id, by...)`` lines.

    ``by`` columns must be functions of the order (its store, its day), so they
    travel with the basket and split the counts per group.  ``wide`` enables
    the split of very wide baskets (see :func:`basket_pairs`).
    """
    by = list(by)
    if by:
        baskets = items.groupBy("order_id", *by).agg(
            F.array_sort(F.collect_set("product_id")).alias("products")
        )
    else:
        baskets = distinct_baskets(items)
    return pair_counts(basket_pairs(baskets, keep=by, clean=False, wide=wide), by=by)


def frequent_pairs(counts: DataFrame, min_count: int = 2) -> DataFrame:
    """Pairs bought together in at least ``min_count`` orders."""
    return counts.where(F.col("n") >= F.lit(min_count))


def pair_count_histogram(counts: DataFrame) -> DataFrame:
    """``n, n_pairs``: how many pairs reach each count."""
    return counts.groupBy("n").agg(F.count(F.lit(1)).alias("n_pairs"))


def top_pairs(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pairs with the highest ``n``; ties broken by ``x`` then ``y``.

    Planned as a per-partition top-k followed by a single merge of at most
    ``k`` rows per partition (``TakeOrderedAndProject``), never a full sort.
    """
    top = counts.orderBy(F.desc("n"), F.asc("x"), F.asc("y")).limit(k)
    # Numbering the k surviving rows needs them in one place; that is at most
    # k rows, never the pair table.
    w = Window.orderBy(F.desc("n"), F.asc("x"), F.asc("y"))
    return top.select(F.row_number().over(w).alias("rank"), "x", "y", "n")


def top_pairs_per_group(counts: DataFrame, group: Sequence[str], k: int = 5) -> DataFrame:
    """Top ``k`` pairs within each group, ranked by ``n`` desc, ``x``, ``y``.

    A ``row_number() <= k`` filter lets the optimizer insert a partial
    window-group limit before the shuffle, so at most ``k`` rows per group and
    map partition are exchanged, even for a group holding most pairs.
    """
    group = list(group)
    w = Window.partitionBy(*group).orderBy(F.desc("n"), F.asc("x"), F.asc("y"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*group, "rank", "x", "y", "n")
    )


def triple_counts(baskets: DataFrame, pair_table: DataFrame, min_count: int = 2) -> DataFrame:
    """``x, y, z, n`` for triples held by at least ``min_count`` orders.

    A triple can only reach ``min_count`` if each of its three pairs does
    (the Apriori property), so products without two such partners leave their
    baskets first.

    Triples are not shuffled.  Each product goes to a task with the later
    products of its basket, and the task forms and counts all triples that
    begin with it.  A product that begins very many triples goes to several
    tasks, each of which counts a share of its partners ``y``.
    """
    frequent = frequent_pairs(pair_table, min_count)
    ends = frequent.select(F.explode(F.array("x", "y")).alias("product_id"))
    able = cut_lineage(ends.groupBy("product_id").agg(F.count(F.lit(1)).alias("partners")).where("partners > 1").select("product_id"))
    items = baskets.select("order_id", F.explode(dedupe_basket("products")).alias("product_id"))
    kept = cut_lineage(distinct_baskets(items.join(able, "product_id", "left_semi")).where(F.size("products") >= 3))

    first = kept.select("products", F.posexplode("products").alias("_i", "x"))
    tails = first.select("x", F.slice("products", F.col("_i") + 2, F.size("products")).alias("_later")).where(F.size("_later") >= 2)
    later = F.size("_later").cast("long")
    begun = cut_lineage(tails.groupBy("x").agg(F.sum(later * (later - 1) / 2).alias("_n")))
    tasks = int((begun.agg(F.sum("_n")).first()[0] or 0) // TRIPLES_PER_TASK) + 1
    # Few products begin more triples than a task counts; only those are looked up.
    wide = cut_lineage(begun.select("x", F.ceil(F.col("_n") / TRIPLES_PER_TASK).alias("_shares")).where("_shares > 1"))
    shares = F.coalesce("_shares", F.lit(1).cast("long"))
    spread = tails.join(F.broadcast(wide), "x", "left").select(
        "x", "_later", shares.alias("_shares"), F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)).alias("_share")
    ).repartition(2 * tasks, "x", "_share")
    two = spread.select("x", "_share", "_shares", "_later", F.posexplode("_later").alias("_j", "y")).where(
        F.pmod(F.xxhash64("y"), F.col("_shares")) == F.col("_share")
    )
    triples = two.select("x", "_share", "y", F.explode(F.slice("_later", F.col("_j") + 2, F.size("_later"))).alias("z"))
    return (
        triples.groupBy("x", "_share", "y", "z")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= F.lit(min_count))
        .select("x", "y", "z", "n")
    )
