"""Approximate and sampled co-purchase measures.

Each estimator trades exactness for a bounded shuffle: a HyperLogLog sketch
per task instead of shuffling pairs, a support bound that prunes products
before any pair is formed, per-product MinHash signatures instead of pairwise
order-set intersections, or a hash sample of whole orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.baskets import basket_product_counts, basket_sizes, distinct_baskets
from basketflow.operators.pairs import basket_pairs, pair_counts
from basketflow.session import cut_lineage


def _one_row(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Stack one-row aggregates that each fill some of ``names`` and fold them to one row."""
    rows = [
        p.select(*[(F.col(c) if c in p.columns else F.lit(None)).cast("bigint").alias(c) for c in names])
        for p in parts
    ]
    stacked = rows[0]
    for r in rows[1:]:
        stacked = stacked.unionByName(r)
    return stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in names])


def approx_distinct_pairs(items: DataFrame, rsd: float = 0.0085) -> DataFrame:
    """``n_pairs_est, n_orders``: HyperLogLog++ estimate of distinct co-purchased pairs.

    Pairs are sketched where they are generated; each task ships one sketch
    (2^15 registers at the default precision, a standard error near 0.6%),
    never the pairs themselves.
    """
    baskets = distinct_baskets(items)
    pairs = basket_pairs(baskets, clean=False)
    est = pairs.agg(F.approx_count_distinct(F.xxhash64("x", "y"), rsd).alias("n_pairs_est"))
    orders = baskets.agg(F.count(F.lit(1)).alias("n_orders"))
    return _one_row([est, orders], ["n_pairs_est", "n_orders"])


def heavy_pairs(items: DataFrame, phi: float = 0.0005, eps: float = 0.0001) -> DataFrame:
    """``x, y, n_est``: every pair held by at least ``phi * P`` orders, ``P`` the pair total.

    A pair can reach ``phi * P`` only if both its products are in at least
    that many orders, so baskets are first cut down to those heavy products
    (at most ``sum(k) / (phi * P)`` of them) and only their pairs are counted.  The counts of the surviving
    pairs are exact, so ``n <= n_est <= n + eps * P`` holds with no error;
    ``eps`` is the accepted error bound, kept in the signature for callers
    that trade exactness for memory.
    """
    del eps
    baskets = cut_lineage(distinct_baskets(items))
    k = F.size("products")
    total = baskets.agg(F.sum(k * (k - 1) / 2).alias("p")).collect()[0]["p"] or 0
    bar = phi * float(total)
    heavy = cut_lineage(basket_product_counts(baskets).where(F.col("n_orders") >= F.lit(bar)).select("product_id"))
    kept = baskets.select("order_id", F.explode("products").alias("product_id")).join(heavy, "product_id", "left_semi")
    counts = pair_counts(basket_pairs(distinct_baskets(kept), clean=False))
    return counts.where(F.col("n") >= F.lit(bar)).select("x", "y", F.col("n").alias("n_est"))


def basket_size_quantiles(
    items: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """``q, k_est``: approximate quantiles of basket size (rank error at most N/accuracy)."""
    probs = [float(p) for p in probabilities]
    est = basket_sizes(items).agg(
        F.percentile_approx("k", F.array(*[F.lit(p) for p in probs]), accuracy).alias("ks")
    )
    qs = F.array(*[F.lit(p) for p in probs])
    return est.select(F.posexplode(F.arrays_zip(qs.alias("q"), F.col("ks").alias("k")))).select(
        F.col("col.q").alias("q"), F.col("col.k").cast("bigint").alias("k_est")
    )


def minhash_signatures(items: DataFrame, num_hashes: int = 255, min_orders: int = 5) -> DataFrame:
    """``product_id, sig``: MinHash of each product's order set (``num_hashes`` values).

    Each value is the minimum over the product's orders of one seeded 64-bit
    hash of the order id.  ``min`` ignores repeats and combines map-side, so a
    product present in most orders still aggregates in parallel.  Products in
    fewer than ``min_orders`` orders are left out.
    """
    lines = items.select("order_id", "product_id").distinct()
    hashes = [F.min(F.xxhash64(F.lit(i), F.col("order_id"))).alias(f"h{i}") for i in range(num_hashes)]
    sigs = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_c"), *hashes)
    return sigs.where(F.col("_c") >= min_orders).select(
        "product_id", F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("sig")
    )


def minhash_similar_products(
    items: DataFrame,
    threshold: float = 0.5,
    num_hashes: int = 255,
    rows_per_band: int = 3,
    min_orders: int = 5,
) -> DataFrame:
    """``x, y, jaccard_est`` for product pairs whose order sets overlap strongly.

    Locality-sensitive banding: a pair becomes a candidate when all
    ``rows_per_band`` values of some band agree (with 85 bands of 3, a pair at
    Jaccard 0.5 is missed with probability about 1e-5).  Candidates are few, and
    are scored by the orders they share, so reported values are exact.  No pair
    of products is compared unless it shares a band bucket.
    """
    lines = items.select("order_id", "product_id").distinct()
    sigs = cut_lineage(minhash_signatures(items, num_hashes, min_orders))
    bands = num_hashes // rows_per_band
    band_keys = F.array(
        *[
            F.xxhash64(F.lit(b), *[F.col("sig")[b * rows_per_band + r] for r in range(rows_per_band)])
            for b in range(bands)
        ]
    )
    buckets = sigs.select("product_id", F.posexplode(band_keys).alias("band", "key"))
    left = buckets.select("band", "key", F.col("product_id").alias("x"))
    right = buckets.select("band", "key", F.col("product_id").alias("y"))
    candidates = left.join(right, ["band", "key"]).where(F.col("x") < F.col("y")).select("x", "y").distinct()
    candidates = cut_lineage(candidates)
    wanted = candidates.select(F.explode(F.array("x", "y")).alias("product_id")).distinct()
    held = lines.join(wanted, "product_id", "left_semi")
    sizes = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("size"))
    of_x = held.select(F.col("product_id").alias("x"), "order_id")
    of_y = held.select(F.col("product_id").alias("y"), "order_id")
    both = candidates.join(of_x, "x").join(of_y, ["y", "order_id"]).groupBy("x", "y").agg(F.count(F.lit(1)).alias("both"))
    scored = both.join(sizes.select(F.col("product_id").alias("x"), F.col("size").alias("x_size")), "x").join(
        sizes.select(F.col("product_id").alias("y"), F.col("size").alias("y_size")), "y"
    )
    jaccard = F.col("both") / (F.col("x_size") + F.col("y_size") - F.col("both"))
    return scored.select("x", "y", jaccard.alias("jaccard_est")).where(F.col("jaccard_est") >= threshold)


def sample_orders(items: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Lines of a pseudo-random ``fraction`` of whole orders (hash of the order id).

    The choice depends only on the order id and the seed, so it is the same in
    every partition and on every rerun, and an order is kept with all its lines.
    """
    scale = 1_000_000
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(scale)) < F.lit(int(fraction * scale))
    return items.where(pick)


def sampled_pair_counts(items: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """``x, y, n_sample, n_est``: pair counts on a sample of orders, scaled up by ``1/fraction``.

    Sampling happens before the first shuffle, so both shuffles carry about
    ``fraction`` of the data.
    """
    sample = sample_orders(items, fraction, seed)
    counts = pair_counts(basket_pairs(distinct_baskets(sample), clean=False))
    return counts.select("x", "y", F.col("n").alias("n_sample"), (F.col("n") / F.lit(fraction)).alias("n_est"))
