"""Mining jobs over the order lines: itemsets, rules, graph measures, sketches, models.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame (iterative jobs run their iterations eagerly, checkpointing
each one, and return the final table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import graph as G
from basketflow.operators import itemsets as I
from basketflow.operators import models as ML
from basketflow.operators import sketches as SK
from basketflow.operators.baskets import basket_product_counts, distinct_baskets, order_items
from basketflow.operators.pairs import basket_pairs, co_purchase_counts, pair_counts
from basketflow.session import cut_lineage
from basketflow.sources.tables import Tables


def _items(spark: SparkSession, root: str) -> DataFrame:
    return order_items(Tables(spark, root).order_products())


def frequent_itemsets(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    """Every product set held by at least ``min_support`` of the orders."""
    return I.frequent_itemsets(_items(spark, root), min_support)


def association_rules(
    spark: SparkSession, root: str, min_support: float = 0.01, min_confidence: float = 0.3
) -> DataFrame:
    """Rules ``A -> c`` over the frequent itemsets with support, confidence and lift."""
    items = _items(spark, root)
    sets = cut_lineage(I.frequent_itemsets(items, min_support))
    n_orders = distinct_baskets(items).count()
    return I.association_rules(sets, n_orders, min_confidence)


def product_components(spark: SparkSession, root: str, min_count: int = 2) -> DataFrame:
    """Connected components of the graph of pairs bought together in ``min_count`` orders."""
    edges = G.undirected_edges(co_purchase_counts(_items(spark, root)), min_count)
    return G.connected_components(edges)


def product_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of products in the co-purchase graph weighted by pair counts."""
    return G.pagerank(G.undirected_edges(co_purchase_counts(_items(spark, root)), 1))


def product_communities(
    spark: SparkSession, root: str, min_count: int = 2, min_lift: float = 2.0
) -> DataFrame:
    """Communities by label propagation over the pairs bought together more than by chance.

    An edge joins two products held together by at least ``min_count``
    orders and ``min_lift`` times as often as independent purchases would
    give; it is weighted by cosine similarity ``n / sqrt(c(x) c(y))``, which
    discounts a product found in most baskets.
    """
    baskets = cut_lineage(distinct_baskets(_items(spark, root)))
    n_orders = baskets.count()
    counts = pair_counts(basket_pairs(baskets, clean=False)).where(F.col("n") >= F.lit(min_count))
    c = cut_lineage(basket_product_counts(baskets))
    scored = counts.join(c.select(F.col("product_id").alias("x"), F.col("n_orders").alias("cx")), "x").join(
        c.select(F.col("product_id").alias("y"), F.col("n_orders").alias("cy")), "y"
    )
    lift = F.col("n") * F.lit(float(n_orders)) / (F.col("cx").cast("double") * F.col("cy"))
    cos = scored.where(lift >= F.lit(min_lift)).select(
        "x", "y", (F.col("n") / F.sqrt(F.col("cx").cast("double") * F.col("cy"))).alias("n")
    )
    return G.label_propagation(G.undirected_edges(cos, 0))


def approx_distinct_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct co-purchased pairs, and the exact order count."""
    return SK.approx_distinct_pairs(_items(spark, root))


def approx_top_pairs(spark: SparkSession, root: str, phi: float = 0.0005, eps: float = 0.0001) -> DataFrame:
    """Pairs held by at least a ``phi`` share of all pair occurrences."""
    return SK.heavy_pairs(_items(spark, root), phi, eps)


def approx_basket_size_quantiles(
    spark: SparkSession, root: str, probabilities: Sequence[float] = (0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """Approximate quantiles of the number of distinct products per order."""
    return SK.basket_size_quantiles(_items(spark, root), probabilities)


def minhash_similar_products(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Product pairs whose order sets have Jaccard similarity near or above ``threshold``."""
    return SK.minhash_similar_products(_items(spark, root), threshold)


def sampled_pair_counts(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    """Pair counts on a hash sample of whole orders, scaled to the full data."""
    return SK.sampled_pair_counts(_items(spark, root), fraction)


def reorder_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Reorder probability of every held-out order line."""
    return ML.reorder_classifier(Tables(spark, root).order_products())


def product_embeddings(spark: SparkSession, root: str, dim: int = 32) -> DataFrame:
    """A learned vector per product from the baskets it appears in."""
    return ML.product_embeddings(Tables(spark, root).order_products(), dim)


def shopper_product_factors(spark: SparkSession, root: str, rank: int = 16, top: int = 10) -> DataFrame:
    """Top product recommendations per shopper from a latent-factor model."""
    t = Tables(spark, root)
    return ML.shopper_product_factors(t.order_products(), t.order_headers(), rank, top)


def basket_completion_model(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Most likely next products after each product in a cart."""
    return ML.next_product_model(Tables(spark, root).order_products(), top)
