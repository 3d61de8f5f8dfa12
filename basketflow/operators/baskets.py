"""Baskets: the products of each order.

All groupings are keyed by ``order_id``.  Partial aggregation runs before the
shuffle, so repeated rows (even a huge run of copies of one line) are folded
map-side and only one entry per order and product crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_items(
    lines: DataFrame, order_col: str = "order_id", product_col: str = "product_id"
) -> DataFrame:
    """``(order_id, product_id)`` rows with both ids present, repeats kept.

    A null order id would otherwise gather unrelated lines into one false
    basket, and a null product is not a product.
    """
    return lines.select(
        F.col(order_col).alias("order_id"), F.col(product_col).alias("product_id")
    ).where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())


def distinct_items(items: DataFrame) -> DataFrame:
    """One row per order and distinct product."""
    return items.select("order_id", "product_id").distinct()


def group_baskets(items: DataFrame) -> DataFrame:
    """Each order's products with repeats kept, ascending.

    Lines are first counted per ``(order, product)`` (combined map-side), and
    the list is rebuilt per order from those counts, so copies of a line cost
    one shuffled row, not one row each.
    """
    per_product = items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("_c"))
    return per_product.groupBy("order_id").agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("product_id", "_c"))),
                lambda s: F.array_repeat(s["product_id"], s["_c"].cast("int")),
            )
        ).alias("products")
    )


def distinct_baskets(items: DataFrame) -> DataFrame:
    """Each order's set of distinct products, ascending.

    One basket holds at most every product of the catalogue, so its size is
    bounded by the catalogue, not by the volume of order lines.
    """
    return items.groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("products")
    )


def dedupe_basket(products) -> "F.Column":
    """Distinct, non-null, ascending elements of a product array column."""
    col = F.col(products) if isinstance(products, str) else products
    return F.array_sort(F.array_distinct(F.filter(col, lambda p: p.isNotNull())))


def partition_by_order(items: DataFrame, num_partitions: int = 8) -> DataFrame:
    """Hash-partition lines so all lines of an order share one partition."""
    return items.repartition(num_partitions, "order_id")


def basket_sizes(items: DataFrame) -> DataFrame:
    """``order_id, k``: the number of distinct products of each order (one shuffle)."""
    return distinct_baskets(items).select("order_id", F.size("products").cast("bigint").alias("k"))


def product_order_counts(items: DataFrame) -> DataFrame:
    """``product_id, n_orders``: distinct orders holding each product.

    Deduplicating on ``(order, product)`` shuffles on both keys, so a product
    present in most orders does not land in one task; the second aggregation
    counts with map-side partial sums.
    """
    return (
        distinct_items(items)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


def basket_product_counts(baskets: DataFrame) -> DataFrame:
    """``product_id, n_orders`` from distinct baskets (each product once per basket).

    Partial counts combine map-side, so a product in most baskets is still
    counted in parallel.
    """
    return (
        baskets.select(F.explode("products").alias("product_id"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


def basket_size_histogram(items: DataFrame) -> DataFrame:
    """``k, n_orders, n_pairs``: orders by number of distinct products."""
    return (
        basket_sizes(items)
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .select(
            F.col("k").cast("bigint").alias("k"),
            "n_orders",
            (F.col("n_orders") * F.col("k") * (F.col("k") - 1) / 2).cast("bigint").alias("n_pairs"),
        )
    )
