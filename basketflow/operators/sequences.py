"""Product sequences that many shoppers buy over successive orders.

Sequences grow by one product at a time.  For each shopper who bought a sequence,
only the moment at which it was first complete is kept.  Whether the shopper also
bought a longer one depends on the last purchase of the added product alone, so
each step costs one row for a shopper, sequence and candidate, however many orders
the shopper placed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.time import utc_date
from basketflow.session import cut_lineage


def in_turn(orders: DataFrame) -> DataFrame:
    """``orders`` with ``at``, a number that puts each shopper's orders in sequence by time, then ``order_id``.

    It holds the day and the place within it, so only the orders of one day are put in
    sequence, and it takes far less room than time and id.
    """
    day = F.coalesce(F.unix_date(utc_date(F.col("placed_at"))), F.lit(-(1 << 31)))  # orders without a time come first
    place = F.dense_rank().over(Window.partitionBy("shopper_id", "day").orderBy("placed_at", "order_id"))
    return orders.withColumn("day", day).withColumn("at", F.shiftleft(F.col("day").cast("long"), 32) + place)


def purchase_sequences(orders: DataFrame, min_share: float = 0.05) -> DataFrame:
    """``products, n_shoppers``: sequences of two or more products bought by at least ``min_share`` of all shoppers.

    ``orders`` has ``order_id, products, shopper_id, placed_at``, one row an order,
    with distinct products.  A shopper bought a sequence if different orders hold its
    products in turn; others may lie between them.
    """
    spark = orders.sparkSession
    orders = cut_lineage(in_turn(orders).select("shopper_id", "at", "products"))
    enough = min_share * orders.select("shopper_id").distinct().count()
    bought = orders.select("shopper_id", "at", F.explode("products").alias("product_id"))
    frequent = bought.select("shopper_id", "product_id").distinct().groupBy("product_id").count().where(F.col("count") >= enough)
    # All moments at which a shopper bought a product, for products that can be part of a result.
    held = cut_lineage(
        bought.join(cut_lineage(frequent.select("product_id")), "product_id")
        .groupBy("shopper_id", "product_id").agg(F.array_sort(F.collect_list("at")).alias("times"))
    )
    last = held.select("shopper_id", "product_id", F.element_at("times", -1).alias("last"))
    ends = held.select("shopper_id", F.array("product_id").alias("products"), F.col("times")[0].alias("end"))
    found, shorter = [], None
    while True:
        longer = F.concat("products", F.array("product_id"))
        able = ends.join(last, "shopper_id").where("last > end").select("shopper_id", "product_id", "end", longer.alias("products"))
        if shorter is not None:  # what is left without the first product must be frequent as well
            able = able.withColumn("rest", F.slice("products", 2, F.size("products") - 1)).join(shorter, "rest", "left_semi").drop("rest")
        counts = able.groupBy("products").agg(F.count(F.lit(1)).alias("n_shoppers")).where(F.col("n_shoppers") >= enough)
        counts = cut_lineage(counts)
        if counts.isEmpty():
            break
        found.append(counts)
        shorter = counts.select(F.col("products").alias("rest"))
        kept = able.join(counts.select("products"), "products", "left_semi").join(held, ["shopper_id", "product_id"])
        ends = cut_lineage(kept.select("shopper_id", "products", F.array_min(F.filter("times", lambda t: t > F.col("end"))).alias("end")))
    if not found:
        return spark.createDataFrame([], "products array<bigint>, n_shoppers bigint")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
