"""Exact numbers of distinct shoppers, from a table of bitmaps by product and day.

Each row of the table holds up to 64 neighbouring shopper ids as the bits of one
number.  Bits of several days are put together with ``or``, so the distinct shoppers
of any set of days follow from the table, without reading order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.time import utc_date


def reach_bitmaps(orders: DataFrame) -> DataFrame:
    """``product_id, day, word, bits`` from ``products, shopper_id, placed_at``, one row an order.

    Bit ``b`` of ``bits`` stands for shopper ``64 * word + b``.
    """
    bought = orders.select("shopper_id", utc_date(F.col("placed_at")).alias("day"), F.explode("products").alias("product_id"))
    bit = F.expr("shiftleft(1L, cast(shopper_id & 63 as int))")
    return bought.groupBy("product_id", "day", F.shiftright("shopper_id", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def distinct_shoppers(bitmaps: DataFrame) -> DataFrame:
    """``product_id, n_shoppers``: distinct shoppers over all days that ``bitmaps`` holds."""
    words = bitmaps.groupBy("product_id", "word").agg(F.bit_or("bits").alias("bits"))
    return words.groupBy("product_id").agg(F.sum(F.bit_count("bits")).cast("long").alias("n_shoppers"))


def monthly_reach(bitmaps: DataFrame) -> DataFrame:
    """``product_id, month, n_shoppers, n_to_date``: distinct shoppers of each month, and up to its end."""
    month = F.trunc("day", "month").alias("month")
    words = bitmaps.groupBy("product_id", "word", month).agg(F.bit_or("bits").alias("bits"))
    earlier = Window.partitionBy("product_id", "word").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.coalesce(F.bit_or("bits").over(earlier), F.lit(0).cast("long"))
    months = words.withColumn("new", F.col("bits").bitwiseAND(F.bitwise_not(seen))).groupBy("product_id", "month").agg(
        F.sum(F.bit_count("bits")).cast("long").alias("n_shoppers"), F.sum(F.bit_count("new")).alias("new")
    )
    to_date = F.sum("new").over(Window.partitionBy("product_id").orderBy("month"))
    return months.select("product_id", "month", "n_shoppers", to_date.cast("long").alias("n_to_date"))
