"""Work that reaches the stores over time: busy spells and orders waiting for goods.

There are few stores, and one may have a large part of all orders.  No step puts a
store's orders in one task: they are first folded into short slots of time, and
only the slots, which the calendar bounds, are put in sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.time import utc_date

HOUR, DAY = 3_600_000_000, 86_400_000_000


def rush_spells(orders: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """``store_id, started_at, ended_at, n_orders, n_items``: spells of orders less than the gap apart.

    ``orders`` has ``store_id, placed_at, n_items``.  Orders within one slot of the
    length of the gap always belong together, so each slot is one row.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("placed_at")
    slots = orders.groupBy("store_id", F.floor(at / gap).alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n_orders"), F.sum("n_items").alias("n_items")
    )
    in_turn = Window.partitionBy("store_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_turn) >= gap, F.lit(True))
    numbered = slots.withColumn("begins", begins.cast("long")).withColumn("spell", F.sum("begins").over(in_turn))
    return numbered.groupBy("store_id", "spell").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("n_orders").alias("n_orders"), F.sum("n_items").alias("n_items"),
    ).drop("spell")


def open_orders_peak(orders: DataFrame) -> DataFrame:
    """``store_id, day, n_open, peak_at``: the most orders open at once in each store and UTC day.

    ``orders`` has ``store_id, started_at, ended_at``; an order is open from its start
    up to, but not at, its end.  Changes are summed by the hour first.  The sums give
    how many orders each hour begins with, so hours can be gone through on their own.
    """
    change = F.array(
        F.struct(F.unix_micros("started_at").alias("at"), F.lit(1).alias("more")),
        F.struct(F.unix_micros("ended_at").alias("at"), F.lit(-1).alias("more")),
    )
    lasting = orders.where("ended_at > started_at").select("store_id", F.explode(change).alias("c"))
    changes = lasting.groupBy("store_id", F.col("c.at").alias("at")).agg(F.sum("c.more").alias("more"))
    # A change by nothing at each midnight, so that orders carried over from the day before show.
    span = changes.groupBy("store_id").agg(F.floor(F.min("at") / DAY).alias("a"), F.floor(F.max("at") / DAY).alias("b"))
    midnights = span.select("store_id", F.explode(F.sequence("a", "b")).alias("day")).select(
        "store_id", (F.col("day") * DAY).alias("at"), F.lit(0).cast("long").alias("more")
    )
    changes = changes.unionByName(midnights).groupBy("store_id", "at").agg(F.sum("more").alias("more"))
    changes = changes.withColumn("hour", F.floor(F.col("at") / HOUR))
    hours = changes.groupBy("store_id", "hour").agg(F.sum("more").alias("net"))
    before = F.sum("net").over(Window.partitionBy("store_id").orderBy("hour")) - F.col("net")
    within = F.sum("more").over(Window.partitionBy("store_id", "hour").orderBy("at"))
    moments = changes.join(hours.select("store_id", "hour", before.alias("before")), ["store_id", "hour"]).select(
        "store_id", F.timestamp_micros("at").alias("at"), (F.col("before") + within).alias("n_open"), (-F.col("at")).alias("earlier")
    )
    best = F.max(F.struct("n_open", "earlier", "at"))
    days = moments.groupBy("store_id", utc_date(F.col("at")).alias("day")).agg(best.alias("best"))
    return days.where("best.n_open > 0").select("store_id", "day", "best.n_open", F.col("best.at").alias("peak_at"))
