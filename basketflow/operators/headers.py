"""Order headers: current version per order and per-order context.

Headers arrive as versions; the current header is the one with the highest
version (rows equal in order and version are copies).  It is found with a
``max`` over a struct led by ``version``, an aggregate with map-side partial
results, so no sort or window over all header rows is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.time import utc_date, utc_midnight, week_start

HEADER_COLUMNS = ["version", "status", "shopper_id", "store_id", "placed_at", "updated_at"]


def normalise_status(status: Column) -> Column:
    """Trim and lower-case a status; the spelling ``canceled`` reads ``cancelled``."""
    s = F.lower(F.btrim(status, F.lit(" \t\n\x0b\x0c\r")))
    return F.when(s == "canceled", F.lit("cancelled")).otherwise(s)


def current_headers(headers: DataFrame) -> DataFrame:
    """One row per order: the header with the highest version, status normalised."""
    latest = headers.groupBy("order_id").agg(
        F.max(F.struct(*[F.col(c) for c in HEADER_COLUMNS])).alias("_h")
    )
    return latest.select(
        "order_id",
        F.col("_h.version").alias("version"),
        normalise_status(F.col("_h.status")).alias("status"),
        F.col("_h.shopper_id").alias("shopper_id"),
        F.col("_h.store_id").alias("store_id"),
        F.col("_h.placed_at").alias("placed_at"),
        F.col("_h.updated_at").alias("updated_at"),
    )


def order_context(headers: DataFrame) -> DataFrame:
    """Current header plus UTC placement day, week and window start per order."""
    cur = current_headers(headers)
    day = utc_date(F.col("placed_at"))
    return cur.select(
        "order_id",
        "status",
        "store_id",
        "shopper_id",
        "placed_at",
        day.alias("day"),
        week_start(day).alias("week_start"),
        utc_midnight(F.col("placed_at")).alias("window_start"),
    )


def with_order_context(rows: DataFrame, headers: DataFrame, columns: list[str]) -> DataFrame:
    """Attach per-order header columns; rows of orders without a header drop.

    Pass one row per order (a basket) where possible: both sides are then
    aggregated by ``order_id`` and the join needs no further shuffle.
    """
    ctx = order_context(headers).select("order_id", *columns)
    return rows.join(ctx, "order_id")


def header_at_load(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every row of ``lines`` with the state its order had when the row was loaded.

    Header rows and order lines of an order are put in one sequence by time.  At
    each line, the highest version written so far is the order's state, so the two
    tables are read and sorted once, and no line is joined with versions that do not
    apply.  A header written at the very moment of loading counts.
    """
    state = F.struct("version", normalise_status(F.col("status")).alias("status"), "shopper_id", "store_id")
    written = headers.select("order_id", F.col("updated_at").alias("at"), state.alias("state"))
    loaded = lines.select("order_id", F.col("loaded_at").alias("at"), F.struct(*lines.columns).alias("line"))
    so_far = Window.partitionBy("order_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = written.unionByName(loaded, allowMissingColumns=True).withColumn("state", F.max("state").over(so_far))
    return rows.where("line is not null").select("line.*", "state.*")
