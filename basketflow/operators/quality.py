"""Data-quality reports over order lines, headers and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.ids import drop_trailing_cr
from basketflow.functions.names import name_key
from basketflow.functions.time import utc_date
from basketflow.operators.parsing import check_lines


def line_quality_summary(raw: DataFrame) -> DataFrame:
    """Per file: lines, bad lines, repeated lines and the first bad line number.

    Lines are first folded per ``(file, value)`` with map-side partial counts,
    so even one file holding most lines aggregates in parallel.
    """
    checked = check_lines(raw).select(
        "file_name",
        "line_no",
        drop_trailing_cr(F.col("value")).alias("v"),
        F.col("reason").isNotNull().alias("bad"),
    )
    per_value = checked.groupBy("file_name", "v").agg(
        F.count(F.lit(1)).alias("c"),
        F.max(F.col("bad").cast("int")).alias("bad"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad"),
    )
    return per_value.groupBy("file_name").agg(
        F.sum("c").cast("bigint").alias("n_lines"),
        F.sum(F.col("c") * F.col("bad")).cast("bigint").alias("n_bad"),
        F.sum(F.col("c") - 1).cast("bigint").alias("n_repeated"),
        F.min("first_bad").cast("bigint").alias("first_bad_line"),
    )


def unknown_product_lines(order_products: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product id is absent from the catalogue, per product id."""
    catalogue = products.select("product_id").distinct()
    unknown = order_products.where(F.col("product_id").isNotNull()).join(
        catalogue, "product_id", "left_anti"
    )
    return unknown.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("order_id").alias("n_orders")
    )


def orphan_order_lines(order_products: DataFrame, headers: DataFrame) -> DataFrame:
    """Orders present in only one of the line and header tables, with row counts."""
    lines = order_products.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"))
    heads = headers.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_headers"))
    both = lines.join(heads, "order_id", "full_outer")
    return both.where(F.col("n_lines").isNull() | F.col("n_headers").isNull()).select(
        "order_id",
        F.when(F.col("n_headers").isNull(), F.lit("lines_only")).otherwise(F.lit("header_only")).alias("side"),
        F.coalesce("n_lines", "n_headers").alias("n_rows"),
    )


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Names shared by several product ids once case, spacing and Unicode form are ignored."""
    keyed = products.select(name_key(F.col("product_name")).alias("name_key"), "product_id")
    return (
        keyed.groupBy("name_key")
        .agg(F.array_sort(F.collect_set("product_id")).alias("product_ids"))
        .select("name_key", "product_ids", F.size("product_ids").cast("bigint").alias("n"))
        .where(F.col("n") >= 2)
    )


def late_line_summary(order_products: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per UTC load day: rows, rows loaded over a day after their order's first row,
    and the orders such late rows touched.

    Rows are first counted per ``(order, loaded_at)`` with map-side partial
    counts, so copies of a line fold before any shuffle; the per-order
    earliest load time is then a window over those folded rows.
    """
    folded = order_products.groupBy("order_id", "loaded_at").agg(F.count(F.lit(1)).alias("c"))
    first = F.min("loaded_at").over(Window.partitionBy("order_id"))
    rows = folded.select("order_id", "loaded_at", "c", first.alias("first"))
    late = F.col("loaded_at") > F.col("first") + F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    return (
        rows.select(utc_date(F.col("loaded_at")).alias("load_day"), "order_id", "c", late.alias("late"))
        .groupBy("load_day")
        .agg(
            F.sum("c").cast("bigint").alias("n_rows"),
            F.sum(F.when(F.col("late"), F.col("c")).otherwise(0)).cast("bigint").alias("n_late"),
            F.count_distinct(F.when(F.col("late"), F.col("order_id"))).alias("n_orders_touched"),
        )
    )
