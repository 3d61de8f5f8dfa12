"""Physical plan shape: pushdown, exchanges, no Python in the core, placement."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketflow.operators import baskets as B
from basketflow.operators import pairs as P
from basketflow.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plan(spark, data_dir):
    items = B.order_items(Tables(spark, f"{data_dir}/sf0.001").order_products())
    counts = P.co_purchase_counts(items)
    plan = _plan(counts)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id)]" in plan


def test_split_of_wide_baskets_builds_baskets_once(spark, data_dir):
    items = B.order_items(Tables(spark, f"{data_dir}/sf0.001").order_products())
    counts = P.co_purchase_counts(items, wide=8)
    counts.collect()
    ran = _plan(counts).split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in ran
    basket_shuffles = ran.count("Exchange hashpartitioning(order_id") - ran.count("ReusedExchange")
    assert basket_shuffles == 1
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, P.co_purchase_counts(items).collect()))


def test_partition_placement(spark, data_dir):
    items = B.order_items(Tables(spark, f"{data_dir}/sf0.001").order_products())
    placed = B.partition_by_order(items, 8).withColumn("pid", F.spark_partition_id())
    per_order = placed.groupBy("order_id").agg(F.count_distinct("pid").alias("k"))
    assert per_order.where("k > 1").count() == 0
    pairs = P.partition_by_pair(P.basket_pairs(B.distinct_baskets(items)), 8).withColumn("pid", F.spark_partition_id())
    assert pairs.groupBy("x", "y").agg(F.count_distinct("pid").alias("k")).where("k > 1").count() == 0
    assert placed.select("pid").distinct().count() <= 8
