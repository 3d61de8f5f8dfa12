"""Shopper, promotion and feed reports on small tables, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from itertools import combinations

import pytest
from conftest import rows
from pyspark.sql import functions as F

from basketflow.operators.promotion import bundle_plan
from basketflow.plans import feeds
from basketflow.plans.storage import SnapshotTable
from basketflow.sources.tables import ORDER_HEADERS_SCHEMA, ORDER_PRODUCTS_SCHEMA
from basketflow.streaming.orders import order_status, start_order_status

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("block", [3, 10_000])
def test_bundles_are_chosen_from_the_strongest_down(spark, block):
    rng = random.Random(5)
    pairs = [(x, y, rng.randint(1, 6)) for x, y in combinations(range(24), 2) if rng.random() < 0.3]
    want, taken = [], set()
    for x, y, n in sorted(pairs, key=lambda p: (-p[2], p[0], p[1])):
        if n >= 2 and not {x, y} & taken:
            want.append((x, y, n))
            taken |= {x, y}
    got = bundle_plan(spark.createDataFrame(pairs, "x long, y long, n long"), block=block)
    assert rows(got) == sorted(want)
    assert bundle_plan(spark.createDataFrame([], "x long, y long, n long")).count() == 0


def test_feeds_are_counted_together_by_article(spark, scratch):
    # Made-up lines, the last one bad on purpose, and one article under two ids.
    text = [("1,10", "a", 1), ("1,20\r", "a", 2), ("7,30", "a", 3), ("7;40", "a", 4)]
    spark.createDataFrame(text, "value string, file_name string, line_no long").write.parquet(f"{scratch}/order_lines_raw.parquet")
    typed = [(1, 11, 1, 0, START), (7, 20, 1, 0, START), (7, None, 2, 0, START), (8, 10, 1, 0, START), (8, 11, 1, 0, START)]
    spark.createDataFrame(typed, ORDER_PRODUCTS_SCHEMA).write.parquet(f"{scratch}/order_products.parquet")
    names = [(10, "Café  Crème", None, 1), (11, " CAFÉ CRÈME ", None, 1), (20, "Tea", None, 1)]
    spark.createDataFrame(names, "product_id long, product_name string, aisle string, department_id int").write.parquet(f"{scratch}/products.parquet")
    found = feeds.co_purchase_all_feeds(spark, scratch, quarantine_root=f"{scratch}/bad")
    assert rows(found) == [(10, 20, 1), (20, 30, 1)]
    assert rows(SnapshotTable(spark, f"{scratch}/bad").read(), "file_name", "line_no", "value") == [("a", 4, "7;40")]


def test_one_bad_line_rejects_its_file(spark, scratch):
    # Made-up lines: file b has a header, which counts as a bad line.
    text = [("1,10", "a", 1), ("1,20", "a", 2), ("order_id,product_id", "b", 1), ("1,30", "b", 2), ("+1,030", "c", 1)]
    spark.createDataFrame(text, "value string, file_name string, line_no long").write.parquet(f"{scratch}/order_lines_raw.parquet")
    places = {"output_root": f"{scratch}/out", "rejected_root": f"{scratch}/rejected"}
    assert rows(feeds.co_purchase_accepted_files(spark, scratch, "x", **places)) == [(10, 20, 1), (10, 30, 1), (20, 30, 1)]
    assert rows(SnapshotTable(spark, f"{scratch}/rejected").read()) == [("b", 1)]
    with pytest.raises(FileExistsError):
        feeds.co_purchase_accepted_files(spark, scratch, "x", **places)


def test_order_status_goes_on_after_a_restart(spark, scratch):
    heads = [(o, v, " Canceled" if v == 2 else "placed", 1, 101, START, START + dt.timedelta(days=v)) for o in range(6) for v in (1, 2) if v == 1 or o % 2]
    lines = [(o, p, 1, 0, START + dt.timedelta(days=p or 0)) for o in range(3, 9) for p in (1, 2, 2, None)]
    heads, lines = spark.createDataFrame(heads, ORDER_HEADERS_SCHEMA), spark.createDataFrame(lines, ORDER_PRODUCTS_SCHEMA)

    def run():
        query = start_order_status(spark, f"{scratch}/heads/*", f"{scratch}/lines/*", f"{scratch}/table", f"{scratch}/checkpoint")
        query.awaitTermination()
        return SnapshotTable(spark, f"{scratch}/table").read()

    heads.where("version = 2").write.parquet(f"{scratch}/heads/1")
    lines.where("product_id = 2").write.parquet(f"{scratch}/lines/1")
    assert run().count() == 7
    heads.where("version = 1").write.parquet(f"{scratch}/heads/2")
    lines.where("product_id = 1 or product_id is null").write.parquet(f"{scratch}/lines/2")
    got = run()
    key = F.struct(*order_status(heads, lines).columns).cast("string").alias("row")
    assert rows(got.select(key)) == rows(order_status(heads, lines).select(key))
    assert rows(got.where("order_id = 5"), "status", "n_products") == [("cancelled", 2)]
    assert rows(got.where("order_id = 8"), "status", "n_products") == [(None, 2)]
