"""Versioned tables and incremental merges."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from conftest import items_df, rows

from basketflow.operators import pairs as P
from basketflow.plans import merges as M
from basketflow.plans.storage import SnapshotTable


def _lines(spark, pairs):
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(o, p, 1, 0, t) for o, p in pairs],
        "order_id bigint, product_id bigint, add_to_cart_order int, reordered int, loaded_at timestamp",
    )


def test_pair_count_merge_equals_full_count(spark, scratch):
    # Made-up batches; order 1 gains late lines in the second batch.
    first = [(1, 10), (1, 11), (2, 10), (2, 12)]
    second = [(1, 12), (1, 10), (3, 11), (3, 12), (2, 12)]
    table = M.PairCountTable(spark, scratch + "/pc")
    table.merge(_lines(spark, first))
    table.merge(_lines(spark, second))
    want = rows(P.co_purchase_counts(items_df(spark, first + second)), "x", "y", "n")
    assert rows(table.counts(), "x", "y", "n") == want
    table.merge(_lines(spark, second))
    assert rows(table.counts(), "x", "y", "n") == want


def test_basket_merge_idempotent(spark, scratch):
    root = scratch + "/b"
    M.merge_baskets(_lines(spark, [(1, 3), (1, 1)]), root)
    M.merge_baskets(_lines(spark, [(1, 2), (2, 5)]), root)
    M.merge_baskets(_lines(spark, [(1, 2), (2, 5)]), root)
    got = {r.order_id: list(r.products) for r in SnapshotTable(spark, root).read().collect()}
    assert got == {1: [1, 2, 3], 2: [5]}


def test_header_merge_order_independent(spark, scratch):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    schema = "order_id bigint, version int, status string, shopper_id bigint, store_id int, placed_at timestamp, updated_at timestamp"
    # Made-up header versions, with a stray-space status and the US spelling.
    a = spark.createDataFrame([(1, 1, " Placed", 7, 101, t0, t0), (2, 1, "placed", None, 102, t0, t0)], schema)
    b = spark.createDataFrame([(1, 2, "canceled ", 7, 101, t0, t1), (1, 2, "canceled ", 7, 101, t0, t1)], schema)
    for order, name in (((a, b), "ab"), ((b, a, b), "bab")):
        root = f"{scratch}/{name}"
        for batch in order:
            M.merge_order_headers(batch, root)
        got = rows(SnapshotTable(spark, root).read(), "order_id", "version", "status", "shopper_id")
        assert got == [(1, 2, "cancelled", 7), (2, 1, "placed", None)]


def _files(root):
    """Data files of the newest version, by part."""
    newest = max(p for p in Path(root).glob("v*") if (p / "_COMMITTED").exists())
    found = json.loads((newest / "_COMMITTED").read_text())["folders"]
    return {(t, part): sorted(p.name for p in (Path(root) / f).glob("*.parquet")) for t, parts in found.items() for part, f in parts.items()}


def test_merge_writes_only_parts_that_change(spark, scratch):
    # Made-up orders in three ranges of ten ids, one of them below zero.
    first = _lines(spark, [(1, 3), (1, 4), (15, 3), (15, 5), (-12, 7)])
    root = scratch + "/b"
    M.merge_baskets(first, root, part_ids=10)
    before = _files(root)
    assert {part for _, part in before} == {"0", "1", "-1"}
    assert M.merge_baskets(first, root) == M.merge_baskets(_lines(spark, []), root)  # no new version
    assert _files(root) == before
    M.merge_baskets(_lines(spark, [(1, 3), (15, 9), (27, 2)]), root)
    after = _files(root)
    assert {part for t, part in after if after[t, part] != before.get((t, part))} == {"1", "2"}
    got = {r.order_id: list(r.products) for r in SnapshotTable(spark, root).read().collect()}
    assert got == {1: [3, 4], 15: [3, 5, 9], -12: [7], 27: [2]}


def test_pair_counts_stay_right_when_batches_are_summed(spark, scratch, monkeypatch):
    monkeypatch.setattr(M, "COUNT_BATCHES", 2)
    batches = [[(1, 10), (1, 11)], [(1, 12), (22, 10)], [(22, 11)], [(22, 11), (1, 10)], [(3, 11), (3, 12)]]
    table = M.PairCountTable(spark, scratch + "/pc", part_ids=10)
    for batch in batches:
        table.merge(_lines(spark, batch))
    want = rows(P.co_purchase_counts(items_df(spark, sum(batches, []))), "x", "y", "n")
    assert rows(table.counts(), "x", "y", "n") == want
    assert len([part for t, part in _files(scratch + "/pc") if t == "counts"]) == 2


def test_merge_of_empty_batch_first(spark, scratch):
    table = M.PairCountTable(spark, scratch + "/pc")
    table.merge(_lines(spark, []))
    assert table.counts().count() == table.baskets().count() == 0
    table.merge(_lines(spark, [(1, 2), (1, 3)]))
    assert rows(table.counts()) == [(2, 3, 1)]


def test_snapshot_ignores_uncommitted_versions(spark, scratch):
    import os

    table = SnapshotTable(spark, scratch + "/t")
    table.write(spark.range(3))
    os.makedirs(scratch + "/t/v000002-abcdef")  # an interrupted writer's folder
    assert table.read().count() == 3
    table.write(spark.range(5))
    assert table.read().count() == 5


def test_ingest_checks_schema_and_dedupes(spark, scratch):
    import pytest

    t = dt.datetime(2026, 1, 1)
    good = spark.createDataFrame(
        [(1, 2, 1, 0, t), (1, 2, 1, 0, t), (1, 2, 2, 0, t), (1, None, 3, 0, t), (1, 3, None, None, t)],
        "order_id bigint, product_id bigint, add_to_cart_order int, reordered int, loaded_at timestamp",
    )
    M.ingest_order_products(good, scratch + "/clean")
    assert SnapshotTable(spark, scratch + "/clean").read().count() == 3
    wrong = good.withColumn("product_id", good["product_id"].cast("string"))
    with pytest.raises(ValueError):
        M.ingest_order_products(wrong, scratch + "/bad")


def test_parts_of_a_batch_are_found_in_one_job(spark):
    sc, adaptive = spark.sparkContext, spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in the micro-batches of a stream with state
    try:
        sc.setJobGroup("parts-of-a-batch", "find parts")
        assert M._parts(spark.range(40).withColumnRenamed("id", "order_id"), 10) == {"0", "1", "2", "3"}
        assert len(sc.statusTracker().getJobIdsForGroup("parts-of-a-batch")) == 1
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
