"""Core semantics of baskets, pairs and counts on small hand-written inputs."""

from __future__ import annotations

import itertools
from collections import Counter

from conftest import items_df, lines_from_text, rows
from pyspark.sql import functions as F

from basketflow.operators import baskets as B
from basketflow.operators import pairs as P

# Made-up order lines: interleaved orders, a repeated product, one-product
# orders and one pair listed in both directions; 9, 10 and 100 expose string
# comparison.
CORE = "1,10 2,9 1,9 3,100 1,100 2,10 2,10 3,10 4,7 5,7 5,7 6,10 6,9"


def test_baskets(spark):
    items = B.order_items(items_df(spark, lines_from_text(CORE)))
    grouped = {r.order_id: list(r.products) for r in B.group_baskets(items).collect()}
    assert grouped[2] == [9, 10, 10]
    assert grouped[5] == [7, 7]
    distinct = {r.order_id: list(r.products) for r in B.distinct_baskets(items).collect()}
    assert distinct[2] == [9, 10] and distinct[1] == [9, 10, 100] and distinct[5] == [7]


def test_basket_pairs_and_canonical(spark):
    items = B.order_items(items_df(spark, lines_from_text(CORE)))
    pairs = P.basket_pairs(B.distinct_baskets(items))
    got = rows(pairs, "order_id", "x", "y")
    assert got == [(1, 9, 10), (1, 9, 100), (1, 10, 100), (2, 9, 10), (3, 10, 100), (6, 9, 10)]
    swapped = pairs.selectExpr("order_id", "y AS x", "x AS y")
    assert rows(P.canonical_pairs(swapped), "order_id", "x", "y") == got


def test_unclean_arrays_are_cleaned(spark):
    df = spark.createDataFrame([(1, [3, 1, 3, None, 2])], "order_id bigint, products array<bigint>")
    assert rows(P.basket_pairs(df), "x", "y") == [(1, 2), (1, 3), (2, 3)]


def test_empty_and_nulls(spark):
    empty = items_df(spark, [])
    assert P.co_purchase_counts(empty).count() == 0
    assert P.co_purchase_counts(empty).columns == ["x", "y", "n"]
    singles = items_df(spark, lines_from_text("1,5 2,5 3,6"))
    assert P.co_purchase_counts(singles).count() == 0
    nulls = items_df(spark, [(None, 1), (None, 2), (5, None), (5, 3)])
    assert P.co_purchase_counts(B.order_items(nulls)).count() == 0


def test_wide_basket(spark):
    items = items_df(spark, [(1, p) for p in range(2000)])
    counts = P.co_purchase_counts(items)
    agg = counts.selectExpr("count(*) AS c", "min(n) AS lo", "max(n) AS hi").first()
    assert (agg.c, agg.lo, agg.hi) == (1_999_000, 1, 1)


def test_triples_match_brute_force(spark):
    # Made-up baskets with shared triples.
    baskets = {1: [1, 2, 3, 4], 2: [1, 2, 3], 3: [2, 3, 4, 5], 4: [1, 2, 3, 5], 5: [7]}
    items = items_df(spark, [(o, p) for o, ps in baskets.items() for p in ps])
    b = B.distinct_baskets(items)
    got = rows(P.triple_counts(b, P.pair_counts(P.basket_pairs(b)), 2), "x", "y", "z", "n")
    want = {}
    for ps in baskets.values():
        for t in itertools.combinations(sorted(set(ps)), 3):
            want[t] = want.get(t, 0) + 1
    assert got == sorted((*t, n) for t, n in want.items() if n >= 2)


def test_triples_are_counted_where_they_are_formed(spark, monkeypatch):
    # Made-up baskets; product 1 begins most triples, so its partners are shared between tasks.
    baskets = [sorted({1, *(k * i % 11 + 2 for i in range(1, 7))}) for k in range(1, 9)]
    monkeypatch.setattr(P, "TRIPLES_PER_TASK", 5, raising=False)
    b = B.distinct_baskets(items_df(spark, [(o, p) for o, ps in enumerate(baskets) for p in ps]))
    got = P.triple_counts(b, P.pair_counts(P.basket_pairs(b)), 2)
    want = Counter(t for ps in baskets for t in itertools.combinations(ps, 3))
    assert rows(got, "x", "y", "z", "n") == sorted((*t, n) for t, n in want.items() if n >= 2)
    plan = b.sparkSession._jvm.PythonSQLUtils.explainString(got._jdf.queryExecution(), "simple")
    assert "Exchange" not in plan.split("Generate")[0]


def test_histograms(spark):
    items = items_df(spark, lines_from_text(CORE))
    hist = rows(B.basket_size_histogram(B.order_items(items)), "k", "n_orders", "n_pairs")
    assert hist == [(1, 2, 0), (2, 3, 3), (3, 1, 3)]
    counts = P.co_purchase_counts(items)
    assert rows(P.pair_count_histogram(counts), "n", "n_pairs") == [(1, 1), (2, 1), (3, 1)]


def test_top_per_group(spark):
    df = spark.createDataFrame(
        [("a", 1, 2, 5), ("a", 1, 3, 5), ("a", 2, 3, 1), ("b", 4, 5, 2)], "g string, x bigint, y bigint, n bigint"
    )
    got = rows(P.top_pairs_per_group(df, ["g"], 2), "g", "rank", "x", "y", "n")
    assert got == [("a", 1, 1, 2, 5), ("a", 2, 1, 3, 5), ("b", 1, 4, 5, 2)]


def test_wide_baskets_split_into_chunks_match(spark):
    import random

    rnd = random.Random(11)
    # Made-up baskets: a few wide ones among narrow ones.
    data = [(o, rnd.randrange(60)) for o in range(40) for _ in range(rnd.randint(1, 30))]
    baskets = B.distinct_baskets(items_df(spark, data))
    whole = rows(P.basket_pairs(baskets, wide=None), "order_id", "x", "y")
    split = rows(P.basket_pairs(baskets, wide=5, chunk=3), "order_id", "x", "y")
    assert split == whole
    keyed = baskets.withColumn("store", F.lit(7))
    assert rows(P.basket_pairs(keyed, keep=["order_id", "store"], wide=4, chunk=2), "order_id", "x", "y") == whole


def test_wide_basket_over_threshold(spark):
    items = items_df(spark, [(1, p) for p in range(5000)] + [(2, 1), (2, 2)])
    counts = P.co_purchase_counts(items, wide=4096)
    agg = counts.selectExpr("count(*) AS c", "max(n) AS hi").first()
    assert (agg.c, agg.hi) == (5000 * 4999 // 2, 2)
