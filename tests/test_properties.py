"""Laws of pair counting, checked on random baskets against itertools."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import items_df

from basketflow.operators import baskets as B
from basketflow.operators import pairs as P

lines = st.lists(st.tuples(st.integers(0, 12), st.integers(-3, 15)), max_size=60)


def brute(rows):
    baskets = {}
    for o, p in rows:
        baskets.setdefault(o, set()).add(p)
    c = Counter()
    for b in baskets.values():
        c.update(itertools.combinations(sorted(b), 2))
    return c, baskets


def counts_of(spark, rows, num_partitions=None):
    items = items_df(spark, rows)
    if num_partitions:
        items = B.partition_by_order(items, num_partitions)
    return {(r.x, r.y): r.n for r in P.co_purchase_counts(items).collect()}


@settings(max_examples=12, deadline=None)
@given(lines)
def test_matches_brute_force_and_laws(spark, rows):
    got = counts_of(spark, rows)
    want, baskets = brute(rows)
    assert got == dict(want)
    assert all(x < y for x, y in got)
    assert sum(got.values()) == sum(len(b) * (len(b) - 1) // 2 for b in baskets.values())
    holding = Counter(p for b in baskets.values() for p in b)
    assert all(n <= min(holding[x], holding[y]) for (x, y), n in got.items())


@settings(max_examples=8, deadline=None)
@given(lines, st.randoms(use_true_random=False), st.integers(1, 5))
def test_invariant_to_order_repeats_and_partitions(spark, rows, rnd, parts):
    base = counts_of(spark, rows)
    shuffled = list(rows) + rnd.sample(rows, k=min(len(rows), 5))
    rnd.shuffle(shuffled)
    assert counts_of(spark, shuffled, num_partitions=parts) == base


@settings(max_examples=8, deadline=None)
@given(lines, lines)
def test_additive_over_disjoint_orders(spark, a, b):
    b = [(o + 100, p) for o, p in b]
    left, right, both = counts_of(spark, a), counts_of(spark, b), counts_of(spark, a + b)
    total = Counter(left)
    total.update(right)
    assert both == dict(total)


def test_random_big_basket_mix(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(200), rnd.randrange(60)) for _ in range(3000)]
    assert counts_of(spark, rows) == dict(brute(rows)[0])
