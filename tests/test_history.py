"""Sequences, cores, names, demand and store reports on small tables, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
import unicodedata
from itertools import combinations, product

import numpy as np
import pytest
from conftest import rows
from pyspark.sql import functions as F

from basketflow.operators import graph, stores
from basketflow.operators.demand import best_cuts, demand_shifts
from basketflow.operators.graph import core_numbers, undirected_edges
from basketflow.operators.headers import header_at_load
from basketflow.operators.reach import distinct_shoppers, monthly_reach, reach_bitmaps
from basketflow.operators.sequences import in_turn, purchase_sequences
from basketflow.operators.similarnames import similar_names
from basketflow.session import cut_lineage
from basketflow.sources.tables import ORDER_HEADERS_SCHEMA, ORDER_PRODUCTS_SCHEMA, PRODUCTS_SCHEMA

START = dt.datetime(2026, 3, 1)
HOUR = dt.timedelta(hours=1)


def test_state_at_load_ignores_later_versions(spark):
    heads = [
        (1, 1, "placed", 5, 101, START, START), (1, 3, " Canceled", None, 102, START, START + 2 * HOUR),
        (1, 2, "amended", 5, 101, START, START + 4 * HOUR), (1, 1, "placed", 5, 101, START, START), (2, 1, "placed", 6, 103, START, START + HOUR),
    ]
    lines = [(1, 7, 1, 0, START - HOUR), (1, 7, 1, 0, START), (1, 7, 1, 0, START), (1, None, 1, 0, START + 2 * HOUR), (1, 8, 1, 0, START + 5 * HOUR), (2, 8, 1, 0, START), (3, 8, 1, 0, START)]
    got = header_at_load(spark.createDataFrame(lines, ORDER_PRODUCTS_SCHEMA), spark.createDataFrame(heads, ORDER_HEADERS_SCHEMA))
    first, last = (1, "placed", 5, 101), (3, "cancelled", None, 102)
    states = [(None,) * 4, first, first, last, last, (None,) * 4, (None,) * 4]
    assert sorted(map(str, got.collect())) == sorted(str(r) for r in spark.createDataFrame([a + b for a, b in zip(lines, states)], got.schema).collect())


def test_sequences_equal_a_search_of_all(spark):
    rng = random.Random(4)
    orders, baskets = [], {}
    for shopper in range(30):
        for k in range(rng.randint(1, 6) if shopper else 60):  # one shopper places most orders
            basket = sorted(rng.sample(range(5), rng.randint(1, 3)))
            # Some orders of a shopper have the same time and follow each other by id.
            orders.append((100 * shopper + k, basket, shopper, START + (k // 2) * HOUR))
            baskets.setdefault(shopper, []).append(basket)

    def bought(sequence, line):
        line = iter(line)
        return all(any(p in basket for basket in line) for p in sequence)

    want, longer = [], list(product(range(5), repeat=2))
    while longer:
        counts = [(list(s), sum(bought(s, line) for line in baskets.values())) for s in longer]
        frequent = [(s, n) for s, n in counts if n >= 0.25 * len(baskets)]
        want += frequent
        longer = [(*s, p) for s, _ in frequent for p in range(5)]
    table = spark.createDataFrame(orders, "order_id long, products array<long>, shopper_id long, placed_at timestamp")
    assert len(want) > 30
    assert sorted((list(r.products), r.n_shoppers) for r in purchase_sequences(table, 0.25).collect()) == sorted(want)
    assert purchase_sequences(table.limit(0)).count() == 0


def test_orders_are_put_in_turn_by_a_single_number(spark):
    orders = [(1, 9, "1969-12-31 23:00"), (1, 4, "2026-01-01 08:00"), (1, 3, "2026-01-01 08:00"), (1, 1, "2026-01-02 07:00"), (2, 5, None)]
    table = spark.createDataFrame(orders, "shopper_id int, order_id int, placed_at string").withColumn("placed_at", F.col("placed_at").cast("timestamp"))
    turns = in_turn(table)
    assert dict(turns.dtypes)["at"] == "bigint"
    assert [r.order_id for r in turns.where("shopper_id = 1").orderBy("at").collect()] == [9, 3, 4, 1]


def test_core_numbers_equal_peeling(spark):
    rng = random.Random(6)
    pairs = [(x, y, rng.randint(1, 4)) for x, y in combinations(range(40), 2) if rng.random() < (0.7 if y < 12 else 0.08)]
    pairs += [(40 + i, 41 + i, 2) for i in range(30)]  # a long chain
    links = {}
    for x, y, n in pairs:
        if n >= 2:
            links.setdefault(x, set()).add(y)
            links.setdefault(y, set()).add(x)
    want, left, k = {}, {v: set(p) for v, p in links.items()}, 0
    while left:
        v = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[v]))
        want[v] = k
        for p in left.pop(v):
            left[p].discard(v)
    edges = undirected_edges(spark.createDataFrame(pairs, "x long, y long, n long"), 2)
    assert rows(core_numbers(edges)) == sorted((v, c, len(links[v])) for v, c in want.items())
    assert core_numbers(edges.limit(0)).count() == 0


def test_core_numbers_look_again_only_where_partners_fell(spark, monkeypatch):
    looked_at = []

    def written(df):
        df = cut_lineage(df)
        if df.columns == ["src"]:
            looked_at.append(df.count())
        return df

    monkeypatch.setattr(graph, "cut_lineage", written)
    edges = undirected_edges(spark.createDataFrame([(i, i + 1, 1) for i in range(12)], "x long, y long, n long"))
    assert rows(core_numbers(edges)) == [(i, 1, 1 if i in (0, 12) else 2) for i in range(13)]
    assert looked_at and max(looked_at) == 2  # one on each side, as the chain falls from its ends


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(9)
    names = ["Café  Crème Bio", " CAFÉ CRÈME BIO", "Café Crème Bio", "tea", "Tea ", "te", "t", "", "Teas", "STRASSE 1234567", "straße 1234567"]
    for _ in range(60):
        base = "".join(rng.choices("abcde ", k=rng.randint(8, 40)))
        names += [base, base[: len(base) // 2] + rng.choice("xyz") + base[len(base) // 2 :], base + "!"]

    def parts(name):
        key = " ".join(unicodedata.normalize("NFC", name).split()).casefold()
        return {key[i : i + 3] for i in range(max(1, len(key) - 2))}

    sets = [parts(n) for n in names]
    want = [(i, j, len(a & b) / len(a | b)) for (i, a), (j, b) in combinations(enumerate(sets), 2) if len(a & b) / len(a | b) >= 0.8]
    table = spark.createDataFrame([(i, n, None, None) for i, n in enumerate(names)], PRODUCTS_SCHEMA)
    assert rows(similar_names(table)) == want


def score(demand, cuts):
    runs = np.split(np.array(demand), cuts)
    return sum(s * math.log(s / len(r)) for r in runs if (s := r.sum())) - math.log(len(demand)) * len(cuts)


def test_cuts_equal_a_search_of_all():
    rng = random.Random(1)
    for _ in range(150):
        demand = [rng.choice([0, 0, 1, 9]) if rng.random() < 0.3 else 4 * (i > 4) for i in range(rng.randint(1, 10))]
        days = range(1, len(demand))
        every = [list(c) for k in range(len(demand)) for c in combinations(days, k)]
        top = max(score(demand, c) for c in every)
        assert best_cuts(np.array(demand)) == min((c for c in every if score(demand, c) > top - 1e-9), key=lambda c: (len(c), c))


def test_demand_shifts_over_common_days(spark):
    day = dt.date(2026, 1, 1)
    sales = [(1, day + dt.timedelta(days=i), 5) for i in range(40)] + [(2, day + dt.timedelta(days=i), 8) for i in range(25, 40)]
    found = demand_shifts(spark.createDataFrame(sales, "product_id long, day date, n long"))
    assert rows(found) == [(2, day + dt.timedelta(days=25), 0.0, 8.0)]


def test_spells_and_peaks_over_many_slots(spark):
    minutes = [0, 9, 18, 28, 37, 60 * 30, 60 * 30, 60 * 30 + 9]  # exactly ten minutes between 18 and 28
    table = spark.createDataFrame([(1, START + dt.timedelta(minutes=m), 2) for m in minutes], "store_id int, placed_at timestamp, n_items long")
    spells = rows(stores.rush_spells(table), "n_orders", "n_items")
    assert spells == [(2, 4), (3, 6), (3, 6)]

    rng = random.Random(3)
    spans = [(s, START + rng.randint(0, 200) * HOUR / 2, rng.randint(-2, 120)) for s in (1, 2) for _ in range(40)] + [(3, START, 24 * 5)]
    spans = [(s, a, a + n * HOUR / 2) for s, a, n in spans]
    want = {}
    for s, day in product((1, 2, 3), range(12)):
        for half in range(48):
            at = START + dt.timedelta(days=day) + half * HOUR / 2
            n = sum(store == s and a <= at < b for store, a, b in spans)
            if n > want.get((s, at.date()), (0, None))[0]:
                want[s, at.date()] = (n, at)
    got = stores.open_orders_peak(spark.createDataFrame(spans, "store_id int, started_at timestamp, ended_at timestamp"))
    assert rows(got) == sorted((*k, *v) for k, v in want.items())


def test_bitmaps_answer_for_any_days(spark):
    rng = random.Random(7)
    orders = [([1, rng.randint(2, 4)], rng.choice([-3, 0, 63, 64, *range(200, 400)]), START + rng.randint(0, 120) * 24 * HOUR) for _ in range(300)]
    bitmaps = reach_bitmaps(spark.createDataFrame(orders, "products array<long>, shopper_id long, placed_at timestamp"))
    some = [(p, s) for ps, s, at in orders for p in ps if at.day % 3 == 0]
    assert rows(distinct_shoppers(bitmaps.where("day(day) % 3 = 0"))) == sorted((p, len({s for q, s in some if q == p})) for p in {p for p, _ in some})
    months = monthly_reach(bitmaps).where("product_id = 1").orderBy("month").collect()
    for r in months:
        until = {s for _, s, at in orders if at.date().replace(day=1) <= r.month}
        assert (r.n_to_date, r.n_shoppers) == (len(until), len({s for _, s, at in orders if at.date().replace(day=1) == r.month}))
