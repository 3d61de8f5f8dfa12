"""Itemsets, rules, graph measures, sketches and models against exact computations."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from conftest import items_df, rows

from basketflow.operators import graph as G
from basketflow.operators import itemsets as I
from basketflow.operators import sketches as SK
from basketflow.plans import mining as MN
from basketflow.session import cut_lineage


def _random_items(seed=5, orders=300, products=25):
    rnd = random.Random(seed)
    out = []
    for o in range(orders):
        k = rnd.randint(1, 7)
        out += [(o, rnd.choice(range(products)) if rnd.random() < 0.7 else rnd.randrange(4)) for _ in range(k)]
    return out


def _baskets(pairs):
    b = defaultdict(set)
    for o, p in pairs:
        b[o].add(p)
    return b


def test_frequent_itemsets_and_rules(spark):
    data = _random_items()
    baskets = _baskets(data)
    n = len(baskets)
    sets = I.frequent_itemsets(items_df(spark, data), 0.05)
    got = {tuple(r["items"]): r["n"] for r in sets.collect()}
    bar = 0.05 * n
    products = sorted({p for b in baskets.values() for p in b})
    want = {}
    for size in range(1, 6):
        for s in itertools.combinations(products, size):
            c = sum(1 for b in baskets.values() if set(s) <= b)
            if c >= bar:
                want[s] = c
    assert got == want
    rules = I.association_rules(sets, n, 0.3).collect()
    for r in rules:
        u = tuple(sorted([*r.antecedent, r.consequent]))
        assert abs(r.confidence - want[u] / want[tuple(r.antecedent)]) < 1e-12
        assert abs(r.lift - r.confidence * n / want[(r.consequent,)]) < 1e-9
    expected = sum(
        1
        for u in want
        if len(u) > 1
        for c in u
        if want[u] / want[tuple(x for x in u if x != c)] >= 0.3
    )
    assert len(rules) == expected


def test_components(spark):
    # Made-up edges: two chains and an isolated pair.
    edges = [(1, 2), (2, 3), (3, 9), (5, 6), (10, 11), (11, 12), (12, 13), (13, 14)]
    counts = spark.createDataFrame([(x, y, 2) for x, y in edges], "x bigint, y bigint, n bigint")
    got = rows(G.connected_components(G.undirected_edges(counts, 2)), "product_id", "component_id", "component_size")
    assert got == [
        (1, 1, 4), (2, 1, 4), (3, 1, 4), (5, 5, 2), (6, 5, 2), (9, 1, 4),
        (10, 10, 5), (11, 10, 5), (12, 10, 5), (13, 10, 5), (14, 10, 5),
    ]


def test_components_of_a_long_chain(spark):
    chain = list(range(2000))
    random.Random(4).shuffle(chain)
    links = spark.createDataFrame(list(zip(chain, chain[1:])), "src bigint, dst bigint")
    sizes = G.connected_components(links).select("component_id", "component_size").distinct()
    assert rows(sizes, "component_id", "component_size") == [(0, 2000)]


def test_pagerank_fixed_point(spark):
    rnd = random.Random(1)
    pairs = {(x, y): rnd.randint(1, 5) for x in range(12) for y in range(x + 1, 12) if rnd.random() < 0.3}
    counts = spark.createDataFrame([(x, y, n) for (x, y), n in pairs.items()], "x bigint, y bigint, n bigint")
    got = {r.product_id: r.rank_score for r in G.pagerank(G.undirected_edges(counts)).collect()}
    verts = sorted({v for e in pairs for v in e})
    idx = {v: i for i, v in enumerate(verts)}
    m = np.zeros((len(verts), len(verts)))
    for (x, y), n in pairs.items():
        m[idx[x], idx[y]] += n
        m[idx[y], idx[x]] += n
    p = m / m.sum(axis=1, keepdims=True)
    r = np.full(len(verts), 1 / len(verts))
    for _ in range(1000):
        r = 0.15 / len(verts) + 0.85 * r @ p
    assert max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in verts) < 1e-5
    assert abs(sum(got.values()) - 1) < 1e-9


def test_pagerank_takes_only_the_steps_still_needed(spark, monkeypatch):
    steps = []

    def written(df):
        if "old" in df.columns:  # the ranks of a block, with those of one step before
            steps.append((df._jdf.queryExecution().analyzed().toString().count("Aggregate [") + 1) // 2)
        return cut_lineage(df)

    monkeypatch.setattr(G, "cut_lineage", written)
    counts = spark.createDataFrame([(x, y, x + y + 1) for x in range(6) for y in range(x + 1, 6)], "x long, y long, n long")
    ranks = G.pagerank(G.undirected_edges(counts))
    assert abs(ranks.agg({"rank_score": "sum"}).first()[0] - 1) < 1e-6
    assert steps[0] == 10 and 1 <= sum(steps[1:]) <= 5  # twelve steps are enough


def test_label_propagation_separates_cliques(spark):
    # Made-up graph: two 4-cliques joined by one weak edge.
    e = [(a, b, 5.0) for a, b in itertools.combinations([1, 2, 3, 4], 2)]
    e += [(a, b, 5.0) for a, b in itertools.combinations([7, 8, 9, 10], 2)] + [(4, 7, 0.1)]
    counts = spark.createDataFrame(e, "x bigint, y bigint, n double")
    got = {r.product_id: r.community_id for r in G.label_propagation(G.undirected_edges(counts, 0)).collect()}
    assert len({got[v] for v in (1, 2, 3, 4)}) == 1 and len({got[v] for v in (7, 8, 9, 10)}) == 1
    assert got[1] != got[7]


def test_sketches(spark):
    data = _random_items(seed=9, orders=2000, products=200)
    items = items_df(spark, data)
    baskets = _baskets(data)
    exact = Counter()
    for b in baskets.values():
        exact.update(itertools.combinations(sorted(b), 2))
    est = SK.approx_distinct_pairs(items).first()
    assert est.n_orders == len(baskets)
    assert abs(est.n_pairs_est - len(exact)) <= 0.02 * len(exact)
    total = sum(exact.values())
    heavy = {(r.x, r.y): r.n_est for r in SK.heavy_pairs(items, 0.0005).collect()}
    assert heavy == {k: v for k, v in exact.items() if v >= 0.0005 * total}
    ks = sorted(len(b) for b in baskets.values())
    for r in SK.basket_size_quantiles(items).collect():
        lo = sum(1 for k in ks if k < r.k_est)
        hi = sum(1 for k in ks if k <= r.k_est)
        assert r.k_est in ks and lo - 0.01 * len(ks) <= r.q * len(ks) <= hi + 0.01 * len(ks)
    full = {(r.x, r.y): r.n_sample for r in SK.sampled_pair_counts(items, 1.0).collect()}
    assert full == dict(exact)
    half = SK.sample_orders(items, 0.5).groupBy("order_id").count()
    kept = {r.order_id: r["count"] for r in half.collect()}
    sizes = Counter(o for o, _ in data)
    assert all(sizes[o] == c for o, c in kept.items())


def test_minhash_finds_planted_pairs(spark):
    rnd = random.Random(4)
    # Made-up products in pairs, whose order sets overlap from hardly to almost wholly.
    held = {}
    for pair in range(150):
        start, shift = rnd.randrange(100_000), rnd.randint(1, 30)
        held[2 * pair], held[2 * pair + 1] = set(range(start, start + 40)), set(range(start + shift, start + 40 + shift))
    real = {(x, y): len(held[x] & held[y]) / len(held[x] | held[y]) for x in held for y in held if x < y and held[x] & held[y]}
    items = items_df(spark, [(o, p) for p, orders in held.items() for o in orders for _ in range(1 + o % 2)])
    got = {(r.x, r.y): r.jaccard_est for r in SK.minhash_similar_products(items, 0.5).collect()}
    assert all(abs(real[k] - j) < 1e-12 for k, j in got.items())
    near = {k for k, j in real.items() if j >= 0.5}
    assert len(near) > 50 and set(got) <= near and len(got) >= 0.95 * len(near)


def test_reorder_classifier_auc(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scored = MN.reorder_classifier(spark, root)
    lines = spark.read.parquet(f"{root}/order_products.parquet").where(
        "product_id IS NOT NULL AND reordered IS NOT NULL AND pmod(order_id, 10) <= 1"
    )
    assert scored.count() == lines.count()
    labelled = (
        scored.groupBy("order_id", "product_id").agg(F.first("score").alias("score"))
        .join(lines.select("order_id", "product_id", F.col("reordered").cast("double").alias("label")), ["order_id", "product_id"])
    )
    pdf = labelled.toPandas()
    r = pdf["score"].rank()
    pos, neg = (pdf.label == 1).sum(), (pdf.label == 0).sum()
    auc = (r[pdf.label == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.65


def test_models_shapes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    emb = MN.product_embeddings(spark, root, dim=8).collect()
    assert emb and all(len(r.vector) == 8 for r in emb)
    nxt = MN.basket_completion_model(spark, root).toPandas()
    assert (nxt.groupby("product_id").probability.sum() <= 1 + 1e-9).all()
    recs = MN.shopper_product_factors(spark, root, rank=4, top=3).toPandas()
    assert recs["rank"].between(1, 3).all()
