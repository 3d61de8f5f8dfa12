"""Near-duplicates by shingles against all pairs, and the sketches behind them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from basketflow.llm import setsketch as S


def shingle_set(text, count=4):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + count]) for i in range(max(1, len(words) - count + 1))} if words else set()


def by_all_pairs(docs):
    sets = [shingle_set(t) for _, t in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    smallest = {g: min(docs[i][0] for i in range(len(docs)) if group[i] == g) for g in set(group)}
    return [(d, len(sets[i]), smallest[group[i]], d == smallest[group[i]]) for i, (d, _) in enumerate(docs)]


def variants(rng, words, texts, changes):
    """Copies of one text with some words replaced, so that some are linked through others only."""
    base = [rng.choice(words) for _ in range(120)]
    for _ in range(texts):
        copy = base[:]
        for _ in range(rng.randint(*changes)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        yield " ".join(copy)


def test_equals_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    texts = [*variants(rng, words, 120, (0, 9)), *variants(rng, words, 60, (2, 6)), *variants(rng, words, 2, (1, 1))]
    texts += [" ".join(rng.choices(words, k=50)) for _ in range(60)]
    texts += [None, "", " \n", "A b", "a\tB ", "a b c", "a b c d", "A B C D a b c d a b c d", " ".join(words * 20), " ".join(words * 20) + " end"]
    texts += [texts[0]] * 40
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    rows = spark.createDataFrame([(i, i, t, 0) for i, t in docs], "bucket long, doc_id long, text string, size int")
    got = S.near_duplicates(rows).drop("text_key")
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, got.collect())) == by_all_pairs(docs)


def test_only_texts_to_compare_are_shuffled(spark):
    docs = spark.range(50).selectExpr("id as doc_id", "if(id = 7, null, concat('text ', id div 2)) as text")
    keyed = docs.select("doc_id", S.text_key().alias("text_key")).where("doc_id in (7, 8, 30)")
    who = keyed.selectExpr("cast(doc_id as string) as set_id", "doc_id", "text_key")
    for few in (True, False):
        got = S.named_texts(docs, who, few)
        assert sorted(map(tuple, got.collect())) == [("30", "text 15"), ("7", ""), ("8", "text 4")]
        assert ("LeftSemi" in got._jdf.queryExecution().optimizedPlan().toString()) == few


def test_odd_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (None, None)], "doc_id long, text string")
    got = sorted((tuple(r)[:4] for r in S.near_duplicates(rows).collect()), key=str)
    assert got == sorted([(None, 2, 3, False), (3, 2, 3, True), (3, 2, 3, True), (None, 0, None, True)], key=str)
    assert S.near_duplicates(rows.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.5, 0.8, 0.95])
def test_registers_agree_as_often_as_sets_overlap_and_merge(share):
    rng = np.random.default_rng(4)
    common, each = int(2000 * share), int(2000 * (1 - share) / 2)
    agree, drops = [], []
    for _ in range(60):
        h = rng.integers(0, 1 << 63, common + 2 * each, dtype=np.uint64)
        a, b = h[: common + each], np.r_[h[:common], h[common + each :]]
        one, two, both = (S.sketches(x, np.array([0]))[0] for x in (a, b, h))
        assert (np.maximum(one, two) == both).all()
        agree.append((one == two).mean())
        drops.append(S.likelihood_drop(one[None], two[None], np.array([len(a)]), np.array([len(b)]), 0.8)[0])
    assert np.mean(agree) == pytest.approx(share, abs=0.03)
    assert max(drops) < S.MAX_DROP if share >= 0.8 else np.median(drops) > S.MAX_DROP
