"""Duplicates, near-duplicates, and repeated and similar passages, against brute force."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

from basketflow.llm import exact, repeats, simhash
from basketflow.operators.graph import component_labels

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, head string"


def documents(spark, rows):
    """Rows of id and text, with further columns named like ones that operators use inside."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), f"r{i}", None) for i, t in rows], SCHEMA)


def prose(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up texts: copies, white space, null and empty texts, null and repeated ids, a long text."""
    rng = random.Random(3)
    base = [" ".join(prose(rng, 60)) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(20, base[0]), (21, base[0].replace(" ", " \n")), (22, base[1]), (22, base[1]), (5, base[2])]
    rows += [(30, None), (31, ""), (32, " \t\n"), (None, "lonely words"), (None, base[3]), (33, "x"), (34, " ")]
    rows += [(40, " ".join(prose(rng, 30_000)))]
    return rows


def test_exact_duplicates_match_sql(spark, odd_rows):
    docs = documents(spark, odd_rows)
    table = docs.select("doc_id", "text").toPandas()
    connection = duckdb.connect()
    connection.register("documents", table.astype({"doc_id": "Int64"}))
    # A repeated id with the same text leaves open which of the two rows stays.
    want = sorted(map(str, connection.sql(exact.DOCUMENT_COPIES_SQL).fetchall()))
    got = sorted(str(tuple(r)) for r in exact.exact_duplicates(docs).drop("text_key").collect())
    assert got == want


def test_exact_duplicates_of_one_text_over_many_partitions(spark):
    found = exact.exact_duplicates(documents(spark, [(i, "same text") for i in range(500, 0, -1)])).collect()
    assert {(r.keep_id, r.group_size) for r in found} == {(1, 500)}
    assert [r.doc_id for r in found if r.kept] == [1]


def test_dropping_duplicates_keeps_columns_and_one_row_each(spark, odd_rows):
    docs = documents(spark, odd_rows)
    for drop in (exact.drop_exact_duplicates, simhash.drop_near_duplicates):
        kept = drop(docs)
        assert kept.schema == docs.schema
        texts = ["".join((r.text or "").split(" ")).replace("\n", "").replace("\t", "") for r in kept.collect()]
        assert len(texts) == len(set(texts))
        assert drop(docs.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark, odd_rows):
    rng = random.Random(5)
    rows = list(odd_rows)
    for i in range(60):  # near copies: few words changed in long texts
        words = prose(random.Random(i // 6), 800)
        words[rng.randrange(800)] = "changed"
        rows.append((100 + i, " ".join(words)))
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    prints = np.array([simhash.fingerprint(t or "") for _, t in rows], dtype=np.uint64)
    label = np.arange(len(rows))
    for _ in rows:
        label = np.array([label[np.bitwise_count(prints ^ p) <= 3].min() for p in prints])
    ids = [i for i, _ in rows]
    first = {g: min((i for i, x in zip(ids, label, strict=True) if x == g and i is not None), default=None) for g in set(label)}
    want = sorted((str(i), str(int(p.astype(np.int64))), str(first[g])) for i, p, g in zip(ids, prints, label, strict=True))
    assert sorted((str(r.doc_id), str(r.print), str(r.component_id)) for r in found) == want
    assert len(set(label)) < len(rows) - 40


def test_fingerprint_of_short_texts():
    assert simhash.fingerprint("") == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("A b") == simhash.fingerprint("a  B") != simhash.fingerprint("b a")


def test_trie_parts_with_many_leaves_are_dealt_again(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_LEAVES", 40)
    rng = np.random.default_rng(1)
    # Sixty values with equal low bits; every other one is close to the one before it.
    values = rng.integers(0, 1 << 46, 30) << 16 | 77
    prints = np.concatenate([values, values ^ (1 << 20) ^ (1 << 50)])
    labels = component_labels(simhash.fingerprint_links(spark.createDataFrame([(int(p),) for p in prints], "print long")))
    want = {(int(p), int(min(p, p ^ (1 << 20) ^ (1 << 50)))) for p in prints}
    assert {(r.node, r.component) for r in labels.collect()} == want


@pytest.fixture(scope="module")
def shared_passages():
    """Made-up texts in which passages of 50 to 90 words recur at different places."""
    rng = random.Random(11)
    common = [prose(rng, n) for n in (50, 55, 64, 90, 49)]
    rows = []
    for i in range(60):
        words = prose(rng, rng.randrange(30, 300))
        if i % 3 == 0:
            at = rng.randrange(len(words))
            words[at:at] = common[i // 3 % len(common)]
        rows.append((i, " ".join(words)))
    rows += [(70, rows[1][1]), (71, rows[2][1] + " " + rows[2][1]), (72, None), (73, ""), (None, rows[4][1]), (1, rows[1][1])]
    return rows


def brute_force_passages(rows):
    seen, result = {}, {}
    for i, t in rows:
        words = (t or "").lower().split()
        for k in range(len(words) - 49):
            seen.setdefault(tuple(words[k : k + 50]), set()).add(i)
    for i, t in rows:
        words, spans = (t or "").lower().split(), []
        for k in range(len(words) - 49):
            if len(seen[tuple(words[k : k + 50])]) > 1:
                if spans and spans[-1][1] >= k:
                    spans[-1] = (spans[-1][0], k + 50)
                else:
                    spans.append((k, k + 50))
        if spans:
            result[i] = spans
    return result


def test_repeated_passages_match_brute_force(spark, shared_passages):
    found = repeats.repeated_passages(documents(spark, shared_passages)).collect()
    want = brute_force_passages(shared_passages)
    assert {r.doc_id: [(p.start, p.end) for p in r.passages] for r in found} == want
    assert all(r.repeated_words == sum(e - s for s, e in want[r.doc_id]) for r in found)
    assert repeats.repeated_passages(documents(spark, [])).count() == 0


def test_repeated_passages_that_end_in_a_frequent_line(spark):
    """Made-up texts with one line, in pairs that also share the ten words before it."""
    rng = random.Random(4)
    line = prose(rng, 45)
    rows = []
    for i in range(600):
        if i % 12 == 0:
            before = prose(rng, 10)
        own = before if i % 12 in (0, 7) else prose(rng, 10)
        rows.append((i, " ".join(prose(rng, 20) + own + line + prose(rng, 20))))
    found = repeats.repeated_passages(documents(spark, rows)).collect()
    want = brute_force_passages(rows)
    assert len(want) >= 100
    assert {r.doc_id: [(p.start, p.end) for p in r.passages] for r in found} == want


def best_similarity(a, b):
    """Highest Jaccard similarity of 46 successive five-word shingles of each text that begin and end with shared ones."""
    sides = []
    for words in (a, b):
        parts = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        sides.append([(parts[k], parts[k + 45], frozenset(parts[k : k + 46])) for k in range(len(parts) - 45)])
    return max((
        len(x & y) / len(x | y)
        for first, last, x in sides[0]
        for begin, end, y in sides[1]
        if first in y and last in y and begin in x and end in x
    ), default=0.0)
