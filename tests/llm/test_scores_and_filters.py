"""Mixing, quality, decontamination, URL verdicts, language model, licenses, and the pipeline."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketflow.llm import classifier, decontamination, language_model, licenses, mixing, urls
from basketflow.llm.tokens import words_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, position double"


def documents(spark, rows):
    """Rows of id, text and source, with further columns named like ones that operators use inside."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), None, 0.5) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with null and repeated ids, null and empty texts, and a null source."""
    rng = random.Random(1)
    made = [(i, " ".join(rng.choice(["the", "sun", "rises", "over", "hills"]) for _ in range(rng.randrange(5, 90))), f"s{i % 4}") for i in range(80)]
    return [*made, (3, None, "s1"), (3, "", None), (None, "a b c", None), (5, made[5][1], "s1"), (5, made[5][1], "s1")]


def test_mix_meets_targets(spark, rows):
    found = mixing.mix(documents(spark, rows)).collect()
    size = Counter()
    for _, text, source in rows:
        size[source] += len((text or "").split())
    names = sorted((s for s in size if s), key=str) + [None]
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    capped, total = set(), 1.5 * sum(size.values())
    while True:
        rest = total - sum(2 * size[s] for s in capped)
        level = rest / sum(weight[s] for s in size if s not in capped)
        over = {s for s in size if s not in capped and level * weight[s] > 2 * size[s]}
        if not over:
            break
        capped |= over
    want = {size[s]: 2 * size[s] if s in capped else level * weight[s] for s in size}
    assert len(found) == len(rows)
    assert all(math.isclose(r.target, want[r.source_size]) and r.taken <= 2 * r.size for r in found)
    assert abs(sum(r.taken for r in found) - total) <= len(size)
    assert mixing.mix(documents(spark, [])).count() == 0


def test_training_order_is_sorted_and_repeatable(spark, rows):
    docs = documents(spark, rows)
    one, two = (mixing.training_order(docs).collect() for _ in range(2))
    assert one == two and [r.mix_position for r in one] == sorted(r.mix_position for r in one)
    assert one[0].asDict().keys() == {*docs.columns, "mix_position", "mix_words"}


def test_uses_are_numbered_in_training_order(spark, rows):
    found = mixing.with_places(mixing.mix(documents(spark, rows)))
    kept = found.collect()
    assert len(kept) == len(rows) and sum(r.taken for r in kept) == sum(u.words for r in kept for u in r.uses)
    uses = sorted((u for r in kept for u in r.uses), key=lambda u: u.place)
    assert [u.place for u in uses] == list(range(1, len(uses) + 1))
    assert [u.position for u in uses] == sorted(u.position for u in uses)


def test_positions_are_shares_of_the_mix(spark):
    # Made-up texts: all weights rise, so fewer than half of the words come in the first half of the run.
    docs = documents(spark, [(i, "word " * 10, f"s{i % 2}") for i in range(400)])
    uses = [u for r in mixing.mix(docs, weights=(1,), drifts=(0.5,)).collect() for u in r.uses]
    early = sum(u.words for u in uses if u.position < 0.5) / sum(u.words for u in uses)
    assert abs(early - 0.5) < 0.02


def test_classifier_on_held_out_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = classifier.document_quality(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held = found.where("held_out").join(labels, "doc_id").select("quality", "score").toPandas()
    good, bad = (held["score"][held["quality"] == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.85
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_word_vectors_equal_sums_over_neighbours(spark, rows):
    long = " ".join(f"w{i % 97}" for i in range(50_000))
    texts = [*(t for _, t, _ in rows), long]
    place, sign = classifier.index_marks()
    sums = np.zeros((classifier.SLOTS, classifier.WIDTH + 1))
    pooled = []
    for text in texts:
        words = (text or "").lower().encode()
        slot = [int(classifier.slots_of(words_of([w]))[0]) for w in words.split()]
        pooled.append(slot)
        for a, b in [*zip(slot, slot[1:]), *zip(slot[1:], slot)]:
            np.add.at(sums[a], place[b], sign[b])
            sums[a, -1] += 1
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(texts)]).repartition(3)
    table = classifier.word_table(docs)
    assert np.allclose(table, classifier.vectors_from(sums), atol=1e-5)
    found = classifier.document_vectors(pa.array([t or "" for t in texts]), table)
    for vector, slot in zip(found, pooled, strict=True):
        want = table[slot].mean(0) * min(len(slot), classifier.SURE_WORDS) ** 0.5 if slot else 0
        assert np.allclose(vector, want, atol=1e-3)


def test_classifier_on_an_empty_table(spark):
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    assert classifier.keep_good_documents(documents(spark, []), labels).count() == 0


def test_classifier_without_labels_keeps_everything(spark, rows):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents(spark, rows)
    kept = classifier.keep_good_documents(docs, labels)
    assert kept.schema == docs.schema and kept.count() == len(rows)


def edit_distance_inside(passage, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        last, row[0] = row[:], i
        for j, b in enumerate(text, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b))
    return min(row)


def test_passages_with_edits_match_edit_distance(spark):
    rng = random.Random(8)
    items = [(i, "".join(rng.choice("abcdefgh ") for _ in range(100)).strip()) for i in range(6)]
    benchmark = spark.createDataFrame([*items, (7, None), (8, ""), (None, "no id at all here")], "item_id long, text string")
    texts = [(100, None, "s"), (101, "", "s"), (102, "clean " * 50, "s"), (None, "x " + items[0][1], "s")]
    for i in range(40):  # made-up corruption of benchmark passages
        letters = list(items[i % 6][1])
        for _ in range(i // 2):
            letters[rng.randrange(len(letters))] = rng.choice("xyz")
        texts.append((i, "before it " + "".join(letters) + " after it", "s"))
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_passages(documents(spark, texts), benchmark).collect()}
    want = set()
    for i, text, _ in texts:
        for number, item in items:
            a, b = decontamination.normalised(item), decontamination.normalised(text or "")
            if b and edit_distance_inside(a, b) <= decontamination.edit_budget(len(a)):
                want.add((i, number))
    assert found == want and len(want) > 15
    clean = decontamination.drop_contaminated(documents(spark, texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, _, _ in texts} - {i for i, _ in want}


def test_url_verdicts(spark):
    pages = [
        (1, "https://a.example.net/en/1"), (2, "http://X.example.NET/de/2?q=/en/"), (3, "http://www.example.com/de/"),
        (4, "https://example.org/fr/x#y"), (5, None), (6, "no address"), (7, "http://notexample.com/de/1"), (8, "http://a.net"),
        (9, "http://b.example.com/de"), (None, "http://c.example.org/en/5"),
    ]
    found = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    rules = {i: found[i].rule for i, _ in pages}
    assert rules == {1: "example.net/en/", 2: "net/", 3: "example.com/de/", 4: "org/fr/", 5: None, 6: None, 7: None, 8: None, 9: None, None: None}
    assert (found[2].host, found[2].path, found[5].host, found[6].path) == ("x.example.net", "/de/2", "", "")
    assert {i: found[i].verdict for i in (1, 2, 3, 4, 5)} == {1: "allow", 2: "block", 3: "block", 4: "allow", 5: "allow"}
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_likelihood_of_tokens_and_texts(spark, rows):
    found = language_model.likelihood(documents(spark, rows), ~language_model.is_held_out()).collect()

    def tokens(text):
        return [*(text or "").lower().split(), None]

    seen = Counter(t for i, text, _ in rows if i is None or zlib.crc32(str(i).encode()) % 7 != 2 for t in tokens(text))
    n, v = sum(seen.values()), len(seen)
    want = sorted((len(tokens(t)), sum(seen[w] > 0 for w in tokens(t)), round(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in tokens(t)), 6)) for _, t, _ in rows)
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == want
    assert {r.train_tokens for r in found} == {n} and all(r.score < 0 for r in found)


def test_suffix_tree_beats_single_words_on_held_out_texts(spark, data_dir):
    found = language_model.document_likelihood(spark, os.path.join(data_dir, "sf0.1")).where("held_out")
    total = found.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert total.score > total.base


def test_suffix_tree_gives_distributions(spark, rows):
    texts = documents(spark, rows).select(F.coalesce("text", F.lit("")).alias("text"))
    counts = texts.mapInArrow(language_model._count, "is_word boolean, key long, n long").where("not is_word")
    tree = language_model.SuffixTree(language_model.frequent_contexts(counts.groupBy("key").agg(F.sum("n").alias("n"))).toPandas())
    for context in (b"\n\n\n\n\n", b"s the", b"zzzzz"):
        keys = np.arange(256, dtype=np.uint64) | np.uint64(int.from_bytes(context) << 8)
        assert math.isclose((10.0 ** tree.score(keys)).sum(), 1, rel_tol=1e-9)


def test_every_notice_is_found(spark):
    texts = [(i, f"some words before. {text} and some after it", "s") for i, (_, text) in enumerate(licenses.NOTICES)]
    found = licenses.license_notices(documents(spark, [*texts, (900, None, "s"), (901, "", "s"), (902, "the MIT License", "s")])).collect()
    best = {(r.doc_id, r.license) for r in found if r.share == 1}
    assert best >= {(i, name) for i, (name, _) in enumerate(licenses.NOTICES)}
    assert {r.doc_id for r in found} == set(range(len(texts)))


@pytest.mark.parametrize(("text", "names"), [
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", {"AGPL-3.0-or-later"}),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", {"LGPL-2.1-or-later"}),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"CC-BY-4.0"}),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", {"ISC"}),
    ("// SPDX-License-Identifier: (MIT OR Apache-2.0 WITH LLVM-exception)\nint x;", {"MIT", "Apache-2.0"}),
    ("This is free and unencumbered software released into the public domain.", {"Unlicense"}),
])
def test_notice_names_its_own_license_only(spark, text, names):
    found = licenses.license_notices(documents(spark, [(1, f"Some words come first. {text} More words follow.", "s")])).collect()
    assert {r.license for r in found} == names


def test_pipeline_keeps_columns_until_the_mix(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), root).columns == docs.columns
    assert 0 < corpus_pipeline.run(spark, root).select("doc_id").distinct().count() < docs.count()
