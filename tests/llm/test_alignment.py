"""Aligned tokens against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from basketflow.llm.alignment import Aligner, align_tokens, byte_ranks


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain(docs, files):
    """What a walk from token to token finds, with the vocabulary's own library for A."""
    a_file = Tokenizer.from_file(files[0])
    a_file.encode_special_tokens = True
    with open(files[0], "rb") as a, open(files[1], "rb") as b:
        aligner = Aligner(a.read(), b.read())
    found = []
    for doc_id, text in docs:
        a = a_file.encode(" " + text, add_special_tokens=False).ids if text else []
        b = aligner.b.encode(text) if text else []
        raw = [b"".join(names[i] for i in ids) for names, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b))]
        if not text or raw != [(" " + text).encode()] * 2:
            found.append((doc_id, 0, 0, [], ""))
            continue
        groups, links, rest, a_at, b_at, left, right = [], [], iter(b), 0, 0, [], []
        for token in a:
            left.append(token)
            a_at += len(aligner.a_bytes[token])
            while b_at < a_at:
                right.append(next(rest))
                b_at += len(aligner.b_bytes[right[-1]])
            if a_at == b_at:
                groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
                links.append((left[-1], right[-1]))
                left, right = [], []
        found.append((doc_id, len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts, best = Counter(link for row in found for link in row[3]), defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (i, a, b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for i, a, b, links, digest in found
    ]


def test_equals_a_plain_walk(spark, files):
    docs = [
        (1, "The cat sat on the mat, thereabouts."), (2, "L'été à Zürich — 12 345 €"), (3, None), (4, ""), (5, "   "),
        (6, "a\tb\r\nc  d e\x00"), (7, "<|endoftext|> <s>hi</s> <unk> ▁x"), (8, "日本語 and 🙂🙂"), (9, "ﬁ é"),
        (10, "The cat sat"), (10, "The cat sat"), (11, "thereabouts the unusual " * 5000), (12, "x" * 3000),
    ]
    rows = spark.createDataFrame([(1, i, t, 0) for i, t in docs], "row int, doc_id long, text string, n_a int")
    got = align_tokens(rows, *files)
    assert sorted(map(tuple, got.collect())) == sorted(plain(docs, files))
    assert align_tokens(rows.limit(0), *files).count() == 0


def test_refuses_other_vocabularies():
    # A made-up file whose only merge has the wrong number.
    file = b'{"model": {"vocab": {"a": 0, "b": 1, "ab": 2}, "merges": ["a b"]}, "normalizer": null, "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": false}}'
    with pytest.raises(ValueError, match="merge order"):
        byte_ranks(file)
