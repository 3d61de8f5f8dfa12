"""Ranked search against SQL over the same rows."""

from __future__ import annotations

import random

import duckdb
import pytest

from basketflow.llm import search as S

DOCS = "lang string, doc_id long, text string, score int, n int"
ITEMS = "item_id long, text string, class string"


def tables(spark, docs, items):
    """Rows with further columns, whose names the search uses itself."""
    return (
        spark.createDataFrame([("en", i, t, 0, 1) for i, t in docs], DOCS),
        spark.createDataFrame([(i, t, "") for i, t in items], ITEMS),
    )


def by_sql(docs, items):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.execute("CREATE TABLE benchmark (item_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", docs)
    con.executemany("INSERT INTO benchmark VALUES (?, ?)", items)
    return sorted(con.execute(S.BENCHMARK_MATCHES_SQL).fetchall())


@pytest.mark.parametrize("block", [S.BLOCK_BYTES, 60])
def test_ranks_equal_sql(spark, monkeypatch, block):
    monkeypatch.setattr(S, "BLOCK_BYTES", block)
    rng = random.Random(3)
    words = ["the", "The", "of", "été", "Été", "x1", "rare", "naïve", "9", "tea"]
    docs = [(i, rng.choice([" ", "-", "\n", "__"]).join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(150)]
    docs += [(200 + i, "the tea, of tea") for i in range(120)]  # more copies than a ranking has places
    docs += [(400, None), (401, ""), (402, " .,;"), (403, "tea " * 60_000 + "rare"), (404, " tea tea")]
    items = [(1, "The TEA of x1?"), (2, "rare rare"), (3, None), (4, "--"), (5, "unseen"), (6, "été 9 the")]
    got = S.search(*tables(spark, docs, items))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == by_sql(docs, items)


def test_repeated_rows_and_ids(spark):
    docs, items = [(1, "tea"), (1, "tea"), (None, "tea"), (2, "milk")], [(7, "tea"), (7, "tea")]
    got = [tuple(r)[:3] for r in S.search(*tables(spark, docs, items)).collect()]
    assert sorted(got, key=str) == sorted([(7, 1, 1), (7, 2, 1), (7, 3, None)] * 2, key=str)


def test_empty_tables(spark):
    assert S.search(*tables(spark, [], [(1, "tea")])).count() == 0
    assert S.search(*tables(spark, [(1, "tea")], [])).count() == 0
