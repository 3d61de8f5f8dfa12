"""Score texts with a probabilistic suffix tree.

The model predicts a text letter by letter (bytes of its words in lower case,
one space between words, a line feed at the end) from the letters before.  How
many of those it looks at varies: a longer context is kept only if it is
frequent enough, and if what follows it differs enough from what follows its
longest kept suffix.  The distribution after a context is smoothed with that of
the suffix, down to equal chances for all bytes.  Each letter is scored in the
state of the longest kept context.

Letter and word counts come from all training texts.  The tree is bounded,
because a context must make up a minimum share of all letters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.rows import read_table, text_of
from basketflow.llm.tokens import Words, word_chunks
from basketflow.session import cut_lineage

CONTEXT = 5
# A context must make up this share of all letters, so each length has at most 250,000.
MIN_SHARE = 4e-6
# What a kept context must save over its suffix, in nats over the whole corpus.
DIVERGENCE = 10.0
# Weight of the suffix's distribution, for each different letter seen after a context.
PRIOR = 2.0
# Words that make up this share of all words are looked up in the tasks, at most two million.
COMMON_SHARE = 5e-7
ALPHABET = 256


def grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each letter with the letters before it as a number, newest last, and the text it is in.

    Before a text begins, the context is filled with line feeds.
    """
    ends = np.flatnonzero(words.data == 10)
    doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
    begin = np.r_[0, ends[:-1] + 1][doc]
    letters = words.data.astype(np.uint64)
    key, place = letters.copy(), np.arange(len(letters))
    for back in range(1, CONTEXT + 1):
        before = np.r_[np.full(back, 10, dtype=np.uint64), letters[:-back]][: len(letters)]
        key |= np.where(place - back >= begin, before, np.uint64(10)) << np.uint64(8 * back)
    return key, doc


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of letters in context and of words, chunk by chunk."""
    for batch in batches:
        for _, words in word_chunks(batch.column("text")):
            for is_word, keys in ((False, grams(words)[0]), (True, words.hash)):
                key, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), is_word)), pa.array(key.view(np.int64)), pa.array(n)], names=["is_word", "key", "n"]
                )


class SuffixTree:
    """States by context length: sorted contexts, their back-off, and log10 probabilities of what was seen after them."""

    def __init__(self, contexts: pd.DataFrame) -> None:
        """``contexts`` has a row for each frequent context: ``length, context, letters, counts``."""
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        chances: dict[tuple[int, int], np.ndarray] = {}
        uniform = np.full(ALPHABET, 1 / ALPHABET)
        for length in range(CONTEXT + 1):
            kept = []
            for row in contexts[contexts["length"] == length].sort_values("context").itertuples():
                suffix = next((chances[k, row.context & (1 << 8 * k) - 1] for k in range(length - 1, -1, -1) if (k, row.context & (1 << 8 * k) - 1) in chances), uniform)
                letters, counts = np.asarray(row.letters), np.asarray(row.counts, dtype=float)
                total = counts.sum()
                saved = (counts * np.log(counts / total / suffix[letters])).sum()
                if length == 0 or saved >= DIVERGENCE:
                    prior = PRIOR * len(letters)
                    chance = suffix * prior / (total + prior)
                    chance[letters] += counts / (total + prior)
                    chances[length, row.context] = chance
                    kept.append((row.context, np.log10(prior / (total + prior)), letters, np.log10(chance[letters])))
            states = np.array([c for c, *_ in kept], dtype=np.uint64)
            back_off = np.array([b for _, b, *_ in kept])
            seen = [np.uint64(c << 8) | x.astype(np.uint64) for c, _, x, _ in kept]
            order = [np.argsort(x) for x in seen]
            empty = np.zeros(0)
            self.levels.append((
                states, back_off,
                np.concatenate([x[o] for x, o in zip(seen, order, strict=True)] or [empty.astype(np.uint64)]),
                np.concatenate([p[o] for (*_, p), o in zip(kept, order, strict=True)] or [empty]),
            ))

    def score(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of the newest letter of each key after the letters before it."""
        out = np.zeros(len(keys))
        open_ = np.arange(len(keys))
        for length in range(CONTEXT, -1, -1):
            states, back_off, seen, chance = self.levels[length]
            if len(states) and len(open_):
                gram = keys[open_] & np.uint64((1 << 8 * (length + 1)) - 1)
                at = np.minimum(np.searchsorted(seen, gram), len(seen) - 1)
                known = seen[at] == gram
                out[open_[known]] += chance[at[known]]
                open_, gram = open_[~known], gram[~known]
                at = np.minimum(np.searchsorted(states, gram >> np.uint64(8)), len(states) - 1)
                state = states[at] == gram >> np.uint64(8)
                out[open_[state]] += back_off[at[state]]
        out[open_] -= np.log10(ALPHABET)
        return out


def _score(model: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Score texts; look up common words and list the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, common, times = model.value
        seat = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, words in word_chunks(batch.column("text")):
                texts = len(words.first) - 1
                keys, doc = grams(words)
                some, which = np.unique(keys, return_inverse=True)
                score = np.bincount(doc, weights=tree.score(some)[which], minlength=texts)
                at = np.minimum(np.searchsorted(common, words.hash), max(0, len(common) - 1))
                known = common[at] == words.hash if len(common) else np.zeros(len(words.hash), dtype=bool)
                gain = np.bincount(words.doc[known], weights=np.log10(times[at[known]] + 1.0), minlength=texts)
                rare = np.r_[0, np.cumsum(np.bincount(words.doc[~known], minlength=texts))].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, texts),
                        pa.array(np.arange(seat, seat + texts)),
                        pa.array(np.diff(words.first)),
                        pa.array(np.bincount(words.doc[known], minlength=texts)),
                        pa.array(gain),
                        pa.array(score),
                        pa.ListArray.from_arrays(pa.array(rare), pa.array(words.hash[~known].view(np.int64))),
                    ],
                    names=["doc_id", "seat", "words", "known", "gain", "score", "rare"],
                )
                seat += texts

    return run


def frequent_contexts(letters: DataFrame) -> DataFrame:
    """``length, context, letters, counts`` of contexts that make up ``MIN_SHARE`` of all letters.

    ``letters`` has the counts ``n`` of every ``key``: a letter and the longest
    context.  Shorter contexts are sums over longer ones.
    """
    total = letters.agg(F.sum("n")).first()[0] or 0
    levels = []
    for length in range(CONTEXT, -1, -1):
        letters = letters.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (length + 1)) - 1)).alias("key")).agg(F.sum("n").alias("n"))
        context = F.shiftright("key", 8).alias("context")
        heavy = letters.groupBy(context).agg(F.sum("n").alias("n")).where(F.col("n") >= F.lit(total * MIN_SHARE)).drop("n")
        after = letters.withColumn("context", context).join(heavy, "context").groupBy("context").agg(
            F.collect_list(F.struct(F.col("key").bitwiseAND(F.lit(255)).cast("int").alias("letter"), "n")).alias("after")
        )
        levels.append(after.select(F.lit(length).alias("length"), "context", F.col("after.letter").alias("letters"), F.col("after.n").alias("counts")))
        letters = cut_lineage(letters) if length else letters
    out = levels[0]
    for level in levels[1:]:
        out = out.union(level)
    return out


def is_held_out() -> Column:
    """Documents that the model does not learn from: one seventh, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def likelihood(docs: DataFrame, training: Column) -> DataFrame:
    """A row for each row of ``docs`` (``doc_id``, ``text``), scored by a model of the rows that are ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are words and one end for each text.  ``score`` is the log10
    probability that the suffix tree gives the text; ``base_score`` the one of
    single tokens, each counted once more than seen.  Null texts count as
    empty.  Without training texts all letters are equally likely.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where(training).select(text_of().alias("text"))
    counts = texts.mapInArrow(_count, "is_word boolean, key long, n long").groupBy("is_word", "key").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts)
    vocabulary = counts.where("is_word").select(F.col("key").alias("word"), "n")
    words, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    ends = texts.count()
    tokens, kinds = words + ends, distinct + (ends > 0)
    bar = F.lit(words * COMMON_SHARE)
    common = vocabulary.where(F.col("n") >= bar).toPandas().astype({"word": np.int64, "n": np.int64})
    keys = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    tree = SuffixTree(frequent_contexts(counts.where("not is_word").select("key", "n")).toPandas())
    model = spark.sparkContext.broadcast((tree, keys[order], common["n"].to_numpy()[order]))
    scored = cut_lineage(
        docs.select("doc_id", text_of().alias("text")).mapInArrow(
            _score(model), f"doc_id {id_type}, seat long, words long, known long, gain double, score double, rare array<long>"
        )
    )
    rare = (
        scored.select("seat", F.explode("rare").alias("word"))
        .join(vocabulary.where(F.col("n") < bar), "word")
        .groupBy("seat")
        .agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_gain"))
    )
    n_tokens = F.col("words") + 1
    gain = F.col("gain") + F.coalesce("more_gain", F.lit(0.0)) + F.log10(F.lit(ends + 1.0))
    return scored.join(rare, "seat", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("more_known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (gain - n_tokens * F.log10(F.lit(tokens + kinds + 1.0))).alias("base_score"),
        "score",
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents, learned from those that are not ``held_out``."""
    found = likelihood(read_table(spark, root, "documents"), ~is_held_out())
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return found.select("doc_id", is_held_out().alias("held_out"), *columns)
