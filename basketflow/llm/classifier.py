"""Quality classifier on random-indexing word vectors.

Every word has a sparse random index vector.  Its context vector is the sum of
the index vectors of the words next to it, over all documents, so words used
alike get similar vectors.  A document is the mean of its words' index and
context vectors, scaled by how many words stand behind it.  A network with one hidden layer, trained with numpy, turns
that mean into a probability, and a temperature fitted on texts that training
did not see calibrates it.

Words are dealt by hash over a table of fixed size, so the vectors take the same
memory for any corpus.  Words that meet in a row share its vectors.

Null texts count as empty.  A text without words has the zero vector and gets
the score of that.  Very long texts are pooled piece by piece and count whole.
An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.rows import read_table, text_of
from basketflow.llm.tokens import Words, word_chunks

# Rows of the word table, as a power of two, and the length of index and context vectors.
SLOT_BITS, WIDTH = 15, 96
SLOTS, DIMENSIONS, HIDDEN = 1 << SLOT_BITS, 2 * WIDTH, 48
# Places of an index vector that are not zero.
MARKS = 10
# Rows of the word table that travel together.
BLOCK = 256
# Labelled texts to train on, about; more are thinned out evenly by id.
TRAINING_ROWS = 20_000
ACCEPT = 0.3
# The longer a text, the surer its mean, so the mean grows with the root of the word count, up to this many words.
SURE_WORDS = 400
# Words pooled at a time.
PIECE = 1 << 15


def index_marks(seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Where the index vector of each row of the word table is not zero, and the sign there."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, WIDTH, (SLOTS, MARKS)), rng.choice([-1, 1], (SLOTS, MARKS))


def slots_of(words: Words) -> np.ndarray:
    """The row of the word table for each word."""
    return (words.hash >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def neighbour_sums(words: Words, marks: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each row of the word table the summed index vectors of its words' neighbours, then their number."""
    place, sign = marks
    slot = slots_of(words)
    near = np.flatnonzero(words.doc[1:] == words.doc[:-1])
    left, right = slot[near], slot[near + 1]
    word, other = np.r_[left, right], np.r_[right, left]
    sums = np.zeros(SLOTS * (WIDTH + 1))
    for mark in range(MARKS):  # one at a time, to keep memory small
        sums += np.bincount(word * (WIDTH + 1) + place[other, mark], weights=sign[other, mark], minlength=len(sums))
    sums = sums.astype(np.int64).reshape(SLOTS, WIDTH + 1)
    sums[:, WIDTH] = np.bincount(word, minlength=SLOTS)
    return sums


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbour sums of all texts of a task, in blocks of rows."""
    marks = index_marks()
    total = np.zeros((SLOTS, WIDTH + 1), dtype=np.int64)
    for batch in batches:
        for _, words in word_chunks(batch.column("text")):
            total += neighbour_sums(words, marks)
    yield from _blocks({i: part for i, part in enumerate(total.reshape(-1, BLOCK * (WIDTH + 1))) if part.any()})


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up blocks as they arrive, so a task holds each of its blocks once."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, part in _unpack(batch):
            total[block] = total[block] + part if block in total else part
    yield from _blocks(total)


def _blocks(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Blocks as rows.  Most sums are small, so packing them keeps the shuffle small."""
    for block, sums in parts.items():
        packed = zlib.compress(sums.astype("<i8").tobytes(), 1)
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([packed], pa.binary())], names=["block", "sums"])


def _unpack(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for block, packed in zip(batch.column("block").to_pylist(), batch.column("sums").to_pylist(), strict=True):
        yield block, np.frombuffer(zlib.decompress(packed), dtype="<i8")


def word_table(docs: DataFrame) -> np.ndarray:
    """Index vector and context vector of each row of the word table, learned from all of ``docs``.

    What surrounds words in general is taken out of the context vectors, and
    each has length one.  Only the finished table of ``SLOTS`` rows comes to the
    driver.
    """
    kind = "block int, sums binary"
    found = docs.select(text_of().alias("text")).mapInArrow(_gather, kind).repartition("block").mapInArrow(_add, kind)
    sums = np.zeros((SLOTS // BLOCK, BLOCK * (WIDTH + 1)))
    for batch in found.toArrow().to_batches():
        for block, part in _unpack(batch):
            sums[block] = part
    return vectors_from(sums.reshape(SLOTS, WIDTH + 1))


def vectors_from(sums: np.ndarray) -> np.ndarray:
    """The word table that belongs to neighbour sums."""
    context, times = sums[:, :WIDTH], sums[:, WIDTH:]
    context = context - times * (context.sum(0) / max(times.sum(), 1))
    context = context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    place, sign = index_marks()
    index = np.zeros((SLOTS, WIDTH))
    np.add.at(index, (np.arange(SLOTS)[:, None], place), sign / MARKS**0.5)
    return np.hstack([index, context]).astype(np.float32)


def document_vectors(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """The scaled mean word vector of each text; a text without words has the zero vector."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for first, words in word_chunks(texts):
        slot = slots_of(words)
        for at in range(0, len(slot), PIECE):
            doc = words.doc[at : at + PIECE]
            begin = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
            out[first + doc[begin]] += np.add.reduceat(table[slot[at : at + PIECE]], begin)
        count = np.maximum(np.diff(words.first), 1)
        out[first : first + len(count)] *= (np.minimum(count, SURE_WORDS) ** 0.5 / count)[:, None]
    return out


@dataclass
class Network:
    """One hidden layer; ``score`` gives the probability of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum((x - self.mean) / self.scale @ self.w1 + self.b1, 0)
        return hidden @ self.w2 + self.b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def train(x: np.ndarray, y: np.ndarray, seed: int = 7, epochs: int = 12, rate: float = 2e-3) -> Network:
    """Fit by Adam on four fifths of the rows, the temperature on the last fifth.

    Without rows every score is one half; with one label only, it is the
    smoothed share of that label.
    """
    rng = np.random.default_rng(seed)
    mean, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(DIMENSIONS), np.ones(DIMENSIONS))
    share = (y.sum() + 1) / (len(y) + 2)
    net = Network(
        mean, scale, rng.normal(0, (2 / DIMENSIONS) ** 0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN),
        np.zeros(HIDDEN), float(np.log(share / (1 - share))),
    )
    if len(np.unique(y)) < 2:
        return net
    order = rng.permutation(len(x))
    held, used = order[: len(x) // 5], order[len(x) // 5 :]
    state = {k: (0.0, 0.0) for k in ("w1", "b1", "w2", "b2")}
    step = 0
    for _ in range(epochs):
        rng.shuffle(used)
        for rows in np.array_split(used, max(1, len(used) // 64)):
            z = (x[rows] - mean) / scale
            hidden = np.maximum(z @ net.w1 + net.b1, 0)
            error = (1 / (1 + np.exp(-(hidden @ net.w2 + net.b2))) - y[rows]) / len(rows)
            back = np.outer(error, net.w2) * (hidden > 0)
            slopes = {"w1": z.T @ back + 1e-4 * net.w1, "b1": back.sum(0), "w2": hidden.T @ error + 1e-4 * net.w2, "b2": error.sum()}
            step += 1
            for k, slope in slopes.items():
                m, v = state[k]
                m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
                state[k] = m, v
                setattr(net, k, getattr(net, k) - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8))
    if len(held):
        sign, logits = 2 * y[held] - 1, net.logits(x[held])
        net.temperature = float(min(np.geomspace(0.5, 8, 40), key=lambda t: np.logaddexp(0, -sign * logits / t).mean()))
    return net


def is_held_out() -> Column:
    """Documents whose labels are never learned from: one fifth, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


@dataclass
class QualityModel:
    """Word vectors and the network that judges their mean."""

    table: np.ndarray
    network: Network


def quality_model(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn word vectors from all of ``docs``, and ``labels.quality`` from those that are not held out.

    About ``training_rows`` labelled documents are used, so their ids are few
    enough to broadcast; only their vectors come to the driver.  Rows without an id or a label are left out, and a
    document with several labels counts with the highest.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out())
    known = known.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    some = known.where(draw < F.lit(1_000_000 * training_rows / max(1, known.count())))
    table = word_table(docs)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("array<float>")
    def vectors(texts: pd.Series) -> pd.Series:
        return pd.Series(list(document_vectors(pa.array(texts, pa.string()), shared.value)))

    rows = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(some), "doc_id")
    found = rows.select("doc_id", "quality", vectors("text").alias("vector")).toPandas()
    x = np.array(found["vector"].tolist(), dtype=np.float64).reshape(-1, DIMENSIONS)
    order = np.lexsort((*x.T[:8], found["doc_id"].to_numpy()))
    return QualityModel(table, train(x[order], found["quality"].to_numpy(dtype=np.float64)[order]))


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality; null counts as the empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = shared.value
        return pd.Series(known.network.score(document_vectors(pa.array(texts, pa.string()), known.table)))

    return score(F.coalesce(text, F.lit("")))


def keep_good_documents(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The rows of ``docs`` that score at least ``accept``, with their columns as they are."""
    return docs.where(quality_score(docs.sparkSession, quality_model(docs, labels), F.col("text")) >= accept)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    docs = read_table(spark, root, "documents")
    score = quality_score(spark, quality_model(docs, read_table(spark, root, "labels")), F.col("text"))
    return docs.select("doc_id", is_held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int")
    )
