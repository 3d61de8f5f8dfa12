"""Passages that occur word for word in several documents, by a sparse suffix array.

A suffix is kept where a group of words has the smallest hash within a window.
That choice depends on the words alone, so equal passages keep suffixes at equal
places.  Suffixes are sorted by their first words.  Where few of them begin
alike, each is compared with all of these, and the match is extended to the
right and to the left.  Where many do, as in a frequent line, every stretch of
fifty words around them is looked up by its hash instead, so the work grows with
their number and not with its square.  Matches of one passage overlap and are
joined.

Texts that are equal as a whole take part once; their result holds for every
copy.  Suffixes are compared by 32-bit hashes of their words, stretches by a
64-bit hash of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.rows import WORD, read_table, text_key, text_of
from basketflow.llm.tokens import Words, shingles, word_chunks
from basketflow.session import cut_lineage

MIN_WORDS = 50
GROUP_WORDS, WINDOW = 8, 24
# Words of a suffix that are compared, and words before it.  A passage of
# MIN_WORDS words keeps a suffix within its first WINDOW words.
AFTER, BEFORE = MIN_WORDS, WINDOW
# Suffixes that begin alike and are compared with each other; more are looked up by stretches.
FEW = 7


def kept_suffixes(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Numbers of the shingles with the smallest hash in some window of one text."""
    if len(hashes) < WINDOW:
        return np.zeros(0, dtype=np.int64)
    low = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW).argmin(axis=1) + np.arange(len(hashes) - WINDOW + 1)
    return np.unique(low[doc[: len(low)] == doc[WINDOW - 1 :]])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words in word_chunks(batch.column("text")):
            hashes, at = shingles(words, GROUP_WORDS)
            keep = kept_suffixes(hashes, words.doc[at])
            doc, place = words.doc[at[keep]], at[keep]
            rows = batch.select(["doc_id", "text_key"]).take(pa.array(first + doc))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(hashes[keep].view(np.int64)), pa.array(place - words.first[doc])],
                names=["doc_id", "text_key", "group", "place"],
            )


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes at ``rare`` places, and the stretches of ``MIN_WORDS`` words around ``frequent`` ones.

    A suffix has its group as ``key``, the words from its place on, and those
    before it, nearest first; zero where the text ends.  A stretch has its hash
    as ``key`` and no words.
    """
    for batch in batches:
        for first, words in word_chunks(batch.column("text")):
            texts = len(words.first) - 1
            ids = np.r_[(words.hash >> np.uint64(32)).astype(">u4") | 1, np.zeros(1, dtype=">u4")]
            doc, at = _places(batch.column("rare").slice(first, texts), words)
            low, high = words.first[doc][:, None], words.first[doc + 1][:, None]
            after = at[:, None] + np.arange(AFTER)
            before = at[:, None] - 1 - np.arange(BEFORE)
            after = ids[np.where(after < high, after, len(words.hash))]
            before = ids[np.where(before >= low, before, len(words.hash))]
            hashes, starts = shingles(words, GROUP_WORDS)
            groups = hashes[np.searchsorted(starts, at)]
            yield _keyed(batch, first, words, groups, at, _binary(after), _binary(before))

            doc, at = _places(batch.column("frequent").slice(first, texts), words)
            if len(at):
                near = np.zeros(len(words.hash), dtype=bool)
                near[np.maximum(at[:, None] - np.arange(WINDOW), words.first[doc][:, None])] = True
                hashes, starts = shingles(words, MIN_WORDS)
                nothing = pa.nulls(int(near[starts].sum()), pa.binary())
                yield _keyed(batch, first, words, hashes[near[starts]], starts[near[starts]], nothing, nothing)


def _places(places: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text of each place, and the number of its word among all words."""
    doc = np.repeat(np.arange(len(places)), np.array(places.value_lengths(), dtype=np.int64))
    return doc, words.first[doc] + places.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _keyed(batch: pa.RecordBatch, first: int, words: Words, keys: np.ndarray, at: np.ndarray, after: pa.Array, before: pa.Array) -> pa.RecordBatch:
    doc = words.doc[at]
    text_key = batch.column("text_key").take(pa.array(first + doc))
    columns = [pa.array(keys.view(np.int64)), text_key, pa.array(at - words.first[doc]), after, before]
    return pa.RecordBatch.from_arrays(columns, names=["key", "text_key", "place", "after", "before"])


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(rows.shape[1] * 4), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows).tobytes())]
    ).cast(pa.binary())


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=">u4").reshape(-1, width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two rows have in common from the start."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``text_key, start, end`` of what suffixes of different texts have in common, if long enough.

    Rows are sorted by key, and a key has ``FEW`` rows at most.
    """
    held = None
    for batch in batches:
        key, place = batch.column("text_key").to_numpy(), batch.column("place").to_numpy()
        part = key, place, _matrix(batch.column("after"), AFTER), _matrix(batch.column("before"), BEFORE)
        rows = part if held is None else tuple(np.concatenate(x) for x in zip(held, part, strict=True))
        key, place, after, before = rows
        found = [(key[:0], place[:0], place[:0])]
        for step in range(1, min(FEW, len(key))):
            right, left = _common(after[:-step], after[step:]), _common(before[:-step], before[step:])
            one = np.flatnonzero((left + right >= MIN_WORDS) & (key[:-step] != key[step:]))
            found += [(key[at], place[at] - left[one], place[at] + right[one]) for at in (one, one + step)]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["text_key", "start", "end"])
        held = tuple(x[-(FEW - 1) :] for x in rows)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """A row for each row of ``docs`` (``doc_id``, ``text``) that shares a passage with another document.

    Returns ``doc_id, passages, repeated_words``.  ``passages`` are the stretches
    of at least fifty words found elsewhere, as numbers of the first word and
    the one after the last, sorted and apart from each other.  Words are
    lower-cased in A-Z.  Copies of a text of that length are one passage;
    rows that repeat an id together with its text are one document.
    Repetitions within one document, null, empty and short texts give no row.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_key().alias("text_key"), text_of().alias("text"))
    anchors = cut_lineage(rows.mapInArrow(_anchors, f"doc_id {id_type}, text_key long, group long, place long"))
    shared = anchors.groupBy("group").agg(
        F.min("text_key").alias("a"), F.max("text_key").alias("b"), (F.count(F.lit(1)) <= FEW).alias("few")
    )
    places = (
        anchors.join(shared.where("a < b").select("group", "few"), "group")
        .groupBy("text_key")
        .agg(
            F.min(F.struct("doc_id")).alias("one"),
            F.collect_set(F.when(F.col("few"), F.col("place"))).alias("rare"),
            F.collect_set(F.when(~F.col("few"), F.col("place"))).alias("frequent"),
        )
    )
    one = F.struct("doc_id", "text_key").alias("who")
    wanted = places.select(F.struct("one.doc_id", "text_key").alias("who"), "rare", "frequent")
    texts = rows.select("text", "text_key", one).join(wanted, "who").select("text_key", "text", "rare", "frequent")
    keyed = cut_lineage(texts.mapInArrow(_suffixes, "key long, text_key long, place long, after binary, before binary"))
    suffixes = keyed.where("after is not null").repartition("key").sortWithinPartitions("key")
    matches = suffixes.mapInArrow(_matches, "text_key long, start long, end long")
    stretches = keyed.where("after is null").select("key", "text_key", "place")
    common = stretches.groupBy("key").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b")).where("a < b")
    looked_up = stretches.join(common, "key", "left_semi").select("text_key", F.col("place").alias("start"), (F.col("place") + MIN_WORDS).alias("end"))
    # Copies of a whole text, where documents with different ids have them.
    copies = rows.select("doc_id", "text_key", F.regexp_count("text", F.lit(WORD)).alias("end")).where(F.col("end") >= MIN_WORDS)
    copies = copies.groupBy("text_key", "end").agg(F.min(F.struct("doc_id")).alias("a"), F.max(F.struct("doc_id")).alias("b"))
    whole = copies.where("a < b").select("text_key", F.lit(0).cast("long").alias("start"), F.col("end").cast("long").alias("end"))
    spans = matches.union(looked_up).union(whole)
    passages = spans.groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")).select(
        "text_key", joined_spans(F.col("spans")).alias("passages")
    )
    words = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return rows.select("doc_id", "text_key").join(passages, "text_key").select("doc_id", "passages", words.alias("repeated_words"))


def joined_spans(spans: Column) -> Column:
    """Sorted spans with those that meet made one."""
    kind = "array<struct<start:bigint,end:bigint>>"

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        meets = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"])
        return F.when(meets, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span))).cast(kind)

    return F.aggregate(spans, F.array().cast(kind), add)


def documents_with_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents that share passages of fifty words or more with others."""
    return repeated_passages(read_table(spark, root, "documents"))
