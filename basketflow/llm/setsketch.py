"""Near-duplicates by word shingles: SetSketch registers, bands, and full comparison.

A document's set is that of its shingles, four successive words each.  Every set
gets a sketch of registers.  A register holds the smallest of the exponentially
distributed hashes of the shingles, on a scale of powers of ``BASE`` that is cut
off at both ends.  The larger of two registers is the register of the union, so
sketches merge, and registers of two sets agree about as often as the share of
shingles that the sets have in common.

Sets that agree in a whole band of registers share a bucket.  Two sets at the
threshold share none of their 24 buckets in about three of a million cases.
Within a bucket not all pairs are formed.  Its sets are compared with a few hubs,
those that meet most others; groups that are linked so far count as one, and
buckets that hold one group only are done.  Sets whose shingles are too rare in all
other groups together are done as well.  The rest goes on with more hubs, until each
pair in a bucket belongs to one group or has been compared.

A comparison first tests the two sketches by likelihood.  What is not ruled out
there is decided on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.rows import read_table, text_key, text_of
from basketflow.llm.tokens import SPREAD, Words, mix, shingles, word_chunks
from basketflow.operators.graph import component_labels
from basketflow.session import cut_lineage

SHINGLE_WORDS = 4
# Share of common shingles, in percent, from which documents are linked.
MIN_PERCENT = 80
REGISTERS, BAND = 96, 4
# Scale of the registers: hashes have rate RATE, a register counts powers of BASE and fits 16 bits.
BASE, RATE, TOP = 1.001, 20.0, 65535
# How far the log-likelihood of the threshold may fall below the best one; a true link does so once in a million times.
MAX_DROP = 12.0
# Hubs of a bucket in the first round, hubs that are compared together, and sets that meet one copy of them.
HUBS, HUB_BLOCK, PER_HUB = 2, 64, 512
# Texts to compare in full whose keys may go to every executor: some 60 bytes each.
MAX_BROADCAST_KEYS = 4_000_000
# Sets that a task holds at once, and pairs of sketches that it judges at once.
ROWS_AT_ONCE, PAIRS_AT_ONCE = 4000, 100_000

_SEEDS = np.random.default_rng(2026).integers(0, 1 << 63, (2, REGISTERS), dtype=np.uint64)
_XOR, _FACTOR = _SEEDS[0], _SEEDS[1] | np.uint64(1)


def shingle_sets(words: Words, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, text by text, and where each text begins there, with the end.

    A text with fewer words than a shingle has one, the whole text; a text
    without words has none.
    """
    hashes, at = shingles(words, count)
    start = np.searchsorted(at, words.first)
    short = np.flatnonzero((np.diff(start) == 0) & (np.diff(words.first) > 0))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for k, i in enumerate(short):
            for h in words.hash[words.first[i] : words.first[i + 1]]:
                whole[k : k + 1] = whole[k : k + 1] * np.uint64(SPREAD) + h
        hashes = np.insert(hashes, start[short], mix(whole))
        more = np.zeros(len(start), dtype=start.dtype)
        more[short + 1] = 1
        start = start + np.cumsum(more)
    return hashes, start


def sketches(hashes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The registers of each set, one row a set; ``start`` is where the sets begin, none of them empty."""
    least = np.empty((len(start), REGISTERS), dtype=np.uint64)
    for i in range(REGISTERS):
        least[:, i] = np.minimum.reduceat((hashes ^ _XOR[i]) * _FACTOR[i], start)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype("<u2")


def _describe(count: int):
    """Size, identity and sketch of the shingle set of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in word_chunks(batch.column("text")):
                hashes, start = shingle_sets(words, count)
                n = len(start) - 1
                some = np.flatnonzero(np.diff(start))
                size, name, sketch = np.zeros(n, dtype=np.int64), [None] * n, [None] * n
                rows = sketches(hashes, start[some]) if len(some) else []
                for i, registers in zip(some, rows):
                    members = np.unique(hashes[start[i] : start[i + 1]])
                    size[i] = len(members)
                    name[i] = np.array([members.sum(), mix(members).sum()]).tobytes()
                    sketch[i] = registers.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, n), batch.column("text_key").slice(first, n),
                        pa.array(size), pa.array(name, pa.binary()), pa.array(sketch, pa.binary()),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "set_id", "sketch"],
                )

    return run


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for each band of registers of each sketch."""
    for batch in batches:
        registers = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), dtype="<u2").reshape(-1, REGISTERS // BAND, BAND)
        keys = np.broadcast_to(np.arange(REGISTERS // BAND, dtype=np.uint64), registers.shape[:2])
        for i in range(BAND):
            keys = mix(keys * np.uint64(SPREAD) + registers[:, :, i] + np.uint64(1))
        sets = batch.column("set_id").take(pa.array(np.repeat(np.arange(len(registers)), registers.shape[1])))
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), sets], names=["bucket", "set_id"])


def likelihood_drop(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, share: float) -> np.ndarray:
    """How far the log-likelihood of a common share of ``share`` lies below that of the likeliest one.

    Judges pairs of sketches, one a row, by how many registers are larger in
    ``a``, larger in ``b`` or equal.  It is zero where the likeliest share is
    ``share`` or more.
    """
    more, less = (a > b).sum(1), (a < b).sum(1)
    same = a.shape[1] - more - less
    u = size_a / (size_a + size_b)
    v = 1 - u

    def larger(x):
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j):
        p, q = larger(u - v * j), larger(v - u * j)
        counts, chances = (more, less, same), (p, q, 1 - p - q)
        return sum(n * np.log(np.maximum(x, 1e-12)) for n, x in zip(counts, chances))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    target = np.minimum(share, high)
    for _ in range(30):  # the likelihood has a single peak
        left, right = low + (high - low) / 3, high - (high - low) / 3
        rising = likelihood(left) < likelihood(right)
        low, high = np.where(rising, left, low), np.where(rising, high, right)
    best = (low + high) / 2
    return np.where(best >= target, 0.0, likelihood(best) - likelihood(target))


def _members(count: int):
    """The sorted hashes of the shingles of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in word_chunks(batch.column("text")):
                hashes, start = shingle_sets(words, count)
                found = [np.unique(hashes[a:b]).tobytes() for a, b in zip(start[:-1], start[1:])]
                names = batch.column("set_id").slice(first, len(found))
                yield pa.RecordBatch.from_arrays([names, pa.array(found, pa.binary())], names=["set_id", "hashes"])

    return run


def _compare(min_percent: int):
    """Links between the hubs and the members of each block and part, first judged by sketch, then on the full sets."""

    def run(rows: pa.Table) -> pa.Table:
        is_hub, block, part, size = (rows.column(c).to_numpy() for c in ("is_hub", "block", "part", "size"))
        group, name = (rows.column(c).combine_chunks().dictionary_encode().indices.to_numpy() for c in ("component", "set_id"))
        order = np.lexsort((~is_hub, part, block))
        starts = np.flatnonzero(np.r_[True, (np.diff(block[order]) != 0) | (np.diff(part[order]) != 0)])
        pairs = []
        for start, end in zip(starts, np.r_[starts[1:], len(order)]):
            hubs = int(is_hub[order[start:end]].sum())
            pairs.append(np.stack([np.tile(order[start : start + hubs], end - start - hubs), np.repeat(order[start + hubs : end], hubs)]))
        a, b = np.concatenate(pairs, axis=1)
        apart = (group[a] != group[b]) & (100 * np.minimum(size[a], size[b]) >= min_percent * np.maximum(size[a], size[b]))
        a, b = a[apart], b[apart]
        sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), dtype="<u2").reshape(-1, REGISTERS)
        sets = [np.frombuffer(h.as_buffer(), dtype=np.uint64) for h in rows.column("hashes")]
        links, known = [], set()
        for at in range(0, len(a), PAIRS_AT_ONCE):
            x, y = a[at : at + PAIRS_AT_ONCE], b[at : at + PAIRS_AT_ONCE]
            near = likelihood_drop(sketch[x], sketch[y], size[x], size[y], min_percent / 100) <= MAX_DROP
            for i, j in zip(x[near].tolist(), y[near].tolist()):
                one, two = sets[i], sets[j]
                pair = (min(name[i], name[j]), max(name[i], name[j]))
                if pair in known:
                    continue
                known.add(pair)
                common = int((one[np.minimum(np.searchsorted(one, two), len(one) - 1)] == two).sum())
                if 100 * common >= min_percent * (len(one) + len(two) - common):
                    links.append((i, j))
        ends = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({c: rows.column("set_id").take(pa.array(e)) for c, e in zip(("src", "dst"), ends)})

    return run


def _found_links(members: DataFrame, hubs: DataFrame, contents: DataFrame, min_percent: int) -> DataFrame:
    """``src, dst``: links between ``hubs`` and the ``members`` of their buckets.

    Hubs near the same large group go to tasks in blocks, so that each member is
    sent once for a block and no row is made for a pair.
    """
    homes = hubs.groupBy("set_id").agg(F.max("home").alias("home"))
    crowds = homes.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / HUB_BLOCK).alias("blocks"))
    block = F.xxhash64("home", F.pmod(F.xxhash64("set_id"), F.col("blocks"))).alias("block")
    blocks = cut_lineage(homes.join(crowds, "home").select("set_id", block))
    asked = hubs.join(blocks, "set_id").select("bucket", "block").distinct()
    meeting = cut_lineage(members.join(asked, "bucket").select("block", "set_id", "component").distinct())
    parts = cut_lineage(meeting.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / PER_HUB).alias("parts")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    # A hub is a member of its own buckets, so its group is known there.
    heads = meeting.join(blocks, ["block", "set_id"]).join(parts, "block").select("set_id", "component", "block", every, F.lit(True).alias("is_hub"))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).alias("part")
    rest = meeting.join(parts, "block").select("set_id", "component", "block", part, F.lit(False).alias("is_hub"))
    tasks = meeting.count() // ROWS_AT_ONCE + 1
    full = heads.unionByName(rest).join(contents, "set_id")
    return full.groupBy(F.pmod(F.xxhash64("block", "part"), F.lit(tasks)).alias("task")).applyInArrow(_compare(min_percent), "src binary, dst binary")


def _explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each set."""
    for batch in batches:
        found = [np.frombuffer(h.as_buffer(), dtype=np.int64) for h in batch.column("hashes")]
        at = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
        named = [batch.column(c).take(at) for c in ("set_id", "component")]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, np.empty(0, np.int64)])), *named], names=["shingle", "set_id", "component"])


def _open_members(members: DataFrame, contents: DataFrame, min_percent: int) -> DataFrame:
    """The ``members`` of buckets that can still have a link to another group.

    A link takes a minimum of common shingles, which follows from the sizes of both
    sets.  A set that has fewer shingles in common with all sets of other groups
    together is left out, so the many changed copies of one text need no comparison
    with each other.
    """
    least = members.groupBy("bucket").agg(F.min("size").alias("least"))
    sets = cut_lineage(
        members.join(least, "bucket").groupBy("set_id").agg(F.first("component").alias("component"), F.first("size").alias("size"), F.min("least").alias("least"))
    )
    held = contents.select("set_id", "hashes").join(sets.select("set_id", "component"), "set_id").mapInArrow(_explode, "shingle long, set_id binary, component binary")
    held = cut_lineage(held)
    known = held.groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b").select("shingle")
    common = held.join(cut_lineage(known), "shingle").groupBy("set_id").agg(F.count(F.lit(1)).alias("common"))
    partner = F.greatest(F.col("least"), min_percent * F.col("size") / 100)
    able = sets.join(common, "set_id").where((100 + min_percent) * F.col("common") >= min_percent * (F.col("size") + partner))
    return members.join(able.select("set_id"), "set_id", "left_semi")


def named_texts(docs: DataFrame, who: DataFrame, few: bool) -> DataFrame:
    """``set_id, text`` of the rows of ``docs`` that ``who`` names by ``doc_id`` and ``text_key``.

    The keys of a ``few`` names go to the texts first, so that no others are shuffled.
    """
    texts = docs.select("doc_id", text_of().alias("text"), text_key().alias("text_key"))
    if few:
        texts = texts.join(F.broadcast(who.select("text_key")), "text_key", "left_semi")
    same_row = F.col("d.doc_id").eqNullSafe(F.col("a.doc_id")) & (F.col("d.text_key") == F.col("a.text_key"))
    return texts.alias("d").join(who.alias("a"), same_row).select("set_id", "text")


def set_links(sets: DataFrame, docs: DataFrame, count: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame | None:
    """``node, component`` of all sets that links connect with others; None if there are no links.

    ``sets`` has the distinct shingle sets: ``set_id``, ``size``, ``sketch`` and
    the row of ``docs`` that ``first`` names.
    """
    keys = cut_lineage(sets.select("set_id", "sketch").mapInArrow(_bands, "bucket long, set_id binary"))
    shared = cut_lineage(keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    members = cut_lineage(keys.join(shared, "bucket"))
    meets = cut_lineage(members.groupBy("set_id").agg(F.sum("n").alias("meets")))
    # The sets that meet most others are hubs first.
    sized = meets.join(sets.select("set_id", "size"), "set_id")
    members = members.join(cut_lineage(sized), "set_id").select("bucket", "set_id", "size", F.col("meets").alias("weight"), F.col("set_id").alias("component"))
    turn = F.struct(-F.col("weight"), "set_id")

    who = cut_lineage(sets.join(meets, "set_id", "left_semi").select("set_id", "first.doc_id", "first.text_key"))
    texts = named_texts(docs, who, who.count() <= MAX_BROADCAST_KEYS)
    hashes = texts.mapInArrow(_members(count), "set_id binary, hashes binary")
    contents = cut_lineage(hashes.join(sets.select("set_id", "size", "sketch"), "set_id"))

    labels, hubs_each = None, HUBS
    while True:
        members = cut_lineage(members)
        largest = F.max(F.struct("weight", "component")).alias("largest")
        groups = members.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"), largest)
        mixed = cut_lineage(groups.where("a != b").select("bucket", F.col("largest.component").alias("home")))
        if mixed.isEmpty():
            return labels
        members = able = members.join(mixed, "bucket")
        if hubs_each > HUBS:
            members = cut_lineage(_open_members(members, contents, min_percent))
            # A bucket is done once one group is left, so the largest one needs no hubs.
            able = members.where("component != home")
        place = F.row_number().over(Window.partitionBy("bucket").orderBy(turn))
        hubs = cut_lineage(able.withColumn("place", place).where(F.col("place") <= hubs_each).select("bucket", "set_id", "home"))
        found = cut_lineage(_found_links(members, hubs, contents, min_percent))
        # A hub has met its whole bucket and leaves it.
        members = members.drop("home").join(hubs, ["bucket", "set_id"], "left_anti")
        if not found.isEmpty():
            # Groups so far are stars of links around their first set.
            links = found if labels is None else found.unionByName(labels.select(F.col("node").alias("src"), F.col("component").alias("dst")))
            labels = cut_lineage(component_labels(links))
            sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("weight"))
            groups = cut_lineage(labels.join(sizes, "component").select(F.col("node").alias("set_id"), "component", "weight"))
            members = members.select("bucket", "set_id", "size").join(groups, "set_id", "left").select(
                "bucket", "set_id", "size", F.coalesce("weight", F.lit(1).cast("long")).alias("weight"), F.coalesce("component", "set_id").alias("component")
            )
        # Sets of small groups are the next hubs.
        turn = F.struct("weight", "set_id")
        hubs_each *= 32


def near_duplicates(docs: DataFrame, count: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``), with its group of near-duplicates.

    Returns ``doc_id, n_shingles, component_id, kept, text_key``.  Documents are
    linked where their common shingles make up ``min_percent`` of those found in
    either; a group holds all that links connect, over any number of links.
    ``component_id`` is the group's smallest ``doc_id`` (null only if all are
    null), and ``kept`` marks the row with that id; rows that repeat both id and
    text are marked alike.

    Words are lower-cased in A-Z.  A text with fewer words than a shingle counts
    as one shingle.  Null texts and texts without words have no shingles and are
    linked with nothing.  Very long texts are read whole.  Other columns of
    ``docs`` are ignored, and no rows give no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    read = docs.select("doc_id", text_of().alias("text"), text_key().alias("text_key"))
    schema = f"doc_id {id_type}, text_key long, n_shingles long, set_id binary, sketch binary"
    rows = cut_lineage(read.mapInArrow(_describe(count), schema))
    who = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    sets = cut_lineage(
        rows.where("set_id is not null").groupBy("set_id").agg(
            F.min(who).alias("first"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"), F.count(F.lit(1)).alias("n")
        )
    )
    labels = set_links(sets, docs, count, min_percent)
    if labels is None:
        groups = sets.where("n > 1").select("set_id", "first")
    else:
        grouped = sets.join(labels, F.col("set_id") == F.col("node"), "left").where("n > 1 or node is not null")
        grouped = cut_lineage(grouped.select("set_id", "first", F.coalesce("component", "set_id").alias("component")))
        firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
        groups = grouped.drop("first").join(firsts, "component").select("set_id", "first")
    # Only sets that several documents share or resemble: the join can broadcast them, or split the rows of a hot one.
    found = rows.drop("sketch").join(cut_lineage(groups), "set_id", "left").withColumn("first", F.coalesce("first", who))
    return found.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (who == F.col("first")).alias("kept"), "text_key")


def near_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of all documents."""
    return near_duplicates(read_table(spark, root, "documents")).drop("text_key")
