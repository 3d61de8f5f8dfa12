"""Near-duplicates by SimHash: fingerprints that differ in few bits.

Each document becomes one 64-bit fingerprint of its word shingles.  Links
between fingerprints come from a self-join of a binary trie: pairs of nodes are
walked down together, the bits in which they differ add up, and a pair is left
as soon as they exceed the budget.

The trie is dealt out over tasks by the pigeonhole principle.  If two
fingerprints differ in at most ``b`` bits, they agree in one of ``b + 1`` blocks
of bits, so each block heads its own copy of the trie, and a task walks the part
below one value of a block.  Parts with very many fingerprints are dealt out
again by blocks of their remaining bits.  Equal fingerprints are one leaf.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.rows import keep_rows, read_table, text_key, text_of
from basketflow.operators.graph import component_labels
from basketflow.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Leaves below one value of a block that a task walks as one part.
PART_LEAVES = 100_000
# Node pairs that a task keeps at once.
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is set if more than half of the shingle hashes have it set.

    Words are lower-cased in A-Z.  A text with fewer words than a shingle is
    one shingle; a text without words has fingerprint zero.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    if len(found) <= words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def _fingerprints(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column("text")), dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(prints.view(np.int64))],
                names=["doc_id", "text_key", "print"],
            )

    return run


def block_masks(parts: int, free: int = (1 << 64) - 1) -> list[int]:
    """The bits of ``free`` dealt into ``parts`` masks of about equal size."""
    places = [i for i in range(64) if free >> i & 1]
    size = -(-len(places) // parts)
    return [sum(1 << i for i in places[k * size : (k + 1) * size]) for k in range(parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def trie_links(prints: np.ndarray, part: np.ndarray, max_bits: int) -> np.ndarray:
    """For each leaf, the first leaf of its part that links lead to.

    ``prints`` are distinct within a ``part`` and sorted by part, then value.
    A node is a range of leaves with a common prefix.
    """
    label = np.arange(len(prints))
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    ends = np.r_[starts[1:], len(prints)]
    stack = [(0, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        depth, pairs = stack.pop()
        pairs = pairs[:, (pairs[0] != pairs[2]) | (pairs[1] - pairs[0] > 1)]  # a leaf needs no link to itself
        leaves = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, leaves], pairs[2, leaves]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        _link(label, a[near], b[near])
        pairs = pairs[:, ~leaves]
        if pairs.shape[1] > PAIRS_AT_ONCE:
            stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
        elif pairs.shape[1]:
            ones = np.r_[0, np.cumsum(prints >> np.uint64(63 - depth) & np.uint64(1), dtype=np.int64)]
            a0, a2, b0, b2, differ = pairs
            a1, b1 = a2 - ones[a2] + ones[a0], b2 - ones[b2] + ones[b0]  # where the bit becomes 1
            cross = a0 != b0
            down = np.concatenate([
                np.stack([a0, a1, b0, b1, differ]),
                np.stack([a1, a2, b1, b2, differ]),
                np.stack([a0, a1, b1, b2, differ + 1]),
                np.stack([a1, a2, b0, b1, differ + 1])[:, cross],
            ], axis=1)
            stack.append((depth + 1, down[:, (down[1] > down[0]) & (down[3] > down[2]) & (down[4] <= max_bits)]))
    return label


def _link(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each ``a`` and ``b``; a group is labelled by its first leaf."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _walk(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def links(prints: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
        prints = prints.view(np.uint64)
        order = np.lexsort((prints, part))
        prints, part = prints[order], part[order]
        label = trie_links(prints, part, max_bits)
        more = np.flatnonzero(label != np.arange(len(label)))
        ends = [pa.array(prints[x].view(np.int64)) for x in (more, label[more])]
        return pa.RecordBatch.from_arrays(ends, names=["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = part = np.empty(0, dtype=np.int64)
        for batch in batches:
            prints = np.concatenate([prints, batch.column("print").to_numpy()])
            part = np.concatenate([part, batch.column("part").to_numpy()])
            if len(part) > PART_LEAVES:  # walk the parts that are complete; the last one may go on
                whole = int(np.searchsorted(part, part[-1]))
                yield links(prints[:whole], part[:whole])
                prints, part = prints[whole:], part[whole:]
        yield links(prints, part)

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``src, dst``: links that join all distinct ``print`` values within ``max_bits`` of each other.

    Not every close pair is listed, but whatever close pairs connect stays
    connected.
    """
    everything = (1 << 64) - 1
    masks, rest, ready = [0], prints.select("print", F.lit(0).cast("long").alias("mask")), None
    while True:
        below = {m: [m | block for block in block_masks(max_bits + 1, everything & ~m)] for m in masks}
        pairs = [x for m, more in below.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(k)) for k in more]))]
        rows = rest.select("print", F.explode(F.create_map(*pairs)[F.col("mask")]).alias("mask")).withColumn(
            "bits", F.col("print").bitwiseAND(F.col("mask"))
        )
        full = cut_lineage(rows.groupBy("mask", "bits").count().where(F.col("count") > PART_LEAVES).drop("count"))
        done = full.isEmpty()
        part = rows if done else rows.join(full, ["mask", "bits"], "left_anti").select(rows.columns)
        ready = part if ready is None else ready.union(part)
        if done:
            break
        rest, masks = rows.join(full, ["mask", "bits"], "left_semi"), [k for more in below.values() for k in more]
    dealt = ready.select("print", F.xxhash64("mask", "bits").alias("part")).repartition("part")
    return dealt.sortWithinPartitions("part").mapInArrow(_walk(max_bits), "src long, dst long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``), with its group of near-duplicates.

    Returns ``doc_id, print, component_id, kept, text_key``.  A group holds all
    documents that links of at most ``max_bits`` differing bits connect, over
    any number of links; ``component_id`` is its smallest ``doc_id`` (null only
    if all are null).  ``kept`` marks the row with that id; rows that repeat
    both id and text are marked alike.  Null texts count as empty, and empty
    texts have fingerprint zero.  No rows give no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_of().alias("text"), text_key().alias("text_key"))
    rows = cut_lineage(rows.mapInArrow(_fingerprints(words), f"doc_id {id_type}, text_key long, print long"))
    who = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    leaves = cut_lineage(rows.groupBy("print").agg(F.min(who).alias("first")))
    groups = cut_lineage(component_labels(fingerprint_links(leaves, max_bits)))
    grouped = leaves.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    of_print = grouped.select("print", "component").join(firsts, "component").select("print", "first")
    return rows.join(of_print, "print").select(
        "doc_id",
        "print",
        F.col("first.doc_id").alias("component_id"),
        (who == F.col("first")).alias("kept"),
        "text_key",
    )


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of every group of near-duplicates."""
    return keep_rows(docs, near_duplicates(docs, words, max_bits).where("kept").select("doc_id", "text_key"))


def near_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``fingerprint`` in hexadecimal and ``component_id`` of all documents."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
