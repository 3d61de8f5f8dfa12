"""Find benchmark passages in documents, also with small edits.

If a passage of ``m`` characters occurs with at most ``k`` edits, at least
``m - q + 1 - k q`` of its character q-grams occur there unchanged (the q-gram
lemma), and on diagonals (place in the document minus place in the passage) that
lie within ``k`` of each other.  So shared q-grams are counted in diagonal
bands that overlap by half; bands that reach the bound are verified by aligning
the whole passage within the band.

The benchmark is the query set.  It goes to the tasks in blocks of bounded
size, each compared with all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.rows import read_table, text_key, text_of
from basketflow.session import cut_lineage

Q = 8
# Edits allowed in a passage, as a share of its characters.
EDITS = 0.1
# Characters of benchmark passages that go to the tasks at once.
BLOCK_CHARS = 4_000_000
FILTER_BITS = 22


def normalised(text: str) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(text.lower().split())


def letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)


def gram_hashes(chars: np.ndarray) -> np.ndarray:
    """A hash of the q-gram that starts at each place."""
    h, width, factor = chars + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < Q:  # from grams of some width to twice the width
        h = h[:-width] * np.uint64(factor) + h[width:] if len(h) > width else h[:0]
        factor = (factor * factor | 1) % (1 << 64)
        width *= 2
    return (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def edit_budget(length: int, share: float = EDITS) -> int:
    """Edits allowed for a passage; so few that it must still share one q-gram."""
    return max(0, min(int(length * share), (length - Q) // Q))


def align(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int] | None:
    """``(edits, end in region)`` of the best place for the whole passage, if within the budget.

    Cell ``d`` of a row stands for diagonal ``d``: place in the region minus
    place in the passage.  The passage may start and end anywhere.
    """
    width = len(region) - len(passage) + 2 * budget + 1
    if width <= 0:
        return None
    padded = np.concatenate([np.zeros(budget, np.uint64), region, np.zeros(len(passage) + 2 * budget, np.uint64)])
    steps = np.arange(width)
    row = np.where((steps >= budget) & (steps <= budget + len(region)), 0, budget + 1)
    for i, char in enumerate(passage):
        row = np.minimum(row + (padded[i : i + width] != char), np.append(row[1:], budget + 1) + 1)
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > budget:
            return None
    best = int(row.argmin())
    return int(row[best]), min(len(region), best - budget + len(passage))


class Passages:
    """A block of benchmark passages with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]], share: float) -> None:
        self.ids = [i for i, _ in items]
        self.texts = [t for _, t in items]
        self.chars = [letters(t) for t in self.texts]
        self.budget = np.array([edit_budget(len(c), share) for c in self.chars])
        self.least = np.array([len(c) - Q + 1 for c in self.chars]) - self.budget * Q
        self.band = int(self.budget.max()) + 1
        grams = [gram_hashes(c) for c in self.chars]
        keys = np.concatenate(grams)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.known = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.known[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def candidates(self, chars: np.ndarray) -> np.ndarray:
        """``(item, band)`` rows that share enough q-grams; a band is two widths of diagonals."""
        keys = gram_hashes(chars)
        at = np.flatnonzero(self.known[keys >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.keys, keys[at])
        some = self.keys[np.minimum(low, len(self.keys) - 1)] == keys[at]
        at, low = at[some], low[some]
        times = np.searchsorted(self.keys, keys[at], side="right") - low
        entry = np.repeat(low - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
        longest = max(len(c) for c in self.chars)
        band = (np.repeat(at, times) - self.place[entry] + longest) // self.band
        bands = (len(chars) + longest) // self.band + 2
        key, count = np.unique(self.item[entry] * bands + band, return_counts=True)
        after = np.append(np.where(np.diff(key) == 1, count[1:], 0), 0)[: len(key)]
        key = key[count + after >= self.least[key // bands]]
        return np.stack([key // bands, key % bands * self.band - longest])

    def find(self, text: str, chars: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(item id, start, end, edits)`` of each passage, once for each place."""
        last: dict[int, int] = {}
        for item, diagonal in self.candidates(chars).T.tolist():
            passage, budget = self.chars[item], int(self.budget[item])
            start = max(0, diagonal - budget)
            stop = min(len(chars), diagonal + 2 * self.band + len(passage) + budget)
            same = text.find(self.texts[item], start, stop)
            found = (0, same - start + len(passage)) if same >= 0 else align(passage, chars[start:stop], budget)
            if found and abs(start + found[1] - last.get(item, -self.band - 1)) > self.band:  # else the band before had it
                last[item] = end = start + found[1]
                yield self.ids[item], max(0, end - len(passage)), end, found[0]


def _scan(block: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(*block.value)
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column("text")):
                text = normalised(text.as_py())
                for hit in passages.find(text, letters(text)):
                    rows.append(i)
                    found.append(hit)
            if rows:
                keep = batch.select(["doc_id", "text_key"]).take(pa.array(rows))
                hits = [pa.array(x) for x in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([*keep.columns, *hits], names=["doc_id", "text_key", "item_id", "start", "end", "edits"])

    return run


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        text = normalised(row.text)
        if len(text) >= Q:
            if block and size + len(text) > BLOCK_CHARS:
                yield block
                block, size = [], 0
            block.append((row.item_id, text))
            size += len(text)
    if block:
        yield block


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, share: float = EDITS) -> DataFrame:
    """A row for each place in ``docs`` that holds a passage of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id, text_key, item_id, start, end, edits``; places count in
    the text in lower case with single spaces.  The whole passage must occur,
    with edits to at most ``share`` of its characters.  Passages under eight
    characters, and null ids or texts of the benchmark, are left out.  Clean
    documents give no row, nor do null and empty texts.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_key long, item_id long, start long, end long, edits long"
    rows = docs.select("doc_id", text_key().alias("text_key"), text_of().alias("text"))
    found = [rows.mapInArrow(_scan(spark.sparkContext.broadcast((b, share))), schema) for b in _blocks(benchmark)]
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = EDITS) -> DataFrame:
    """``docs`` without the rows that hold a passage of ``benchmark``, columns as they are."""
    found = cut_lineage(benchmark_passages(docs, benchmark, share).select(F.struct("doc_id", "text_key").alias("who")).distinct())
    who = F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64(F.coalesce("row.text", F.lit(""))).alias("text_key"))
    rows = docs.select(F.struct("*").alias("row")).select("row", who.alias("who"))
    return rows.join(found, "who", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark passages that documents hold, and where."""
    found = benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.drop("text_key")
