"""How the tokens of two tokenizers line up over a corpus.

Each text is encoded by a byte-level BPE vocabulary (A) and by a SentencePiece
model (B), and cut wherever a token of both ends.  Two tokens that end together
are linked, and a pair of ids counts as often as it is linked in all texts.

Most pieces hold one token of each side with the same bytes.  An array from
A-ids to the B-ids with these bytes tells them, so they are counted in vectors as
long as the vocabulary.  Only the other pieces send pairs of ids through a shuffle.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.rows import read_table
from basketflow.session import cut_lineage

# How a byte-level vocabulary splits a text before it merges bytes.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# B-ids fit below the A-id in the number of a pair.
B_BITS = 32


def byte_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """The bytes of each token of a byte-level BPE file and its id, without special tokens.

    The file must number tokens in the order of their merges and change the text
    in no other way, which ``ValueError`` reports otherwise.
    """
    file = json.loads(vocabulary)
    ids, merges = file["model"]["vocab"], file["model"]["merges"]
    kind = file["pre_tokenizer"]
    plain = kind["type"] == "ByteLevel" and not kind["add_prefix_space"] and file["normalizer"] is None
    made = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if not plain or made != list(range(256, 256 + len(made))):
        raise ValueError("not a plain byte-level vocabulary in merge order")
    # Printable bytes stand for themselves, the others for the characters from U+0100 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in file["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in ids.items() if token not in special}


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the map between equal ones."""

    def __init__(self, vocabulary: bytes, model: bytes):
        ranks = byte_ranks(vocabulary)
        self.a = tiktoken.Encoding("a", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        # Where several B-tokens have the same bytes, the last one is a whole piece, not a single byte.
        by_bytes = {token: i for i, token in enumerate(self.b_bytes)}
        self.same = np.array([by_bytes.get(token, -1) for token in self.a_bytes])
        self.a_size, self.b_size = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        # Ids as text, first those within a side of a group, then those that end it.
        self.a_text, self.b_text = (
            np.array([f"{i}{end}" for end in ends for i in range(n)], dtype=object)
            for ends, n in ((",|", len(self.a_bytes)), (",;", len(self.b_bytes)))
        )

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def groups(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """The ids of A and B, and the last token of each group in both; None if a side changes the text."""
        if not text:
            return None
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text, num_threads=1)
        raw = (" " + text).encode()
        if b"".join([self.a_bytes[i] for i in a]) != raw or b"".join([self.b_bytes[i] for i in b]) != raw:
            return None
        a, b = np.array(a), np.array(b)
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        at = np.searchsorted(b_end, a_end)
        a_last = np.flatnonzero(b_end[at] == a_end)
        return a, b, a_last, at[a_last]

    def written(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
        """The groups as ``a1,a2|b1;a3|b2,b3``."""
        a_ends, b_ends = np.zeros(len(a), dtype=int), np.zeros(len(b), dtype=int)
        a_ends[a_last] = b_ends[b_last] = 1
        out = np.empty(len(a) + len(b), dtype=object)
        # A token of A follows the B-tokens of all earlier groups, one of B the A-tokens up to its own.
        out[np.arange(len(a)) + np.r_[0, b_last + 1][np.cumsum(a_ends) - a_ends]] = self.a_text[a + a_ends * len(self.a_bytes)]
        out[np.arange(len(b)) + (a_last + 1)[np.cumsum(b_ends) - b_ends]] = self.b_text[b + b_ends * len(self.b_bytes)]
        return "".join(out.tolist())[:-1]


def _encode(files):
    """Sizes and groups of each text, and its distinct links with how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = aligner.groups(text.as_py())
                if found is None:
                    rows.append((0, 0, 0, "", [], [], [], []))
                    continue
                a, b, a_last, b_last = found
                digest = hashlib.sha256(aligner.written(*found).encode()).hexdigest()
                x, y = a[a_last], b[b_last]
                same = aligner.same[x] == y
                regular = np.unique(x[same], return_counts=True)
                other = np.unique(x[~same] << B_BITS | y[~same], return_counts=True)
                rows.append((len(a), len(b), len(x), digest, *regular, *other))
            schema = pa.schema([
                ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string()),
                ("same", pa.list_(pa.int32())), ("same_n", pa.list_(pa.int32())),
                ("pairs", pa.list_(pa.int64())), ("pairs_n", pa.list_(pa.int32())),
            ])
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", *schema.names])

    return run


def _count_same(size: int):
    """Sum the links between tokens with the same bytes in one vector for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            ids, times = (batch.column(c).flatten().to_numpy() for c in ("same", "same_n"))
            np.add.at(total, ids, times)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["a", "n"])

    return run


def _look_up(count: np.ndarray, best: np.ndarray):
    """Add up the counts of each text's links between tokens with the same bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("same", "same_n"))
            ends = np.cumsum(np.r_[0, batch.column("same").value_lengths().to_numpy()])
            sums = [np.r_[0, np.cumsum(times * x[ids])] for x in (count, best)]
            more = [pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums]
            keep = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *more], names=[*keep, "same_sum", "same_best"])

    return run


def align_tokens(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``) on how its tokens line up.

    ``vocabulary`` is the path of a byte-level BPE file (A), ``model`` that of a
    SentencePiece model (B), which puts a space before the text; A reads the text
    with such a space.  Strings of special tokens are plain text.  Returns
    ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair no other pair of their B-id
    exceeds), ``count_sum`` (over links, how often their pair is linked in the
    corpus) and ``groups_sha256``.

    Texts that are null or empty, or that a tokenizer changes, have zeros and an
    empty digest.  Very long texts are read whole.  Rows that repeat count as
    often as they occur, other columns are ignored, and no rows give no rows.
    """
    spark = docs.sparkSession
    with open(vocabulary, "rb") as a, open(model, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    aligner = Aligner(*files.value)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    about = f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups_sha256 string"
    lists = "same array<int>, same_n array<int>, pairs array<long>, pairs_n array<int>"
    encoded = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_encode(files), f"{about}, {lists}")
    encoded = cut_lineage(encoded.withColumn("row", F.monotonically_increasing_id()))

    # One row for each token of A at most, so these fit on the driver.
    regular = encoded.select("same", "same_n").mapInArrow(_count_same(len(aligner.same)), "a long, n long")
    count = np.zeros(len(aligner.same), dtype=np.int64)
    for a, n in regular.groupBy("a").agg(F.sum("n")).collect():
        count[a] = n
    links = encoded.select("row", F.explode(F.arrays_zip("pairs", "pairs_n")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.pairs_n").alias("times")
    )
    counts = cut_lineage(links.groupBy("pair").agg(F.sum("times").alias("n")))
    b_id = F.col("pair").bitwiseAND(F.lit((1 << B_BITS) - 1))
    most = np.zeros(len(aligner.b_bytes), dtype=np.int64)
    for b, n in counts.groupBy(b_id.alias("b")).agg(F.max("n")).collect():
        most[b] = n
    linked = count > 0
    np.maximum.at(most, aligner.same[linked], count[linked])
    best = (linked & (count == most[aligner.same])).astype(np.int64)

    tops = spark.createDataFrame([(b, n) for b, n in enumerate(most.tolist()) if n], "b long, most long")
    judged = cut_lineage(counts.join(F.broadcast(tops), b_id == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")))
    others = links.join(judged, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("n")).alias("other_sum"), F.sum(F.col("times") * F.col("best")).alias("other_best")
    )
    known = encoded.drop("pairs", "pairs_n").mapInArrow(_look_up(count, best), f"row long, {about}, same_sum long, same_best long")
    zero = F.lit(0).cast("long")
    return known.join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        (F.col("same_best") + F.coalesce("other_best", zero)).alias("n_best"),
        (F.col("same_sum") + F.coalesce("other_sum", zero)).alias("count_sum"),
        "groups_sha256",
    )


def document_token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in all documents.

    ``tokenizers`` is the folder that holds them, by default the one that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
