"""Find license notices in documents.

Notices are compared as shingles of five words.  MinHash signatures of
overlapping windows retrieve candidates: a window of every power-of-two length
starts at every shingle of a document, and is looked up in the bands of the
notices' windows of that length.  With eight bands of two hashes, a window that
shares four fifths of a notice's shingles is retrieved with a probability above
99 %.  Candidates are then verified by the exact share of the notice's shingles
that occur there.  Where notices overlap, as those of related licenses do, the
one with the most shingles found there stands.  Declared SPDX identifiers are
read as they are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.license_texts import NOTICES
from basketflow.llm.rows import read_table, text_of
from basketflow.llm.tokens import Words, mix, shingles, word_chunks, words_of

SHINGLE_WORDS, CONTAINED = 5, 0.8
BANDS, ROWS = 8, 2
# A declared license expression, as in ``SPDX-License-Identifier: MIT OR Apache-2.0``.
NAME = r"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
DECLARED = re.compile(rf"SPDX-License-Identifier:[ \t]*(\(*{NAME}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{NAME}\)*)*)")
PART = re.compile(rf"(WITH[ \t]+)?({NAME})")
# All ASCII characters but letters and digits part words.
GAPS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _band_keys(hashes: np.ndarray, last_start: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(length, band, keys)`` of the windows that start at each shingle, for every power of two up to the longest."""
    rows = [mix(hashes * np.uint64(2 * i + 3) + np.uint64(i)) for i in range(BANDS * ROWS)]
    length = 1
    while length <= last_start and len(rows[0]):
        for band in range(BANDS):
            key = rows[band * ROWS]
            for row in rows[band * ROWS + 1 : (band + 1) * ROWS]:
                key = mix(key * np.uint64(3) + row)
            yield length, band, key
        rows = [np.minimum(r[:-length], r[length:]) if len(r) > length else r[:0] for r in rows]
        length *= 2


class Notices:
    """Notices with an index from band key to notice."""

    def __init__(self, notices: Sequence[tuple[str, str]]) -> None:
        self.names = [name for name, _ in notices]
        coded = [b" ".join(text.encode().lower().translate(GAPS).split()) for _, text in notices]
        self.shingles = [np.unique(shingles(words_of([c]), SHINGLE_WORDS)[0]) for c in coded]
        in_order = [shingles(words_of([c]), SHINGLE_WORDS)[0] for c in coded]
        self.size = np.array([len(s) for s in in_order])
        if not self.size.all():
            raise ValueError(f"a notice needs {SHINGLE_WORDS} words at least")
        entries: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for number, hashes in enumerate(in_order):
            longest = 1 << int(len(hashes)).bit_length() - 1
            for length, band, keys in _band_keys(hashes, longest):
                if length == longest:
                    known, first = np.unique(keys, return_index=True)
                    entries.setdefault((length, band), []).extend((int(k), number, int(at)) for k, at in zip(known, first, strict=True))
        self.longest = max(length for length, _ in entries)
        self.index = {}
        for place, e in entries.items():
            known = np.array([k for k, _, _ in sorted(e)], dtype=np.uint64)
            top = np.zeros(1 << 16, dtype=bool)  # the first bits of the keys sort out most windows
            top[known >> np.uint64(48)] = True
            self.index[place] = top, known, np.array([(n, at) for _, n, at in sorted(e)])

    def find(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """``(text, notice, first word, share of its shingles)`` of each notice found, one for each place."""
        hashes, at = shingles(words, SHINGLE_WORDS)
        doc = words.doc[at]
        found = []
        for length, band, keys in _band_keys(hashes, self.longest):
            if (length, band) in self.index:
                top, known, entry = self.index[length, band]
                hit = np.flatnonzero(top[keys >> np.uint64(48)])
                # Windows that follow each other often have one key; the first of a text stands for them.
                again = (hit > 0) & (keys[hit] == keys[hit - 1]) & (doc[hit] == doc[hit - 1])
                hit = hit[~again]
                low = np.searchsorted(known, keys[hit])
                same = known[np.minimum(low, len(known) - 1)] == keys[hit]
                hit, low = hit[same], low[same]
                while len(hit):  # several notices can have the same key
                    found.append(np.stack([entry[low, 0], np.maximum(hit - entry[low, 1], np.searchsorted(doc, doc[hit]))]))
                    more = (low + 1 < len(known)) & (known[np.minimum(low + 1, len(known) - 1)] == keys[hit])
                    hit, low = hit[more], low[more] + 1
        last, notices = (-1, 0), []
        for number, start in np.unique(np.concatenate(found, axis=1), axis=1).T.tolist() if found else []:
            size = int(self.size[number])
            if last[0] == number and start < last[1]:
                continue
            low, high = max(0, start - size), start + 2 * size
            here = np.isin(hashes[low:high], self.shingles[number])
            inside = low + np.flatnonzero(here & (doc[low:high] == doc[start]))
            common = len(np.unique(hashes[inside]))
            share = common / len(self.shingles[number])
            if share >= CONTAINED:
                last = (number, int(inside[-1]) + 1)
                notices.append((common, share, number, inside))
        taken = np.zeros(len(hashes), dtype=bool)
        for _, share, number, inside in sorted(notices, key=lambda n: (-n[0], -n[1], n[2], n[3][0])):
            if taken[inside].mean() < 0.5:
                taken[inside] = True
                text = int(doc[inside[0]])
                yield text, number, int(at[inside[0]] - words.first[text]), share


def declared(text: str) -> Iterator[tuple[str, int]]:
    """``(license, first word)`` of each license that the text declares by its SPDX identifier."""
    for line in DECLARED.finditer(text):
        for part in PART.finditer(text, *line.span(1)):
            if not part[1] and part[2] not in ("AND", "OR"):
                before = text[: part.start()].encode("utf-8", "surrogatepass")
                yield part[2], len(before.translate(GAPS).split())


def _scan(notices: Sequence[tuple[str, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Notices(notices)
        for batch in batches:
            found = [(i, name, word, 1.0) for i, text in enumerate(batch.column("text")) for name, word in declared(text.as_py())]
            for first, words in word_chunks(batch.column("text"), GAPS):
                found += [(first + text, index.names[number], word, share) for text, number, word, share in index.find(words)]
            if found:
                row, name, word, share = zip(*found, strict=True)
                ids = batch.column("doc_id").take(pa.array(row))
                yield pa.RecordBatch.from_arrays([ids, pa.array(name), pa.array(word), pa.array(share)], names=["doc_id", "license", "first_word", "share"])

    return run


def license_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """A row for each license notice in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, license, first_word, share``: the identifier, the number
    of the word at which the notice begins (words are runs of letters and
    digits) and the share of its shingles found there, at least four fifths.
    Of notices that overlap for the most part, the best match is reported.
    Documents without a notice, and null and empty texts, give no row.
    ``notices`` are small and go to every task.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_of().alias("text"))
    return rows.mapInArrow(_scan(notices), f"doc_id {id_type}, license string, first_word long, share double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents: the best match for each place."""
    return license_notices(read_table(spark, root, "documents"))
