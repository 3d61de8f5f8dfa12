"""Words of a batch of texts as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts of a batch are taken together until they reach this size; a longer text stands alone.
CHUNK_BYTES = 4 << 20
# Odd factors that spread hashes.
SPREAD, MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """The words of some texts, lower-cased in A-Z.

    ``data`` has the words with one space between them and a line feed after
    each text.  ``start`` is where each word begins there, ``hash`` its 64-bit
    hash, ``doc`` the number of its text, and ``first`` the number of the first
    word of each text, with the count of all words at the end.
    """

    data: np.ndarray
    start: np.ndarray
    hash: np.ndarray
    doc: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ h >> np.uint64(32)) * MIX
    return h ^ h >> np.uint64(29)


def words_of(texts: list[bytes]) -> Words:
    """The words of texts that are lower-cased and have single spaces."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    gap = (data == 32) | (data == 10)
    end = np.flatnonzero(gap)
    start = np.r_[0, end[:-1] + 1]
    doc = np.r_[0, np.cumsum(data[end] == 10)[:-1]]
    some = end > start
    sizes = end - start + 1
    place = np.arange(len(data)) - np.repeat(start, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), SPREAD, dtype=np.uint64))
    terms = np.where(gap, 0, data).astype(np.uint64) * powers[place]
    hashes = mix(np.add.reduceat(terms, start))[some]
    doc = doc[some]
    return Words(data, start[some], hashes, doc, np.searchsorted(doc, np.arange(len(texts) + 1)))


def word_chunks(texts: pa.Array, gaps: bytes | None = None) -> Iterator[tuple[int, Words]]:
    """The texts in chunks of bounded size, each with the number of its first text.

    ``gaps`` is a translation table for bytes that part words besides white space.
    """
    chunk, size, first = [], 0, 0
    for i, text in enumerate(texts):
        coded = text.as_py().encode("utf-8", "surrogatepass").lower()
        coded = b" ".join((coded.translate(gaps) if gaps else coded).split())
        if chunk and size + len(coded) > CHUNK_BYTES:
            yield first, words_of(chunk)
            chunk, size, first = [], 0, i
        chunk.append(coded)
        size += len(coded) + 1
    if chunk:
        yield first, words_of(chunk)


def shingles(words: Words, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``count`` successive words of a text, and the number of their first word."""
    n = max(0, len(words.hash) - count + 1)
    h = np.zeros(n, dtype=np.uint64)
    for i in range(count):
        h = h * np.uint64(SPREAD) + words.hash[i : i + n]
    at = np.flatnonzero(words.doc[:n] == words.doc[len(words.doc) - n :])
    return mix(h[at]), at
