"""Hashed words and shingles of whole texts, computed on byte buffers.

Texts are lower-cased for A-Z only and cut at the six ASCII white-space bytes,
so every other character, in any script, belongs to a word. A word is known by
a 64-bit hash of its bytes, which keeps long corpora out of Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes and texts hashed at once; a longer text is hashed alone.
SLICE_BYTES = 1_000_000
SLICE_TEXTS = 1 << 14
# Bits of a shingle's hash. The position of its text in a slice fills up the 64 bits,
# so that one fast sort orders the shingles of all texts.
SHINGLE_BITS = 50

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
# Without punctuation: ASCII letters and digits, and every byte of other scripts.
_IS_PLAIN = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (an invertible mixing step)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer text needs them."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            steps = np.full(size, _BASE, dtype=np.uint64)
            steps[0] = 1
            cls.up = np.multiply.accumulate(steps)
            steps[1:] = np.uint64(_INVERSE)
            cls.down = np.multiply.accumulate(steps)
        return cls.up, cls.down


@dataclass
class Words:
    """The words of some texts in order: ``hashes[first[i]:first[i + 1]]`` are those of text i."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray  # byte positions in ``data``
    end: np.ndarray
    data: np.ndarray  # lower-cased bytes

    def text(self, i: int) -> bytes:
        return self.data[self.begin[i]:self.end[i]].tobytes()

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def word_slices(texts: pa.Array | pa.ChunkedArray, punctuation: bool = True, stem: int | None = None) -> Iterator[tuple[int, int, Words]]:
    """Hash the words of ``texts`` a bounded number of bytes at a time.

    Yields (first text, last text + 1, words). A null text has no words. Without
    ``punctuation``, words also end at ASCII signs. With ``stem``, only that many
    first bytes of a word count for its hash.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(raw.buffers()[1], dtype=np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(raw):
        to = min(at + SLICE_TEXTS, max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1))
        yield at, to, hash_words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], punctuation, stem)
        at = to


def hash_words(data: np.ndarray, offsets: np.ndarray, punctuation: bool = True, stem: int | None = None) -> Words:
    """Words of the texts that ``offsets`` cut out of ``data``."""
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = (_IS_WORD if punctuation else _IS_PLAIN)[data]
    starts_text = np.zeros(len(data) + 1, dtype=bool)
    starts_text[offsets] = True
    body = inside[1:-1]
    begin = np.flatnonzero(body & (~inside[:-2] | starts_text[:-1]))
    end = np.flatnonzero(body & (~inside[2:] | starts_text[1:])) + 1
    up, down = _Powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:len(data)], out=total[1:])
    last = end if stem is None else np.minimum(end, begin + stem)
    hashes = mix64((total[last] - total[begin]) * down[begin])
    return Words(hashes, np.searchsorted(begin, offsets), begin, end, data)


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``length``-word shingles of each text of a slice, as hashes sorted within the text.

    Returns (hashes, first), cut like ``Words``. A text with fewer words has one
    shingle, its whole word sequence; a text without words has none.
    """
    n, size = words.counts(), len(words.hashes)
    owner = words.owner()
    left = words.first[1:][owner] - np.arange(size)  # words from here to the text's end
    padded = np.concatenate([words.hashes, np.zeros(length, dtype=np.uint64)])
    rolled = np.zeros(size, dtype=np.uint64)
    for k in range(length):
        rolled = rolled * np.uint64(_BASE) + padded[k:k + size]
    for i in np.flatnonzero((n > 0) & (n < length)):
        at = words.first[i]
        rolled[at] = n[i]
        for h in words.hashes[at:words.first[i + 1]]:
            rolled[at:at + 1] = rolled[at:at + 1] * np.uint64(_BASE) + h
    keep = (left >= length) | ((left == n[owner]) & (n[owner] < length))
    tagged = (owner[keep].astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (mix64(rolled[keep]) >> np.uint64(64 - SHINGLE_BITS))
    tagged.sort()
    if len(tagged):
        tagged = tagged[np.append(True, tagged[1:] != tagged[:-1])]
    first = np.searchsorted(tagged, np.arange(len(n) + 1, dtype=np.uint64) << np.uint64(SHINGLE_BITS))
    return tagged & np.uint64((1 << SHINGLE_BITS) - 1), first


def places(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``values`` stand in the sorted ``table``, and which of them do."""
    if not len(table):
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values
