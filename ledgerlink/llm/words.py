"""Words and word shingles of whole texts as 64-bit hashes.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.  Every byte of a non-ASCII character is above 0x7F in UTF-8, so
the work is done on bytes.  Texts are hashed many at a time with numpy; memory
stays within a small multiple of :data:`BLOCK_BYTES`, or of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACE = 32
_POWERS = 4096

TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else SPACE
    for c in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, start: int = 1) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(start, start + n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


_BYTE_KEYS = seeds(256)
_BYTE_KEYS[SPACE] = 0
_PLACE = np.cumprod(np.full(_POWERS, 0xD6E8FEB86659FD93, dtype=np.uint64))


class Words:
    """The words of a block of texts, in order.

    ``data`` holds the normalised bytes, ``starts`` and ``ends`` each word's
    place in it, ``hashes`` each word's hash, and text ``d`` has the words from
    ``bounds[d]`` up to ``bounds[d + 1]``.
    """

    def __init__(self, texts: list[bytes | None]) -> None:
        self.data = b" ".join(t or b"" for t in texts).translate(TO_WORDS)
        lengths = np.array([len(t or b"") + 1 for t in texts], dtype=np.int64)
        octets = np.frombuffer(self.data, dtype=np.uint8)
        inside = np.zeros(len(octets) + 2, dtype=bool)
        np.not_equal(octets, SPACE, out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, np.concatenate(([0], np.cumsum(lengths))))
        self.hashes = np.empty(len(self.starts), dtype=np.uint64)
        first = 0
        while first < len(self.starts):
            last = max(first + 1, np.searchsorted(self.ends, self.starts[first] + BLOCK_BYTES))
            self.hashes[first:last] = _hash_words(octets, self.starts[first:last],
                                                  self.ends[last - 1])
            first = last

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        """For each word, the text it belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def shingles(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on, running on over text ends."""
        n = max(0, len(self.hashes) - size + 1)
        out = self.hashes[:n].copy()
        for j in range(1, size):
            out *= np.uint64(0x9FB21C651E98DF25)
            out += self.hashes[j:j + n]
        return mix(out)

    def within(self, size: int) -> np.ndarray:
        """Which of :meth:`shingles` lie inside a single text."""
        n = max(0, len(self.hashes) - size + 1)
        ends = np.repeat(self.bounds[1:], self.counts())
        return np.arange(n) + size <= ends[:n]


def _hash_words(octets: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    part = octets[starts[0]:end]
    first = starts - starts[0]
    place = np.arange(len(part)) - np.repeat(first, np.diff(np.append(first, len(part))))
    value = _BYTE_KEYS[part] * _PLACE[place & (_POWERS - 1)]
    if len(part) > _POWERS and place.max() >= _POWERS:
        value *= mix((place // _POWERS).astype(np.uint64)) * np.uint64(2) + np.uint64(1)
    return mix(np.add.reduceat(value, first))


def blocks(texts: list[bytes | None], most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into ranges of about ``most`` bytes, one text at least."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= most:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes | None]]]:
    """An Arrow column of texts in blocks of about ``most`` bytes, each with the place of its first text.

    Only one block at a time is held as Python objects.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = min(len(column), int(np.searchsorted(ends, before + most)) + 1)
        yield first, column.slice(first, last - first).to_pylist()
        first = last
