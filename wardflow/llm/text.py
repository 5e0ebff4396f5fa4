"""Vectorised work on the bytes of many texts at once, for use inside Arrow tasks.

A chunk is a run of whole texts laid end to end in one byte array. Words and
n-grams are hashed from prefix sums of a polynomial modulo 2**64, so the cost
per text is a few array operations however the text is cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
# A random odd code per byte value.
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers:
    """Powers of an odd base modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, 1 << 16), self.base, np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that low and high bits are equally good."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class PrefixHash:
    """Hashes of any ranges of a sequence of 64-bit codes, independent of where a range lies."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _UP.upto(len(codes)), out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = _DOWN.upto(len(self.sums))
        return mixed((self.sums[end] - self.sums[start]) * shift[start] + (end - start).astype(np.uint64))


# Different sequences of a few hundred codes or more can be built to have equal hashes in `PrefixHash`.
LONG_RANGE = 256


def range_hashes(hashes: PrefixHash, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the ranges of `data` that `hashes` was made from; long ranges are hashed by their own bytes."""
    found = hashes.ranges(start, end)
    for k in np.flatnonzero(end - start > LONG_RANGE).tolist():
        digest = hashlib.blake2b(data[start[k] : end[k]].tobytes(), digest_size=8).digest()
        found[k] = int.from_bytes(digest, "little")
    return found


@dataclass
class Chunk:
    """Whole texts of the rows `first` to `first + len(offsets) - 1` of a batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of an Arrow column in chunks of about `max_bytes`; a longer text is a chunk of its own. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + max_bytes, "right")) - 1)
        j = min(j, n)
        yield Chunk(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def byte_classes(word_bytes: bytes | range | list[int]) -> np.ndarray:
    """Table from a byte to its folded value: 0 between words, A-Z in lower case."""
    table = np.zeros(256, np.uint8)
    table[list(word_bytes)] = list(word_bytes)
    upper = np.arange(65, 91)
    table[upper] = np.where(table[upper] > 0, upper + 32, 0)
    return table


# Words of letters, digits and all characters beyond ASCII.
ALNUM_WORDS = byte_classes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
# Words of everything but white space.
SPACED_WORDS = byte_classes([b for b in range(256) if b != 32 and not 9 <= b <= 13])
# The byte 0 is a word character too; it folds to a value that no other byte has in UTF-8.
SPACED_WORDS[0] = 255


@dataclass
class Words:
    """Words of a chunk, in order: where they lie, their hash, and the first word of each text."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # one more entry than texts
    folded: PrefixHash  # of the folded bytes, for hashes of parts of words

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(chunk: Chunk, classes: np.ndarray) -> Words:
    folded = classes[chunk.data]
    inside = folded != 0
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = chunk.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    before[cuts] = False
    after[cuts - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    bytes_hash = PrefixHash(BYTE_CODES[folded])
    return Words(start, end, range_hashes(bytes_hash, folded, start, end), np.searchsorted(start, chunk.offsets), bytes_hash)


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of `n` words inside one text."""
    total = len(words.hash)
    if total < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    ends = np.repeat(words.first[1:], words.counts())
    at = np.flatnonzero(np.arange(total) + n <= ends)
    return at, PrefixHash(words.hash).ranges(at, at + n)
