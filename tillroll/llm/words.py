"""Words of many texts at once: boundaries and 64-bit hashes in numpy.

A batch of texts is one byte buffer, so finding and hashing its words takes a
few passes over that buffer, with no Python object for any word. Texts are
taken in slices of about a megabyte, which bounds the memory of a task.

A word's hash is a polynomial over its bytes modulo 2**64. Bytes between words
count as zero, so one segmented sum gives every word's polynomial. Sequences of
words hash the same way over the hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = b"\t\n\x0b\x0c\r "
_BASE = 0x9E3779B97F4A7C15  # odd, and 5 modulo 8: its powers stay apart longest


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 2**bits of each."""
    both = []
    for factor in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(1 << bits, factor, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(21, int(n).bit_length()))


@lru_cache(maxsize=8)
def _byte_values(between: bytes, fold_case: bool, seed: int) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64), seed)
    if fold_case:
        values[65:91] = values[97:123]
    values[list(between)] = 0
    return values


@dataclass
class Words:
    """The words of some texts, in order. `first[i]:first[i + 1]` are those of text i."""

    first: np.ndarray
    start: np.ndarray  # byte positions in `data`
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    text_start: np.ndarray  # byte position where each text begins, and the end of the last

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each begins; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def find_words(texts: pa.Array, between: bytes = SPACES, fold_case: bool = False, seed: int = 0) -> Words:
    """Split texts at the bytes of `between`; `fold_case` hashes A-Z as a-z."""
    data, at = text_bytes(texts)
    values = _byte_values(between, fold_case, seed)[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = values != 0
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[at] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[at[1:][at[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    if len(start):
        up, down = powers(len(data))
        hashed = mix(np.add.reduceat(values * up[: len(data)], start) * down[start], seed)
    else:
        hashed = np.empty(0, np.uint64)
    return Words(np.searchsorted(start, at), start, end, hashed, data, at)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of byte spans of `data`, white space included."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(b"", fold_case, 3)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start], 3)


def runs(words: Words, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `length` words within one text, and the word each begins at."""
    n = len(words.hash)
    if n < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hash * up[:n], out=sums[1:])
    hashed = mix((sums[length:] - sums[:-length]) * down[: n - length + 1], seed + length)
    left = np.repeat(words.first[1:], words.counts)[: n - length + 1] - np.arange(n - length + 1)
    begins = np.flatnonzero(left >= length)
    return hashed[begins], begins


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches to slices of about SLICE_BYTES of text; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = text_bytes(batch.column(column))[1]
        begin = 0
        while begin < batch.num_rows:
            stop = max(begin + 1, int(np.searchsorted(at, at[begin] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(begin, stop - begin)
            begin = stop
