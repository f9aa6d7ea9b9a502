"""Hashed words of many texts at once, computed on the UTF-8 bytes of an Arrow column.

A word's hash is a polynomial over its bytes, read off one running sum per slice of texts, so
no string is built per word. Words are runs of the bytes that a 256-entry table marks; bytes
of characters outside ASCII always belong to words, and A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _BYTE_VALUES.copy()
_FOLDED[65:91] = _BYTE_VALUES[97:123]


def _word_bytes(excluded: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, bool)
    for first, last in excluded:
        table[first : last + 1] = False
    return table


#: Bytes of words between white space, and of words made of letters, digits and non-ASCII.
SPACED = _word_bytes([(0x20, 0x20), (0x09, 0x0D)])
ALPHANUMERIC = _word_bytes([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full(size, _BASE, np.uint64)
    back = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    steps[0] = back[0] = 1
    return np.multiply.accumulate(steps), np.multiply.accumulate(back)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for at least `size` positions."""
    return _powers(max(SLICE_BYTES, 1 << max(0, size - 1).bit_length()) + 1)


def byte_sums(data: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Running polynomial sums: the hash of bytes i to j is (s[j] - s[i]) * inverse power i."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTE_VALUES)[data] * powers(len(data))[0][: len(data)], out=sums[1:])
    return sums


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices of whole rows: first row, bytes, row offsets.

    A slice is about 64 KB, so that the arrays made from it stay in a core's cache. A null counts as an empty text. A text is never cut: one longer than a slice stands alone.
    """
    if isinstance(column, pa.ChunkedArray):
        before = 0
        for chunk in column.chunks:
            yield from ((before + row, data, offsets) for row, data, offsets in text_slices(chunk))
            before += len(chunk)
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def hashed_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice in order, and for each text where its words begin."""
    inside = word_bytes[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edges[1:-1]
    ends[:-1] &= ~inside[1:] | edges[1:-1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = byte_sums(data)
    words = mixed((sums[last] - sums[first]) * powers(len(data))[1][first])
    return words, np.searchsorted(first, offsets)


def text_words(column: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and for each text where its words begin."""
    words, begins, count = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for _, data, offsets in text_slices(column):
        hashed, first = hashed_words(data, offsets, word_bytes)
        words.append(hashed)
        begins.append(first[1:] + count)
        count += len(hashed)
    return np.concatenate(words), np.concatenate(begins)


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` consecutive words; empty where there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i : i + n]
    return mixed(total)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order and how often each occurs."""
    return runs(np.sort(values))


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of an ascending array and how often each occurs."""
    changes = np.ones(len(ordered) + 1, bool)
    np.not_equal(ordered[1:], ordered[:-1], out=changes[1:-1])
    return ordered[changes[:-1]], np.diff(np.flatnonzero(changes))


def ranges(ordered: np.ndarray, buckets: int) -> np.ndarray:
    """In which of `buckets` equal ranges each hash lies; ascending like the hashes."""
    return ((ordered >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def by_range(buckets: int, *groups: tuple[np.ndarray, ...]) -> tuple[np.ndarray, list[pa.Array]]:
    """Cut ascending hashes, each group with arrays beside them, into one binary value per range.

    Returns the ranges that hold any hash and their values, one column per array. Ranges without
    hashes get no row, so that rows never outnumber the hashes, however many ranges there are.
    """
    within = [ranges(ordered, buckets) for ordered, *_ in groups]
    held = np.unique(np.concatenate([of[np.flatnonzero(np.diff(of, prepend=-1))] for of in within]))
    columns = []
    for of, group in zip(within, groups):
        cuts = np.r_[np.searchsorted(of, held), len(of)]
        columns += [pa.array([array[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()) for array in group]
    return held, columns


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The arrays held by the binary values of a column, as one."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)
