"""Canonical Huffman codes of limited length for arrays of small whole numbers.

A code is told by the lengths of its words alone: words of equal length ascend with the number they
stand for. Encoded arrays keep the bit offset of every `STEP`th number, so that all stretches
between these checkpoints are decoded side by side, each step one look into a table.
"""

from __future__ import annotations

import numpy as np

STEP = 256


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """The lengths, of at most `longest` bits, that make data with these counts shortest; 0 if unused.

    Package merge: `longest` times, the cheapest items are paired and merged with the numbers
    themselves. How often a number is among the cheapest of all levels is its length.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} numbers need codes of more than {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    single = merged = counts[order].astype(np.int64)
    levels = [np.ones(len(order), bool)]
    for _ in range(longest - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        place = np.argsort(both, kind="stable")
        merged = both[place]
        levels.append(place < len(order))
    chosen, depth = 2 * len(order) - 2, np.zeros(len(order), np.uint8)
    for is_single in reversed(levels):
        singles = int(is_single[:chosen].sum())
        depth[:singles] += 1
        chosen = 2 * (chosen - singles)
    lengths[order] = depth
    return lengths


class PrefixCode:
    """Encodes and decodes by the canonical code of the given lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.longest = int(self.lengths.max(initial=1))
        used = np.flatnonzero(self.lengths)
        order = used[np.argsort(self.lengths[used], kind="stable")]
        room = 1 << (self.longest - self.lengths[order])  # how many windows of `longest` bits begin with a code
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (np.cumsum(room) - room) >> (self.longest - self.lengths[order])
        table = np.repeat(order << 6 | self.lengths[order], room)
        self.table = np.concatenate([table, np.zeros((1 << self.longest) - len(table), np.int64)])

    def encode(self, numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The encoded bits and their checkpoints."""
        if not len(numbers):
            return b"", np.zeros(0, np.int64)
        sizes = self.lengths[numbers]
        ends = np.cumsum(sizes)
        begins = ends - sizes
        # Codes that begin in the same 32-bit word lie side by side in the 64 bits from there on.
        words = begins >> 5
        shifted = self.codes[numbers] << (64 - (begins & 31) - sizes).astype(np.uint64)
        first = np.flatnonzero(np.diff(words, prepend=-1))
        filled = np.add.reduceat(shifted, first)
        out = np.zeros((int(ends[-1]) >> 5) + 2, np.uint64)
        out[words[first]] += filled >> np.uint64(32)
        out[words[first] + 1] += filled & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8], begins[::STEP]

    def decode(self, data: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The numbers, of which there are `count`."""
        spare = 4 * (STEP * self.longest // 32 + 3) - len(data) % 4  # the last stretch is read to its full length
        words = np.frombuffer(data + bytes(spare), ">u4").astype(np.uint64)
        windows = words[:-1] << np.uint64(32) | words[1:]
        at, out = checkpoints.copy(), np.empty((len(checkpoints), STEP), np.uint32)
        for step in range(STEP):
            window = windows[at >> 5] << (at & 31).astype(np.uint64) >> np.uint64(64 - self.longest)
            found = self.table[window.astype(np.int64)]
            out[:, step] = found >> 6
            at += found & 63
        return out.ravel()[:count]
