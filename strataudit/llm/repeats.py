"""Removing long passages that occur more than once, by order of suffixes.

Suffixes are ordered by a fingerprint of their first `size` bytes, so that the neighbours of a suffix
tell whether the same string starts anywhere before or after it. Most suffixes need not be sorted
one by one. Each string of `size` bytes has an anchor, its least hashed gram, and all strings around
one anchor lie in one stretch of text. Equal stretches settle all their strings at once; only where
an anchor stands in different stretches are its single strings put in order.

Blocks of texts send sorted arrays to buckets, which are ranges of fingerprints, and get back flags.
Only buckets that a block has strings for get a message, so messages grow no faster than the texts.
A passage that every document holds counts once per block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataudit.llm.hashing import by_range, byte_sums, distinct, joined, mixed, powers, text_slices

BLOCK_BYTES = 12_000_000
GRAM = 32
REPEATED, FIRST, ASKED = 1, 2, 4


class Strings:
    """All strings of `size` bytes in a block of texts, and the stretches around their anchors."""

    def __init__(self, texts: pa.ChunkedArray, size: int):
        found, self.offsets, base = [], [np.zeros(1, np.int64)], 0
        for _, data, offsets in text_slices(texts):
            if len(data) >= size:
                found.append([part + shift for part, shift in zip(_stretches(data, offsets, size), (base, base, 0, 0))])
            self.offsets.append(offsets[1:] + base)
            base += len(data)
        empty = [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * 2
        self.first, self.last, self.anchors, self.stretches = (np.concatenate(p) for p in zip(empty, *found))
        self.texts, self.size, self.offsets = texts, size, np.concatenate(self.offsets)

    def starts(self, chosen: np.ndarray) -> np.ndarray:
        """First bytes of all strings in the chosen stretches."""
        first, count = self.first[chosen], (self.last - self.first)[chosen] + 1
        return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())

    def fingerprints(self, starts: np.ndarray) -> np.ndarray:
        """Fingerprints of the strings at ascending places."""
        parts, base = [np.zeros(0, np.uint64)], 0
        for _, data, _ in text_slices(self.texts):
            low, high = np.searchsorted(starts, (base, base + len(data)))
            if high > low:
                parts.append(_hashes(byte_sums(data, fold_case=False), starts[low:high] - base, self.size))
            base += len(data)
        return np.concatenate(parts)


def _hashes(sums: np.ndarray, starts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    return mixed((sums[starts + size] - sums[starts]) * powers(len(sums))[1][starts])


def _stretches(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """First and last string, anchor and fingerprint of each stretch in a slice of texts."""
    sums = byte_sums(data, fold_case=False)
    grams = _hashes(sums, np.arange(len(data) - GRAM + 1), GRAM)
    place_bits = np.uint64(len(grams).bit_length())
    ranked = (grams >> place_bits << place_bits) | np.arange(len(grams), dtype=np.uint64)
    # The least value of every window, from running minima to the right and left of fixed cuts.
    width = size - GRAM + 1
    padded = np.pad(ranked, (0, -len(ranked) % width), constant_values=np.uint64(2**64 - 1)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(data) - size + 1
    least = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])
    anchor = (least & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)

    inside = np.zeros(len(data) + 1, np.int32)  # strings that end within their text
    long = np.diff(offsets) >= size
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - size + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:count]))
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    turns = np.flatnonzero((np.diff(starts) > 1) | (np.diff(anchor[starts]) != 0))
    first, last = starts[np.r_[0, turns + 1]], starts[np.r_[turns, len(starts) - 1]]
    at = anchor[first]
    whole = _hashes(sums, first, last + size - first)
    shape = (at - first).astype(np.uint64) * np.uint64(1 << 32) + (last - first).astype(np.uint64)
    return first, last, grams[at], mixed(whole + mixed(shape + np.uint64(1)))


def _sent(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values with how often each occurs in the block, at most twice."""
    known, counts = distinct(values)
    return known, np.minimum(counts, 2).astype(np.uint8)


def _neighbours(blocks: list[int], hashes: pa.ChunkedArray, counts: pa.ChunkedArray) -> list[bytes]:
    """For every hash that each block sent: has it an equal before or after it, and is it the first?"""
    sizes = [len(h.as_buffer()) // 8 for h in hashes]
    values, times = joined(hashes, np.uint64), joined(counts, np.uint8)
    order = np.lexsort((np.repeat(blocks, sizes), values))
    same = values[order][1:] == values[order][:-1]
    before, after = np.r_[False, same][: len(order)], np.r_[same, False][: len(order)]
    flags = np.zeros(len(values), np.uint8)
    flags[order] = REPEATED * (before | after | (times[order] > 1)) + FIRST * ~before
    return [part.tobytes() for part in np.split(flags, np.cumsum(sizes)[:-1])]


def _ask_stretches(size: int, buckets: int):
    def ask(block: pa.Table) -> pa.Table:
        strings = Strings(block["text"], size)
        order = np.lexsort((strings.stretches, strings.anchors))
        anchors, stretches = strings.anchors[order], strings.stretches[order]
        known, counts = distinct(anchors)
        lowest, highest = stretches[np.cumsum(counts) - counts], stretches[np.cumsum(counts) - 1]
        held, sent = by_range(buckets, _sent(stretches), (known, lowest, highest))
        return pa.table([pa.array(held), pa.repeat(block["block"][0], len(held)), *sent],
                        names=["bucket", "block", "hashes", "counts", "anchors", "lowest", "highest"])

    return ask


def _answer_stretches(bucket: pa.Table) -> pa.Table:
    """Flags of stretches, and for each anchor whether it stands in different stretches."""
    anchors, sizes = joined(bucket["anchors"], np.uint64), [len(a.as_buffer()) // 8 for a in bucket["anchors"]]
    order = np.argsort(anchors)
    known, counts = distinct(anchors)
    firsts = np.cumsum(counts) - counts
    mixed_in = np.zeros(0, bool) if not len(known) else (
        np.minimum.reduceat(joined(bucket["lowest"], np.uint64)[order], firsts)
        != np.maximum.reduceat(joined(bucket["highest"], np.uint64)[order], firsts))
    various = mixed_in[np.searchsorted(known, anchors)].astype(np.uint8)
    return pa.table({"block": bucket["block"], "bucket": bucket["bucket"],
                     "flags": pa.array(_neighbours(bucket["block"].to_pylist(), bucket["hashes"], bucket["counts"]), pa.binary()),
                     "various": pa.array([v.tobytes() for v in np.split(various, np.cumsum(sizes)[:-1])], pa.binary())})


def _ask_strings(size: int, buckets: int, keep_first: bool):
    def ask(block: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        strings = Strings(block["text"], size)
        # Notes follow the order of fingerprints, as the texts of a block may come in another order later.
        order = np.argsort(strings.stretches)
        ordered = strings.stretches[order]
        each = order[np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])] if len(order) else order
        flags = joined(answers["flags"], np.uint8)
        various = joined(answers["various"], np.uint8)[np.searchsorted(distinct(strings.anchors)[0], strings.anchors[each])] > 0
        # One copy of a repeated stretch speaks for all, unless the first copy of each string must be found.
        known = (flags | ASKED * (various & ((flags & REPEATED == 0) | (flags & FIRST > 0) | keep_first))).astype(np.uint8)
        asked = known[np.searchsorted(strings.stretches[each], strings.stretches)] & ASKED > 0
        number = block["block"][0].as_py()
        held, (hashes, counts) = by_range(buckets, _sent(strings.fingerprints(strings.starts(asked))))
        return pa.table({"bucket": [*held, -1 - number], "block": [number] * (len(held) + 1),
                         "hashes": pa.array([*hashes.to_pylist(), known.tobytes()], pa.binary()),
                         "counts": pa.array([*counts.to_pylist(), b""], pa.binary())})

    return ask


def _answer_strings(bucket: pa.Table) -> pa.Table:
    """Flags of single strings; a block's own notes, in buckets below 0, pass through."""
    own = bucket["bucket"][0].as_py() < 0
    flags = bucket["hashes"].to_pylist() if own else _neighbours(bucket["block"].to_pylist(), bucket["hashes"], bucket["counts"])
    return pa.table({"block": bucket["block"], "bucket": bucket["bucket"], "flags": pa.array(flags, pa.binary())})


def _repeated(values: np.ndarray, flags: np.ndarray, keep_first: bool) -> np.ndarray:
    """Which values to remove; with `keep_first` the first place in the first block stays."""
    gone = flags & REPEATED > 0
    if keep_first and len(values):
        first = np.zeros(len(values), bool)
        first[np.unique(values, return_index=True)[1]] = True
        gone &= ~(first & (flags & FIRST > 0))
    return gone


def _cut(size: int, keep_first: bool):
    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        answers, block = answers.sort_by("bucket"), block.sort_by("id")
        strings = Strings(block["text"], size)
        known, flags = np.frombuffer(answers["flags"][0].as_py(), np.uint8), joined(answers["flags"][1:], np.uint8)
        known = known[np.searchsorted(distinct(strings.stretches)[0], strings.stretches)]
        asked = known & ASKED > 0
        whole = _repeated(strings.stretches, known, keep_first) & ~(asked & keep_first)
        starts = strings.starts(asked)
        prints = strings.fingerprints(starts)
        starts = starts[_repeated(prints, flags[np.searchsorted(distinct(prints)[0], prints)], keep_first)]
        steps = np.zeros(strings.offsets[-1] + 1, np.int32)
        np.add.at(steps, strings.first[whole], 1)
        np.add.at(steps, strings.last[whole] + size, -1)
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + size, -1)
        gone = np.cumsum(steps, dtype=np.int32)[:-1] > 0
        removed, spans, kept = [], [], []
        for text, first, last in zip(block["text"], strings.offsets[:-1], strings.offsets[1:]):
            own, data = gone[first:last], text.as_buffer()
            removed.append(int(np.count_nonzero(own)))
            spans.append(int(np.count_nonzero(own[1:] & ~own[:-1])) + int(own[:1].sum()))
            kept.append(np.frombuffer(data, np.uint8)[~own].tobytes() if removed[-1] else data.to_pybytes() if data else b"")
        return pa.table({"id": block["id"], "n_bytes": np.diff(strings.offsets), "n_removed": pa.array(removed, pa.int64()),
                         "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    return cut


def without_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 200, keep_first: bool = True,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut from every text the bytes covered by strings of `size` bytes that occur more than once.

    With `keep_first` one copy of each string stays, otherwise none. Returns the id, `n_bytes`,
    `n_removed`, `n_spans` (maximal runs removed) and `kept`, the bytes left, which may end within
    a character. Matches lie within one text each and may overlap. A null text is empty. Repeated
    rows are copies of each other.
    """
    texts = docs.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(total / block_bytes))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    by_block = texts.groupBy("block")
    stretches = by_block.applyInArrow(_ask_stretches(size, blocks), "bucket long, block long, hashes binary, counts binary,"
                                      " anchors binary, lowest binary, highest binary")
    known = stretches.groupBy("bucket").applyInArrow(_answer_stretches, "block long, bucket long, flags binary, various binary")
    strings = by_block.cogroup(known.groupBy("block")).applyInArrow(
        _ask_strings(size, blocks, keep_first), "bucket long, block long, hashes binary, counts binary")
    answers = strings.groupBy("bucket").applyInArrow(_answer_strings, "block long, bucket long, flags binary")
    kind = docs.schema[id].dataType.simpleString()
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        _cut(size, keep_first), f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id)
