"""Benchmark decontamination with suffix arrays over shards of the training texts.

Each shard of documents, an Arrow batch, becomes a suffix array over its words. Every benchmark suffix is searched
in it by bisection, which gives all places where a window of the benchmark stands verbatim. Only
suffixes that begin like some benchmark window enter the array, as no other can match.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strataudit.llm.hashing import ALPHANUMERIC, grams, text_words

HEAD = 4
SLICE_BYTES = 16_000_000
FOUND = "array<struct<first:long,last:long>>"


class Windows:
    """The distinct windows of benchmark items: `size` consecutive words, or a whole shorter item.

    For each length: the hashed heads of the windows, the windows in order, and their items.
    """

    def __init__(self, names: list[str], texts: list[str | None], size: int):
        self.names = np.array(names, object)
        words, begins = text_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        starts, owners = defaultdict(list), defaultdict(list)
        for item, (low, high) in enumerate(zip(begins[:-1], begins[1:])):
            length = min(size, high - low)
            if length:
                starts[length].append(np.arange(low, high - length + 1))
                owners[length].append(np.full(high - length + 1 - low, item))
        self.by_length = []
        for length in starts:
            at = np.concatenate(starts[length])
            heads = np.sort(grams(words, min(HEAD, length))[at])
            runs, which = np.unique(_sortable(words, at, length), return_inverse=True)
            run, item = np.divmod(np.unique(which * len(names) + np.concatenate(owners[length])), len(names))
            self.by_length.append((length, heads, runs, np.searchsorted(run, np.arange(len(runs) + 1)), item))


def _sortable(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Runs of `length` words as fixed-length byte strings, which sort like the runs."""
    runs = words[starts[:, None] + np.arange(length)].astype(">u8")
    return np.ascontiguousarray(runs).view(f"S{8 * length}").ravel()


def _ranges(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges that begin at `firsts` and hold `counts` of them."""
    return np.arange(counts.sum()) + np.repeat(firsts - np.cumsum(counts) + counts, counts)


def occurrences(words: np.ndarray, begins: np.ndarray, length: int, heads: np.ndarray,
                windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of equally long, distinct windows in texts: numbers of windows and first words."""
    starting = grams(words, min(HEAD, length))
    near = np.minimum(np.searchsorted(heads, starting), len(heads) - 1)
    starts = np.flatnonzero(heads[near] == starting)
    starts = starts[starts + length <= begins[np.searchsorted(begins, starts, "right")]]
    suffixes = _sortable(words, starts, length)
    order = np.argsort(suffixes, kind="stable")
    first, last = (np.searchsorted(suffixes, windows, side, sorter=order) for side in ("left", "right"))
    return np.repeat(np.arange(len(windows)), last - first), starts[order[_ranges(first, last - first)]]


def _marked(batch: pa.RecordBatch, windows: Windows, keep_text: bool) -> pa.RecordBatch:
    """Join the places and items found in each text of a batch to those found before."""
    words, begins = text_words(batch["text"], ALPHANUMERIC)
    steps = np.zeros(len(words) + 1, np.int64)
    pairs = [np.zeros((2, 0), np.int64)]
    for length, heads, sought, firsts, items_of in windows.by_length:
        which, at = occurrences(words, begins, length, heads, sought)
        np.add.at(steps, at, 1)
        np.add.at(steps, at + length, -1)
        # A text that repeats a window asks for its items once.
        doc, run = np.divmod(np.unique((np.searchsorted(begins, at, "right") - 1) * len(sought) + which), len(sought))
        counts = firsts[run + 1] - firsts[run]
        pairs.append(np.stack([np.repeat(doc, counts), items_of[_ranges(firsts[run], counts)]]))
    pairs = np.unique(np.concatenate(pairs, axis=1), axis=1)
    hits, items = batch["hits"].to_pylist(), batch["items"].to_pylist()
    for doc, runs in enumerate(hits):
        for run in runs:
            steps[begins[doc] + run["first"]] += 1
            steps[begins[doc] + run["last"] + 1] -= 1
    for doc, item in pairs.T:
        if windows.names[item] is not None:
            items[doc].append(windows.names[item])
    inside = np.cumsum(steps) > 0
    touched = np.unique(np.searchsorted(begins, np.flatnonzero(inside), "right") - 1)
    for doc in touched:
        edges = np.flatnonzero(np.diff(np.r_[False, inside[begins[doc] : begins[doc + 1]], False]))
        hits[doc] = [{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2)]
    texts = batch["text"] if keep_text else pa.nulls(len(batch), batch["text"].type)
    columns = [batch["id"], texts, pa.array(np.diff(begins), pa.int64()), hits, items]
    schema = pa.schema([("id", batch["id"].type), ("text", texts.type), ("n_words", pa.int64()),
                        ("hits", batch.schema.field("hits").type), ("items", batch.schema.field("items").type)])
    return pa.record_batch([pa.array(c, f.type) if isinstance(c, list) else c for c, f in zip(columns, schema)], schema=schema)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", size: int = 13) -> DataFrame:
    """Find every window of the benchmark in every text: one row per document.

    Returns the id, `n_words`, `hits` (first and last word of each maximal run covered by
    windows, from 0) and `items`, the ids of the items found, as sorted distinct strings. Words
    are runs of letters, digits and non-ASCII characters, without regard to the case of A-Z. A
    null or empty text has no words. An item of fewer than `size` words is one window; items
    without words never match. Windows of items without an id are hits too, only `items` can't
    name them. Benchmarks beyond `SLICE_BYTES` are searched in slices,
    one after the other, so neither the driver nor a task ever holds more.
    """
    items = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("item"), F.col(f"`{item_text}`").alias("text")).dropna(subset=["text"])
    weight = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slices = max(1, math.ceil(weight / SLICE_BYTES))
    found = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(FOUND).alias("hits"), F.array().cast("array<string>").alias("items"))
    schema = StructType([StructField("id", docs.schema[id].dataType), *StructType.fromDDL(f"text string, n_words long, hits {FOUND}, items array<string>")])
    for n in range(slices):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == n).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Windows([r.item for r in part], [r.text for r in part], size))
        last = n == slices - 1

        def search(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _marked(batch, shared.value, not last)

        found = found.mapInArrow(search, schema)
    return found.select(F.col("id").alias(id), "n_words", "hits", F.array_sort(F.array_distinct("items")).alias("items"))


def hit_words(hits: Column) -> Column:
    """How many words the runs in `hits` cover."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)


def contaminated(hits: Column, n_words: Column, least_share: int = 20) -> Column:
    """Whether any word is hit and at least one in `least_share` words."""
    return (hit_words(hits) > 0) & (least_share * hit_words(hits) >= n_words)
