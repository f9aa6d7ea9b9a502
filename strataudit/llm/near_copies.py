"""Near copies by b-bit MinHash.

Each distinct set of word shingles gets minima of many hash functions and a signature that keeps
only their low bits, packed. Sets that share a band of minima are compared by the bit counts of their
signatures, corrected for chance matches. Those that may be similar form clusters, and only the texts
of clusters are read again, to confirm pairs on their full sets. A pair already connected through others needs no confirmation, so the links returned
form a forest and never outnumber the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataudit.llm.graphs import components
from strataudit.llm.hashing import SPACED, distinct, grams, hashed_words, joined, text_slices
from strataudit.session import materialize

MINIMA, BITS = 168, 2
MISSED = 1e-5
GROUP_WEIGHT, DOC_WEIGHT = 2_000_000, 500
LARGE_BUCKET, GROUP_KEYS = 8192, 200_000
PRINTS = "id long, n_shingles long, digest binary, bands array<long>, signature binary"

_FACTORS = np.random.default_rng(3).integers(0, 2**31, (MINIMA, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = np.random.default_rng(4).integers(0, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct hashed shingles; fewer words than `size` make one shingle."""
    for _, data, offsets in text_slices(column):
        words, begins = hashed_words(data, offsets, SPACED)
        for first, last in zip(begins[:-1], begins[1:]):
            yield distinct(grams(words[first:last], min(size, last - first) or 1))[0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that isn't empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(short[at : at + 2048] * _FACTORS).min(axis=1) for at in range(0, len(short), 2048)]
    return parts[0] if len(parts) == 1 else np.minimum.reduce(parts)


def band_rows(percent: int) -> int:
    """The most minima a band may have if links of exactly `percent` may be missed with probability `MISSED`."""
    missed = lambda rows: (1 - (percent / 100) ** rows) ** (MINIMA // rows)
    return max((rows for rows in range(1, 13) if missed(rows) <= MISSED), default=1)


def band_keys(least: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of `rows` minima; minima left over belong to no band."""
    used = MINIMA // rows * rows
    bands = ((least[:used].astype(np.uint64) + np.uint64(1)) * _BAND_FACTORS[:used]).reshape(-1, rows)
    return (bands.sum(axis=1, dtype=np.uint64) ^ (bands[:, 0] >> np.uint64(29))).view(np.int64)


def packed(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima, packed: `BITS` planes of one bit per minimum."""
    planes = [np.packbits((least >> np.uint32(5 + bit)) & np.uint32(1)) for bit in range(BITS)]
    return np.concatenate([np.pad(p, (0, -len(p) % 8)) for p in planes]).view(np.uint64)


def least_estimate(percent: int) -> float:
    """The estimate from which a pair may have `percent`: five standard errors below."""
    return percent / 100 - 5 * 0.035


def similarities(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of packed signatures to others, less the share that matches by chance.

    `signature` is one for all others, or one for each.
    """
    planes = (signature ^ others).reshape(len(others), BITS, -1)
    unequal = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
    chance = 2.0**-BITS
    return (1 - unequal / MINIMA - chance) / (1 - chance)


def _prints(size: int, rows: int):
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, bands, signatures = [], [], [], []
            for shingles in shingle_sets(batch["text"], size):
                counts.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                least = minima(shingles) if len(shingles) else None
                bands.append(None if least is None else band_keys(least, rows))
                signatures.append(None if least is None else packed(least).tobytes())
            yield pa.record_batch([batch["id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                                  names=["id", "n_shingles", "digest", "bands", "signature"])

    return prints


def _candidates(least: float):
    def candidates(group: pa.Table) -> pa.Table:
        """Links that connect all sets of a bucket whose signatures are alike, as a forest."""
        group = group.sort_by([("band", "ascending"), ("key", "ascending"), ("first", "ascending")])
        ids, bands, keys = (group[c].to_numpy() for c in ("first", "band", "key"))
        signatures = joined(group["signature"], np.uint64).reshape(len(ids), -1)
        begins = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (bands[1:] != bands[:-1])])
        counts = np.diff(np.r_[begins, len(ids)])
        heads = np.repeat(begins, counts)
        alike = similarities(signatures[heads], signatures) >= least
        a, b = [ids[alike]], [ids[heads[alike]]]
        # Most buckets are done: all sets are like the first, or there is just one other.
        unlike = np.add.reduceat(~alike, begins)
        for bucket in np.flatnonzero((unlike > 0) & (counts > 2)):
            inside = np.arange(begins[bucket], begins[bucket] + counts[bucket])
            reached, left = list(inside[alike[inside]][1:]), inside[~alike[inside]]
            while len(left) > (0 if reached else 1):  # a last set that no other reached stands alone
                if not reached:
                    reached, left = [left[0]], left[1:]
                one = reached.pop()
                near = similarities(signatures[one], signatures[left]) >= least
                a.append(ids[left[near]])
                b.append(np.full(near.sum(), ids[one]))
                reached += list(left[near])
                left = left[~near]
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return candidates


def _links(size: int, percent: int):
    def links(group: pa.Table) -> pa.Table:
        """Confirmed links within each cluster of a group, as a forest."""
        group = group.sort_by([("cluster", "ascending"), ("id", "ascending")])
        sets = list(shingle_sets(group["text"], size))
        ids, clusters, parts = (group[c].to_numpy() for c in ("id", "cluster", "part"))
        found = []
        edges = np.flatnonzero(np.r_[True, clusters[1:] != clusters[:-1], True])
        for first, last in zip(edges[:-1], edges[1:]):
            found += [(ids[first + a], ids[first + b]) for a, b in _forest(sets[first:last], parts[first:last], percent)]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def _forest(sets: list[np.ndarray], parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets as similar as `percent`, skipping pairs already connected.

    Where a cluster is split over groups, a group with two parts compares only across them.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    known = distinct(flat)[0]
    flat, ends = np.searchsorted(known, flat), np.cumsum(sizes)
    signatures = np.stack([packed(minima(s)) for s in sets])
    across = parts.min() != parts.max()
    least = least_estimate(percent)
    label, marked, links = np.arange(len(sets)), np.zeros(len(known), bool), []
    for i in range(len(sets) - 1):
        maybe = (label[i + 1 :] != label[i]) & (similarities(signatures[i], signatures[i + 1 :]) >= least)
        if across:
            maybe &= parts[i + 1 :] != parts[i]
        others = np.flatnonzero(maybe) + i + 1
        if not len(others):
            continue
        own = flat[ends[i] - sizes[i] : ends[i]]
        marked[own] = True
        common = np.array([np.count_nonzero(marked[flat[ends[j] - sizes[j] : ends[j]]]) for j in others])
        marked[own] = False
        for j in others[100 * common >= percent * (sizes[i] + sizes[others] - common)]:
            if label[i] != label[j]:
                links.append((i, j))
                label[label == label[j]] = label[i]
    return links


def near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that share at least `percent` of their word shingles, directly or through others.

    Returns for each row its id, `n_shingles` and `component_id`, the least id in its group. A
    set holds the distinct runs of `size` words between white space, without regard to the case
    of A-Z; a shorter text is one run. Null and empty texts stand alone, and so do rows without
    an id, whose `component_id` is null. Rows that share an id count as one document. Ids are
    whole numbers.
    """
    texts = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    prints = materialize(texts.mapInArrow(_prints(size, band_rows(percent)), PRINTS), "prints")
    numbered = prints.where("id is not null and digest is not null")
    classes = materialize(numbered.groupBy("digest").agg(
        F.min("id").alias("first"), F.first("bands").alias("bands"), F.first("signature").alias("signature"),
        F.first("n_shingles").alias("n_shingles")), "classes")

    # Spark takes the size of packed files for that of the rows made from them, and would broadcast all bands.
    keys = classes.select("first", "signature", F.posexplode("bands").alias("band", "key"))
    heads = keys.groupBy("band", "key").agg(
        F.min("first").alias("head"), F.max("first").alias("tail"), F.count(F.lit(1)).alias("size")).where("head <> tail")
    shared = keys.join(heads.hint("merge"), ["band", "key"])
    # Sets of a very large bucket all join its first one's cluster, so that no task has to hold the bucket.
    large = shared.where(F.col("size") > LARGE_BUCKET).select(F.col("first").alias("a"), F.col("head").alias("b"))
    places = 1 + classes.count() * (MINIMA // band_rows(percent)) // GROUP_KEYS
    alike = (shared.where(F.col("size") <= LARGE_BUCKET)
             .groupBy(F.pmod(F.xxhash64("band", "key"), F.lit(places)).alias("place"))
             .applyInArrow(_candidates(least_estimate(percent)), "a long, b long"))
    candidates = alike.unionAll(large).where("a <> b")
    members = components(candidates).join(classes.select(F.col("first").alias("node"), "n_shingles").hint("merge"), "node")
    members = materialize(members.withColumn("weight", F.col("n_shingles") + DOC_WEIGHT), "members")

    # Small clusters share groups of bounded weight; a large one is split into parts that meet in pairs.
    weights = members.groupBy("component").agg(F.sum("weight").alias("total"))
    groups = 1 + (members.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0] // GROUP_WEIGHT)
    sized = members.join(weights.hint("merge"), "component").withColumn("parts", F.ceil(F.col("total") / GROUP_WEIGHT))
    sized = sized.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    placed = sized.withColumn("other", other).select(
        F.col("node").alias("id"), F.col("component").alias("cluster"), "part",
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(groups)))
        .otherwise(F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other"))).alias("place"))
    # Most clusters don't fit into memory at scale, so texts meet them the same way at every size.
    links = placed.hint("merge").join(texts, "id").groupBy("place").applyInArrow(_links(size, percent), "a long, b long")
    linked = components(links)

    owners = classes.join(linked.hint("merge"), classes["first"] == linked["node"], "left").select(
        F.col("digest").alias("_digest"), F.coalesce("component", "first").alias("component"))
    rows = prints.join(owners.hint("merge"), F.col("digest") == F.col("_digest"), "left")
    own = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.select(F.col("id").alias(id), "n_shingles", own.alias("component_id"))
