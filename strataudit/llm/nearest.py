"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are kept in chunks, each a forward index of blocks of similar vectors. A block's largest
and smallest value in each dimension bound its scores; the more alike its vectors, the closer the
bound. Every query visits the blocks of a chunk in the order of their bounds, and stops where the
bound falls below its k-th best score so far, in this chunk or in those its task searched before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataudit.llm.hashing import powers

CHUNK, BLOCK = 8192, 128
CHUNKS = "ids binary, vectors binary, width long"
KNOWN_FLOORS = 1024
NONE = np.iinfo(np.int64).min


def by_likeness(vectors: np.ndarray) -> np.ndarray:
    """An order of vectors that puts similar ones side by side.

    Each joins the nearest of some evenly spaced vectors, about one for every block.
    """
    if len(vectors) <= BLOCK:
        return np.arange(len(vectors))
    real = vectors.astype(np.float64)
    pivots = real[:: BLOCK]
    distances = (pivots**2).sum(axis=1) - 2 * (real @ pivots.T)
    return np.argsort(distances.argmin(axis=1), kind="stable")


def _packed(size: int):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chunks of at most `size` vectors as arrays; missing trailing components are 0."""
        for batch in batches:
            for first in range(0, len(batch), size):
                part = batch.slice(first, size)
                lengths = part["vector"].value_lengths().to_numpy()
                width = max(1, int(lengths.max()))
                vectors = np.zeros((len(part), width), np.int64)
                vectors[np.arange(width) < lengths[:, None]] = part["vector"].flatten().to_numpy()
                order = by_likeness(vectors)
                yield pa.record_batch([pa.array([part["id"].to_numpy()[order].tobytes()]), pa.array([vectors[order].tobytes()]),
                                       pa.array([width], pa.int64())], names=["ids", "vectors", "width"])

    return packed


def _unpacked(ids: bytes, vectors: bytes, width: int, common: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(vectors, np.int64).reshape(-1, width)
    return np.frombuffer(ids, np.int64), np.pad(rows, ((0, 0), (0, common - width)))


def best_in_chunk(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                  floor: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """The k best ids and scores of each query, ties to the smaller id, and how many blocks were scored.

    `NONE` marks missing scores. Scores below a query's `floor` may be left out. Sums beyond 2^53
    are computed in whole numbers, others in floating point, which is exact there.
    """
    limit = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    kind = np.float64 if limit < 2**53 else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    firsts = np.arange(0, len(ids), BLOCK)
    highest, lowest = np.maximum.reduceat(vectors, firsts), np.minimum.reduceat(vectors, firsts)
    bounds = (np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T).astype(np.int64)
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), NONE)
    owners = np.full((len(queries), k), np.iinfo(np.int64).max)
    floor = np.full(len(queries), NONE) if floor is None else floor
    active, scored = np.arange(len(queries)), 0
    for visit in range(len(firsts)):
        block = visits[active, visit]
        going = bounds[active, block] >= np.maximum(best[active, -1], floor[active])
        active, block = active[going], block[going]
        if not len(active):
            break
        scored += len(active)
        for one in np.unique(block):
            who = active[block == one]
            inside = slice(firsts[one], firsts[one] + BLOCK)
            scores = (queries[who] @ vectors[inside].T).astype(np.int64)
            scores = np.concatenate([best[who], scores], axis=1)
            names = np.concatenate([owners[who], np.broadcast_to(ids[inside], (len(who), len(ids[inside])))], axis=1)
            order = np.lexsort((names, ~scores), axis=1)[:, :k]
            best[who], owners[who] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
    return owners, best, scored


def _searched(k: int):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[int, np.ndarray] = {}  # by chunk of queries: k-th best scores in the chunks searched so far
        for batch in batches:
            for pair in range(len(batch)):
                row = {name: batch[name][pair].as_py() for name in batch.schema.names}
                common = max(row["width"], row["q_width"])
                query_ids, queries = _unpacked(row["q_ids"], row["q_vectors"], row["q_width"], common)
                ids, vectors = _unpacked(row["ids"], row["vectors"], row["width"], common)
                chunk = hash((row["q_ids"], row["q_vectors"]))
                floor = floors.get(chunk, np.full(len(queries), NONE))
                names, scores, _ = best_in_chunk(queries, ids, vectors, k, floor)
                if len(floors) >= KNOWN_FLOORS:
                    floors.clear()
                floors[chunk] = np.maximum(floor, scores[:, -1])
                real = scores != NONE
                found = real.sum(axis=1)
                prints = (queries.astype(np.uint64) * powers(common)[0][:common]).sum(axis=1, dtype=np.uint64).view(np.int64)
                yield pa.record_batch({"query_id": np.repeat(query_ids, found), "print": np.repeat(prints, found),
                                       "own": np.repeat((queries * queries).sum(axis=1), found), "id": names[real], "score": scores[real]})

    return searched


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id: str = "vec_id", vector: str = "embedding",
            scale: int = 256) -> DataFrame:
    """The `k` rows with the highest inner product for every row that `is_query` marks.

    Components count as floor(`scale` * x). Returns `query_id`, `rank` from 1, the other row's id
    and `score`; ties go to the smaller id. Rows without an id and vectors that are null or hold
    null, infinite or undefined components take no part. A shorter vector counts as ending in
    zeros. Only the query's own row is left out: other rows with its id or its vector count, each
    as often as it occurs. Rows with one id and different vectors are queries of their own; equal
    query rows are searched once. Ids are whole numbers and scores must fit into 64 bits. Queries
    meet all rows in chunks, not row by row.
    """
    value = F.col(f"`{vector}`")
    whole = value.isNotNull() & F.forall(value, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    scaled = F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col(f"`{id}`").isNotNull() & whole)
    chosen = lambda table: table.select(F.col(f"`{id}`").cast("long").alias("id"), scaled.alias("vector"))
    chunks = chosen(rows).repartitionByRange("id").sortWithinPartitions("id").mapInArrow(_packed(CHUNK), CHUNKS)
    queries = chosen(rows.where(is_query)).distinct().mapInArrow(_packed(CHUNK // 8), CHUNKS)
    queries = queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns])
    found = chunks.crossJoin(queries).mapInArrow(_searched(k + 1), "query_id long, print long, own long, id long, score long")

    # The query's own row is one of those with its id and the score of its vector with itself.
    query = Window.partitionBy("query_id", "print")
    ranked = found.withColumn("place", F.row_number().over(query.orderBy(F.desc("score"), "id"))).where(F.col("place") <= k + 1)
    itself = F.when((F.col("id") == F.col("query_id")) & (F.col("score") == F.col("own")), F.col("place"))
    others = ranked.withColumn("itself", F.coalesce(F.min(itself).over(query), F.lit(k + 1))).where("place <> itself")
    rank = F.col("place") - F.when(F.col("place") > F.col("itself"), 1).otherwise(0)
    return others.select("query_id", rank.alias("rank"), F.col("id").alias(id), "score")
