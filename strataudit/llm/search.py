"""Ranked lexical search: the best documents for each query text, exactly.

Documents are indexed in blocks. A block holds, for every term of the queries, the list of its
documents with the term's impact on their scores. The terms of a query are paired, rare ones
first, and each pair's intersection list is made once per block for all queries. It tells the
greatest impact the two terms have together, which is often far less than the sum of their own
greatest impacts. The sums of these joint bounds decide which lists of a block have to be walked
for a query, which documents are worth completing, and which blocks can't matter at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strataudit.llm.hashing import ALPHANUMERIC, distinct, hashed_words, text_slices, text_words
from strataudit.session import materialize

#: Query texts are searched in slices of about so many bytes, so that what each task is given stays small.
SLICE_BYTES = 4_000_000
_DOC = np.uint64(0xFFFFFFFF)


def _indexed(terms: np.ndarray):
    """Index documents by the given terms (ascending hashes); one block per Arrow batch."""
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sizes, found = np.zeros(len(batch), np.int64), [np.zeros(0, np.uint64)]
            for row, data, offsets in text_slices(batch["text"]):
                words, begins = hashed_words(data, offsets, ALPHANUMERIC)
                lengths = np.diff(begins)
                sizes[row : row + len(lengths)] = lengths
                at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                known = terms[at] == words
                docs = np.repeat(np.arange(row, row + len(lengths)), lengths)[known]
                found.append(at[known].astype(np.uint64) << np.uint64(32) | docs.astype(np.uint64))
            postings, counts = distinct(np.concatenate(found))
            held, holders = distinct(postings >> np.uint64(32))
            yield pa.record_batch(
                [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["id"]), pa.array([sizes.tobytes()]),
                 pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())]),
                 pa.array([held.astype(np.int32)], pa.list_(pa.int32())), pa.array([holders.astype(np.int64)], pa.list_(pa.int64())),
                 pa.array([(postings & _DOC).astype(np.uint32).tobytes()]), pa.array([counts.astype(np.uint32).tobytes()])],
                names=["ids", "sizes", "n_docs", "n_words", "terms", "holders", "docs", "counts"])

    return indexed


class Block:
    """The documents of one block with the impact of every term on each of them."""

    def __init__(self, row: dict, weights: np.ndarray, n_docs: int, n_words: int):
        self.ids = row["ids"].values
        sizes = np.frombuffer(row["sizes"].as_buffer(), np.int64)
        docs = np.frombuffer(row["docs"].as_buffer(), np.uint32)
        counts = np.frombuffer(row["counts"].as_buffer(), np.uint32).astype(np.int64)
        held, holders = row["terms"].values.to_numpy(), row["holders"].values.to_numpy()
        length = 50 + 50 * sizes * n_docs // n_words
        impacts = np.repeat(weights[held], holders) * (1_000_000_000 * counts // (1000 * counts + 20 * length[docs]))
        ends = np.cumsum(holders)
        self.lists = {int(t): (docs[a:b], impacts[a:b]) for t, a, b in zip(held, ends - holders, ends)}
        self.greatest = {t: int(of.max()) for t, (_, of) in self.lists.items()}
        self.scores = np.zeros(len(sizes), np.int64)  # all zero between uses
        # Documents of equal scores rank by id.
        self.places = np.empty(len(sizes), np.int64)
        self.places[pc.sort_indices(self.ids, null_placement="at_start").to_numpy()] = np.arange(len(sizes))
        self._bounds: dict[tuple, int] = {}

    def bound(self, unit: tuple) -> int:
        """The most that the terms of a pair, or one term alone, add to the score of any document."""
        if unit not in self._bounds:
            best = max(self.greatest.get(t, 0) for t in unit)
            if len(unit) == 2 and all(t in self.lists for t in unit):
                (docs, of), (others, their) = (self.lists[t] for t in unit)
                self.scores[docs] = of
                joint = self.scores[others]  # the intersection list: where both terms stand
                best = max(best, int((joint + their)[joint > 0].max(initial=0)))
                self.scores[docs] = 0
            self._bounds[unit] = best
        return self._bounds[unit]

    def best(self, units: list[tuple], least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to k documents that score `least` or more, best first, and their scores."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        ordered = sorted(((self.bound(u), u) for u in units), reverse=True)
        rest = np.cumsum([b for b, _ in ordered][::-1])[::-1].tolist() + [0]  # what units from here on can add
        if rest[0] < least:
            return nothing
        # A document that has none of the first terms stays below `least`.
        needed = next(i for i, sum_ in enumerate(rest) if sum_ < least)
        scores, touched = self.scores, []
        for _, unit in ordered[:needed]:
            for t in unit:
                if t in self.lists:
                    docs, of = self.lists[t]
                    scores[docs] += of
                    touched.append(docs)
        if not touched:
            return nothing
        docs = np.flatnonzero(scores)
        for at in range(needed, len(ordered)):
            kept = scores[docs] + rest[at] >= least
            scores[docs[~kept]] = 0
            docs = docs[kept]
            for t in ordered[at][1]:
                if t in self.lists and len(docs):
                    held, of = self.lists[t]
                    found = np.minimum(np.searchsorted(held, docs), len(held) - 1)
                    scores[docs] += np.where(held[found] == docs, of[found], 0)
        reached = scores[docs]
        scores[docs] = 0
        docs, reached = docs[reached >= least], reached[reached >= least]
        if len(docs) > k:
            top = reached >= np.partition(reached, -k)[-k]
            docs, reached = docs[top], reached[top]
        order = np.lexsort((self.places[docs], -reached))[:k]
        return docs[order], reached[order]


def _searched(queries: list[list[tuple]], weights: np.ndarray, n_docs: int, n_words: int, least: list[int], k: int):
    """The best documents of each block for each query, leaving out what can't be among the k best of all."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: list[list[int]] = [[] for _ in queries]  # the k best scores of this task so far
        for batch in batches:
            for at in range(len(batch)):
                block = Block({name: batch[name][at] for name in batch.schema.names}, weights, n_docs, n_words)
                found = []
                for query, units in enumerate(queries):
                    known = reached[query]
                    docs, scores = block.best(units, max(least[query], known[-1] if len(known) == k else 1), k)
                    found.append((np.full(len(docs), query), docs, scores))
                    reached[query] = sorted([*known, *scores.tolist()], reverse=True)[:k]
                query, docs, scores = (np.concatenate(c) for c in zip(*found))
                yield pa.record_batch([pa.array(query), block.ids.take(pa.array(docs)), pa.array(scores)], names=["query", "id", "score"])

    return searched


def _paired(terms: list[int], weights: np.ndarray) -> list[tuple]:
    """A query's terms in pairs, the rarest ones first: they seldom meet in a document."""
    ordered = sorted(terms, key=lambda t: (-weights[t], t))
    return [tuple(ordered[at : at + 2]) for at in range(0, len(ordered), 2)]


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_first())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _slice_search(docs: DataFrame, asked: list, k: int) -> DataFrame:
    """The k best documents for each of a few query texts: key, id, score, rank."""
    spark, kind = docs.sparkSession, docs.schema["id"].dataType.simpleString()
    words, begins = text_words(pa.chunked_array([pa.array([r["text"] for r in asked], pa.string())]), ALPHANUMERIC)
    terms = distinct(words)[0]
    empty = spark.createDataFrame([], f"key long, id {kind}, score long, rank int")
    if not len(terms):
        return empty
    index = materialize(docs.mapInArrow(
        _indexed(terms), f"ids array<{kind}>, sizes binary, n_docs long, n_words long, terms array<int>, "
                         "holders array<long>, docs binary, counts binary"), "search-index")
    blocks, n_docs, n_words = index.agg(F.count(F.lit(1)), F.sum("n_docs"), F.sum("n_words")).first()
    if not n_words:
        return empty
    holders = np.zeros(len(terms), np.int64)
    counted = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms").agg(F.sum("t.holders"))
    for term, n in counted.collect():  # one row per term of the queries
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    queries = [_paired(np.unique(np.searchsorted(terms, words[a:b])).tolist(), weights) for a, b in zip(begins[:-1], begins[1:])]

    def search(part: DataFrame, least: list[int]) -> DataFrame:
        return part.mapInArrow(_searched(queries, weights, n_docs, n_words, least, k), f"query long, id {kind}, score long")

    # A few blocks are searched first. The k best scores found there are reached by k documents, so
    # all other blocks start with them as bounds, and few of their documents leave a task.
    first = F.pmod(F.xxhash64("sizes"), F.lit(math.isqrt(blocks))) == 0
    seeds = materialize(_best(search(index.where(first), [1] * len(queries)), k).select("query", "id", "score"), "search-seeds")
    least = [1] * len(queries)
    for query, score in seeds.groupBy("query").agg(F.min("score"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k).drop("n").collect():
        least[query] = score
    found = _best(seeds.unionByName(search(index.where(~first), least)), k)
    keys = spark.createDataFrame([(n, r["key"]) for n, r in enumerate(asked)], "query long, key long")
    return found.join(F.broadcast(keys), "query").select("key", "id", "score", "rank")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50, id: str = "doc_id", text: str = "text",
                  query_id: str = "item_id", query_text: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The k best documents for each row of `queries`: query id, rank, document id, score.

    Terms are runs of letters, digits and characters outside ASCII, without regard to the case of
    A-Z; they are told apart by 64-bit hashes. A term counts once per query. Its weight falls with the number of documents that hold it
    and its impact grows with its occurrences in a document, less so in long ones; scores are
    whole numbers. Only documents with a score above 0 rank, and equal scores rank by ascending
    id, null first. Repeated documents rank one by one, repeated queries each get their
    ranking. Null and empty texts match nothing. All documents and whole texts are searched.
    """
    asked = queries.select(F.col(f"`{query_id}`").alias("query_id"), F.col(f"`{query_text}`").alias("text")).where(F.octet_length("text") > 0)
    texts = materialize(asked.select("text").distinct().withColumn("key", F.monotonically_increasing_id()), "queries")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slices = math.ceil(size / slice_bytes)
    documents = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    found = [_slice_search(documents, texts.where(F.pmod(F.xxhash64("key"), F.lit(slices)) == n).collect(), k) for n in range(slices)]
    if len(found) > 1:  # each slice is a search of its own; keep only its ranking
        found = [materialize(f, "ranking") for f in found]
    if not found:
        return asked.limit(0).crossJoin(documents.limit(0)).select(
            F.col("query_id").alias(query_id), F.lit(0).alias("rank"), F.col("id").alias(id), F.lit(0).cast("long").alias("score"))
    ranking = found[0]
    for more in found[1:]:
        ranking = ranking.unionByName(more)
    matched = asked.join(texts, "text").join(ranking, "key")
    return matched.select(F.col("query_id").alias(query_id), "rank", F.col("id").alias(id), "score")
