"""Language-model scores from a weighted backoff automaton over word pairs.

States are words, arcs are word pairs seen in training, and a failure arc leads from each state to
the single words. Counts are kept in buckets of hashes. Each block of documents asks every bucket
for the training counts of its own words and pairs, so a task holds only the part of the automaton
that its texts can reach, and one pass from left to right adds up the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataudit.llm.hashing import SPACED, by_range, distinct, hashed_words, mixed, ranges, runs, text_slices

BLOCK_BYTES = 32_000_000
#: Tokens scored at once within a block.
PART_TOKENS = 500_000
BEGIN, END = np.uint64(1), np.uint64(2)
_STEP = np.uint64(0x9E3779B97F4A7C15)

COUNTS = "words binary, word_counts binary, pairs binary, pair_counts binary"


class Tokens:
    """The tokens of a block of texts, each text closed by an end token."""

    def __init__(self, words: np.ndarray, begins: np.ndarray):
        self.words, self.begins = words, begins

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Tokens:
        words, lengths = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for _, data, offsets in text_slices(texts):
            hashed, begins = hashed_words(data, offsets, SPACED)
            words.append(np.insert(hashed, begins[1:], END))
            lengths.append(np.diff(begins) + 1)
        return cls(np.concatenate(words), np.cumsum(np.concatenate(lengths)))

    def pairs(self) -> np.ndarray:
        """Each token with the one before it, or with the beginning of its text."""
        pairs = np.empty_like(self.words)
        pairs[1:] = self.words[:-1]
        pairs[self.begins[:-1]] = BEGIN
        pairs *= _STEP
        pairs += self.words
        for at in range(0, len(pairs), PART_TOKENS):
            pairs[at : at + PART_TOKENS] = mixed(pairs[at : at + PART_TOKENS])
        return pairs

    def parts(self) -> Iterator[Tokens]:
        """The same texts, a few at a time."""
        row = 0
        while row < len(self.begins) - 1:
            last = max(row + 1, int(np.searchsorted(self.begins, self.begins[row] + PART_TOKENS, "right")) - 1)
            yield Tokens(self.words[self.begins[row] : self.begins[last]], self.begins[row : last + 1] - self.begins[row])
            row = last

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.begins[:-1])


def _learned(values: np.ndarray, aside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values and how often each occurs outside the texts set aside; sorts `values`."""
    unseen, times = distinct(values[aside])
    values.sort()
    known, counts = runs(values)
    counts[np.searchsorted(known, unseen)] -= times
    return known, counts.astype(np.uint32)


def _asked(buckets: int):
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block's distinct words and pairs with its training counts, one row per bucket that has any."""
        texts, aside = [], []
        for batch in batches:  # texts are let go as soon as their words are hashed
            texts.append(Tokens.of(batch["text"]))
            aside.append(np.repeat(batch["held_out"].to_numpy(zero_copy_only=False), np.diff(texts[-1].begins)))
            block = batch["block"][0].as_py()
            del batch
        aside = np.concatenate(aside)
        words = _learned(np.concatenate([t.words for t in texts]), aside)
        pairs = _learned(np.concatenate([texts.pop(0).pairs() for _ in range(len(texts))]), aside)
        held, columns = by_range(buckets, words, pairs)
        del pairs, words, aside
        messages = pa.record_batch([pa.array(held), pa.array(np.full(len(held), block)), *columns],
                                   names=["bucket", "block", "words", "word_counts", "pairs", "pair_counts"])
        step = 1 + len(held) // 16
        yield from (messages.slice(at, step) for at in range(0, len(held), step))

    return asked


def _summed(hashes: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
    """For each array of ascending hashes, what each of them counts over all arrays.

    The arrays are gone through in eight ranges of hashes, so that only small parts are sorted together.
    """
    longest = max(hashes, key=len)
    edges = longest[:: len(longest) // 8 + 1][1:]
    cuts = [np.r_[0, np.searchsorted(h, edges), len(h)] for h in hashes]
    sums = [np.zeros(len(h), np.int64) for h in hashes]
    for n in range(len(edges) + 1):
        places = [slice(cut[n], cut[n + 1]) for cut in cuts]
        flat = np.concatenate([h[place] for h, place in zip(hashes, places)])
        if len(flat):
            order = np.argsort(flat)
            known, times = runs(flat[order])
            ordered = np.concatenate([c[place] for c, place in zip(counts, places)])[order]
            totals = np.add.reduceat(ordered, np.cumsum(times) - times, dtype=np.int64)
            for own, h, place in zip(sums, hashes, places):
                own[place] = totals[np.searchsorted(known, h[place])]
    return sums


def _answered(bucket: pa.Table) -> pa.Table:
    """Training counts over all blocks, in the order in which each block asked."""
    answers = []
    for kind in ("word", "pair"):
        hashes = [np.frombuffer(b.as_buffer(), np.uint64) for b in bucket[f"{kind}s"]]
        counts = [np.frombuffer(b.as_buffer(), np.uint32) for b in bucket[f"{kind}_counts"]]
        answers.append(pa.array([own.astype(np.uint32 if own.max(initial=0) < 2**32 else np.int64).tobytes()
                                 for own in _summed(hashes, counts)], pa.binary()))
    return pa.table([bucket["block"], bucket["bucket"], *answers], names=["block", "bucket", "word_totals", "pair_totals"])


def _totals(answers: pa.Table, column: str, asked: np.ndarray, buckets: int) -> np.ndarray:
    """The answers of all buckets for a block's distinct hashes, as one array of counts."""
    within, held = ranges(asked, buckets), answers["bucket"].to_numpy()
    order = np.argsort(held)
    sizes = np.searchsorted(within, held[order], "right") - np.searchsorted(within, held[order])
    parts = (answers[column][int(at)].as_buffer() for at in order)
    return np.concatenate([np.frombuffer(b, np.uint32 if len(b) == 4 * n else np.int64) for b, n in zip(parts, sizes)])


def _looked_up(totals: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The total of each value. Values are searched in ascending order, which keeps to the processor's cache."""
    order = np.argsort(values)
    found = np.empty(len(values))
    found[order] = totals[np.searchsorted(known, values[order])]
    return found


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct tokens of each batch of texts and how often they occur."""
    for batch in batches:
        if len(batch):
            known, counts = distinct(Tokens.of(batch["text"]).words)
            yield pa.record_batch([pa.array(known.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _scored(backoff: float, buckets: int, vocabulary: int, trained: int):
    def scored(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = Tokens.of(block["text"])
        words, pairs = distinct(tokens.words)[0], tokens.pairs()
        pairs.sort()
        pairs = runs(pairs)[0]
        word_totals, pair_totals = _totals(answers, "word_totals", words, buckets), _totals(answers, "pair_totals", pairs, buckets)
        begun = float(word_totals[np.searchsorted(words, END)])  # texts begin as often as they end
        columns = []
        for part in tokens.parts():
            seen = _looked_up(word_totals, words, part.words)
            arcs = _looked_up(pair_totals, pairs, part.pairs())
            single = (seen + 1) / (trained + vocabulary + 1)
            state = np.r_[0.0, seen[:-1]]  # a state has been left as often as its word was seen
            state[part.begins[:-1]] = begun
            failure = np.log10(backoff / (state + backoff)) + np.log10(single)
            weights = np.where(arcs > 0, np.log10((arcs + backoff * single) / (state + backoff)), failure)
            columns.append((np.diff(part.begins), part.per_text((seen > 0).astype(np.int64)), part.per_text(np.log10(single)), part.per_text(weights)))
        n_tokens, n_known, base_score, score = map(np.concatenate, zip(*columns))
        return pa.table({"id": block["id"], "held_out": block["held_out"], "n_tokens": n_tokens, "n_known": n_known,
                         "train_tokens": np.full(len(block), trained, np.int64), "base_score": base_score, "score": score})

    return scored


def language_model_scores(docs: DataFrame, held_out: Column, id: str = "doc_id", text: str = "text",
                          backoff: float = 4.0, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text with a model of the texts that aren't `held_out`.

    Tokens are words between white space, without regard to the case of A-Z, and one end per text,
    so null and empty texts have one token. Returns the id, `held_out`, `n_tokens`, `n_known`
    (tokens seen in training), `train_tokens`, `base_score` (log10 probability by single words,
    add-one smoothed) and `score` (by the automaton). A state seen n times gives its arcs
    n / (n + `backoff`) of the weight. Repeated rows count as often as they occur.
    """
    texts = docs.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), held_out.alias("held_out"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / block_bytes))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    counted = texts.where(~F.col("held_out")).select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary, trained = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    asked = texts.groupBy("block").applyInArrow(_asked(blocks), f"bucket long, block long, {COUNTS}")
    answered = asked.groupBy("bucket").applyInArrow(
        _answered, "block long, bucket long, word_totals binary, pair_totals binary")
    kind = docs.schema[id].dataType.simpleString()
    schema = f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scores = texts.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(_scored(backoff, blocks, vocabulary, trained), schema)
    return scores.withColumnRenamed("id", id)
