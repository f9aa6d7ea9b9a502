"""Texts as token ids in compact files, and back.

The files are a folder of two tables. `code` holds the length of every id's code word, made from
the counts of the whole corpus. `blocks` holds the documents in ascending order of their ids: each
row is a block of whole documents that is decoded on its own, with the documents' ids and sizes,
the encoded token ids and the bit offsets of every 256th one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataudit.llm.prefix_code import PrefixCode, code_lengths
from strataudit.session import materialize

BLOCK_TOKENS = 1 << 19
#: Texts are tokenized in slices of about so many bytes.
SLICE_BYTES = 4 << 20
#: How many pieces of text a Python worker remembers with their tokens, about 200 bytes each.
MOST_PIECES = 1_000_000
_CLOSING = np.isin(np.arange(256), list(b".,;:!?"))


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that a byte-level tokenizer gives the pieces the same tokens.

    Its pattern always ends a token between a visible character and a space or line end after it,
    between a letter and a closing mark, and after a line end that stands alone.
    """
    visible = (data > 0x20) & (data < 0x7F)
    solid = visible.copy()  # the last byte of a character that isn't white space
    solid[1:] |= (data[1:] >= 0x80) & (data[1:] < 0xC0) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets] = True
    starts[1:-1] |= solid[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A)) | letter[:-1] & _CLOSING[data[1:]]
    starts[2:-1] |= solid[:-2] & (data[1:-1] == 0x0A) & visible[2:]
    return np.flatnonzero(starts)


class TextEncoder:
    """A tokenizer of the tokenizers library that remembers the tokens of the pieces it has seen."""

    def __init__(self, config: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(config)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        told = json.loads(config)
        before = told["pre_tokenizer"] or {}
        self.cuts = (told["normalizer"] is None and before.get("type") == "ByteLevel" and before.get("use_regex", True)
                     and not before["add_prefix_space"] and not any(set(" \n.,;:!?") & set(t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
                                                                    for t in told["added_tokens"]))
        self.known: dict[bytes, bytes] = {}

    def tokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and for each text where its tokens begin."""
        starts = _piece_starts(data, offsets) if self.cuts else np.unique(offsets)
        if len(starts) < 2:
            return np.zeros(0, self.kind), np.zeros(len(offsets), np.int64)
        held = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)])
        pieces = held.dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > MOST_PIECES:
            self.known.clear()
        new = [p for p in distinct if p not in self.known]
        encoded = self.tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in new], add_special_tokens=False)
        self.known.update(zip(new, [np.array(e.ids, self.kind).tobytes() for e in encoded]))
        ids = [self.known[p] for p in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.kind.itemsize
        first, place = np.cumsum(sizes) - sizes, pieces.indices.to_numpy()
        ends = np.cumsum(sizes[place])
        # Every piece's tokens, looked up one after the other.
        at = np.arange(ends[-1]) + np.repeat(first[place] - ends + sizes[place], sizes[place])
        return np.frombuffer(b"".join(ids), self.kind)[at], np.r_[0, ends][np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def _encoder(config: str) -> TextEncoder:
    return TextEncoder(config)


def _flat(column: pa.Array, kind: np.dtype | type) -> tuple[np.ndarray, np.ndarray]:
    """All values that a column of texts or binaries holds, and for each row where its values begin."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data.view(kind), (ends - ends[0]) // np.dtype(kind).itemsize


def _slices(begins: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Whole rows, as many as hold up to `most` values together, or a single longer one."""
    row = 0
    while row < len(begins) - 1:
        last = max(row + 1, int(np.searchsorted(begins, begins[row] + most, "right")) - 1)
        yield row, last
        row = last


def _tokenized(config, end: int):
    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(config.value)
        for batch in filter(len, batches):
            data, texts = _flat(batch["text"], np.uint8)
            for row, last in _slices(texts, SLICE_BYTES):
                ids, begins = encoder.tokens(data[texts[row] : texts[last]], texts[row : last + 1] - texts[row])
                closed = np.insert(ids, begins[1:], end)
                begins = (begins + np.arange(len(begins))) * encoder.kind.itemsize
                tokens = pa.Array.from_buffers(pa.large_binary(), last - row, [None, pa.py_buffer(begins), pa.py_buffer(closed)])
                yield pa.record_batch([batch["id"].slice(row, last - row), tokens.cast(pa.binary())], names=["id", "tokens"])

    return tokenized


def _counted(kind: np.dtype, size: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in filter(len, batches):
            counts += np.bincount(_flat(batch["tokens"], kind)[0], minlength=size)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["token", "n"])

    return counted


def _blocks(lengths: np.ndarray, kind: np.dtype):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, before = PrefixCode(lengths), TaskContext.get().partitionId(), 0
        for batch in filter(len, batches):
            tokens, begins = _flat(batch["tokens"], kind)
            for row, last in _slices(begins, BLOCK_TOKENS):
                data, checkpoints = code.encode(tokens[begins[row] : begins[last]])
                ends = pa.array([0, last - row], pa.int32())
                yield pa.record_batch(
                    [pa.array([part]), pa.array([before]), pa.ListArray.from_arrays(ends, batch["id"].slice(row, last - row)),
                     pa.ListArray.from_arrays(ends, pa.array(np.diff(begins[row : last + 1]))),
                     pa.array([checkpoints.tobytes()]), pa.array([data])],
                    names=["part", "before", "ids", "sizes", "checkpoints", "data"])
                before += int(begins[last] - begins[row])

    return blocks


def _decoded(lengths: np.ndarray):
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = PrefixCode(lengths)
        for batch in batches:
            for at in range(len(batch)):
                block = {name: batch[name][at] for name in batch.schema.names}
                ends = np.r_[0, np.cumsum(block["sizes"].values.to_numpy())]
                tokens = code.decode(block["data"].as_py(), np.frombuffer(block["checkpoints"].as_buffer(), np.int64), int(ends[-1]))
                held = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends * 4), pa.py_buffer(tokens.astype("<u4"))])
                yield pa.record_batch([block["ids"].values, pa.array(ends[:-1] + block["start"].as_py()), pa.array(np.diff(ends)), held.cast(pa.binary())],
                                      names=["id", "start", "n_tokens", "tokens"])

    return decoded


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end: int, id: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of every whole text to the new folder `folder`.

    `tokenizer` is the path of a file of the tokenizers library, which the driver reads. Every
    text is closed by the id `end`; null and empty texts hold nothing else. Documents are in
    ascending order of their ids, null first, and repeated ones follow each other.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        config = file.read()
    encoder = TextEncoder(config)
    size = max(encoder.tokenizer.get_vocab_size(), end + 1)
    texts = docs.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    kind = docs.schema[id].dataType.simpleString()
    tokens = texts.mapInArrow(_tokenized(spark.sparkContext.broadcast(config), end), f"id {kind}, tokens binary")
    # Row numbers part the rows of a frequent id, so that no task gets all of them.
    tokens = materialize(tokens.withColumn("row", F.monotonically_increasing_id()), "tokens", compression="zstd")
    counts = np.zeros(size, np.int64)
    for token, n in tokens.select("tokens").mapInArrow(_counted(encoder.kind, size), "token long, n long").groupBy("token").agg(F.sum("n")).collect():
        counts[token] = n
    lengths = code_lengths(counts, longest=max(18, size.bit_length() + 1))
    code = spark.createDataFrame([(t, int(n)) for t, n in enumerate(lengths) if n], "token int, length int")
    code.coalesce(1).write.parquet(f"{folder}/code")
    ordered = tokens.repartitionByRange("id", "row").sortWithinPartitions("id", "row").select("id", "tokens")
    ordered.mapInArrow(_blocks(lengths, encoder.kind), f"part long, before long, ids array<{kind}>, sizes array<long>, checkpoints binary, data binary"
                       ).write.parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str, id: str = "doc_id") -> DataFrame:
    """The documents that `write_tokens` wrote: id, start, n_tokens, tokens.

    `start` counts the tokens of all documents before. `tokens` holds the ids as little-endian
    unsigned 32-bit numbers.
    """
    code = spark.read.parquet(f"{folder}/code").collect()
    lengths = np.zeros(max((r.token for r in code), default=0) + 1, np.uint8)
    for token, length in code:
        lengths[token] = length
    blocks = spark.read.parquet(f"{folder}/blocks")
    sums = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda n, size: n + size)).alias("n")).orderBy("part").collect()
    starts = np.cumsum([0, *(r.n for r in sums)]).tolist()
    parts = spark.createDataFrame([(r.part, start) for r, start in zip(sums, starts)], "part long, first long")  # one row per file
    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    placed = blocks.join(F.broadcast(parts), "part").select("ids", "sizes", "checkpoints", "data", (F.col("first") + F.col("before")).alias("start"))
    return placed.mapInArrow(_decoded(lengths), f"id {kind}, start long, n_tokens long, tokens binary").withColumnRenamed("id", id)
