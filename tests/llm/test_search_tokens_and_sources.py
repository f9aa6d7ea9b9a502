"""Ranked search, token files and source divergence against plain-Python definitions."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strataudit.llm import divergence, jobs, search, token_files
from strataudit.llm.prefix_code import PrefixCode, code_lengths

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark, folder, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select(*columns).collect()]


def ranking(docs, items, k):
    """Rows (item, rank, id, score), all documents scored for every item."""
    words = [(d, Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER)))) for d, t in docs]
    n_docs, n_words = sum(bool(w) for _, w in words), sum(w.total() for _, w in words)
    held = Counter(t for _, w in words for t in w)
    rows = Counter()
    for item, text in items:
        terms = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in terms}
        scored = []
        for d, w in words:
            if w:
                m = 50 + 50 * w.total() * n_docs // n_words
                score = sum(weights[t] * (1_000_000_000 * w[t] // (1000 * w[t] + 20 * m)) for t in terms if t in w)
                if score > 0:
                    scored.append((-score, d is not None, d or 0))
        rows.update((item, rank, d if named else None, -score) for rank, (score, named, d) in enumerate(sorted(scored)[:k], 1))
    return rows


@pytest.fixture(scope="module")
def queries(spark, corpus, folder_of):
    if corpus.endswith(("sf0.01", "odd")):
        return spark.read.parquet(f"{corpus}/benchmark.parquet")
    items = [(1, None), (2, ""), (3, "Word word menu"), (4, "a b c d own line"), (4, "menu line 3 of its own"), (None, "one"), (7, "unheard"), (8, "one")]
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("slice_bytes", [search.SLICE_BYTES, 60])
def test_ranked_search(spark, corpus, queries, slice_bytes):
    if slice_bytes == 60:
        queries = queries.limit(4)
    found = search.ranked_search(spark.read.parquet(f"{corpus}/documents.parquet"), queries, k=50, slice_bytes=slice_bytes)
    expected = ranking(documents(spark, corpus, "doc_id", "text"), [tuple(q) for q in queries.collect()], 50)
    assert Counter(tuple(r) for r in found.collect()) == expected


def test_search_skips_documents_that_cannot_rank(spark):
    """Pair bounds are no less than any score, and less than the sum of single bounds."""
    words = [["alpha", "beta", "common"][n % 3] + " common" * (n % 5) for n in range(3000)]
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string").repartition(30)
    found = search.ranked_search(docs, spark.createDataFrame([(1, "alpha beta common")], "item_id long, text string"), k=7)
    assert Counter(tuple(r) for r in found.collect()) == ranking(list(enumerate(words)), [(1, "alpha beta common")], 7)


def test_token_files(spark, corpus, tmp_path):
    tokenizer, expected, start = Tokenizer.from_file(TOKENIZER), Counter(), 0
    docs = documents(spark, corpus, "doc_id", "text")
    found = jobs.token_positions(spark, corpus, TOKENIZER, str(tmp_path / "tokens")).collect()
    encoded = defaultdict(list)
    for d, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        encoded[d].append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter((d, *e) for d, all_ in encoded.items() for e in all_)
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == start
        start += r.n_tokens
    ids = [r.doc_id for r in sorted(found, key=lambda r: r.start)]
    assert ids == sorted(ids, key=lambda d: (d is not None, d or 0))


def test_pieces_have_the_tokens_of_whole_texts():
    """Texts made up of what token patterns treat in different ways."""
    encoder = token_files.TextEncoder(open(TOKENIZER, encoding="utf-8").read())
    assert encoder.cuts
    parts = [" ", "  ", "\n", "\r\n", "\t", " ", "　", " ", "it's", "I'LL", "word", "Ünder", "ж", "漢字", "12", "3.5", "...", "?!", ".", ",", "'", "<|endoftext|>", "\x00", "\x85", "😀", "é"]
    random = np.random.default_rng(3)
    texts = ["".join(random.choice(parts, random.integers(0, 30))) for _ in range(3000)]
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    ids, begins = encoder.tokens(np.frombuffer("".join(texts).encode(), np.uint8), offsets)
    plain = Tokenizer.from_file(TOKENIZER)
    for text, a, b in zip(texts, begins[:-1], begins[1:]):
        assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("counts", [[], [0, 5], [1, 1, 1], [2**n for n in range(30)], list(range(1000))])
def test_prefix_code(counts):
    counts = np.array(counts, np.int64)
    lengths = code_lengths(counts, longest=12)
    assert lengths.max(initial=0) <= 12 and (lengths > 0).tolist() == (counts > 0).tolist()
    numbers = np.random.default_rng(5).permutation(np.repeat(np.arange(len(counts)), np.minimum(counts, 50)))
    code = PrefixCode(lengths)
    data, checkpoints = code.encode(numbers)
    assert code.decode(data, checkpoints, len(numbers)).tolist() == numbers.tolist()
    assert len(data) == (int(lengths[numbers].astype(int).sum()) + 7) // 8


def differences(docs, min_docs, top):
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    rows = set()
    for lang, in_docs in held.items():
        kept = [t for t, n in in_docs.items() if n >= min_docs]
        mine = {s: times for (own, s), times in groups.items() if own == lang}
        total = sum(mine.values(), Counter())

        def share(times):
            words = sum(times[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (times[t] + 5) // words for t in kept}

        shares, whole = {s: share(times) for s, times in mine.items()}, share(total)
        for s, p in shares.items():
            pairs = sorted((-sum(abs(p[t] - q[t]) for t in kept), o.encode(), o) for o, q in shares.items() if o != s)
            terms = sorted((whole[t] - p[t], t.encode(), t) for t in kept if mine[s][t] and p[t] > whole[t])[:top]
            for part, values in (("pair", pairs), ("term", terms)):
                rows.update((lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(values, 1))
    return rows


@pytest.mark.parametrize("min_docs", [30, 2])
def test_source_divergence(spark, corpus, min_docs, monkeypatch):
    if min_docs == 2:
        monkeypatch.setattr(divergence, "MOST_PAIRS", 50)
    found = divergence.source_divergence(spark.read.parquet(f"{corpus}/documents.parquet"), min_docs=min_docs, top_terms=50)
    found = [tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect()]
    expected = differences(documents(spark, corpus, "lang", "source", "text"), min_docs, 50)
    assert len(found) == len(expected) and set(found) == expected
