"""The jobs that hash words and bytes in Arrow batches, against plain-Python definitions."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from strataudit.llm import hashing, jobs, near_copies, nearest, repeats

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))


def rows(table, *columns):
    return Counter(tuple(r) for r in table.select(*columns).collect())


@pytest.fixture(scope="module")
def with_benchmark(spark, corpus, texts, folder_of, tmp_path_factory):
    """The corpus beside a benchmark that holds passages of it."""
    if corpus.endswith(("sf0.01", "odd")):
        return corpus
    items = [(1, None), (2, ""), (3, "Word word"), (4, "a b c d"), (4, "menu line 3 of its own"), (5, "word " * 20), (None, "one")]
    return folder_of(documents=spark.read.parquet(f"{corpus}/documents.parquet"),
                     benchmark=spark.createDataFrame(items, "item_id long, text string"))


def test_benchmark_overlap(spark, with_benchmark, texts):
    windows = defaultdict(set)
    for item, text in spark.read.parquet(f"{with_benchmark}/benchmark.parquet").select("item_id", "text").collect():
        words = plain(text or "")
        for at in range(max(len(words) - 13, 0) + 1 if words else 0):
            windows[tuple(words[at : at + 13])].update([] if item is None else [str(item)])
    lengths = {len(w) for w in windows}
    expected = Counter()
    for doc, text, _ in texts:
        words, hit, items = plain(text), set(), set()
        for n in lengths:
            for at in range(len(words) - n + 1):
                if (found := windows.get(tuple(words[at : at + n]))) is not None:
                    hit.update(range(at, at + n))
                    items |= found
        joined = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[doc, len(words), len(hit), len(items), joined, bool(hit) and 20 * len(hit) >= len(words)] += 1
    found = jobs.benchmark_overlap(spark, with_benchmark)
    assert rows(found, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_benchmark_in_slices(spark, with_benchmark, monkeypatch):
    whole = rows(jobs.benchmark_overlap(spark, with_benchmark), "*")
    monkeypatch.setattr(jobs.contamination, "SLICE_BYTES", 6_000 if len(whole) > 100 else 40)
    assert rows(jobs.benchmark_overlap(spark, with_benchmark), "*") == whole


def shingles(text):
    words = spaced(text)
    return {tuple(words[at : at + 5]) for at in range(max(len(words) - 5, 0) + 1)} if words else set()


def groups(sets, percent):
    """Least reachable id of each id, from all pairs that share a shingle."""
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    holders = defaultdict(list)
    for d, own in sets.items():
        for s in own:
            holders[s].append(d)
    for a, b in {(h[0] if i == 0 else h[i], x) for h in holders.values() for i in range(len(h)) for x in h[i + 1 :]}:
        common = len(sets[a] & sets[b])
        if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {d: root(d) for d in sets}


@pytest.mark.parametrize("weight, bucket", [(near_copies.GROUP_WEIGHT, near_copies.LARGE_BUCKET), (4_000, 3)])
def test_near_copies(spark, corpus, texts, weight, bucket, monkeypatch):
    monkeypatch.setattr(near_copies, "GROUP_WEIGHT", weight)  # small groups split clusters into parts
    monkeypatch.setattr(near_copies, "LARGE_BUCKET", bucket)
    if len({d for d, _, _ in texts}) < len(set(texts)):
        pytest.skip("ids name different texts")
    sets = {d: shingles(t) for d, t, _ in texts}
    root = groups({d: s for d, s in sets.items() if d is not None}, 85) | {None: None}
    expected = Counter((d, len(sets[d]), root[d], root[d] == d) for d, _, _ in texts)
    assert rows(jobs.near_copies(spark, corpus), "doc_id", "n_shingles", "component_id", "kept") == expected


def test_only_similar_sets_of_a_bucket_become_candidates():
    rng = np.random.default_rng(5)
    shared = rng.integers(0, 2**63, 300, dtype=np.uint64)
    own = lambda n: rng.integers(0, 2**63, n, dtype=np.uint64)
    # A bucket of 60 sets that are half alike; the last three are copies of the third but for a few shingles.
    sets = [np.r_[shared, own(150)] for _ in range(57)]
    sets += [np.r_[sets[2][:-4], own(4)] for _ in range(3)]
    signatures = [near_copies.packed(near_copies.minima(s)).tobytes() for s in sets]
    group = pa.table({"first": np.arange(60), "band": np.zeros(60, np.int32), "key": np.zeros(60, np.int64), "signature": signatures})
    links = near_copies._candidates(near_copies.least_estimate(85))(group).to_pylist()
    found = groups_of_links(60, [(r["a"], r["b"]) for r in links])
    assert len({found[i] for i in (2, 57, 58, 59)}) == 1 and len(set(found)) > 50


def groups_of_links(count, links):
    label = list(range(count))
    for a, b in links:
        label = [label[a] if x == label[b] else x for x in label]
    return label


@pytest.mark.parametrize("percent, rows", [(80, 5), (85, 6)])
def test_bands_follow_from_the_similarity(percent, rows):
    assert near_copies.band_rows(percent) == rows
    assert (1 - (percent / 100) ** rows) ** (near_copies.MINIMA // rows) <= near_copies.MISSED


def repeated(texts, size):
    """For each text, which bytes lie in a string of `size` bytes that starts twice anywhere."""
    data = [t.encode() for t in texts]
    starts = Counter(d[at : at + size] for d in data for at in range(len(d) - size + 1))
    for d in data:
        gone = bytearray(len(d))
        for at in range(len(d) - size + 1):
            if starts[d[at : at + size]] > 1:
                gone[at : at + size] = b"\1" * size
        yield d, bytes(gone)


def test_repeated_passages(spark, corpus, texts):
    expected = Counter()
    for (doc, _, _), (data, gone) in zip(texts, repeated([t for _, t, _ in texts], 200)):
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[doc, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()] += 1
    assert rows(jobs.repeated_passages(spark, corpus), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


@pytest.mark.parametrize("block_bytes", [300, 10**6])
def test_first_copies_of_passages_stay(spark, block_bytes):
    rng = np.random.default_rng(5)
    passage = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    shared = [passage(90) for _ in range(4)]
    texts = ["".join(passage(rng.integers(1, 60)) + shared[i][rng.integers(0, 9) :] for i in rng.integers(0, 4, 3)) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    none = {r.doc_id: r for r in repeats.without_repeats(docs, size=50, keep_first=False, block_bytes=block_bytes).collect()}
    for doc, (data, gone) in enumerate(repeated(texts, 50)):
        assert none[doc].kept == bytes(b for b, g in zip(data, gone) if not g)
    shuffled = repeats.without_repeats(docs.repartition(7), size=50, keep_first=False, block_bytes=block_bytes)
    assert {r.doc_id: r for r in shuffled.collect()} == none
    kept = [r.kept for r in repeats.without_repeats(docs, size=50, block_bytes=block_bytes).collect()]
    strings = lambda parts: {p[at : at + 50] for p in parts for at in range(len(p) - 49)}
    assert sum(map(len, kept)) > sum(len(r.kept) for r in none.values())
    once = Counter(t[at : at + 50] for t in texts for at in range(len(t) - 49))
    assert {s.encode() for s, n in once.items() if n > 1} & strings(kept)


def test_language_model_scores(spark, corpus, texts):
    counts, tokens = Counter(), {}
    held = {d: d is not None and zlib.crc32(str(d).encode()) % 7 == 2 for d, _, _ in texts}
    for doc, text, _ in texts:
        tokens[doc, text] = [*spaced(text), None]
        if not held[doc]:
            counts.update(tokens[doc, text])
    total, kinds = sum(counts.values()), len(counts)
    expected = defaultdict(list)
    for doc, text, _ in texts:
        own = tokens[doc, text]
        base = sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in own)
        expected[doc].append((held[doc], len(own), sum(counts[t] > 0 for t in own), total, pytest.approx(base)))
    found = jobs.language_model_scores(spark, corpus).collect()
    assert Counter(r.doc_id for r in found) == Counter(d for d, _, _ in texts)
    for r in found:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) in expected[r.doc_id]
        assert -math.inf < r.score < 0
    aside = [r for r in found if r.held_out]
    if len(aside) > 50:  # word pairs must predict unseen texts better than words alone
        assert sum(r.score for r in aside) > sum(r.base_score for r in aside)


def test_automaton_weights_add_up_to_one(spark):
    from pyspark.sql import functions as F
    from strataudit.llm.language_model import language_model_scores
    learned = [(0, "a b"), (1, "a a"), (2, "b")]
    asked = ["a", "b", "a a", "a b", "b a", "b b"]
    docs = spark.createDataFrame(learned + [(9 + n, t) for n, t in enumerate(asked)], "id long, text string")
    score = {r.id: r.score for r in language_model_scores(docs, F.col("id") > 2, id="id", block_bytes=4).collect()}
    p = {t: 10 ** score[9 + n] for n, t in enumerate(asked)}
    # Texts (a, end), (a, a, end) and (a, b, end) follow a first "a"; so do longer ones.
    assert 0 < p["a"] + p["a a"] + p["a b"] + p["b"] + p["b a"] + p["b b"] < 1 and p["b"] > p["b b"]


def test_nearest_vectors(spark, sf001, folder_of):
    odd = [(0, [0.5, -0.25, 1.0]), (50, [0.1]), (100, []), (150, None), (200, [float("nan"), 1.0]), (250, [float("inf")]),
           (1, [0.5, -0.25, 1.0]), (2, [0.5, -0.25, 1.0]), (3, [-3.0, 2.0]), (4, [None]), (None, [9.0]), (300, [5e7, 5e7]),
           (3, [-3.0, 2.0]), (50, [0.7, 2.0]), (0, [0.5, -0.25, 1.0])]  # repeated rows and ids
    folder = folder_of(embeddings=spark.createDataFrame(odd, "vec_id long, embedding array<float>"))
    none = folder_of(embeddings=spark.createDataFrame([], "vec_id long, embedding array<float>"))
    for where in (sf001, folder, none):
        vectors = [(r.vec_id, tuple(math.floor(256 * x) for x in r.embedding)) for r in spark.read.parquet(f"{where}/embeddings.parquet").collect()
                   if r.vec_id is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
        expected = Counter()
        for query in {v for v in vectors if v[0] % 50 == 0}:
            others = vectors.copy()
            others.remove(query)
            scores = sorted((-sum(a * b for a, b in zip(query[1], v)), i) for i, v in others)
            expected.update((query[0], rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5]))
        assert rows(jobs.nearest_vectors(spark, where), "query_id", "rank", "vec_id", "score") == expected


def test_pruned_search_equals_full_search():
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(1000, 6)) * np.linspace(1, 30, 1000)[:, None]).astype(np.int64)
    ids = np.arange(1000)
    names, scores, _ = nearest.best_in_chunk(vectors[:40], ids, vectors, 5)
    full = vectors[:40] @ vectors.T
    order = np.lexsort((np.broadcast_to(ids, full.shape), ~full), axis=1)[:, :5]
    assert (names == order).all() and (scores == np.take_along_axis(full, order, 1)).all()


def test_most_blocks_of_clustered_vectors_are_skipped():
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(32, 24)) * 100
    vectors = (centers[rng.integers(0, 32, 8192)] + rng.normal(size=(8192, 24)) * 5).astype(np.int64)
    order = nearest.by_likeness(vectors)
    assert sorted(order) == list(range(8192))
    _, scores, scored = nearest.best_in_chunk(vectors[:50], order, vectors[order], 5)
    assert (scores == -np.sort(-(vectors[:50] @ vectors.T), axis=1)[:, :5]).all()
    assert scored < 0.2 * 50 * 8192 / nearest.BLOCK


def test_benchmark_and_text_that_repeat_one_word(spark):
    rows = spark.createDataFrame([(1, "word " * 40_000)], "id long, text string")
    found = jobs.contamination.benchmark_matches(rows, rows, id="id", item_id="id").collect()
    assert [(r.hits[0].first, r.hits[0].last, r["items"]) for r in found] == [(0, 39_999, ["1"])]


def test_messages_never_outnumber_hashes():
    few = np.sort(np.random.default_rng(2).integers(0, 2**64, 50, dtype=np.uint64))
    held, (hashes, places, others) = hashing.by_range(10**9, (few, np.arange(50)), (few[:9],))
    assert len(held) == len(hashes) == len(others) <= 50 and (np.diff(held) > 0).all()
    assert b"".join(hashes.to_pylist()) == few.tobytes() and b"".join(others.to_pylist()) == few[:9].tobytes()
    assert b"".join(places.to_pylist()) == np.arange(50).tobytes()
    assert len(hashing.by_range(4, (few[:0],))[0]) == 0


def test_benchmark_items_without_an_id_are_hits(spark):
    docs = spark.createDataFrame([(1, "x a b c y"), (2, "x y")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a b c"), (7, None)], "item_id long, text string")
    found = jobs.contamination.benchmark_matches(docs, items).orderBy("doc_id").collect()
    assert [([tuple(h) for h in r.hits], r["items"]) for r in found] == [([(1, 3)], []), ([], [])]
