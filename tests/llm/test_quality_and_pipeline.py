"""The quality classifier on held-out labels, and the stages of the pipeline on odd rows."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from strataudit.llm import jobs, quality


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = jobs.quality_scores(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 100 and np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_held_out_labels_leave_scores_as_they_are(spark, sf001, folder_of):
    held = lambda doc: zlib.crc32(str(doc).encode()) % 3 == 1
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    turned = [(r.doc_id, 1 - r.quality if held(r.doc_id) else r.quality) for r in labels.collect() if r.quality is not None]
    folder = folder_of(documents=docs, labels=spark.createDataFrame(turned, "doc_id long, quality int"))
    rows, others = (jobs.quality_scores(spark, place).collect() for place in (sf001, folder))
    assert {r.doc_id: r.score for r in rows} == pytest.approx({r.doc_id: r.score for r in others}, abs=1e-12)
    assert all(r.held_out == held(r.doc_id) and r.predicted == (r.score >= 0.5) for r in rows)


def test_scores_are_sums_of_table_entries(spark, odd_documents):
    rng = np.random.default_rng(5)
    features = rng.random((400, len(quality.FEATURES)))
    model = quality.fit(features, (features[:, 0] + features[:, 1] * features[:, 2] > 0.8).astype(float), rounds=10)
    rows = quality.with_quality(odd_documents, model).collect()
    for row, values in zip(rows, quality.text_features(pa.array([r.text for r in rows], pa.string()))):
        bins = [sum(edge <= value for edge in edges) for edges, value in zip(model.edges, values)]
        total = model.intercept + sum(model.tables[feature][at] for feature, at in enumerate(bins))
        for (i, j), table in zip(model.pairs, model.pair_tables):
            total += table[bins[i] * quality.COARSE // quality.BINS][bins[j] * quality.COARSE // quality.BINS]
        assert row.score == pytest.approx(1 / (1 + math.exp(-total)))


def test_odd_texts_have_scores(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (7, 0), (8, None), (None, 1)], "doc_id long, quality int")
    for docs in (odd_documents, no_documents):
        model = quality.train(docs, labels)
        assert all(0 <= r.score <= 1 for r in quality.with_quality(docs, model).collect())


def test_stages_on_odd_rows(spark, odd_documents, no_documents, folder_of):
    folder = folder_of(labels=spark.createDataFrame([(1, 1)], "doc_id long, quality int"),
                       benchmark=spark.createDataFrame([(1, "a b c d")], "item_id long, text string"))
    for docs in (odd_documents, no_documents):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns, name
            stage(spark, docs, folder).collect()
        assert "taken" in stage_names(corpus_pipeline.STAGES[-1][1](spark, docs, folder))


def test_stages_judge_rows_without_or_with_equal_ids(spark, folder_of):
    folder = folder_of(benchmark=spark.createDataFrame([(1, "a b c d")], "item_id long, text string"))
    texts = [(None, "x a b c d"), (None, "one two three"), (None, "one two three"), (5, "four five"), (5, "a b c d"),
             (9, "six seven"), (3, "six seven"), (None, "six seven"), (8, None), (8, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    clean = corpus_pipeline.unseen_in_benchmark(spark, docs, folder)
    assert Counter(map(tuple, clean.collect())) == Counter(t for t in texts if "a b c d" not in (t[1] or ""))
    first = corpus_pipeline.first_copies(spark, docs, folder)
    assert Counter(map(tuple, first.collect())) == Counter(
        [(None, "x a b c d"), (None, "one two three"), (5, "four five"), (5, "a b c d"), (3, "six seven"), (8, None), (8, None)])


def stage_names(table):
    table.collect()
    return table.columns
