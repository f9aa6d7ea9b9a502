"""Operators on tables whose extra columns have names that the operators use themselves."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strataudit.llm import contamination, language_model, licenses, lines, mixing, near_copies, nearest, quality, repeats, secrets

TAKEN = ["_key", "_doc", "keep", "run", "bits", "_lines", "_bits", "_kept", "line", "doc", "nth", "_draw", "_cell", "_source", "_shard",
         "blocks", "rounds", "once_more", "start", "_upto", "id", "_id", "_score", "score", "label", "_label", "words", "_words", "hash",
         "gram", "place", "template", "block", "bucket", "held_out", "component", "component_id", "node", "a", "b", "digest", "item", "items",
         "hits", "n_words", "first", "last", "vector", "rank", "query_id", "cell", "shard", "column 0", "dotted.name"]


@pytest.fixture(scope="module")
def documents(spark, odd_documents):
    return odd_documents.select("*", *[F.lit(n).alias(name) for n, name in enumerate(TAKEN)])


@pytest.fixture(scope="module")
def folder(spark, folder_of):
    return folder_of(labels=spark.createDataFrame([(1, 1), (8, 0)], "doc_id long, quality int"),
                     benchmark=spark.createDataFrame([(1, "a b c d")], "item_id long, text string"))


OPERATORS = {
    "mix": mixing.mixed,
    "licenses": licenses.license_scan,
    "quality": lambda docs: quality.with_quality(docs, quality.train(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")))),
    "repeats": repeats.without_repeats,
    "lines": lines.without_frequent_lines,
    "secrets": lambda docs: secrets.secret_scan(docs),
    "language model": lambda docs: language_model.language_model_scores(docs, F.lit(False)),
    "benchmark": lambda docs: contamination.benchmark_matches(docs, docs),
    "near copies": near_copies.near_copies,
}


def as_text(rows, columns):
    return sorted(repr([r[c] for c in columns]) for r in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_change_nothing(documents, odd_documents, name):
    def call(docs):
        return OPERATORS[name](docs if name != "benchmark" else docs.withColumn("item_id", F.col("doc_id")))

    plain = call(odd_documents)
    crowded = call(documents)
    assert as_text(crowded.collect(), plain.columns) == as_text(plain.collect(), plain.columns)


def test_search_with_extra_columns(spark):
    rows = spark.createDataFrame([(n, [float(n), 1.0]) for n in range(9)], "vec_id long, embedding array<double>")
    crowded = rows.select("*", *[F.lit(n).alias(name) for n, name in enumerate(TAKEN)])
    found = [sorted(map(tuple, nearest.nearest(t, F.col("vec_id") == 0, 3).collect())) for t in (rows, crowded)]
    assert found[0] == found[1] and len(found[0]) == 3


def test_stages_keep_extra_columns(spark, documents, folder):
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, documents, folder)
        result.collect()
        assert result.columns[:len(documents.columns)] == documents.columns, name
