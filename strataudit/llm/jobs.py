"""Ready-made corpus jobs over a folder of Parquet tables.

Each takes the session and the folder. Tables read: `documents` (doc_id, text, source, ...),
`labels` (doc_id, quality), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataudit.llm import (
    contamination, divergence, language_model, licenses, lines, mixing, nearest, quality, repeats, search, secrets, token_files,
)
from strataudit.llm import near_copies as copies
from strataudit.llm.columns import held_out
from strataudit.session import new_folder
from strataudit.sources.layer import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, f"{folder.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2, 3 in turn."""
    mix = mixing.mixed(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of each document, with the labels they stand for."""
    found = licenses.license_scan(table(spark, folder, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(exact, lambda s: s["first"].cast("long"))
    return found.select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"), "score")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents hold."""
    kept = lines.without_frequent_lines(table(spark, folder, "documents"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passwords, keys and random strings in each document."""
    found = secrets.secret_scan(table(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s["rank"] < len(secrets.PATTERNS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind, *_ in secrets.PATTERNS],
                        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("secrets")).alias("spans"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands verbatim in the benchmark, and in which items."""
    found = contamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", contamination.hit_words(F.col("hits")).alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.contaminated(F.col("hits"), F.col("n_words")).alias("contaminated"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles; the first of each is kept."""
    grouped = copies.near_copies(table(spark, folder, "documents"), percent=85)
    return grouped.select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a model of six sevenths of the documents."""
    return language_model.language_model_scores(table(spark, folder, "documents"), held_out(F.col("doc_id"), folds=7, fold=2))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return nearest.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be labelled good, learned from two thirds of the labels."""
    documents = table(spark, folder, "documents")
    aside = held_out(F.col("doc_id"), folds=3, fold=1)
    model = quality.train(documents, table(spark, folder, "labels").where(~aside))
    scored = quality.with_quality(documents, model).select("doc_id", aside.alias("held_out"), "score")
    return scored.select("*", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that occur twice or more."""
    cut = repeats.without_repeats(table(spark, folder, "documents"), size=200, keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search.ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=50)


def token_positions(spark: SparkSession, folder: str, tokenizer: str | None = None, out: str | None = None) -> DataFrame:
    """Where the token ids of each document lie in the token files written to `out`, and their checksum.

    `tokenizer` is a file of the tokenizers library, by default the byte-level one in the folder
    that the environment variable TOKENIZER_DIR names. `out` is a new folder, by default one under
    the shared folder.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = out or new_folder(spark, "token-files")
    token_files.write_tokens(table(spark, folder, "documents"), out, tokenizer, end=2)
    return token_files.read_tokens(spark, out).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and by which terms."""
    return divergence.source_divergence(table(spark, folder, "documents"), min_docs=30, top_terms=50)
