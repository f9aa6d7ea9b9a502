"""A corpus made ready for training: filter, clean, deduplicate, decontaminate and mix documents.

Each stage takes the session, the documents that the stage before kept, and the folder with the
other tables. Every stage but the last returns the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataudit.llm import contamination, lines, mixing, near_copies, quality
from strataudit.llm.columns import numbered
from strataudit.llm.jobs import table
from strataudit.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(docs, table(spark, folder, "labels"))
    return docs.where(quality.quality_score(docs, model) >= 0.5)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that ten or more documents hold; every document stays."""
    cleaned = lines.without_frequent_lines(docs, min_docs=10).drop("n_lines", "n_dropped")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the least id, or any if none has an id."""
    names = docs.columns
    docs, (doc_id, text) = numbered(docs, "doc_id", "text")
    # Ids may be missing or repeated, so rows get numbers; written once, they stay the same in every later read.
    docs = materialize(docs.withColumn("row", F.monotonically_increasing_id()), "rows")
    groups = near_copies.near_copies(docs, id="row", text=text, percent=80)
    ids = docs.select("row", F.col(f"`{doc_id}`").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = groups.join(ids.hint("merge"), "row").groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    return docs.join(first, "row", "left_semi").drop("row").toDF(*names)


def unseen_in_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    names = docs.columns
    docs, (text,) = numbered(docs, "text")
    # Whole rows pass through the search, so each is judged by its own text, whatever its id.
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text"))
    found = contamination.benchmark_matches(rows, table(spark, folder, "benchmark"), id="row")
    return found.where(~contamination.contaminated(F.col("hits"), F.col("n_words"))).select("row.*").toDF(*names)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the mix, with `taken`: how many of their words it uses, repeats counted."""
    return mixing.mixed(docs).where("taken > 0")


STAGES = [
    ("quality", good_documents),
    ("lines", own_lines),
    ("near copies", first_copies),
    ("benchmark", unseen_in_benchmark),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `documents`; each but the last is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
