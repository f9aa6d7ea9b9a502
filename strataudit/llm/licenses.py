"""License scans by diagonal voting.

Every run of `GRAM` words in a text is joined by its hash to its positions in the license
templates. Matches of one copy lie on one diagonal (position in the text minus position in the
template), so the votes of each diagonal tell how much of the template stands there; neighbouring
diagonals belong to copies with a few words added or left out. Votes are verified word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strataudit.llm.columns import ascii_lower

GRAM = 3
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license; a label is given wherever all words stand consecutively.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Sentences of license notices; a label is given where enough of a sentence stands.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software"
           " and associated documentation files",
    "apache-2": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted"
           " provided that the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu"
           " general public license as published by the free software foundation",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee"
           " is hereby granted",
    "cc-by": "this work is licensed under a creative commons attribution",
    "unlicense": "this is free and unencumbered software released into the public domain",
}


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[str, ...]
    exact: bool


def templates(phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> list[Template]:
    """Templates of at least `GRAM` lower-case words each; phrases must stand exactly."""
    made = [Template(label, tuple(text.split()), True) for label, text in phrases.items()]
    return made + [Template(label, tuple(text.split()), False) for label, text in notices.items()]


def _template_grams(spark: SparkSession, known: list[Template]) -> DataFrame:
    rows = [(n, at, " ".join(t.words[at : at + GRAM])) for n, t in enumerate(known)
            for at in range(len(t.words) - GRAM + 1)]
    table = spark.createDataFrame(rows, "template int, place int, gram string")
    return table.withColumn("hash", F.xxhash64(F.split("gram", " ")))


def license_scan(docs: DataFrame, id: str = "doc_id", text: str = "text", known: list[Template] | None = None,
                 drift: int = 3, coverage: float = 0.7) -> DataFrame:
    """Find licenses in whole texts: one row per row of `docs`, whatever its id; repeated rows each have theirs.

    Returns the id, `n_words`, `spans` (label, exact, first and last word and coverage of each
    place, from 0), sorted. Exact templates need every word in order; others need `coverage` of
    their word runs on diagonals at most `drift` words apart. Null and empty texts have no words
    and no spans. The templates are a constant of the program, so they are broadcast.

    Rows are told apart by their number in the order of reading, which files keep when a lost task
    runs again. Write the result of a shuffle to a table before scanning it.
    """
    known = known or templates()
    spark = docs.sparkSession
    words = F.regexp_extract_all(ascii_lower(F.col(f"`{text}`")), F.lit(WORD), F.lit(0))
    split = docs.select(F.col(f"`{id}`").alias("_id"), F.monotonically_increasing_id().alias("_key"), words.alias("_words"))
    last = F.greatest(F.size("_words") - GRAM, F.lit(0))
    hashes = F.transform(F.sequence(F.lit(0), last), lambda at: F.xxhash64(F.slice("_words", at + 1, GRAM)))
    runs = split.select("_id", "_key", "_words", F.posexplode(hashes).alias("_at", "_hash"))
    joined = runs.join(F.broadcast(_template_grams(spark, known)), F.col("_hash") == F.col("hash"), "left")
    # The first run of a text always stays, so that texts without any license keep their row.
    votes = joined.where(F.col("gram").isNotNull() | (F.col("_at") == 0)).select(
        "_id", "_key", F.size("_words").alias("n_words"), "_at", "place",
        F.when(F.array_join(F.slice("_words", F.col("_at") + 1, GRAM), " ") == F.col("gram"), F.col("template")).alias("template"))

    sizes = F.array(*[F.lit(len(t.words)) for t in known])
    exact = F.array(*[F.lit(t.exact) for t in known])
    labels = F.array(*[F.lit(t.label) for t in known])
    of = lambda values: F.element_at(values, F.col("template") + 1)
    diagonals = (votes.withColumn("diagonal", F.col("_at") - F.col("place"))
                 .groupBy("_key", "template", "diagonal")
                 .agg(F.first("_id").alias("_id"), F.max("n_words").alias("n_words"),
                      F.collect_set("place").alias("places"), F.min("_at").alias("first"), F.max("_at").alias("last")))
    order = Window.partitionBy("_key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order)
    starts = F.when(of(exact) | apart.isNull() | (apart > drift), 1).otherwise(0)
    copies = (diagonals.withColumn("starts", starts).withColumn("copy", F.sum("starts").over(order))
              .groupBy("_key", "template", "copy")
              .agg(F.first("_id").alias("_id"), F.max("n_words").alias("n_words"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"),
                   F.min("first").alias("first"), (F.max("last") + GRAM - 1).alias("last")))
    share = F.col("votes") / (of(sizes) - GRAM + 1)
    span = F.struct(F.col("first"), F.col("last"), of(labels).alias("label"), of(exact).alias("exact"), share.alias("coverage"))
    found = F.col("template").isNotNull() & (share >= F.when(of(exact), 1.0).otherwise(coverage))
    return copies.groupBy("_key").agg(
        F.first("_id").alias(id), F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_list(F.when(found, span))).alias("spans"),
        F.coalesce(F.max(share), F.lit(0.0)).alias("score")).drop("_key")
