"""Dropping lines that many documents repeat, such as menus, notices and boilerplate.

Only hashes of lines travel: they are partitioned by line and sorted by document, and each line's
stream stops at the document that makes it frequent, so a line that every document holds costs a
few rows per task. Each document gets back a compressed bitmap of the lines it keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataudit.llm.columns import WHITE_SPACE, ascii_lower, numbered, row_key
from strataudit.session import materialize

WORD_BITS = 64


def line_hashes(text: Column, min_chars: int = 1) -> Column:
    """One hash per line, ignoring outer white space and the case of A-Z; null for short lines."""
    def hashed(line: Column) -> Column:
        key = F.btrim(line, F.lit(WHITE_SPACE))
        return F.when(F.length(key) >= min_chars, F.xxhash64(key))

    return F.transform(F.split(ascii_lower(text), "\n", -1), hashed)


def frequent_lines(docs: DataFrame, text: str = "text", id: str = "doc_id", min_docs: int = 10,
                   min_chars: int = 1) -> DataFrame:
    """Hashes of the lines found in at least `min_docs` documents: one column, `line`."""
    lines = docs.select(row_key(id, text).alias("doc"),
                        F.explode(F.array_distinct(line_hashes(F.col(f"`{text}`"), min_chars))).alias("line"))
    stream = Window.partitionBy("line").orderBy("doc")
    reached = lines.where(F.col("line").isNotNull()).withColumn("nth", F.dense_rank().over(stream))
    return reached.where(F.col("nth") == min_docs).select("line").distinct()


def keep_bitmaps(docs: DataFrame, frequent: DataFrame, text: str = "text", id: str = "doc_id",
                 min_chars: int = 1) -> DataFrame:
    """For each document with frequent lines: `doc`, its key, and `keep`, its bitmap of kept lines.

    The bitmap maps the number of a run of 64 lines to their bits; runs kept whole are left out.
    """
    lines = docs.select(row_key(id, text).alias("doc"),
                        F.posexplode(line_hashes(F.col(f"`{text}`"), min_chars)).alias("at", "line"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at") % WORD_BITS)
    words = (lines.where(F.col("line").isNotNull()).join(frequent, "line")
             .groupBy("doc", F.floor(F.col("at") / WORD_BITS).cast("int").alias("run"))
             .agg(F.bitwise_not(F.bit_or(bit)).alias("bits")))
    return words.groupBy("doc").agg(F.map_from_entries(F.collect_list(F.struct("run", "bits"))).alias("keep"))


def without_frequent_lines(docs: DataFrame, text: str = "text", id: str = "doc_id", min_docs: int = 10,
                           min_chars: int = 1) -> DataFrame:
    """Remove from every text the lines found in at least `min_docs` documents; add `n_lines`, `n_dropped`.

    Lines are compared without outer white space and without regard to the case of A-Z; those
    with fewer than `min_chars` characters left always stay. A null or empty text is one empty
    line and comes back empty. Repeated rows count as one document. `n_lines` counts the lines
    before dropping. Existing columns of these two names are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    names = docs.columns
    docs, (text, id) = numbered(docs, text, id)
    frequent = materialize(frequent_lines(docs, text, id, min_docs, min_chars), "frequent-lines")
    bitmaps = keep_bitmaps(docs, frequent, text, id, min_chars).withColumnRenamed("doc", "_doc")
    marked = docs.withColumn("_key", row_key(id, text)).join(bitmaps, F.col("_key") == F.col("_doc"), "left")
    runs = F.sequence(F.lit(0), F.floor((F.size("_lines") - 1) / WORD_BITS).cast("int"))
    dense = F.transform(runs, lambda run: F.coalesce(F.element_at("keep", run), F.lit(-1).cast("long")))

    def stays(line: Column, at: Column) -> Column:
        word = F.element_at("_bits", F.floor(at / WORD_BITS).cast("int") + 1)
        return F.call_function("shiftrightunsigned", word, at % WORD_BITS).bitwiseAND(F.lit(1)) == 1

    split = marked.withColumn("_lines", F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), "\n", -1))
    split = split.withColumn("_bits", F.when(F.col("keep").isNotNull(), dense))
    kept = F.when(F.col("_bits").isNull(), F.col("_lines")).otherwise(F.filter("_lines", stays))
    result = split.withColumn("_kept", kept)
    columns = [(F.array_join("_kept", "\n") if c == text else F.col(f"`{c}`")).alias(name) for c, name in zip(docs.columns, names)]
    return result.select(*columns, F.size("_lines").cast("long").alias("n_lines"),
                         (F.size("_lines") - F.size("_kept")).cast("long").alias("n_dropped"))
