"""Which keys two tables share, estimated from small summaries instead of a join.

A theta sketch keeps a sample of the distinct keys it has seen. Sketches can be merged, intersected and
subtracted, so one sketch per load date, stored once, answers later questions about any loads and
layers without reading their rows again. A sketch that is stored twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataudit.functions.sql import ident
from strataudit.functions.text import col, load_date, value_text_sql

#: Binary logarithm of the keys a sketch samples: at most 256 KB, and exact up to 16,384 keys.
LOG_SIZE = 14


def key_sketches(df: DataFrame, key, load_ts: str, log_size: int = LOG_SIZE) -> DataFrame:
    """One sketch of the distinct keys of each load date: load_date, key_sketch.

    Keys are compared as text, so layers may store them as different types. Rows with a NULL in
    their key have none; rows without a load time belong to the sentinel date.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [value_text_sql(ident(k), types[k]) for k in key]
    # Each part carries its length, so that no two keys have the same text.
    value = F.expr("concat(" + ", ".join(f"octet_length({p}), ':', {p}" for p in parts) + ")")
    return df.select(load_date(col(load_ts)).alias("load_date"), value.alias("key")).groupBy("load_date").agg(
        F.theta_sketch_agg("key", log_size).alias("key_sketch"))


def compare_keys(left: DataFrame, right: DataFrame, log_size: int = LOG_SIZE) -> DataFrame:
    """Distinct keys of two sets of sketches: left_keys, right_keys, shared_keys, only_left, only_right, margin.

    Filter the sketches to compare chosen loads. Every count lies within ``margin`` of the truth
    (three standard errors); the margin is 0, and the counts are exact, while the keys of both sides
    together fit into one sketch. A side without sketches has no keys.
    """
    empty = F.expr(f"(SELECT theta_sketch_agg(CAST(NULL AS STRING), {int(log_size)}))")
    merged = [side.agg(F.theta_union_agg("key_sketch", log_size).alias(name)) for side, name in ((left, "l"), (right, "r"))]
    both = merged[0].crossJoin(merged[1])  # one row each
    both = both.select(*[F.coalesce(name, empty).alias(name) for name in ("l", "r")])
    count = F.theta_sketch_estimate
    counts = both.select(
        count("l").alias("left_keys"), count("r").alias("right_keys"),
        count(F.theta_intersection("l", "r")).alias("shared_keys"),
        count(F.theta_difference("l", "r")).alias("only_left"), count(F.theta_difference("r", "l")).alias("only_right"))
    union = F.col("shared_keys") + F.col("only_left") + F.col("only_right")
    margin = F.when(union <= 2**log_size, 0).otherwise(F.ceil(3 * union / 2 ** (log_size / 2)))
    return counts.withColumn("margin", margin.cast("long"))
