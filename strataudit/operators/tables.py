"""Table checks: counts, freshness, duplicate keys, business keys and key skew.

Each function returns a small DataFrame. Grouping by a key always runs Spark's partial
(map-side) aggregation first, so a key holding a large share of the rows collapses to one
partial count per input partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strataudit.functions.sql import ident
from strataudit.functions.text import all_present, col, key_text_sql, load_date, md5_bucket_sql


def null_row(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """A one-row DataFrame holding a typed NULL, for checks that do not apply."""
    return df.sparkSession.range(1).select(F.lit(None).cast(dtype).alias(name))


def row_count(df: DataFrame) -> DataFrame:
    """All rows, repeats and NULLs included: one row, ``row_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def freshness(df: DataFrame, load_ts: str = "tech_load_ts") -> DataFrame:
    """Latest load date; each NULL load time counts as 1999-01-01; no rows gives NULL."""
    return df.agg(F.max(load_date(col(load_ts))).alias("max_load_date"))


def is_empty(df: DataFrame) -> DataFrame:
    """One row, ``is_empty``; each task stops reading after its first row."""
    return df.select(F.lit(1).alias("_one")).limit(1).agg((F.count(F.lit(1)) == 0).alias("is_empty"))


def key_counts(df: DataFrame, key) -> DataFrame:
    """Rows per key value (NULLs group together), as ``key... , rows``."""
    return df.groupBy(*[col(k) for k in key]).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_keys(df: DataFrame, key) -> DataFrame:
    """Number of distinct key values held by two or more rows (not surplus rows).

    NULL key parts group with other NULLs. Without a key the result is NULL, so
    "not checked" stays distinct from "clean".
    """
    if not key:
        return null_row(df, "duplicate_keys", "bigint")
    return key_counts(df, key).agg(F.count_if(F.col("rows") > 1).cast("bigint").alias("duplicate_keys"))


def business_key_count(df: DataFrame, business_key) -> DataFrame:
    """Distinct business-key values, NULL counting as one value; NULL without a key."""
    if not business_key:
        return null_row(df, "business_keys", "bigint")
    return key_counts(df, business_key).agg(F.count(F.lit(1)).alias("business_keys"))


def approx_business_key_count(df: DataFrame, business_key, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL business keys (relative error ``rsd``)."""
    if len(business_key) == 1:
        value = col(business_key[0])
    else:
        parts = [col(k) for k in business_key]
        value = F.when(all_present(parts), F.struct(*parts))
    return df.agg(F.approx_count_distinct(value, rsd).cast("double").alias("approx_keys"))


def bucket_count_exprs(df: DataFrame, key, buckets: int = 4) -> list[str]:
    """Aggregate expressions (SQL text) ``_b0.._b{n-1}``: rows per MD5 bucket of the key
    text. They are fixed-width counters, so they can join any other global aggregate over
    the same table and cost no shuffle beyond the partial counters."""
    b = md5_bucket_sql(key_text_sql(df, key), buckets)
    return [f"count_if({b} = {i}) AS _b{i}" for i in range(buckets)]


def segmentation_sql(total: str, bucket_cols: list[str]) -> str:
    """SQL for the sorted distinct floor(bucket rows * 100 / total) of the non-empty
    buckets, written like ``'24%, 25%'``."""
    pcts = ", ".join(f"CASE WHEN {b} > 0 THEN floor({b} * 100 / {total}) END" for b in bucket_cols)
    return (
        f"array_join(transform(array_sort(array_distinct(CAST(filter(array({pcts}), p -> p IS NOT NULL) "
        f"AS ARRAY<BIGINT>))), p -> concat(CAST(p AS STRING), '%')), ', ')"
    )


def key_distribution(df: DataFrame, key, buckets: int = 4) -> DataFrame:
    """Rows per MD5 bucket of the key text, every bucket listed: bucket, row_count, pct."""
    if not key:
        return df.sparkSession.createDataFrame([], "bucket int, row_count bigint, pct double")
    counts = df.selectExpr("count(1) AS _total", *bucket_count_exprs(df, key, buckets))
    stacked = counts.selectExpr(
        "_total",
        "inline(array(" + ", ".join(f"named_struct('bucket', {i}, 'row_count', _b{i})" for i in range(buckets)) + "))",
    )
    return stacked.select(
        F.col("bucket").cast("int"),
        F.col("row_count").cast("bigint"),
        F.try_divide(F.col("row_count") * 100.0, F.col("_total")).alias("pct"),
    )


def segmentation(df: DataFrame, key, buckets: int = 4) -> DataFrame:
    """Key skew summary such as ``'24%, 25%'``; NULL without a key."""
    if not key:
        return null_row(df, "segmentation", "string")
    counts = df.selectExpr("count(1) AS _total", *bucket_count_exprs(df, key, buckets))
    return counts.selectExpr(segmentation_sql("_total", [f"_b{i}" for i in range(buckets)]) + " AS segmentation")


def hot_keys(df: DataFrame, key: str, top: int = 10) -> DataFrame:
    """The ``top`` keys holding the most rows: rank, key_value, row_count, share_pct.

    Ranking is by rows descending, then key ascending with NULL last. Each partition of
    the per-key counts keeps only its own top rows before they are merged.
    """
    counts = key_counts(df, [key])
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    best = counts.orderBy(F.col("rows").desc(), col(key).asc_nulls_last()).limit(top)
    ranked = best.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("rows").desc(), col(key).asc_nulls_last())),
    )
    return ranked.crossJoin(total).select(
        F.col("rank").cast("int"),
        col(key).alias("key_value"),
        F.col("rows").alias("row_count"),
        (F.col("rows") * 100.0 / F.col("_total")).alias("share_pct"),
    )


def versions_per_key(df: DataFrame, key) -> DataFrame:
    """How many keys have exactly n rows: versions, keys."""
    return (
        key_counts(df, key)
        .groupBy(F.col("rows").alias("versions"))
        .agg(F.count(F.lit(1)).alias("keys"))
    )


def duplicate_key_rows(df: DataFrame, key) -> DataFrame:
    """Each key value held by two or more rows with its copies and distinct whole rows.

    A key-only grouping (partial on the map side) finds the duplicated key values, and only
    their rows are grouped by their whole width. Exact repeats are collapsed by that
    grouping, then regrouped by key; two NULLs are equal and text compares byte for byte.
    """
    keys = [col(k) for k in key]
    repeated = key_counts(df, key).where(F.col("rows") > 1).select(*keys)
    same = F.expr(" AND ".join(f"t.{ident(k)} <=> d.{ident(k)}" for k in key))
    rows = df.alias("t").join(repeated.alias("d"), same, "left_semi")
    whole = rows.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return whole.groupBy(*keys).agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))


def null_key_rows(df: DataFrame, key: str, load_ts: str = "tech_load_ts") -> DataFrame:
    """Rows whose key or load time is NULL: null_key_rows, null_load_ts_rows."""
    return df.agg(
        F.count_if(col(key).isNull()).cast("bigint").alias("null_key_rows"),
        F.count_if(col(load_ts).isNull()).cast("bigint").alias("null_load_ts_rows"),
    )


def load_batch_summary(df: DataFrame, key: str, load_ts: str = "tech_load_ts",
                       flag: str = "tech_is_deleted", job: str = "tech_job_id") -> DataFrame:
    """Per load time (NULL as its own row): rows, tombstones, unflagged rows, distinct
    non-NULL keys and jobs. Spark expands the two distinct counts into one aggregation."""
    return df.groupBy(col(load_ts)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(col(flag) == 1).cast("bigint").alias("tombstones"),
        F.count_if(col(flag).isNull()).cast("bigint").alias("unflagged"),
        F.count_distinct(col(key)).alias("keys"),
        F.count_distinct(col(job)).alias("jobs"),
    )
