"""Audits that keep up with an append-only history by reading only what was appended.

Each audit reads the files that arrived since the last one and stores what they add: counters per
load date, the rows per key and the first load date of every business key. All of it can be merged,
so the report after any load follows from the stored tables alone. The files already read are
remembered in the checkpoint of a file stream, and each of its batches is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from strataudit.functions.sql import ident, text
from strataudit.functions.text import col, is_text_type, load_date_sql
from strataudit.operators.columns import profile_exprs
from strataudit.operators.tables import bucket_count_exprs, segmentation_sql
from strataudit.session import write_once
from strataudit.spec import TableSpec

BUCKETS = 4


def _stored(spark: SparkSession, path: str, schema: T.StructType, before: int) -> DataFrame:
    """What earlier batches stored; a batch that runs again doesn't see itself."""
    try:
        return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(path).where(F.col("batch") < before).drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _store(rows: DataFrame, spec: TableSpec, state: str, batch: int) -> None:
    spark, key, business = rows.sparkSession, list(spec.key), list(spec.business_key)
    rows = rows.withColumn("_date", F.expr(load_date_sql(ident(spec.load_ts))))

    # Rows per key value and date. A later load may add rows to a key that is already stored, so
    # the stored keys of the same dates are counted in.
    keys = rows.groupBy("_date", *map(col, key)).agg(F.count(F.lit(1)).alias("_n"))
    write_once(keys, f"{state}/keys/batch={batch}")
    keys = spark.read.schema(keys.schema).parquet(f"{state}/keys/batch={batch}")
    first, last = keys.agg(F.min("_date"), F.max("_date")).first()
    known = _stored(spark, f"{state}/keys", keys.schema, batch).where(F.col("_date").between(first, last))
    both = keys.withColumn("_old", F.lit(0)).unionByName(known.withColumnRenamed("_n", "_old").withColumn("_n", F.lit(0)))
    counted = both.groupBy("_date", *map(col, key)).agg(F.sum("_n").alias("_n"), F.sum("_old").alias("_old")).where("_n > 0")
    doubles = counted.groupBy("_date").agg((F.count_if(F.expr("_n + _old > 1")) - F.count_if(F.expr("_old > 1"))).alias("_doubles"))

    # The first date of each business key, where it is new or earlier than known.
    names = [f"_k{i}" for i in range(len(business))]
    seen = keys.groupBy(*[col(b).alias(n) for b, n in zip(business, names)]).agg(F.min("_date").alias("_date"))
    before = _stored(spark, f"{state}/business_keys", seen.schema, batch).withColumnRenamed("_date", "_old").withColumn("_date", F.lit(None).cast("date"))
    merged = seen.withColumn("_old", F.lit(None).cast("date")).unionByName(before).groupBy(*names).agg(F.min("_date").alias("_date"), F.min("_old").alias("_old"))
    firsts = merged.where("_date IS NOT NULL AND (_old IS NULL OR _date < _old)")
    write_once(firsts.select(*names, "_date", "_old"), f"{state}/business_keys/batch={batch}")
    firsts = spark.read.schema(firsts.schema).parquet(f"{state}/business_keys/batch={batch}")
    moved = firsts.selectExpr("inline(array(named_struct('_date', _date, '_keys', 1), named_struct('_date', _old, '_keys', -1)))")
    moved = moved.where("_date IS NOT NULL").groupBy("_date").agg(F.sum("_keys").alias("_keys"))

    data = rows.drop("_date")
    exprs = ["count(1) AS _rows", *profile_exprs(data), *bucket_count_exprs(data, spec.key, BUCKETS)]
    counters = rows.groupBy("_date").agg(*map(F.expr, exprs))
    write_once(counters.join(doubles, "_date", "full").join(moved, "_date", "full"), f"{state}/days/batch={batch}")


def audit_appended(spark: SparkSession, history_path: str, spec: TableSpec, state: str, files_per_batch: int | None = None) -> None:
    """Bring the stored audit of a history up to date.

    Only files that arrived since the last call with the same ``state`` folder are read; without
    any, nothing changes. The table needs a declared key.
    """
    schema = spark.read.parquet(history_path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def store(rows: DataFrame, batch: int) -> None:
        if not rows.isEmpty():
            _store(rows, spec, state, batch)

    # As a pattern, the path may also be a single file.
    stream = reader.parquet(history_path.rstrip("/") + "{,}")
    stream.writeStream.option("checkpointLocation", f"{state}/checkpoint").foreachBatch(store).trigger(availableNow=True).start().awaitTermination()


def report_by_load_date(spark: SparkSession, schema: T.StructType, spec: TableSpec, state: str) -> DataFrame:
    """What an audit right after each load date would have reported, from the stored counters.

    One row per load date: schema_name, table_name, load_date, new_rows and, over all rows up to
    that date, ods_pk_doubles, ods_row_count, bk_counts, ods_null_fields, ods_max_length and
    segmentation. ``schema`` is that of the history.
    """
    texts = [i for i, f in enumerate(schema.fields) if is_text_type(f.dataType)]
    sums = ["_rows", "_doubles", "_keys", *[f"_p{i}_ne" for i in range(len(schema.fields))], *[f"_b{i}" for i in range(BUCKETS)]]
    longest = [f"_p{i}_len" for i in texts]
    days = spark.read.parquet(f"{state}/days").groupBy("_date").agg(
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in sums], *[F.max(c).alias(c) for c in longest])
    upto = "OVER (PARTITION BY 1 ORDER BY _date)"  # one row per load date
    total = days.selectExpr("_date", "_rows AS _new", *[f"sum({c}) {upto} AS {c}" for c in sums], *[f"max({c}) {upto} AS {c}" for c in longest])
    limits = [(i, spec.declared_length(schema.fields[i].name)) for i in texts]
    return total.where("_new > 0").selectExpr(
        f"{text(spec.schema)} AS schema_name", f"{text(spec.table)} AS table_name", "_date AS load_date", "_new AS new_rows",
        "_doubles AS ods_pk_doubles", "_rows AS ods_row_count", "_keys AS bk_counts",
        " + ".join(["0L", *[f"CAST(_p{i}_ne = 0 AS BIGINT)" for i in range(len(schema.fields))]]) + " AS ods_null_fields",
        " + ".join(["0L", *[f"coalesce(CAST(_p{i}_len >= {int(n)} AS BIGINT), 0)" for i, n in limits if n is not None]]) + " AS ods_max_length",
        segmentation_sql("_rows", [f"_b{i}" for i in range(BUCKETS)]) + " AS segmentation")
