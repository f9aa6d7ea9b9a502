"""Column statistics kept with a table in the session catalog.

``ANALYZE TABLE ... COMPUTE STATISTICS FOR COLUMNS`` stores Spark's own column statistics
(null count, HyperLogLog++ distinct count, min, max, character lengths) in the catalog,
where the cost-based optimizer reads them. Spark measures string lengths in characters;
the audit measures stored bytes, so the byte lengths come from one extra aggregate and
are stored beside them as table properties.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataudit.functions.text import byte_length, col, is_text_type

_ANALYZABLE = (
    T.NumericType, T.StringType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BinaryType,
)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_table(spark: SparkSession, name: str, path: str, format: str = "parquet") -> str:
    """Register files as an external catalog table (metadata only; the files stay where
    they are) and return the name to use. A name already taken by another table is never
    replaced: the files get a name of their own, derived from their folder."""
    if spark.catalog.tableExists(name):
        location = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r[0] == "Location"]
        if location and location[0][1].rstrip("/").endswith(path.rstrip("/")):
            return name
        name = f"{name}_{hashlib.md5(path.encode()).hexdigest()[:8]}"
        if spark.catalog.tableExists(name):
            return name
    spark.catalog.createTable(name, path=path, source=format)
    return name


def collect_statistics(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and return per-column statistics of a catalog table.

    Spark's own statistics are stored by ``ANALYZE`` for the optimizer. The returned
    values come from one aggregate: column_name, null_count (exact), distinct_count
    (HyperLogLog++ at 1% relative error; Spark's stored estimate allows 5%), max_length and
    avg_length (bytes of non-NULL values of string columns, NULL otherwise or for all-NULL
    columns). They are stored beside Spark's as table properties.
    """
    df = spark.table(table)
    fields = df.schema.fields
    supported = [f.name for f in fields if isinstance(f.dataType, _ANALYZABLE)]
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS {', '.join(_quote(c) for c in supported)}")

    texts = [f.name for f in fields if is_text_type(f.dataType)]
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = col(f.name)
        value = c.cast("string") if f.name not in supported else c
        exprs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        exprs.append(F.approx_count_distinct(value, 0.01).alias(f"_d{i}"))
        if f.name in texts:
            exprs += [F.max(byte_length(c)).alias(f"_m{i}"), F.avg(byte_length(c)).alias(f"_a{i}")]
    stats = df.agg(*exprs).first()

    props, rows = {}, []
    for i, f in enumerate(fields):
        max_len = stats[f"_m{i}"] if f.name in texts else None
        avg_len = float(stats[f"_a{i}"]) if f.name in texts and stats[f"_a{i}"] is not None else None
        props[f"audit.stats.{f.name}.distinct_count"] = str(stats[f"_d{i}"])
        if max_len is not None:
            props[f"audit.stats.{f.name}.max_byte_length"] = str(max_len)
            props[f"audit.stats.{f.name}.avg_byte_length"] = repr(avg_len)
        rows.append((f.name, int(stats[f"_n{i}"]), int(stats[f"_d{i}"]), max_len, avg_len))
    assignments = ", ".join(f"'{k.replace(chr(39), '')}' = '{v}'" for k, v in props.items())
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({assignments})")
    return spark.createDataFrame(
        rows, "column_name string, null_count bigint, distinct_count bigint, max_length bigint, avg_length double"
    )
