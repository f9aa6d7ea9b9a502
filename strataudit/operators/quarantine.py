"""Checking a delivered batch row by row before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataudit.functions.sql import ident
from strataudit.functions.text import is_text_type
from strataudit.operators.loads import load_identity
from strataudit.operators.versions import version_order
from strataudit.session import write_once
from strataudit.spec import TableSpec


def judged_rows(staging: DataFrame, spec: TableSpec, lengths: dict) -> DataFrame:
    """Every row of the batch with ``reasons`` not to load it, or '' for the row accepted of each key.

    Reasons are null_key, null_load_ts, invalid_utf8, too_long (more bytes than ``lengths``
    declares) and, for rows without these, superseded: the key has a newer row, or one that sorts
    first. A key with many rows is first ranked within each input partition.
    """
    key, texts = list(spec.match_key), [f.name for f in staging.schema.fields if is_text_type(f.dataType)]
    declared = {name.lower(): n for name, n in lengths.items()}
    tests = {
        "null_key": [f"{ident(k)} IS NULL" for k in key],
        "null_load_ts": [f"{ident(spec.load_ts)} IS NULL"],
        "invalid_utf8": [f"coalesce(NOT is_valid_utf8({ident(c)}), false)" for c in texts],
        "too_long": [f"coalesce(octet_length({ident(c)}) > {int(declared[c.lower()])}, false)" for c in texts if c.lower() in declared],
    }
    found = ", ".join(f"CASE WHEN {' OR '.join(any_of)} THEN '{reason}' END" for reason, any_of in tests.items() if any_of)
    rows = staging.selectExpr("*", f"concat_ws(', ', {found}) AS reasons")
    order = version_order(staging, key, spec.load_ts, spec.technical)
    keys = ", ".join(map(ident, key))
    sound = rows.where("reasons = ''").withColumn("_part", F.spark_partition_id())
    ranked = sound.selectExpr("*", f"row_number() OVER (PARTITION BY {keys}, _part ORDER BY {order}) AS _rank")
    best = ranked.where("_rank = 1").selectExpr("*", f"row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS _place")
    judged = best.unionByName(ranked.where("_rank > 1").withColumn("_place", F.lit(2)))
    judged = judged.withColumn("reasons", F.when(F.col("_place") > 1, "superseded").otherwise(""))
    return judged.select(*rows.columns).unionByName(rows.where("reasons <> ''"))


def quarantine(staging: DataFrame, spec: TableSpec, lengths: dict, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the rows fit to load and those set apart to tables in ``folder``; return both.

    The tables are named by the content of the batch, so checking it again leaves one copy.
    """
    spark, batch = staging.sparkSession, load_identity(staging)
    judged = f"{folder.rstrip('/')}/{batch}"
    write_once(judged_rows(staging, spec, lengths).withColumn("_table", F.when(F.col("reasons") == "", "accepted").otherwise("quarantine")),
               judged, partition_by=("_table",))
    schema = T.StructType([*staging.schema.fields, T.StructField("reasons", T.StringType()), T.StructField("_table", T.StringType())])
    written = spark.read.schema(schema).parquet(judged)
    return written.where("_table = 'accepted'").drop("reasons", "_table"), written.where("_table = 'quarantine'").drop("_table")
