"""Report folders: reports accumulate under environment and run id partitions.

Reports are only ever appended: each write of a run lands in its own ``write_id``
partition under ``env`` and ``run_id``, and readers take the newest write of a run, so
earlier runs stay and a run written twice reads back once. The per-table audit writes
partitions per (env, run_id, schema_name, table_name), which lets a restarted run skip
the tables it already finished.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from strataudit.functions.sql import ident, text
from strataudit.session import write_id
from strataudit.sources.statistics import collect_statistics
from strataudit.plans.audit import (
    DEFAULT_CHECKS,
    LayerPair,
    detail_schema,
    general_schema,
    probe_empty,
    table_reports,
)

RUN_PARTITIONS = ("env", "run_id")
TABLE_PARTITIONS = ("env", "run_id", "schema_name", "table_name")


def _format_options(format: str) -> dict:
    return {"header": "true"} if format == "csv" else {}


# Characters Spark escapes in partition folder names, as %XX.
_ESCAPED = set('"#%\'*/:=?\\{[]^\x7f') | {chr(c) for c in range(1, 32)}


def _partition_path(root: str, parts) -> str:
    """The Hive-style folder of one partition, values escaped as Spark escapes them."""
    def esc(v: str) -> str:
        return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in v)
    return root.rstrip("/") + "/" + "/".join(f"{name}={esc(value)}" for name, value in parts)


def _write_partition(df: DataFrame, root: str, parts, format: str = "parquet") -> None:
    """Write ``df`` into a partition folder of its own. Each write has a fresh write_id, so
    no two jobs ever commit into the same folder and nothing existing is replaced."""
    path = _partition_path(root, [*parts, ("write_id", write_id())])
    df.write.mode("errorifexists").format(format).options(**_format_options(format)).save(path)


def write_report(df: DataFrame, folder: str, env: str, run_id: str, format: str = "parquet") -> None:
    """Append a report for one run as a new write of that run.

    Earlier runs are never touched. Writing a run id again adds a newer write, and readers
    see only the newest write of each run, so a run written twice holds its rows once.
    """
    _write_partition(df, folder, [("env", env), ("run_id", run_id)], format)


def _latest_write(df: DataFrame, group) -> DataFrame:
    """Rows of the newest write within each group of partition values."""
    newest = df.groupBy(*group).agg(F.max("write_id").alias("_newest"))
    joined = df.join(newest, list(group))
    return joined.where(F.col("write_id") == F.col("_newest")).drop("_newest")


def read_report(spark: SparkSession, folder: str, env: str, run_id: str, schema: str | T.StructType,
                format: str = "parquet") -> DataFrame:
    """Rows of one run (its newest write), with the report columns in their written types
    followed by env and run_id. ``schema`` lists the report's own columns."""
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    own = [f for f in st.fields if f.name not in RUN_PARTITIONS]
    parts = [T.StructField(p, T.StringType()) for p in (*RUN_PARTITIONS, "write_id")]
    reader = spark.read.schema(T.StructType(own + parts)).format(format).options(**_format_options(format))
    df = reader.load(folder).where((F.col("env") == env) & (F.col("run_id") == run_id))
    return _latest_write(df, RUN_PARTITIONS).select(*[f.name for f in own], *RUN_PARTITIONS)


def written_tables(spark: SparkSession, folder: str, env: str, run_id: str) -> set:
    """(schema, table) pairs a run already wrote to a per-table report folder."""
    parts = T.StructType([T.StructField(p, T.StringType()) for p in (*TABLE_PARTITIONS, "write_id")])
    try:
        df = spark.read.schema(parts).parquet(folder)
    except AnalysisException:
        return set()
    rows = (
        df.where((F.col("env") == env) & (F.col("run_id") == run_id))
        .select("schema_name", "table_name").distinct().collect()
    )
    return {(r[0], r[1]) for r in rows}


def _write_table_part(df: DataFrame, folder: str, env: str, run_id: str, schema: str, table: str) -> None:
    own = df.drop("schema_name", "table_name")
    _write_partition(own, folder, [("env", env), ("run_id", run_id), ("schema_name", schema), ("table_name", table)])


def run_audit(spark: SparkSession, pairs: list, folder: str, env: str, run_id: str,
              checks=DEFAULT_CHECKS, buckets: int = 4, parallel: int = 4) -> DataFrame:
    """Audit pairs table by table into ``folder`` (general/, detail/, empty_tables/) and
    return the General report rows of the run.

    Up to ``parallel`` tables are audited at once: each is its own set of Spark jobs,
    submitted from its own driver thread, so many small tables keep the cluster busy and
    no plan ever unions hundreds of tables. Each table's Detail rows are written before
    its General row, and the General row marks the table as done: a restarted run with
    the same run id skips finished tables and writes the Detail rows of an unfinished
    table again as a newer write, which readers prefer over the older one. Nothing
    already written is deleted.
    """
    chosen = tuple(sorted(set(checks)))
    gpath, dpath, epath = f"{folder}/general", f"{folder}/detail", f"{folder}/empty_tables"
    done = written_tables(spark, gpath, env, run_id) | written_tables(spark, epath, env, run_id)
    todo = [p for p in pairs if (p.spec.schema, p.spec.table) not in done]

    def audit_one(pair: LayerPair) -> None:
        spec = pair.spec
        if probe_empty(pair.history):
            empty = spark.createDataFrame([(spec.schema, spec.table)], "schema_name string, table_name string")
            _write_table_part(empty.withColumn("is_empty", F.lit(True)), epath, env, run_id, spec.schema, spec.table)
            return
        if pair.statistics_table:
            collect_statistics(spark, pair.statistics_table)
        general, detail, cached = table_reports(pair, chosen, buckets)
        for c in cached:
            c.persist()
        try:
            _write_table_part(detail, dpath, env, run_id, spec.schema, spec.table)
            _write_table_part(general, gpath, env, run_id, spec.schema, spec.table)
        finally:
            for c in cached:
                c.unpersist()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for future in [pool.submit(audit_one, p) for p in todo]:
            future.result()
    return read_table_report(spark, gpath, env, run_id, general_schema(chosen))


def read_table_report(spark: SparkSession, folder: str, env: str, run_id: str, schema: str) -> DataFrame:
    """Rows of one run from a per-table report folder (each table's newest write), in the
    report's column order."""
    st = T._parse_datatype_string(schema)
    own = [f for f in st.fields if f.name not in TABLE_PARTITIONS]
    parts = [T.StructField(p, T.StringType()) for p in (*TABLE_PARTITIONS, "write_id")]
    try:
        df = spark.read.schema(T.StructType(own + parts)).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], st)
    df = df.where((F.col("env") == env) & (F.col("run_id") == run_id))
    return _latest_write(df, TABLE_PARTITIONS).select(*st.names)


def read_detail(spark: SparkSession, folder: str, env: str, run_id: str, checks=DEFAULT_CHECKS) -> DataFrame:
    """Detail report rows that ``run_audit`` wrote for one run."""
    return read_table_report(spark, f"{folder}/detail", env, run_id, detail_schema(checks))


def compare_runs(spark: SparkSession, folder: str, env: str, earlier: str, later: str, checks=DEFAULT_CHECKS) -> DataFrame:
    """General report values that differ between two runs kept in a report folder.

    One row per table and changed column: schema_name, table_name, measure, earlier_value,
    later_value, as text. NULL differs from every value but NULL, and a table that only one
    run reports has NULL on the other side.
    """
    def values(run_id: str, name: str) -> DataFrame:
        report = read_table_report(spark, f"{folder}/general", env, run_id, general_schema(checks))
        measures = ", ".join(f"named_struct('measure', {text(c)}, '{name}', CAST({ident(c)} AS STRING))" for c in report.columns[2:])
        return report.selectExpr("schema_name", "table_name", f"inline(array({measures}))")

    both = values(earlier, "earlier_value").join(
        values(later, "later_value"), ["schema_name", "table_name", "measure"], "full")
    return both.where("NOT (earlier_value <=> later_value)")


__all__ = [
    "LayerPair", "compare_runs", "detail_schema", "general_schema", "read_detail", "read_report", "read_table_report",
    "run_audit", "write_report", "written_tables",
]
