"""Incremental loads into an append-only history table.

A batch's increment is computed once against the history and recorded in a folder beside it, under
the identity of the load. Whatever happens afterwards, a rerun from any session appends only recorded
rows that the history still lacks, so every load takes effect exactly once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataudit.functions.text import col
from strataudit.operators.current import CurrentVersions
from strataudit.operators.versions import increment_rows, reconcile, successive_rows, ts_literal
from strataudit.session import committed, materialize, shared_dir, write_once
from strataudit.spec import TableSpec


def load_identity(staging: DataFrame, *mode: bool) -> str:
    """Names a load by the content of its batch, whatever the order of rows."""
    row = F.xxhash64(*[col(c) for c in staging.columns])
    content = staging.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.pmod(row, F.lit(1_000_003)))).first()
    return hashlib.sha256(repr((*mode, *content)).encode()).hexdigest()[:24]


def _held(history: DataFrame, rows: DataFrame, load_ts: str, name: str) -> DataFrame:
    """How often the history holds each of the rows, by `_row`.

    Equal rows have equal load times, so only that stretch of the history is read.
    """
    first, last = rows.agg(F.min(col(load_ts)), F.max(col(load_ts))).first()
    times = col(load_ts).isNull()
    if first is not None:
        times = times | col(load_ts).between(ts_literal(first, history, load_ts), ts_literal(last, history, load_ts))
    same = history.where(times).select(F.xxhash64(*[col(c) for c in history.columns]).alias("_row"))
    return same.join(rows.select("_row").distinct(), "_row", "left_semi").groupBy("_row").agg(F.count(F.lit(1)).alias(name))


def _not_yet_loaded(increment: DataFrame, history: DataFrame, load_ts: str) -> DataFrame:
    """Rows of a recorded increment that the history doesn't hold once more than before the load."""
    left = increment.join(_held(history, increment, load_ts, "_now"), "_row", "left").where(F.coalesce("_now", F.lit(0)) <= F.col("_before"))
    return left.select(*[col(c) for c in history.columns])


def load_record(history_path: str, load: str) -> str:
    """Where the increment of a load is recorded: beside the history, so that every session finds it."""
    return f"{history_path.rstrip('/')}.loads/{load}"


def recorded_increment(spark: SparkSession, history_path: str, staging: DataFrame, spec: TableSpec, tombstones: bool,
                       format: str, every_version: bool = False, current: CurrentVersions | None = None) -> DataFrame:
    """The increment of a batch as first computed, with how often the history held each row then.

    It is written once under the load's identity, so a load that runs again, after it finished or
    stopped half-way, works on the same rows. With ``current`` the batch is compared with the
    latest versions kept there and not with the whole history.
    """
    load = load_identity(staging, tombstones, *([True] if every_version else []))
    path = load_record(history_path, load)
    history = spark.read.format(format).load(history_path)
    if not committed(spark, path):
        known = current.of(staging) if current else history
        implied = (successive_rows(known, staging, spec) if every_version
                   else increment_rows(known, staging, spec, tombstones=tombstones))
        rows = materialize(implied.withColumn("_row", F.xxhash64(*[col(c) for c in history.columns])), "increment")
        held = _held(history, rows, spec.load_ts, "_before")
        write_once(rows.join(held, "_row", "left").withColumn("_before", F.coalesce("_before", F.lit(0))), path)
    recorded = spark.read.parquet(path)
    if current:
        current.add(recorded.select(*[col(c) for c in history.columns]), load)
    return recorded


def append_increment(spark: SparkSession, history_path: str, staging: DataFrame, spec: TableSpec,
                     tombstones: bool = False, format: str = "parquet") -> DataFrame:
    """Append to the history at ``history_path`` the rows the batch implies and return them.

    With ``tombstones`` the batch is a full snapshot and vanished live keys get a
    tombstone. An empty batch appends nothing (an empty snapshot is taken as a failed
    delivery, not as the deletion of everything). The same batch loaded again appends, and
    returns, only what an earlier run left out.
    """
    if staging.isEmpty():
        return spark.read.format(format).load(history_path).limit(0)
    recorded = recorded_increment(spark, history_path, staging, spec, tombstones, format)
    return _append_recorded(spark, history_path, recorded, spec, format)


def _append_recorded(spark: SparkSession, history_path: str, recorded: DataFrame, spec: TableSpec, format: str) -> DataFrame:
    """Append what the history still lacks of a recorded increment and return it."""
    history = spark.read.format(format).load(history_path)
    missing = materialize(_not_yet_loaded(recorded, history, spec.load_ts), "increment")
    missing.write.mode("append").format(format).save(history_path)
    return missing


def load_batch(spark: SparkSession, history_path: str, staging: DataFrame, spec: TableSpec,
               format: str = "parquet") -> DataFrame:
    """Load one delivered batch into the history at ``history_path`` and reconcile the load.

    A history with a deletion flag takes the batch as a full snapshot and gets tombstones.
    Returns one row: schema_name, table_name, appended_rows (tombstones included), tombstones
    (NULL without the flag), expected, actual, gap_rows, increment_ok. The counts are those of
    the recorded load, so a rerun returns the same row and appends nothing. An empty batch
    loads nothing and leaves the reconciliation NULL.
    """
    flagged = spec.has_flag(spark.read.format(format).load(history_path))
    if staging.isEmpty():
        appended = stones = 0
    else:
        recorded = recorded_increment(spark, history_path, staging, spec, flagged, format)
        _append_recorded(spark, history_path, recorded, spec, format)
        stone = F.count_if(col(spec.deleted_flag) == 1) if flagged else F.lit(0)
        appended, stones = recorded.agg(F.count(F.lit(1)), stone).first()
    checked = reconcile(spark.read.format(format).load(history_path), staging, spec)
    return checked.select(
        F.lit(spec.schema).alias("schema_name"), F.lit(spec.table).alias("table_name"),
        F.lit(appended).cast("bigint").alias("appended_rows"),
        F.lit(stones if flagged else None).cast("bigint").alias("tombstones"),
        "expected", "actual", "gap_rows", "increment_ok")


def load_and_reconcile(history: DataFrame, staging: DataFrame, spec: TableSpec) -> DataFrame:
    """Load a snapshot batch with tombstones into ``history`` and reconcile the result.

    Shows whether a load made by the rules passes the reconciliation: the appended rows
    are materialized, unioned with the history, and the union is reconciled with the
    batch. Returns inserts, updates, deletes, expected, actual, gap_rows, increment_ok.
    """
    shared_dir(history.sparkSession)
    inc = materialize(increment_rows(history, staging, spec, tombstones=True), "increment")
    loaded = history.unionByName(inc)
    return reconcile(loaded, staging, spec).drop("status")


def start_increment_loader(staging_stream: DataFrame, history_path: str, spec: TableSpec,
                           checkpoint: str, log_path: str, available_now: bool = True,
                           format: str = "parquet", every_version: bool = False):
    """Load staging rows into the history continuously as they arrive.

    Each micro-batch is an increment (no tombstones), loaded like any batch by
    ``append_increment``: a batch replayed by this or another stream appends nothing more.
    With ``every_version`` each changed version of a key is appended (``successive_rows``), so
    the history doesn't depend on how arrivals were cut into micro-batches.
    The history is read once; each micro-batch is then compared with the latest versions in the
    buckets of its own keys (see ``CurrentVersions``).
    A per-batch log records staging rows and the rows its load implied, written once per
    batch id so a replayed batch leaves one entry.
    """
    spark = staging_stream.sparkSession
    shared_dir(spark)
    current: list[CurrentVersions] = []  # made for the first rows that arrive

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read the micro-batch's files once for its identity, load and log
        rows = implied = batch.count()
        if rows:
            recorded = recorded_increment(spark, history_path, batch, spec, False, format, every_version)
            _append_recorded(spark, history_path, recorded, spec, format)
            implied = recorded.count()
        log = spark.createDataFrame([(int(batch_id), int(rows), int(implied))],
                                    "batch_id bigint, staging_rows bigint, appended_rows bigint")
        write_once(log, f"{log_path}/batch={batch_id}")
        batch.unpersist()

    writer = staging_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_load_log(spark: SparkSession, log_path: str) -> DataFrame:
    log = spark.read.schema("batch_id bigint, staging_rows bigint, appended_rows bigint").parquet(log_path)
    return log.select("batch_id", "staging_rows", "appended_rows")
