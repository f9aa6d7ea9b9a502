"""Continuous checks over a history table read as a stream of appended rows.

Both monitors use only Spark's built-in streaming operators and keep their progress and
state in the query's checkpoint: the file source
logs which files each micro-batch read, and the state store holds the running
aggregates, so a restart resumes after the last committed batch and counts no row twice.
Their sinks write each batch once under its batch id, which makes the replay of a batch
after a failure harmless.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strataudit.functions.text import col, load_date
from strataudit.session import write_once


def start_freshness_monitor(stream: DataFrame, sink: str, checkpoint: str, table_name: str,
                            load_ts: str = "tech_load_ts", available_now: bool = True) -> StreamingQuery:
    """Running latest load date (NULL times as 1999-01-01) and row count of a stream.

    A global streaming aggregation in complete mode: the state store keeps one max and
    one count, and every batch writes the current one-row result under its batch id; the
    newest batch holds the current value.
    """
    agg = stream.agg(
        F.max(load_date(col(load_ts))).alias("max_load_date"),
        F.count(F.lit(1)).alias("row_count"),
    ).select(F.lit(table_name).alias("table_name"), "max_load_date", "row_count")
    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{sink}/batch_id={batch_id}")

    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_freshness(spark: SparkSession, sink: str) -> DataFrame:
    """The current value: the result of the newest committed batch."""
    batches = spark.read.schema("table_name string, max_load_date date, row_count bigint, batch_id bigint").parquet(sink)
    newest = batches.agg(F.max("batch_id").alias("batch_id"))
    return batches.join(newest, "batch_id").select("table_name", "max_load_date", "row_count")


def start_duplicate_key_monitor(stream: DataFrame, key, sink: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Running count of duplicated key values and surplus rows of a stream.

    Spark's streaming aggregation keeps one row count per key value in the state store
    (NULL parts group together) and, in update mode, emits the new count of every key a
    batch touched. Only keys that now hold two or more rows are logged, under the batch
    id (a replayed batch finds its entry committed and leaves it). Because counts only
    grow, the log answers both questions: every logged key is duplicated, and its largest
    logged count minus one is its surplus. The log holds duplicated keys only, so reading the totals
    stays cheap however many distinct keys the stream has seen.
    """
    counts = stream.groupBy(*[col(k) for k in key]).agg(F.count(F.lit(1)).alias("rows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.where(F.col("rows") >= 2), f"{sink}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_duplicate_keys(spark: SparkSession, sink: str, key) -> DataFrame:
    """Current totals: duplicate_keys and surplus_rows from the log of duplicated keys."""
    log = spark.read.parquet(sink)
    per_key = log.groupBy(*[col(k) for k in key]).agg(F.max("rows").alias("rows"))
    return per_key.agg(
        F.count(F.lit(1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def start_load_day_monitor(streams: dict[str, DataFrame], sink: str, checkpoint: str,
                           load_ts: str = "tech_load_ts", available_now: bool = True) -> StreamingQuery:
    """Log the days on which each table was loaded, from streams of their appended rows.

    One query watches all tables. Its state holds the days seen, so each day is logged by the
    first batch that brings it, and a restart goes on from the checkpoint.
    """
    days = [stream.select(F.lit(name).alias("table_name"), F.to_date(col(load_ts)).alias("load_date"))
            for name, stream in streams.items()]
    seen = reduce(DataFrame.unionByName, days).where("load_date IS NOT NULL").dropDuplicates(["table_name", "load_date"])

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{sink}/batch_id={batch_id}")

    writer = seen.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_missed_loads(spark: SparkSession, sink: str) -> DataFrame:
    """Alarms so far: each run of days on which a table that is due daily got no load.

    Returns table_name, last_load_date (before the run), next_load_date (NULL while none came)
    and missed_days, up to the latest load day of any table.
    """
    days = spark.read.schema("table_name string, load_date date").parquet(sink).distinct()
    latest = days.agg(F.max("load_date").alias("latest"))
    following = days.crossJoin(F.broadcast(latest)).selectExpr(  # one row
        "table_name", "load_date AS last_load_date", "latest",
        "lead(load_date) OVER (PARTITION BY table_name ORDER BY load_date) AS next_load_date")
    missed = "datediff(coalesce(next_load_date, date_add(latest, 1)), last_load_date) - 1"
    return following.selectExpr("table_name", "last_load_date", "next_load_date", f"{missed} AS missed_days").where("missed_days > 0")


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None,
                format: str = "parquet") -> DataFrame:
    """Files arriving in ``folder`` as a stream, optionally a few files per batch."""
    reader = spark.readStream.schema(schema).format(format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)
