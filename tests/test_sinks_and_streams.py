"""Report folders and streaming monitors on small made-up tables."""

import datetime as dt

from strataudit.plans.sink import read_report, write_report
from strataudit.streaming import monitors

SCHEMA = "schema_name string, table_name string, ods_row_count bigint, max_ts_ods date"


def test_report_runs_accumulate_and_rewrites_read_once(spark, scratch):
    report = spark.createDataFrame([("ODS_T", "a", 3, dt.date(2024, 3, 1)), ("ODS_T", "b", 5, None)], SCHEMA)
    write_report(report, scratch, "TEST", "run1")
    write_report(report.limit(1), scratch, "TEST", "run2")
    write_report(report, scratch, "TEST", "run2")
    run1 = read_report(spark, scratch, "TEST", "run1", SCHEMA)
    run2 = read_report(spark, scratch, "TEST", "run2", SCHEMA)
    assert run1.count() == 2 and run2.count() == 2
    assert run2.columns == ["schema_name", "table_name", "ods_row_count", "max_ts_ods", "env", "run_id"]
    assert dict(run2.dtypes)["max_ts_ods"] == "date"
    assert read_report(spark, scratch, "PROD", "run1", SCHEMA).count() == 0


def test_report_sink_writes_csv(spark, scratch):
    report = spark.createDataFrame([("ODS_T", "a", 3, dt.date(2024, 3, 1))], SCHEMA)
    write_report(report, scratch, "TEST", "run1", format="csv")
    assert read_report(spark, scratch, "TEST", "run1", SCHEMA, format="csv").collect()[0].ods_row_count == 3


def test_freshness_monitor_restarts_without_double_counting(spark, scratch):
    schema = "id bigint, tech_load_ts timestamp_ntz"
    rows = [(i, dt.datetime(2024, 3, 1 + i % 5)) for i in range(40)] + [(99, None)]
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    spark.createDataFrame(rows[:20], schema).repartition(2).write.parquet(src)
    stream = monitors.file_stream(spark, src, spark.createDataFrame([], schema).schema, 1)
    monitors.start_freshness_monitor(stream, sink, ckpt, "t").awaitTermination()
    spark.createDataFrame(rows[20:], schema).repartition(2).write.mode("append").parquet(src)
    stream = monitors.file_stream(spark, src, spark.createDataFrame([], schema).schema, 1)
    monitors.start_freshness_monitor(stream, sink, ckpt, "t").awaitTermination()
    got = monitors.read_freshness(spark, sink).collect()
    assert [(r.max_load_date, r.row_count) for r in got] == [(dt.date(2024, 3, 5), 41)]


def test_streaming_loader_appends_what_a_batch_load_would(spark, scratch):
    from pyspark.sql import functions as F

    from strataudit.operators.loads import read_load_log, start_increment_loader
    from strataudit.operators.versions import increment_rows
    from strataudit.spec import TableSpec

    spec = TableSpec("ODS_T", "t", key=("id", "tech_load_ts"), staging_key=("id",))
    hist_schema = "id int, v string, tech_load_ts timestamp_ntz, tech_is_deleted int"
    stg_schema = "id int, v string, tech_load_ts timestamp_ntz"
    t0, t1 = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 11)
    history = spark.createDataFrame([(1, "a", t0, 0), (2, "b", t0, 0), (3, "c", t0, 1)], hist_schema)
    staging = spark.createDataFrame([(1, "a", t1), (2, "B", t1), (3, "c", t1), (4, "d", t1), (None, "x", t1)], stg_schema)
    want = sorted(map(tuple, increment_rows(history, staging, spec).collect()), key=repr)
    path, src = f"{scratch}/history", f"{scratch}/arrivals"
    history.write.parquet(path)
    staging.repartition(2).write.parquet(src)
    stream = spark.readStream.schema(staging.schema).option("maxFilesPerTrigger", 1).parquet(src)
    start_increment_loader(stream, path, spec, f"{scratch}/ckpt", f"{scratch}/log").awaitTermination()
    loaded = spark.read.parquet(path).where(F.col("tech_load_ts") == F.lit(t1))
    assert sorted(map(tuple, loaded.collect()), key=repr) == want
    assert read_load_log(spark, f"{scratch}/log").agg(F.sum("appended_rows")).first()[0] == len(want)
