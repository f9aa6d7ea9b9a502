"""Loads that run again append nothing more; reports and texts follow the data, not the session."""

import pytest

from strataudit.jobs import loans
from strataudit.operators import columns, tables
from strataudit.operators.loads import append_increment
from strataudit.session import new_folder


@pytest.mark.parametrize("tombstones", [False, True])
def test_second_and_third_load_append_nothing(spark, odd_dir, tombstones):
    pair = loans.pair(spark, odd_dir, loans.CONTRACT)
    path = new_folder(spark, "history")
    pair.history.write.parquet(path)
    before = pair.history.count()
    first = append_increment(spark, path, pair.staging, pair.spec, tombstones=tombstones).count()
    assert first > 300  # many of these tie with history rows on load time
    for _ in range(2):
        assert append_increment(spark, path, pair.staging, pair.spec, tombstones=tombstones).count() == 0
    assert spark.read.parquet(path).count() == before + first


def test_load_stopped_half_way_is_completed(spark, odd_dir, monkeypatch):
    from strataudit.operators import loads
    pair = loans.pair(spark, odd_dir, loans.CONTRACT)
    path = new_folder(spark, "history")
    pair.history.write.parquet(path)
    recorded = loads.recorded_increment(spark, path, pair.staging, pair.spec, False, "parquet")
    half = recorded.where("pmod(_row, 2) = 0").select(pair.history.columns)
    done, total = half.count(), recorded.count()
    half.write.mode("append").parquet(path)
    assert 0 < done < total
    assert append_increment(spark, path, pair.staging, pair.spec).count() == total - done


def test_results_follow_files_added_from_outside(spark):
    path = new_folder(spark, "rows")
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a")], "k int, v string")
    rows.write.parquet(path)
    assert tables.duplicate_key_rows(spark.read.parquet(path), ["k"]).count() == 1
    rows.write.mode("append").parquet(path)
    assert tables.duplicate_key_rows(spark.read.parquet(path), ["k"]).count() == 2


def test_time_text_ignores_the_session_time_zone(spark):
    late = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:10:00' AS t")  # skipped by clocks in New York
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert columns.top_values(late).first().top_value == "2024-03-10 02:10:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_audit_stores_detail_and_empty_tables(spark, odd_dir):
    folder = new_folder(spark, "audit")
    assert loans.audit_many_tables(spark, odd_dir, folder).count() == 2
    detail = spark.read.parquet(f"{folder}/detail")
    assert {r.table_name for r in detail.select("table_name").distinct().collect()} == {"contract", "account_balance"}
    assert spark.read.parquet(f"{folder}/empty_tables").count() == 0
