"""Physical plans: scans do not grow with the number of columns, no Python runs on the
executors, and hot keys are cut down before the shuffle."""

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from strataudit.jobs import loans
from strataudit.operators import columns as colops
from strataudit.operators import versions as verops


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def nodes(text: str, name: str) -> int:
    """Number of plan nodes called ``name`` (each has one numbered detail header)."""
    return len(re.findall(rf"^\(\d+\) {name}", text, flags=re.M))


def test_column_checks_scan_once_however_wide(spark, scratch):
    wide = spark.range(100).select(*[F.col("id").cast("string").alias(f"c{i}") for i in range(60)])
    wide.write.parquet(f"{scratch}/wide")
    df = spark.read.parquet(f"{scratch}/wide")
    text = plan(colops.column_profile(df, {f"c{i}": 3 for i in range(60)}, chars=True))
    assert nodes(text, "Scan parquet") == 1
    assert "Python" not in text


def test_no_python_in_loan_jobs(spark, sf001):
    for job in (loans.general_report, loans.detail_report, loans.increment_diff, loans.top_values,
                loans.redundant_versions, loans.invalid_utf8_rows):
        text = plan(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_latest_per_key_limits_before_the_shuffle(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "ods_contract.parquet"))
    text = plan(verops.latest_per_key(df, ["contract_id"]))
    tree = text.split("\n\n")[0].splitlines()
    below_exchange = tree[next(i for i, line in enumerate(tree) if "Exchange" in line) + 1:]
    # Lower lines of the tree run first: a group limit under the exchange runs before it.
    assert any("WindowGroupLimit" in line for line in below_exchange)
    assert "row_number(), 1, Partial" in text


def test_reconciliation_pushes_load_time_filters(spark, sf001):
    text = plan(loans.increment_with_deletes(spark, sf001))
    assert "LessThan(tech_load_ts" in text and "GreaterThanOrEqual(tech_load_ts" in text


def test_versions_of_one_key_are_dealt_out_by_load_time(spark, sf001, monkeypatch):
    pair = loans.pair(spark, sf001, loans.CONTRACT)
    few = verops.successive_rows(pair.history, pair.staging, pair.spec)
    monkeypatch.setattr(verops, "FEW_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        many = verops.successive_rows(pair.history, pair.staging, pair.spec)
        dealt = re.findall(r"Left keys \[\d+\]: (.*)\n.*\nJoin type: LeftSemi", plan(many))
        assert any("contract_id" in keys and "tech_load_ts" in keys for keys in dealt), dealt
        assert many.count() == few.count() and many.exceptAll(few).isEmpty()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
