"""Whole warehouses: audits and loads driven by the catalog, validity periods, stepwise loads."""

import os
from collections import defaultdict

import brute
import pytest
from pyspark.sql import functions as F

from strataudit.jobs import loans
from strataudit.operators import versions
from strataudit.plans import sink
from strataudit.plans.audit import LayerPair
from strataudit.spec import TableSpec

BUSINESS = ["contract_no", "client_name", "branch_code", "currency", "amount", "rate", "open_date", "close_date",
            "status", "note", "legacy_code"]


def ascending(row, columns):
    return tuple((row[c] is None, row[c] if row[c] is not None else 0) for c in columns)


def one_per_time(rows, columns):
    """Key -> its versions in order of load time, the row that sorts first for each time."""
    times = defaultdict(dict)
    for r in rows:
        if r["contract_id"] is None or r["tech_load_ts"] is None:
            continue
        at = times[r["contract_id"]]
        if r["tech_load_ts"] not in at or ascending(r, columns) < ascending(at[r["tech_load_ts"]], columns):
            at[r["tech_load_ts"]] = r
    return {k: [at[t] for t in sorted(at)] for k, at in times.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_follow_their_definition(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want = set()
    for key, chain in one_per_time(brute.load(f"{path}/ods_contract.parquet"), [*BUSINESS, "tech_is_deleted"]).items():
        period = None
        for r in chain:
            state = tuple(r[c] for c in BUSINESS) if r["tech_is_deleted"] == 0 else None
            if period and period[0] != state:
                want.add((key, *period[0], period[1], r["tech_load_ts"]))
                period = None
            if state and not period:
                period = (state, r["tech_load_ts"])
        if period:
            want.add((key, *period[0], period[1], None))
    got = brute.spark_rows(loans.contract_periods(spark, path))
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_successive_rows_follow_their_definition(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    pair = loans.pair(spark, path, loans.CONTRACT)
    history = pair.history.where("tech_load_ts < TIMESTAMP_NTZ'2024-06-29 00:00:00'")
    first = min(r["tech_load_ts"] for r in brute.load(f"{path}/stg_contract.parquet") if r["tech_load_ts"])
    old = one_per_time([r for r in brute.load(f"{path}/ods_contract.parquet") if r["tech_load_ts"] < first.replace(hour=0)],
                       [*BUSINESS, "tech_is_deleted"])
    want = set()
    for key, chain in one_per_time(brute.load(f"{path}/stg_contract.parquet"), BUSINESS).items():
        before = old[key][-1] if key in old else None
        for r in chain:
            if before is None or before.get("tech_is_deleted") == 1 or any(before[c] != r[c] for c in BUSINESS):
                want.add((key, r["tech_load_ts"], *[r[c] for c in BUSINESS]))
            before = r
    got = versions.successive_rows(history, pair.staging, pair.spec)
    assert got.columns == history.columns
    rows = brute.spark_rows(got.select("contract_id", "tech_load_ts", *BUSINESS))
    assert len(rows) == len(want) and set(rows) == want


def test_runs_differ_only_where_the_load_changed_something(spark, scratch):
    staging = spark.createDataFrame([(1, "a")], "id int, v string").withColumn("tech_load_ts", F.expr("TIMESTAMP_NTZ'2024-01-02 00:00:00'"))
    pair = lambda rows: LayerPair(TableSpec("ODS_X", "t", ("id",), ("id",)), rows, staging)
    sink.run_audit(spark, [pair(staging)], scratch, "TEST", "1", (5, 11))
    sink.run_audit(spark, [pair(staging.union(staging)), LayerPair(TableSpec("ODS_X", "u"), staging, staging)], scratch, "TEST", "2", (5, 11))
    rows = {tuple(r) for r in sink.compare_runs(spark, scratch, "TEST", "1", "2", (5, 11)).collect()}
    assert rows == {("ODS_X", "t", "ods_row_count", "1", "2"), ("ODS_X", "u", "ods_row_count", None, "1"),
                    ("ODS_X", "u", "max_ts_ods", None, "2024-01-02")}
    assert sink.compare_runs(spark, scratch, "TEST", "2", "2", (5, 11)).isEmpty()
