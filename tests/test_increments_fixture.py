"""Increment reconciliation, classification and loads on a nine-key history."""

import pytest
from pyspark.sql import functions as F

from strataudit.operators import versions as verops
from strataudit.operators.loads import append_increment, load_and_reconcile
from strataudit.spec import TableSpec

T0, T1, T2 = "2024-03-01 00:00:00", "2024-03-05 00:00:00", "2024-03-11 00:00:00"
SPEC = TableSpec("ODS_T", "t", key=("id", "tech_load_ts"), staging_key=("id",))

BEFORE = [
    (1, "a", T0, 0), (2, "b", T0, 0), (3, None, T0, 0), (4, None, T0, 0), (5, "e", T0, 0),
    (6, "f", T0, 0), (6, "f", T1, 1), (7, "g", T0, 0), (7, "g", T1, 1), (9, "old", T0, 0), (9, "new", T1, 0),
]
LOADED = [(2, "B", T2, 0), (4, "d", T2, 0), (5, "e", T2, 1), (6, "f", T2, 0), (8, "h", T2, 0)]
STAGING = [(1, "a", T2), (2, "B", T2), (3, None, T2), (4, "d", T2), (6, "f", T2), (8, "h", T2), (9, "new", T2)]


def history(spark, rows, flag=True):
    df = spark.createDataFrame(rows, "id int, v string, ts string, tech_is_deleted int").select(
        "id", "v", F.col("ts").cast("timestamp_ntz").alias("tech_load_ts"), "tech_is_deleted"
    )
    return df if flag else df.drop("tech_is_deleted")


def staging(spark, rows):
    return spark.createDataFrame(rows, "id int, v string, ts string").select(
        "id", "v", F.col("ts").cast("timestamp_ntz").alias("tech_load_ts")
    )


def result(df):
    r = df.collect()
    assert len(r) == 1
    return r[0]


def test_correct_increment_with_tombstones(spark):
    r = result(verops.reconcile(history(spark, BEFORE + LOADED), staging(spark, STAGING), SPEC))
    assert (r.status, r.inserts, r.updates, r.deletes, r.expected, r.actual, r.gap_rows, r.increment_ok) == (
        "checked", 2, 2, 1, 5, 5, 0, True)


def test_correct_increment_without_tombstones(spark):
    rows = BEFORE + [x for x in LOADED if x[0] not in (5, 6)]
    r = result(verops.reconcile(history(spark, rows, flag=False), staging(spark, STAGING), SPEC))
    assert (r.inserts, r.updates, r.deletes, r.expected, r.actual, r.increment_ok) == (1, 2, None, 3, 3, True)


@pytest.mark.parametrize(
    "case, expected",
    [
        ("lost_row", (2, 2, 1, 4, False)),
        ("errors_cancel", (2, 2, 1, 5, True)),
        ("two_load_times", (2, 2, 1, 4, False)),
        ("null_key", (3, 2, 2, 5, False)),
        ("null_flag", (2, 1, 1, 5, False)),
    ],
)
def test_edge_cases(spark, case, expected):
    hist, stg = list(BEFORE + LOADED), list(STAGING)
    gap = 0
    if case == "lost_row":
        hist = [r for r in hist if r[0] != 8]
    elif case == "errors_cancel":
        hist = [r for r in hist if r[0] != 8] + [(99, "h", T2, 0)]
    elif case == "two_load_times":
        moved = "2024-03-10 00:00:00"
        hist = [(2, "B", moved, 0) if r == (2, "B", T2, 0) else r for r in hist]
        stg = [(2, "B", moved) if r[0] == 2 else r for r in stg]
        gap = 1
    elif case == "null_key":
        hist = hist + [(None, "n", T0, 0)]
        stg = stg + [(None, "n", T2)]
    elif case == "null_flag":
        hist = [(2, "b", T0, None) if r == (2, "b", T0, 0) else r for r in hist]
    r = result(verops.reconcile(history(spark, hist), staging(spark, stg), SPEC))
    assert (r.inserts, r.updates, r.deletes, r.actual, r.increment_ok) == expected
    assert r.gap_rows == gap


def test_empty_staging_is_skipped(spark):
    r = result(verops.reconcile(history(spark, BEFORE + LOADED), staging(spark, []), SPEC))
    assert r.status == "skipped" and r.increment_ok is None and r.inserts is None


def test_classification(spark):
    got = {r.id: r.change for r in verops.classify_changes(
        history(spark, BEFORE + LOADED), staging(spark, STAGING), SPEC).collect()}
    assert got == {1: "unchanged", 2: "update", 3: "unchanged", 4: "update", 5: "delete",
                   6: "insert", 7: "deleted", 8: "insert", 9: "unchanged"}


def test_increment_rows_rebuild_the_load(spark):
    got = verops.increment_rows(history(spark, BEFORE), staging(spark, STAGING), SPEC, tombstones=True)
    rows = sorted((r.id, r.v, r.tech_load_ts.strftime("%Y-%m-%d %H:%M:%S"), r.tech_is_deleted) for r in got.collect())
    assert rows == sorted(LOADED)


def test_load_then_reconcile_passes(spark):
    r = result(load_and_reconcile(history(spark, BEFORE), staging(spark, STAGING), SPEC))
    assert (r.inserts, r.updates, r.deletes, r.expected, r.actual, r.increment_ok) == (2, 2, 1, 5, 5, True)


def test_append_is_idempotent(spark, scratch):
    path = f"{scratch}/history"
    history(spark, BEFORE).write.parquet(path)
    stg = staging(spark, STAGING + [(None, "x", T2), (10, "late", None)])
    first = append_increment(spark, path, stg, SPEC, tombstones=True)
    assert first.count() == 6  # five rows of the load plus the new key 10 with a NULL load time
    again = append_increment(spark, path, stg, SPEC, tombstones=True)
    assert again.count() == 0
    assert spark.read.parquet(path).count() == len(BEFORE) + 6


def test_latest_per_key_is_idempotent_and_breaks_ties(spark):
    rows = [(1, "b", T0, 0), (1, "a", T0, 0), (1, "z", None, 0), (None, "q", T0, 0), (None, "p", T0, 0)]
    h = history(spark, rows)
    latest = verops.latest_per_key(h, ["id"])
    got = sorted(((r.id is None, r.id), r.v) for r in latest.collect())
    assert got == [((False, 1), "a"), ((True, None), "p")]
    assert sorted(map(tuple, verops.latest_per_key(latest, ["id"]).collect()), key=str) == sorted(
        map(tuple, latest.collect()), key=str)


def test_snapshots(spark):
    h = history(spark, BEFORE + LOADED)
    current = {r.id: r.v for r in verops.current_snapshot(h, SPEC).collect()}
    assert current == {1: "a", 2: "B", 3: None, 4: "d", 6: "f", 8: "h", 9: "new"}
    past = {r.id: r.v for r in verops.as_of_snapshot(h, SPEC, "2024-03-06 00:00:00").collect()}
    assert past == {1: "a", 2: "b", 3: None, 4: None, 5: "e", 9: "new"}
    deleted = {r.id: r.versions for r in verops.deleted_keys(h, SPEC).collect()}
    assert deleted == {5: 2, 7: 2}


def test_increment_diff_finds_cancelling_errors(spark):
    hist = [r for r in BEFORE + LOADED if r[0] != 8] + [(99, "h", T2, 0)]
    got = {r.id: (r.missing, r.stray) for r in verops.increment_diff(history(spark, hist), staging(spark, STAGING), SPEC).collect()}
    assert got == {8: (1, 0), 99: (0, 1)}


def test_redundant_versions(spark):
    rows = [(1, "a", T0, 0), (1, "a", T1, 0), (1, "a", T2, 0), (1, "a", T2, 0),
            (2, "a", T0, 0), (2, "b", T1, 0), (3, "a", T0, 0), (3, "a", T1, 0), (3, "b", T1, 0)]
    got = sorted((r.id, str(r.tech_load_ts), r.copies) for r in verops.redundant_versions(history(spark, rows), SPEC).collect())
    assert got == [(1, "2024-03-05 00:00:00", 1), (1, "2024-03-11 00:00:00", 2)]
