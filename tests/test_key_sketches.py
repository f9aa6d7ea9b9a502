"""Keys shared by two tables, estimated from stored sketches."""

import os

import pytest

import brute
from strataudit.jobs import loans
from strataudit.operators.key_sketches import compare_keys, key_sketches

COUNTS = ("left_keys", "right_keys", "shared_keys", "only_left", "only_right")


def counts(left: set, right: set) -> tuple:
    return len(left), len(right), len(left & right), len(left - right), len(right - left)


def test_small_tables_are_exact(spark):
    left = [(1, "a|b", "c"), (1, "a|b", "c"), (2, "a", "b|c"), (2, None, "c"), (None, "x", "y")]
    right = [("a", "b|c", 1), ("a|b", "d", 1)]
    a = key_sketches(spark.createDataFrame([(None, *r[1:]) if r[0] is None else (f"2024-01-0{r[0]}", *r[1:]) for r in left],
                                           "day string, k1 string, `k.2` string").selectExpr("cast(day AS timestamp) AS day", "k1", "`k.2`"), ["k1", "k.2"], "day")
    b = key_sketches(spark.createDataFrame(right, "k1 string, k2 string, n int").selectExpr("*", "timestamp'2024-01-01' AS day"), ["k1", "k2"], "day")
    assert a.count() == 3 and b.count() == 1
    assert tuple(compare_keys(a, b).first()) == (3, 2, 1, 2, 1, 0)
    assert tuple(compare_keys(a.where("load_date = '2024-01-01'"), b).first()) == (1, 2, 0, 1, 2, 0)
    assert tuple(compare_keys(a.where("false"), b).first()) == (0, 2, 0, 0, 2, 0)
    assert tuple(compare_keys(a.unionAll(a), a).first()) == (3, 3, 3, 0, 0, 0)


def test_large_tables_stay_within_the_margin(spark):
    ids = lambda first, last, kind: spark.range(first, last).selectExpr(f"CAST(id AS {kind}) AS id", "timestamp'2024-01-01' + make_dt_interval(id % 3) AS ts")
    found = compare_keys(key_sketches(ids(0, 200_000, "int"), ["id"], "ts"), key_sketches(ids(150_000, 260_000, "bigint"), ["id"], "ts")).first()
    assert 0 < found.margin < 7_000
    for name, expected in zip(COUNTS, (200_000, 110_000, 50_000, 150_000, 60_000)):
        assert abs(found[name] - expected) <= found.margin, name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keys_of_both_layers(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    found = {r.table_name: r for r in loans.layer_key_overlap(spark, data).collect()}
    assert len(found) == 2
    for table, (history, staging, key) in loans.LOAN_TABLES.items():
        left, right = ({r[key] for r in brute.load(f"{data}/{name}.parquet")} - {None} for name in (history, staging))
        for name, expected in zip(("history_keys", "staging_keys", "shared_keys", "only_history", "only_staging"), counts(left, right)):
            assert abs(found[table][name] - expected) <= found[table].margin, (table, name)
