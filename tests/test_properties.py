"""Properties over random small tables: reconciliation against its plain definition,
idempotent latest versions, buckets that add up, and audit restarts."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from strataudit.operators import tables as tabops
from strataudit.operators import versions as verops
from strataudit.plans import audit as auditplan
from strataudit.plans import sink
from strataudit.spec import TableSpec

SPEC = TableSpec("ODS_T", "t", key=("id", "tech_load_ts"), staging_key=("id",))
HIST_TIMES = [dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 11), None]
STG_TIMES = [dt.datetime(2024, 3, 11), dt.datetime(2024, 3, 11, 1), None]
ids = st.sampled_from([1, 2, 3, 4, None])
values = st.sampled_from(["a", "b", "", None])
hist_rows = st.lists(st.tuples(ids, values, st.sampled_from(HIST_TIMES), st.sampled_from([0, 1, None])), max_size=12)
stg_rows = st.lists(st.tuples(ids, values, st.sampled_from(STG_TIMES)), min_size=1, max_size=8)


def frames(spark, hist, stg):
    h = spark.createDataFrame(hist, "id int, v string, tech_load_ts timestamp_ntz, tech_is_deleted int")
    s = spark.createDataFrame(stg, "id int, v string, tech_load_ts timestamp_ntz")
    return h, s


def as_dicts(rows, cols):
    return [{c: (v.encode() if isinstance(v, str) else v) for c, v in zip(cols, r)} for r in rows]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(hist=hist_rows, stg=stg_rows)
def test_reconcile_matches_definition(spark, hist, stg):
    h, s = frames(spark, hist, stg)
    r = verops.reconcile(h, s, SPEC).collect()[0]
    hd = as_dicts(hist, ["id", "v", "tech_load_ts", "tech_is_deleted"])
    sd = as_dicts(stg, ["id", "v", "tech_load_ts"])
    want = brute.reconcile(hd, sd, ["id"], ["v"], "tech_is_deleted")
    assert (r.inserts, r.updates, r.deletes, r.expected, r.actual, r.gap_rows, r.increment_ok) == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(hist=hist_rows.filter(bool))
def test_latest_is_idempotent_and_buckets_add_up(spark, hist):
    h, _ = frames(spark, hist, [(1, "a", None)])
    latest = verops.latest_per_key(h, ["id"])
    again = verops.latest_per_key(latest, ["id"])
    assert sorted(map(repr, latest.collect())) == sorted(map(repr, again.collect()))
    dist = tabops.key_distribution(h, ["id", "tech_load_ts"], 4).collect()
    assert sum(r.row_count for r in dist) == len(hist) and len(dist) == 4


def test_run_audit_restart_skips_finished_tables(spark, scratch):
    h = spark.createDataFrame([(1, "a", dt.datetime(2024, 3, 1), 0)],
                              "id int, v string, tech_load_ts timestamp_ntz, tech_is_deleted int")
    s = spark.createDataFrame([(1, "b", dt.datetime(2024, 3, 2))], "id int, v string, tech_load_ts timestamp_ntz")
    pairs = [auditplan.LayerPair(TableSpec("ODS_T", name, key=("id", "tech_load_ts"), staging_key=("id",)), h, s)
             for name in ("one", "two")]
    first = sink.run_audit(spark, pairs[:1], scratch, "TEST", "r1")
    assert first.count() == 1
    # A restart with both tables rewrites nothing for "one" and adds "two".
    second = sink.run_audit(spark, pairs, scratch, "TEST", "r1")
    assert sorted(r.table_name for r in second.collect()) == ["one", "two"]
    detail = spark.read.parquet(f"{scratch}/detail").where("run_id = 'r1'")
    assert detail.groupBy("table_name").count().where(F.col("count") != 4).count() == 0


clean_hist = st.lists(st.tuples(st.sampled_from([1, 2, 3, 4, 5]), values, st.sampled_from(HIST_TIMES[:2]),
                                st.sampled_from([0, 1])), max_size=10)
single_time_stg = st.lists(st.tuples(st.sampled_from([1, 2, 3, 4, 5, 6]), values,
                                     st.just(dt.datetime(2024, 3, 11))), min_size=1, max_size=8)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(hist=clean_hist, stg=single_time_stg)
def test_load_with_tombstones_passes_reconciliation_and_is_idempotent(spark, hist, stg):
    h, s = frames(spark, hist, stg)
    inc = verops.increment_rows(h, s, SPEC, tombstones=True)
    loaded = h.unionByName(inc)
    r = verops.reconcile(loaded, s, SPEC).collect()[0]
    assert r.increment_ok, (r.inserts, r.updates, r.deletes, r.actual)
    assert verops.increment_rows(loaded, s, SPEC, tombstones=True).count() == 0
