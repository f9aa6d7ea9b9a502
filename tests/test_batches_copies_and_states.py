"""Incremental audits, quarantine, copies and states at events, against plain Python."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strataudit.jobs import loans
from strataudit.operators.comparison import differing_dates, differing_keys
from strataudit.plans import incremental


@pytest.fixture(params=["plain", "odd"])
def folder(request, sf001, odd_dir):
    return sf001 if request.param == "plain" else odd_dir


def test_last_load_date_equals_a_full_audit(spark, folder):
    reports = loans.incremental_audit(spark, folder).collect()
    full = {r.table_name: r for r in loans.audit_run(spark, folder).collect()}
    for table, whole in full.items():
        mine = sorted((r for r in reports if r.table_name == table), key=lambda r: r.load_date)
        for name in ("ods_pk_doubles", "ods_row_count", "bk_counts", "ods_null_fields", "ods_max_length", "segmentation"):
            assert mine[-1][name] == whole[name], (table, name)
        assert sum(r.new_rows for r in mine) == whole.ods_row_count


def test_appended_files_alone_are_read(spark, odd_dir, scratch):
    """Two appends, with rows of the same load times in both, report the same as one."""
    history, spec = loans.read(spark, odd_dir, "ods_contract"), loans.spec(spark, odd_dir, loans.CONTRACT)
    path, state = f"{scratch}/history", f"{scratch}/state"
    parts = history.randomSplit([0.5, 0.5], seed=3)
    report = lambda at: {tuple(r) for r in incremental.report_by_load_date(spark, history.schema, spec, at).collect()}
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(path)
        incremental.audit_appended(spark, path, spec, state)
    stored = spark.read.parquet(f"{state}/days").groupBy("batch").agg(F.sum("_rows")).count()
    assert stored == 2
    incremental.audit_appended(spark, path, spec, state)
    assert spark.read.parquet(f"{state}/days").select("batch").distinct().count() == 2  # nothing new, nothing stored
    incremental.audit_appended(spark, path, spec, f"{scratch}/once")
    assert report(state) == report(f"{scratch}/once")


def test_quarantined_and_accepted_rows_are_the_batch(spark, folder, scratch):
    names = loans.read(spark, folder, "stg_contract").columns
    hexed = lambda df: df.select(*[F.hex(F.col(f.name).cast("binary")).alias(f.name) if f.dataType.simpleString() == "string" and f.name != "reasons"
                                   else F.col(f.name) for f in df.schema.fields])
    staging = [tuple(r) for r in hexed(loans.read(spark, folder, "stg_contract")).collect()]
    lengths = loans.staging_lengths(spark, folder, loans.CONTRACT)
    sound, expected = defaultdict(list), Counter()

    def valid(value):
        try:
            bytes.fromhex(value).decode()
            return True
        except UnicodeDecodeError:
            return False

    for row in staging:
        r = dict(zip(names, row))
        texts = {c: r[c] for c in lengths if r.get(c) is not None}
        reasons = [name for name, hit in (
            ("null_key", r["contract_id"] is None), ("null_load_ts", r["tech_load_ts"] is None),
            ("invalid_utf8", not all(map(valid, texts.values()))),
            ("too_long", any(len(v) // 2 > lengths[c] for c, v in texts.items()))) if hit]
        if reasons:
            expected[(*row, ", ".join(reasons))] += 1
        else:
            sound[r["contract_id"]].append(row)
    order = [names.index(c) for c in names if c not in ("contract_id", "tech_load_ts", "tech_job_id")] + [names.index("tech_job_id")]
    for rows in sound.values():
        latest = max(r[names.index("tech_load_ts")] for r in rows)
        rows.sort(key=lambda r: (r[names.index("tech_load_ts")] != latest, [(r[i] is None, r[i] if r[i] is not None else 0) for i in order]))
        expected.update((*row, "superseded") for row in rows[1:])
    for _ in range(2):  # checked again, the batch still has one copy
        assert Counter(tuple(r) for r in hexed(loans.quarantine_batch(spark, folder, scratch)).collect()) == expected


def test_differing_keys(spark, odd_dir):
    rows = loans.read(spark, odd_dir, "ods_contract")
    key = ["contract_id", "tech_load_ts"]
    assert differing_keys(rows, rows.repartition(3), key).isEmpty()
    day = rows.where("tech_load_ts IS NOT NULL").select(F.to_date("tech_load_ts")).first()[0]
    changed = rows.withColumn("note", F.when(F.to_date("tech_load_ts") == F.lit(day), F.lit("changed")).otherwise(F.col("note")))
    assert differing_dates(rows, changed) == [day]
    found = {tuple(r[:2]): (r[2], r[3]) for r in differing_keys(rows, changed, key).collect()}
    expected = rows.where(F.to_date("tech_load_ts") == F.lit(day)).where("NOT note <=> 'changed'").groupBy(*key).count().collect()
    assert found == {(r[0], r[1]): (r[2], r[2]) for r in expected}
    assert {tuple(r[:2]): (r[3], r[2]) for r in differing_keys(changed, rows, key).collect()} == found
