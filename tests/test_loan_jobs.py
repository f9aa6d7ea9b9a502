"""The loan-warehouse jobs against plain-Python versions of their definitions, on the
regular tables and on the odd copy with NULLs, repeated rows and repeated keys."""

import os
from collections import Counter

import pytest

import brute
from strataudit.jobs import loans

FOLDERS = ["sf0.01", "odd"]
TECH = ("tech_load_ts", "tech_job_id", "tech_is_deleted")


@pytest.fixture(scope="module", params=FOLDERS)
def data(request, data_root):
    d = os.path.join(data_root, request.param)
    tables = {}
    for name in ("ods_contract", "stg_contract", "ods_account_balance", "stg_account_balance"):
        path = os.path.join(d, f"{name}.parquet")
        tables[name] = (brute.load(path), brute.columns(path), brute.string_columns(path))
    return d, tables


def by_table(df, value_cols):
    return {r["table_name"]: tuple(r[c] for c in value_cols) for r in df.collect()}


def test_counts_freshness_and_keys(spark, data):
    d, t = data
    got_rows = by_table(loans.ods_row_count(spark, d), ["row_count"])
    got_fresh = by_table(loans.ods_freshness(spark, d), ["max_load_date"])
    got_stg_fresh = by_table(loans.stg_freshness(spark, d), ["max_load_date"])
    got_dups = by_table(loans.ods_duplicate_keys(spark, d), ["duplicate_keys"])
    got_stg_dups = by_table(loans.stg_duplicate_keys(spark, d), ["duplicate_keys"])
    got_bk = by_table(loans.business_key_count(spark, d), ["business_keys"])
    for hist, stg, bk in [("ods_contract", "stg_contract", "contract_id"),
                          ("ods_account_balance", "stg_account_balance", "account_id")]:
        rows, srows = t[hist][0], t[stg][0]
        assert got_rows[hist] == (len(rows),)
        assert got_fresh[hist] == (brute.fresh(rows),)
        assert got_stg_fresh[stg] == (brute.fresh(srows),)
        keys = Counter((r[bk], r["tech_load_ts"]) for r in rows)
        assert got_dups[hist] == (sum(1 for n in keys.values() if n > 1),)
        skeys = Counter(r[bk] for r in srows)
        assert got_stg_dups[stg] == (sum(1 for n in skeys.values() if n > 1),)
        assert got_bk[hist] == (len({r[bk] for r in rows}),)


def test_hot_keys_and_versions(spark, data):
    d, t = data
    hot = loans.hot_business_keys(spark, d).collect()
    versions = loans.versions_per_key(spark, d).collect()
    for hist, bk in [("ods_contract", "contract_id"), ("ods_account_balance", "account_id")]:
        rows = t[hist][0]
        counts = Counter(r[bk] for r in rows)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or 0))[:10]
        got = sorted((r.rank, r.key_value, r.row_count) for r in hot if r.table_name == hist)
        assert got == [(i + 1, k, n) for i, (k, n) in enumerate(ranked)]
        dist = Counter(counts.values())
        assert {(r.versions, r.keys) for r in versions if r.table_name == hist} == set(dist.items())


def test_column_checks(spark, data):
    d, t = data
    spec_c, spec_b = loans.spec(spark, d, "contract"), loans.spec(spark, d, "account_balance")
    empty = {(r.table_name, r.column_name): r.is_empty for r in loans.empty_columns(spark, d).collect()}
    limits = {(r.table_name, r.column_name): r.at_limit for r in loans.length_limits(spark, d).collect()}
    chars = {(r.table_name, r.column_name): r.at_limit for r in loans.length_limits_chars(spark, d).collect()}
    bad = {(r.table_name, r.column_name): r.invalid_rows for r in loans.invalid_utf8(spark, d).collect()}
    stats = {(r.table_name, r.column_name): r.observed_length for r in loans.length_stats(spark, d).collect()}
    for hist, spec in [("ods_contract", spec_c), ("ods_account_balance", spec_b)]:
        rows, cols, texts = t[hist]
        for c in cols:
            values = [r[c] for r in rows]
            if c in texts:
                is_empty = int(all(v is None or v == b"" for v in values))
                present = [v for v in values if v is not None]
                n = spec.lengths.get(c)
                max_bytes = max((len(v) for v in present), default=None)
                max_chars = max((brute.char_count(v) for v in present), default=None)
                assert limits[(hist, c)] == int(n is not None and max_bytes is not None and max_bytes >= n), c
                assert chars[(hist, c)] == int(n is not None and max_chars is not None and max_chars >= n), c
                assert bad[(hist, c)] == sum(1 for v in present if not brute.is_valid_utf8(v)), c
                assert stats[(hist, c)] == max_bytes, c
            else:
                is_empty = int(all(v is None for v in values))
            assert empty[(hist, c)] == is_empty, c


def test_top_values(spark, data):
    from strataudit.operators import columns as colops
    d, t = data
    rows, cols, _ = t["ods_contract"]
    want = brute.top_values(rows, cols)
    got_df = colops.top_values(loans.read(spark, d, "ods_contract"))
    got = {r[0].decode(): tuple(r[1:]) for r in brute.spark_rows(got_df)}
    assert got == want


def test_approx_top_values_within_bounds(spark, data):
    d, t = data
    rows, cols, texts = t["ods_contract"]
    got = {r[0].decode(): r[1:] for r in brute.spark_rows(loans.approx_top_values(spark, d))}
    assert set(got) == set(texts)
    for c in texts:
        counts = Counter(r[c] for r in rows)
        value, approx, total = got[c]
        assert total == len(rows)
        assert counts[value] >= max(counts.values()) - 0.01 * total
        assert abs(approx - counts[value]) <= 0.01 * total


def test_key_skew(spark, data):
    d, t = data
    dist = loans.key_distribution(spark, d).collect()
    seg = by_table(loans.segmentation_summary(spark, d), ["segmentation"])
    for hist, bk in [("ods_contract", "contract_id"), ("ods_account_balance", "account_id")]:
        rows = t[hist][0]
        buckets = Counter(brute.md5_bucket(brute.key_text(r, [bk, "tech_load_ts"]), 4) for r in rows)
        got = {r.bucket: r.row_count for r in dist if r.table_name == hist}
        assert got == {b: buckets.get(b, 0) for b in range(4)}
        pcts = sorted({n * 100 // len(rows) for n in buckets.values() if n})
        assert seg[hist] == (", ".join(f"{p}%" for p in pcts),)


def test_reconciliation(spark, data):
    d, t = data
    cols_c = [c for c in t["stg_contract"][1] if c != "contract_id" and c not in TECH]
    want_c = brute.reconcile(t["ods_contract"][0], t["stg_contract"][0], ["contract_id"], cols_c, "tech_is_deleted")
    r = loans.increment_with_deletes(spark, d).collect()[0]
    assert (r.inserts, r.updates, r.deletes, r.expected, r.actual, r.gap_rows, r.increment_ok) == want_c
    cols_b = [c for c in t["stg_account_balance"][1] if c != "account_id" and c not in TECH]
    want_b = brute.reconcile(t["ods_account_balance"][0], t["stg_account_balance"][0], ["account_id"], cols_b, None)
    r = loans.increment_without_deletes(spark, d).collect()[0]
    assert (r.inserts, r.updates, r.deletes, r.expected, r.actual, r.gap_rows, r.increment_ok) == want_b


def test_classification_agrees_with_reconciliation(spark, data):
    d, _ = data
    classes = Counter(r.change for r in loans.classify_changes(spark, d).collect())
    r = loans.increment_with_deletes(spark, d).collect()[0]
    assert (classes["insert"], classes["update"], classes["delete"]) == (r.inserts, r.updates, r.deletes)


def test_latest_per_key(spark, data):
    d, t = data
    rows, cols, _ = t["ods_contract"]
    business = [c for c in cols if c != "contract_id" and c not in TECH]
    want = brute.latest(rows, ["contract_id"], business, ["tech_job_id", "tech_is_deleted"])
    got = brute.spark_rows(loans.latest_per_key(spark, d))
    assert sorted(got, key=repr) == sorted((tuple(r.values()) for r in want.values()), key=repr)
    srows, scols, _ = t["stg_contract"]
    sbusiness = [c for c in scols if c != "contract_id" and c not in TECH]
    swant = brute.latest(srows, ["contract_id"], sbusiness, ["tech_job_id"])
    sgot = brute.spark_rows(loans.stg_latest_per_key(spark, d))
    assert sorted(sgot, key=repr) == sorted((tuple(r.values()) for r in swant.values()), key=repr)


def test_duplicate_key_rows_and_invalid_rows(spark, data):
    d, t = data
    rows = t["ods_contract"][0]
    groups = {}
    for r in rows:
        groups.setdefault((r["contract_id"], r["tech_load_ts"]), []).append(tuple(r.values()))
    want = sorted((k[0], k[1], len(g), len(set(g))) for k, g in groups.items() if len(g) > 1)
    got = sorted(tuple(r) for r in loans.duplicate_key_rows(spark, d).collect())
    assert [x[2:] for x in got] == [x[2:] for x in want] and len(got) == len(want)
    bad = Counter((r.table_name, r.column_name) for r in loans.invalid_utf8_rows(spark, d).collect())
    for name, (trows, _, texts) in t.items():
        for c in texts:
            n = sum(1 for r in trows if r[c] is not None and not brute.is_valid_utf8(r[c]))
            assert bad.get((name, c), 0) == n, (name, c)


def test_load_batch_summary_and_deleted_keys(spark, data):
    d, t = data
    rows = t["ods_contract"][0]
    per = {}
    for r in rows:
        per.setdefault(r["tech_load_ts"], []).append(r)
    want = {ts: (len(g), sum(1 for r in g if r["tech_is_deleted"] == 1), sum(1 for r in g if r["tech_is_deleted"] is None),
                 len({r["contract_id"] for r in g if r["contract_id"] is not None}),
                 len({r["tech_job_id"] for r in g if r["tech_job_id"] is not None})) for ts, g in per.items()}
    got = {r.tech_load_ts: (r.rows, r.tombstones, r.unflagged, r.keys, r.jobs) for r in loans.load_batch_summary(spark, d).collect()}
    assert got == want
    by_key = {}
    for r in rows:
        by_key.setdefault(r["contract_id"], []).append(r)
    dels = {}
    for k, g in by_key.items():
        times = [r["tech_load_ts"] for r in g if r["tech_load_ts"] is not None]
        if times:
            last = max(times)
            if all(r["tech_is_deleted"] == 1 for r in g if r["tech_load_ts"] == last):
                dels[k] = (last, len(g))
    assert {r.contract_id: (r.deleted_at, r.versions) for r in loans.deleted_keys(spark, d).collect()} == dels


def test_staging_load_times(spark, data):
    d, t = data
    got = {(r.table_name, r.tech_load_ts): (r.staging_rows, r.staging_keys, r.history_rows, r.is_last)
           for r in loans.staging_load_times(spark, d).collect()}
    for hist, stg, bk in [("ods_contract", "stg_contract", "contract_id"),
                          ("ods_account_balance", "stg_account_balance", "account_id")]:
        srows, hrows = t[stg][0], t[hist][0]
        times = {r["tech_load_ts"] for r in srows}
        known = [x for x in times if x is not None]
        last = max(known) if known else None
        for ts in times:
            group = [r for r in srows if r["tech_load_ts"] == ts]
            want = (len(group), len({r[bk] for r in group if r[bk] is not None}),
                    sum(1 for r in hrows if ts is not None and r["tech_load_ts"] == ts), ts is not None and ts == last)
            assert got[(stg, ts)] == want, (stg, ts)


def test_collect_statistics(spark, data):
    d, t = data
    rows, cols, texts = t["ods_contract"]
    got = {r.column_name: r for r in loans.collect_statistics(spark, d).collect()}
    assert set(got) == set(cols)
    for c in cols:
        values = [r[c] for r in rows]
        present = [v for v in values if v is not None]
        r = got[c]
        assert r.null_count == len(values) - len(present), c
        exact = len(set(present))
        assert abs(r.distinct_count - exact) <= 0.1 * exact, c
        if c in texts and present:
            assert r.max_length == max(len(v) for v in present), c
            assert abs(r.avg_length - sum(len(v) for v in present) / len(present)) < 1e-9, c
        else:
            assert r.max_length is None and r.avg_length is None, c


def test_loaded_rows_and_limit_length_rows(spark, data):
    d, t = data
    got = {r.table_name: (r.bound, r.loaded_rows) for r in loans.loaded_rows(spark, d).collect()}
    for hist, stg in [("ods_contract", "stg_contract"), ("ods_account_balance", "stg_account_balance")]:
        times = [r["tech_load_ts"] for r in t[stg][0] if r["tech_load_ts"] is not None]
        bound = max(times) if times else None
        n = None if bound is None else sum(1 for r in t[hist][0] if r["tech_load_ts"] is not None and r["tech_load_ts"] >= bound)
        assert got[hist] == (bound, n)
    limits = {(r.table_name, r.column_name): (r.declared_length, r.rows_at_limit, r.rows_over_limit)
              for r in loans.limit_length_rows(spark, d).collect()}
    for name, (rows, _, texts) in t.items():
        table = "contract" if "contract" in name else "account_balance"
        lengths = loans.spec(spark, d, table).lengths if name.startswith("ods") else loans.staging_lengths(spark, d, table)
        for c in texts:
            if c not in lengths:
                continue
            n = lengths[c]
            present = [r[c] for r in rows if r[c] is not None]
            want = (n, sum(1 for v in present if len(v) == n), sum(1 for v in present if len(v) > n))
            assert limits[(name, c)] == want, (name, c)


def test_increment_rows_balance(spark, data):
    d, t = data
    hrows, hcols, _ = t["ods_account_balance"]
    srows, _, _ = t["stg_account_balance"]
    business = [c for c in hcols if c not in ("account_id",) + TECH]
    s = brute.latest([r for r in srows if r["account_id"] is not None], ["account_id"], business, ["tech_job_id"])
    h = brute.latest(hrows, ["account_id"], business, ["tech_job_id"])
    want = sorted(repr(tuple(r.values())) for k, r in s.items()
                  if k not in h or any(r[c] != h[k][c] for c in business))
    got = sorted(repr(tuple(x if not hasattr(x, "asDict") else x.asDict() for x in row))
                 for row in brute.spark_rows(loans.increment_rows_balance(spark, d)))
    assert got == want
