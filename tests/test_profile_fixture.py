"""Column and table checks on a hand-sized profile table with NULLs, '' values, a padded
value, a repeated key, NULL keys and one value holding a stray byte."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strataudit.operators import columns as colops
from strataudit.operators import tables as tabops
from strataudit.plans import audit as auditplan
from strataudit.spec import TableSpec

T0, T1, T2 = "2024-03-01 00:00:00", "2024-03-05 00:00:00", "2024-03-11 10:30:00"
LENGTHS = {"code": 4, "city": 12, "note": 10, "raw": 8}
KEY = ("id", "tech_load_ts")


@pytest.fixture(scope="module")
def profile(spark):
    # X'61FF' is 'a' followed by a byte that is not UTF-8, as a cut-off load leaves it.
    return spark.sql(f"""
        SELECT CAST(id AS INT) id, code, city, note, raw, CAST(spare AS INT) spare,
               CAST(ts AS TIMESTAMP_NTZ) tech_load_ts
        FROM VALUES
          (1, 'AB', 'Москва', NULL, 'ok', NULL, '{T0}'),
          (1, 'AB', 'Омск', '', 'ok', NULL, '{T0}'),
          (1, 'AB', NULL, NULL, 'ok', NULL, '{T0}'),
          (1, 'ABCD', NULL, '', CAST(X'61FF' AS STRING), NULL, '{T2}'),
          (2, ' ', NULL, NULL, 'ok', NULL, '{T1}'),
          (NULL, 'AB', NULL, '', NULL, NULL, NULL),
          (NULL, 'C', 'Омск', NULL, 'ok', NULL, NULL)
        AS t(id, code, city, note, raw, spare, ts)
    """)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def test_table_checks(profile):
    assert one(tabops.row_count(profile)) == 7
    assert one(tabops.duplicate_keys(profile, KEY)) == 2
    assert one(tabops.business_key_count(profile, ("id",))) == 3
    assert one(tabops.freshness(profile)) == dt.date(2024, 3, 11)


def test_no_key_gives_null(profile):
    assert one(tabops.duplicate_keys(profile, None)) is None
    assert one(tabops.business_key_count(profile, None)) is None
    assert one(tabops.segmentation(profile, None)) is None


def test_all_null_load_times_give_sentinel(profile):
    only_null = profile.where(F.col("tech_load_ts").isNull())
    assert one(tabops.freshness(only_null)) == dt.date(1999, 1, 1)
    assert one(tabops.freshness(profile.limit(0))) is None


def test_column_profile(profile):
    p = {r.column_name: r for r in colops.column_profile(profile, LENGTHS, chars=True).collect()}
    assert {c: p[c].is_empty for c in p} == {
        "id": 0, "code": 0, "city": 0, "note": 1, "raw": 0, "spare": 1, "tech_load_ts": 0}
    assert {c: p[c].at_limit for c in ("code", "city", "note", "raw")} == {"code": 1, "city": 1, "note": 0, "raw": 0}
    assert p["city"].at_limit_chars == 0
    assert p["id"].at_limit is None and p["id"].invalid_rows is None
    assert {c: p[c].invalid_rows for c in ("code", "city", "note", "raw")} == {"code": 0, "city": 0, "note": 0, "raw": 1}
    assert (p["code"].observed_length, p["city"].observed_length, p["note"].observed_length,
            p["raw"].observed_length) == (4, 12, 0, 2)


def test_top_values(profile):
    got = {r.column_name: (r.top_value, r.top_count, r.row_count, r.top_pct)
           for r in colops.top_values(profile).collect()}
    assert got == {
        "id": ("1", 4, 7, 57.14),
        "code": ("AB", 4, 7, 57.14),
        "city": (None, 4, 7, 57.14),
        "note": (None, 4, 7, 57.14),
        "raw": ("ok", 5, 7, 71.42),
        "spare": (None, 7, 7, 100.0),
        "tech_load_ts": ("2024-03-01 00:00:00", 3, 7, 42.85),
    }


def test_top_value_tie_goes_to_smaller_text_then_null_last(spark):
    df = spark.sql("SELECT * FROM VALUES ('b'), ('a'), (NULL), ('b'), ('a'), (NULL) AS t(v)")
    r = colops.top_values(df).collect()[0]
    assert (r.top_value, r.top_count) == ("a", 2)
    empty = colops.top_values(df.limit(0)).collect()[0]
    assert (empty.top_value, empty.top_count, empty.row_count) == (None, 0, 0)


def test_general_equals_detail_sums(spark, profile):
    spec = TableSpec("ODS_T", "profile", key=KEY, staging_key=("id",), lengths=LENGTHS, deleted_flag=None)
    pair = auditplan.LayerPair(spec, profile, profile.drop("spare"))
    result = auditplan.audit(spark, [pair], auditplan.ALL_CHECKS)
    g = result.general.collect()[0]
    d = result.detail.collect()
    assert g.ods_null_fields == sum(r.null_cols for r in d) == 2
    assert g.ods_max_length == sum(r.max_length or 0 for r in d) == 2
    assert g.ods_not_utf8 == sum(r.not_utf8 or 0 for r in d) == 1
    assert (g.ods_row_count, g.ods_pk_doubles, g.bk_counts) == (7, 2, 3)
    assert [r.column_name for r in sorted(d, key=lambda r: r.ordinal)] == profile.columns
    result.unpersist()


def test_check_selection_order_does_not_matter(spark, profile):
    spec = TableSpec("ODS_T", "profile", key=KEY, staging_key=("id",), lengths=LENGTHS, deleted_flag=None)
    pair = auditplan.LayerPair(spec, profile, profile)
    a = auditplan.audit(spark, [pair], (11, 1, 5)).general
    b = auditplan.audit(spark, [pair], (5, 11, 1)).general
    assert a.columns == b.columns == ["schema_name", "table_name", "ods_pk_doubles", "ods_row_count", "max_ts_ods"]
    assert a.collect() == b.collect()


def test_empty_history_is_listed_apart(spark, profile):
    spec = TableSpec("ODS_T", "empty", key=KEY, lengths=LENGTHS)
    pair = auditplan.LayerPair(spec, profile.limit(0), profile)
    result = auditplan.audit(spark, [pair])
    assert result.general.count() == 0 and result.detail.count() == 0
    assert [tuple(r) for r in result.empty_tables.collect()] == [("ODS_T", "empty")]


def test_odd_column_names(spark):
    df = spark.sql("SELECT * FROM VALUES (1, 'x', ''), (1, 'x', NULL) AS t(`a.b`, `c d`, `e`)")
    p = {r.column_name: r.is_empty for r in colops.empty_columns(df).collect()}
    assert p == {"a.b": 0, "c d": 0, "e": 1}
    assert one(tabops.duplicate_keys(df, ("a.b", "c d"))) == 1


def test_char_length_counts_stray_bytes(spark):
    # Made-up values: a valid 3-byte euro sign, the same sign cut after 2 bytes, a stray FF.
    df = spark.sql("SELECT CAST(X'E282AC41' AS STRING) v UNION ALL SELECT CAST(X'E28241' AS STRING) "
                   "UNION ALL SELECT CAST(X'41FF42' AS STRING)")
    from strataudit.functions.text import char_length
    assert [r[0] for r in df.select(char_length("v")).collect()] == [2, 3, 3]


def test_double_text_is_shortest(spark):
    from strataudit.functions.text import shortest_double_text
    df = spark.sql("SELECT * FROM VALUES (9.608D), (0.0D), (1.0E7D), (0.002D), (-2.5D), (1.0E-4D) AS t(x)")
    got = [r[0] for r in df.select(shortest_double_text("x")).collect()]
    assert got == ["9.608", "0.0", "10000000.0", "0.002", "-2.5", "0.0001"]


def test_double_text_agrees_with_shortest_repr(spark):
    import random

    from strataudit.functions.text import shortest_double_text
    rng = random.Random(5)
    values = [round(rng.uniform(-1e6, 1e6), rng.randint(0, 6)) for _ in range(300)]
    values += [rng.uniform(0, 1) for _ in range(100)] + [rng.uniform(0, 1e-4) for _ in range(50)]
    values += [rng.uniform(1e9, 1e15) for _ in range(20)] + [0.1 + 0.2, 1e-3, 2e-3, 123456789.125, -7.5e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(shortest_double_text("x")).collect()]

    def plain(v):
        # Python's repr is the shortest round-trip text; spell it without an exponent.
        from decimal import Decimal
        t = format(Decimal(repr(v)), "f")
        return t if "." in t else t + ".0"
    assert got == [plain(v) for v in values]
