"""Catalog jobs: pair discovery, column roles, layer differences and validated reads."""

import os

import duckdb
import pytest
from pyspark.sql import types as T

from strataudit.jobs import catalog_sql, loans
from strataudit.sources import catalog, layer


def test_inventory_pairs(spark):
    rows = [("ODS_FIN", "report_a"), ("STG_FIN", "report_a"), ("ODS_CRM", "report_a"), ("STG_CRM", "report_a"),
            ("ODS_CRM", "report_b"), ("STG_CRM", "report_c"), ("ODS_FIN", "ledger"), ("STG_FIN", "ledger"),
            ("ODS_A", "Breport"), ("STG_AB", "report"), ("ods_x", "Report_Z"), ("STG_X", "report_z")]
    tables = spark.createDataFrame(rows, "table_schema string, table_name string")
    got = [tuple(r) for r in catalog.ordered_pairs(catalog.discover_pairs(tables, "ODS_%", "%report%")).collect()]
    assert got == [("ods_x", "Report_Z", "STG_X", "report_z"), ("ODS_FIN", "report_a", "STG_FIN", "report_a"),
                   ("ODS_CRM", "report_a", "STG_CRM", "report_a")]


def _duck(data_dir):
    con = duckdb.connect()
    for t in ("meta_tables", "meta_columns", "meta_keys"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(rows):
    return sorted(tuple(r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (loans.discover_pairs, catalog_sql.REPORT_TABLE_PAIRS),
        (loans.column_catalog, catalog_sql.COLUMN_ROLES),
        (loans.layer_schema_compare, catalog_sql.LAYER_COLUMN_DIFFERENCES),
    ],
)
def test_catalog_jobs_match_plain_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    got = job(spark, data_dir)
    want = _duck(data_dir).execute(sql).fetchall()
    assert _norm(got.collect()) == _norm(want)


def test_table_spec_from_catalog(spark, sf001):
    spec = loans.spec(spark, sf001, "contract")
    assert spec.key == ("contract_id", "tech_load_ts")
    assert spec.staging_key == ("contract_id",)
    assert spec.business_key == ("contract_id",)
    assert spec.lengths["client_name"] == 60 and spec.lengths["currency"] == 3


def test_declared_types():
    assert catalog.spark_type("numeric(18,2)") == T.DecimalType(18, 2)
    assert catalog.spark_type("Array[varchar(32)]") == T.ArrayType(T.StringType())
    assert catalog.spark_type("Row(risk_class int, channel varchar(16))") == T.StructType(
        [T.StructField("risk_class", T.LongType()), T.StructField("channel", T.StringType())])


def test_read_layer_table_keeps_every_row_and_byte(spark, sf001):
    df = loans.read_layer_table(spark, sf001)
    raw = spark.read.parquet(os.path.join(sf001, "stg_contract.parquet"))
    assert df.count() == raw.count()
    assert df.schema["contract_id"].dataType == T.LongType()
    assert df.exceptAll(raw).count() == 0 and raw.exceptAll(df).count() == 0


def test_read_rejects_mismatched_files(spark, scratch):
    spark.sql("SELECT 1L AS id, 'x' AS name, 2 AS extra").write.parquet(f"{scratch}/t")
    declared = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                             T.StructField("amount", T.DecimalType(18, 2))])
    with pytest.raises(ValueError, match="missing column 'amount'.*extra column 'extra'"):
        layer.read_declared(spark, f"{scratch}/t", declared)
    mistyped = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.LongType()),
                             T.StructField("extra", T.LongType())])
    with pytest.raises(ValueError, match="column 'name' is string"):
        layer.read_declared(spark, f"{scratch}/t", mistyped)
