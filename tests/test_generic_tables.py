"""The operators on tables outside the loan warehouse, with keys and lengths given by hand."""

import datetime as dt
import os

from pyspark.sql import functions as F

from strataudit.operators import columns as colops
from strataudit.operators import tables as tabops
from strataudit.operators import versions as verops


def read(spark, sf001, name):
    return spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))


def test_lineitem_duplicate_keys(spark, sf001):
    lineitem = read(spark, sf001, "lineitem")
    assert tabops.duplicate_keys(lineitem, ("l_orderkey", "l_linenumber")).collect()[0][0] == 11785
    assert tabops.row_count(lineitem).collect()[0][0] == 60000


def test_orders_top_status_and_md5_buckets(spark, sf001):
    orders = read(spark, sf001, "orders")
    top = {r.column_name: r for r in colops.top_values(orders, ["o_orderstatus"]).collect()}
    r = top["o_orderstatus"]
    assert (r.top_value, r.top_count, r.row_count, r.top_pct) == ("P", 5088, 15000, 33.92)
    buckets = {r.bucket: r.row_count for r in tabops.key_distribution(orders, ("o_orderkey",), 4).collect()}
    assert buckets == {0: 3686, 1: 3786, 2: 3824, 3: 3704}


def test_events_freshness_and_latest(spark, sf001):
    events = read(spark, sf001, "events")
    assert tabops.freshness(events, "ts").collect()[0][0] == dt.date(2024, 1, 30)
    assert tabops.business_key_count(events, ("user_id",)).collect()[0][0] == 150
    assert verops.latest_per_key(events, ["user_id"], "ts").count() == 150


def test_customer_column_checks_with_injected_defects(spark, sf001):
    customer = read(spark, sf001, "customer")
    # Made-up defects: two blank columns and a stray FF byte appended to some names.
    dirty = (customer.withColumn("blank_null", F.lit(None).cast("string"))
             .withColumn("blank_empty", F.lit(""))
             .withColumn("c_name", F.when(F.col("c_custkey") % 100 == 0,
                                          F.concat(F.col("c_name"), F.unhex(F.lit("FF")).cast("string")))
                         .otherwise(F.col("c_name"))))
    profile = {r.column_name: r for r in colops.column_profile(dirty, {"c_name": 25, "c_mktsegment": 10}).collect()}
    assert sorted(c for c, r in profile.items() if r.is_empty) == ["blank_empty", "blank_null"]
    assert profile["c_name"].invalid_rows == 15
    assert (profile["c_mktsegment"].observed_length, profile["c_mktsegment"].at_limit) == (10, 1)
    assert profile["c_name"].at_limit == 0


def test_documents_longest_text(spark, sf001):
    docs = read(spark, sf001, "documents")
    stats = {r.column_name: r.observed_length for r in colops.length_stats(docs, {}).collect()}
    assert stats["text"] == 33047


def _orders_pair(spark, sf001, tombstones):
    """A history/staging pair built from orders by fixed rules on the order key."""
    k = F.col("o_orderkey")
    t0, t1, t2 = (F.lit(v).cast("timestamp_ntz") for v in ("2024-03-01", "2024-03-05", "2024-03-11"))
    orders = read(spark, sf001, "orders")
    before = orders.where(k % 10 != 0).withColumn("tech_load_ts", t0).withColumn("tech_is_deleted", F.lit(0))
    before = before.unionByName(
        orders.where(k % 10 == 1).withColumn("tech_load_ts", t1).withColumn("tech_is_deleted", F.lit(1)))
    staging = (orders.where((k % 10 != 2) & (k % 20 != 11))
               .withColumn("o_orderstatus", F.when(k % 10 == 3, "X").otherwise(F.col("o_orderstatus")))
               .withColumn("o_orderpriority", F.when(k % 10 == 4, F.lit(None)).otherwise(F.col("o_orderpriority")))
               .withColumn("tech_load_ts", t2))
    if tombstones:
        loaded = staging.where((k % 10).isin(0, 1, 3, 4)).withColumn("tech_is_deleted", F.lit(0)).unionByName(
            orders.where(k % 10 == 2).withColumn("tech_load_ts", t2).withColumn("tech_is_deleted", F.lit(1)))
        history = before.unionByName(loaded)
    else:
        history = before.drop("tech_is_deleted").unionByName(staging.where((k % 10).isin(0, 3, 4)))
    return history, staging


def test_orders_pair_reconciles(spark, sf001):
    from strataudit.spec import TableSpec
    spec = TableSpec("ODS_SALES", "orders", key=("o_orderkey", "tech_load_ts"), staging_key=("o_orderkey",))
    history, staging = _orders_pair(spark, sf001, tombstones=True)
    assert (staging.count(), history.count()) == (12750, 21750)
    r = verops.reconcile(history, staging, spec).collect()[0]
    assert (r.inserts, r.updates, r.deletes, r.actual, r.increment_ok) == (2250, 3000, 1500, 6750, True)
    history, staging = _orders_pair(spark, sf001, tombstones=False)
    r = verops.reconcile(history, staging, spec).collect()[0]
    assert (r.inserts, r.updates, r.deletes, r.actual, r.increment_ok) == (1500, 3000, None, 4500, True)
