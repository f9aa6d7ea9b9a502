"""Loads from other sessions, latest versions by bucket, and empty histories."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from strataudit.jobs import loans
from strataudit.operators.current import CurrentVersions
from strataudit.operators.loads import append_increment
from strataudit.plans.audit import ALL_CHECKS, LayerPair, table_reports

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

OWN_SESSION = """
import sys
from pyspark.sql import SparkSession
from strataudit.jobs import loans
from strataudit.operators.loads import append_increment
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
pair = loans.pair(spark, sys.argv[1], loans.CONTRACT)
print("appended", append_increment(spark, sys.argv[2], pair.staging, pair.spec).count())
"""


def test_second_session_without_a_checkpoint_folder_appends_nothing(spark, odd_dir, scratch):
    pair = loans.pair(spark, odd_dir, loans.CONTRACT)
    pair.history.write.parquet(f"{scratch}/history")
    assert append_increment(spark, f"{scratch}/history", pair.staging, pair.spec).count() > 0
    run = subprocess.run([sys.executable, "-c", OWN_SESSION, odd_dir, f"{scratch}/history"], capture_output=True, text=True,
                         env=os.environ | {"PYTHONPATH": ROOT}, timeout=300)
    assert "appended 0" in run.stdout, run.stderr[-2000:]


def test_a_batch_reads_only_the_buckets_of_its_keys(spark, sf001):
    pair = loans.pair(spark, sf001, loans.CONTRACT)
    current = CurrentVersions(pair.history, pair.spec, buckets=16)
    few = pair.staging.where("contract_id IS NOT NULL").limit(2)
    assert len(current.of(few).inputFiles()) <= 2 < len(current.of(pair.staging).inputFiles()) <= 16
    keys = few.select("contract_id").distinct()
    found = current.of(few).join(keys, "contract_id", "left_semi")
    expected = loans.latest_per_key(spark, sf001).join(keys, "contract_id", "left_semi")
    assert found.exceptAll(expected).isEmpty() and found.count() == expected.count()
    newer = expected.withColumn("tech_load_ts", F.expr("TIMESTAMP_NTZ'2030-01-01 00:00:00'"))
    for _ in range(2):
        current.add(newer, "a")
    assert current.of(few).where("tech_load_ts > '2029-01-01'").count() == newer.count()


def test_general_report_of_a_history_without_rows(spark, odd_dir):
    pair = loans.pair(spark, odd_dir, loans.CONTRACT)
    general, _, _ = table_reports(LayerPair(pair.spec, pair.history.limit(0), pair.staging), ALL_CHECKS)
    row = general.first()
    assert (row.ods_pk_doubles, row.bk_counts, row.ods_row_count) == (0, 0, 0)
