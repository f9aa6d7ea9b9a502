"""Audit jobs for the loan warehouse.

The warehouse keeps each layer table as a Parquet file named ``<layer>_<table>.parquet``
in one data folder, beside the catalog relations ``meta_tables``, ``meta_columns`` and
``meta_keys``. Two history/staging pairs carry data:

* ``ODS_LOANS.contract`` (``ods_contract``) with ``STG_LOANS.contract`` (``stg_contract``):
  a contract history with tombstones, fed by full snapshots;
* ``ODS_LOANS.account_balance`` (``ods_account_balance``) with its staging twin: a balance
  history without tombstones, fed by increments.

Every function takes the Spark session and the data folder and returns a DataFrame.
Keys and declared lengths always come from the catalog, never from the code.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataudit.operators import columns as colops
from strataudit.operators import tables as tabops
from strataudit.operators import versions as verops
from strataudit.operators.key_sketches import compare_keys, key_sketches
from strataudit.operators.quarantine import quarantine
from strataudit.plans import audit as auditplan
from strataudit.plans import incremental, sink
from strataudit.session import new_folder, write_once
from strataudit.sources import catalog, layer, statistics
from strataudit.spec import LOAD_TS, TableSpec

HISTORY_SCHEMA = "ODS_LOANS"
STAGING_SCHEMA = "STG_LOANS"
# catalog table name -> (history file, staging file, business key column)
LOAN_TABLES = {
    "contract": ("ods_contract", "stg_contract", "contract_id"),
    "account_balance": ("ods_account_balance", "stg_account_balance", "account_id"),
}
CONTRACT = "contract"
BALANCE = "account_balance"
HISTORY_FILES = [(LOAN_TABLES[t][0], t) for t in (CONTRACT, BALANCE)]
STAGING_FILES = [(LOAN_TABLES[t][1], t) for t in (CONTRACT, BALANCE)]
SNAPSHOT_AS_OF = "2024-01-01 00:00:00"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return layer.read_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def spec(spark: SparkSession, data_dir: str, table: str) -> TableSpec:
    """The pair's keys and declared lengths as the catalog has them now."""
    return catalog.table_spec(
        read(spark, data_dir, "meta_keys"), read(spark, data_dir, "meta_columns"), HISTORY_SCHEMA, table,
        STAGING_SCHEMA, table,
    )


def pair(spark: SparkSession, data_dir: str, table: str) -> auditplan.LayerPair:
    hist, stg, _ = LOAN_TABLES[table]
    return auditplan.LayerPair(spec(spark, data_dir, table), read(spark, data_dir, hist), read(spark, data_dir, stg))


def staging_lengths(spark: SparkSession, data_dir: str, table: str) -> dict:
    return catalog.declared_lengths(read(spark, data_dir, "meta_columns"), STAGING_SCHEMA, table)


def _per_table(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [df.select(F.lit(name).alias("table_name"), "*") for name, df in frames])


# -- catalog -------------------------------------------------------------------------------


def discover_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-table pairs: history schemas like ODS_% with tables like %report%."""
    return catalog.ordered_pairs(catalog.discover_pairs(read(spark, data_dir, "meta_tables"), "ODS_%", "%report%"))


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued column with its position, text flag, declared length, key position and role."""
    return catalog.column_catalog(read(spark, data_dir, "meta_columns"), read(spark, data_dir, "meta_keys"))


def layer_schema_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns missing on one side of a history/staging pair, or typed differently."""
    return catalog.compare_layer_columns(read(spark, data_dir, "meta_tables"), read(spark, data_dir, "meta_columns"))


def read_layer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract staging file read with its catalogued schema after validation."""
    declared = catalog.declared_schema(read(spark, data_dir, "meta_columns"), STAGING_SCHEMA, CONTRACT)
    return layer.read_declared(spark, f"{data_dir.rstrip('/')}/stg_contract.parquet", declared)


def collect_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return column statistics of the contract history in the catalog."""
    name = statistics.register_table(spark, "ods_loans_contract", f"{data_dir.rstrip('/')}/ods_contract.parquet")
    return statistics.collect_statistics(spark, name)


def empty_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which history tables of the loan pairs hold no rows (they are left out of the reports)."""
    return _per_table(
        [(t, tabops.is_empty(read(spark, data_dir, f))) for f, t in HISTORY_FILES]
    ).select(F.lit(HISTORY_SCHEMA).alias("schema_name"), "table_name", "is_empty")


# -- table checks ----------------------------------------------------------------------------


def ods_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of each history table, versions, tombstones and repeats included."""
    return _per_table([(f, tabops.row_count(read(spark, data_dir, f))) for f, _ in HISTORY_FILES])


def stg_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of each staging table."""
    return _per_table([(f, tabops.row_count(read(spark, data_dir, f))) for f, _ in STAGING_FILES])


def ods_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load date of each history table (NULL load times count as 1999-01-01)."""
    return _per_table([(f, tabops.freshness(read(spark, data_dir, f))) for f, _ in HISTORY_FILES])


def stg_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load date of each staging table."""
    return _per_table([(f, tabops.freshness(read(spark, data_dir, f))) for f, _ in STAGING_FILES])


def ods_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values of each history table held by more than one row."""
    return _per_table(
        [(f, tabops.duplicate_keys(read(spark, data_dir, f), spec(spark, data_dir, t).key)) for f, t in HISTORY_FILES]
    )


def stg_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of each staging table's own key held by more than one row."""
    return _per_table(
        [(f, tabops.duplicate_keys(read(spark, data_dir, f), spec(spark, data_dir, t).staging_key))
         for f, t in STAGING_FILES]
    )


def business_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct business keys of each history table, NULL and deleted keys included."""
    return _per_table(
        [(f, tabops.business_key_count(read(spark, data_dir, f), spec(spark, data_dir, t).business_key))
         for f, t in HISTORY_FILES]
    )


def key_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per MD5 bucket of the history key, to measure key skew."""
    return _per_table(
        [(f, tabops.key_distribution(read(spark, data_dir, f), spec(spark, data_dir, t).key, 4))
         for f, t in HISTORY_FILES]
    )


def segmentation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key skew summary: sorted distinct whole percentages of rows per hash bucket."""
    return _per_table(
        [(f, tabops.segmentation(read(spark, data_dir, f), spec(spark, data_dir, t).key, 4)) for f, t in HISTORY_FILES]
    )


def hot_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten business keys holding the most rows in each history table."""
    return _per_table(
        [(f, tabops.hot_keys(read(spark, data_dir, f), LOAN_TABLES[t][2], 10)) for f, t in HISTORY_FILES]
    )


def versions_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many keys of each history table have one version, two, and so on."""
    return _per_table(
        [(f, tabops.versions_per_key(read(spark, data_dir, f), [LOAN_TABLES[t][2]])) for f, t in HISTORY_FILES]
    )


def approx_business_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap HyperLogLog++ estimate of distinct business keys per history table."""
    return _per_table(
        [(f, tabops.approx_business_key_count(read(spark, data_dir, f), [LOAN_TABLES[t][2]]))
         for f, t in HISTORY_FILES]
    )


def layer_key_overlap(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Business keys that history and staging share and that either lacks, estimated per loan table.

    The sketches of each load date are stored in ``folder``, by default a new one, and compared from there.
    Sketches that the folder already holds are not made again.
    """
    folder, compared = folder or new_folder(spark, "key-sketches"), []
    for table, (history, staging, key) in LOAN_TABLES.items():
        for name in (history, staging):
            write_once(key_sketches(read(spark, data_dir, name), [key], LOAD_TS), f"{folder}/{name}")
        counts = compare_keys(*(spark.read.parquet(f"{folder}/{name}") for name in (history, staging)))
        compared.append((table, counts.toDF("history_keys", "staging_keys", "shared_keys", "only_history", "only_staging", "margin")))
    return _per_table(compared)


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each duplicated history key with its copies and distinct whole rows."""
    s = spec(spark, data_dir, CONTRACT)
    return tabops.duplicate_key_rows(read(spark, data_dir, "ods_contract"), list(s.key))


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every layer table whose key or load time is NULL (they can never match)."""
    frames = []
    for t in (CONTRACT, BALANCE):
        for f in LOAN_TABLES[t][:2]:
            frames.append((f, tabops.null_key_rows(read(spark, data_dir, f), LOAN_TABLES[t][2])))
    return _per_table(frames)


def stale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """History freshness beside its staging batch, to spot loads that fell behind."""
    rows = []
    for t in (CONTRACT, BALANCE):
        hist, stg, _ = LOAN_TABLES[t]
        h = tabops.freshness(read(spark, data_dir, hist)).withColumnRenamed("max_load_date", "max_ts_ods")
        s = tabops.freshness(read(spark, data_dir, stg)).withColumnRenamed("max_load_date", "max_ts_stg")
        rows.append((hist, h.crossJoin(s)))
    lag = F.datediff("max_ts_stg", "max_ts_ods")
    return _per_table(rows).select("table_name", "max_ts_ods", "max_ts_stg", lag.cast("int").alias("lag_days"),
                                   (lag > 0).alias("stale"))


def load_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, tombstones, keys and jobs per load time of the contract history."""
    return tabops.load_batch_summary(read(spark, data_dir, "ods_contract"), "contract_id")


# -- column checks ---------------------------------------------------------------------------


def empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """History columns that hold no value (only NULLs, or NULLs and '' for text)."""
    return _per_table([(f, colops.empty_columns(read(spark, data_dir, f))) for f, _ in HISTORY_FILES])


def length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns of the histories whose longest value in bytes reaches the declared length."""
    return _per_table(
        [(f, colops.length_limits(read(spark, data_dir, f), spec(spark, data_dir, t).lengths)) for f, t in HISTORY_FILES]
    )


def length_limits_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """As length_limits, counting characters instead of bytes."""
    return _per_table(
        [(f, colops.length_limits(read(spark, data_dir, f), spec(spark, data_dir, t).lengths, unit="chars"))
         for f, t in HISTORY_FILES]
    )


def invalid_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns of the histories holding values that are not valid UTF-8."""
    return _per_table([(f, colops.invalid_utf8(read(spark, data_dir, f))) for f, _ in HISTORY_FILES])


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest value in bytes of each history text column beside its declared length."""
    return _per_table(
        [(f, colops.length_stats(read(spark, data_dir, f), spec(spark, data_dir, t).lengths)) for f, t in HISTORY_FILES]
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of every contract history column, its count and share."""
    return colops.top_values(read(spark, data_dir, "ods_contract"))


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each contract text column, estimated within 1% of the rows."""
    return colops.approx_top_values(read(spark, data_dir, "ods_contract"))


def invalid_utf8_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored text value of the layer tables that is not valid UTF-8."""
    frames = []
    for t in (CONTRACT, BALANCE):
        for f in LOAN_TABLES[t][:2]:
            frames.append((f, colops.invalid_text_rows(read(spark, data_dir, f), LOAN_TABLES[t][2], "tech_load_ts")))
    return _per_table(frames)


def limit_length_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of every layer text column at or over the declared length in bytes."""
    frames = []
    for t in (CONTRACT, BALANCE):
        hist, stg, _ = LOAN_TABLES[t]
        frames.append((hist, colops.limit_length_counts(read(spark, data_dir, hist), spec(spark, data_dir, t).lengths)))
        frames.append((stg, colops.limit_length_counts(read(spark, data_dir, stg), staging_lengths(spark, data_dir, t))))
    return _per_table(frames)


# -- reports ---------------------------------------------------------------------------------


def detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail report of the contract history with every column check."""
    _, detail, _ = auditplan.table_reports(pair(spark, data_dir, CONTRACT), (2, 3, 4, 7, 8))
    return detail


def staging_detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail report of the contract staging table: every column check against the
    lengths the staging catalog declares, so delivery problems show before the load."""
    staging = read(spark, data_dir, "stg_contract")
    key = spec(spark, data_dir, CONTRACT).staging_key
    stg_spec = TableSpec(STAGING_SCHEMA, CONTRACT, key=key, staging_key=key,
                         lengths=staging_lengths(spark, data_dir, CONTRACT), deleted_flag=None)
    _, detail, _ = auditplan.table_reports(auditplan.LayerPair(stg_spec, staging, staging), (2, 3, 4, 7, 8))
    return detail


def general_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """General report row of the contract pair with all fourteen checks."""
    general, _, _ = auditplan.table_reports(pair(spark, data_dir, CONTRACT), auditplan.ALL_CHECKS)
    return general


def audit_many_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """General report of both loan pairs with all checks.

    The Detail reports and the list of history tables without rows are stored in the new
    folder ``folder`` (by default under the shared folder) as ``detail`` and ``empty_tables``.
    """
    pairs = [pair(spark, data_dir, t) for t in (CONTRACT, BALANCE)]
    result = auditplan.audit(spark, pairs, auditplan.ALL_CHECKS)
    folder = folder or new_folder(spark, "audit")
    result.detail.write.parquet(f"{folder}/detail")
    result.empty_tables.write.parquet(f"{folder}/empty_tables")
    return result.general


def audited_pairs(spark: SparkSession, data_dir: str) -> list:
    """Pairs discovered in the catalog that have data files in this warehouse."""
    found = catalog.ordered_pairs(catalog.discover_pairs(read(spark, data_dir, "meta_tables"), "ODS_%", "%")).collect()
    out = []
    for r in found:
        if r.ods_schema == HISTORY_SCHEMA and r.stg_schema == STAGING_SCHEMA and r.ods_table in LOAN_TABLES \
                and r.stg_table == r.ods_table:
            out.append(pair(spark, data_dir, r.ods_table))
    return out


def audit_run(spark: SparkSession, data_dir: str, env: str = "PROD", run_id: str | None = None,
              folder: str | None = None) -> DataFrame:
    """Default audit of the discovered loan pairs, written to a report folder partitioned by
    environment and run id (table by table, so a restart skips finished tables); returns the
    General report rows of the run."""
    run_id = run_id or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    folder = folder or new_folder(spark, "reports")
    return sink.run_audit(spark, audited_pairs(spark, data_dir), folder, env, run_id, auditplan.DEFAULT_CHECKS)


def audit_detail_run(spark: SparkSession, data_dir: str, env: str = "PROD", run_id: str | None = None,
                     folder: str | None = None) -> DataFrame:
    """As audit_run, returning the run's Detail report: one row per history column."""
    run_id = run_id or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    folder = folder or new_folder(spark, "reports")
    audit_run(spark, data_dir, env, run_id, folder)
    return sink.read_detail(spark, folder, env, run_id)


def incremental_audit(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """What an audit of both loan histories reported after each day's loads.

    ``state`` is the folder that keeps what the next audit needs; called with it again, only
    files that were added to the histories are read. By default everything is read once.
    """
    state = state or new_folder(spark, "audit-state")
    reports = []
    for table in (CONTRACT, BALANCE):
        path, described = f"{data_dir.rstrip('/')}/{LOAN_TABLES[table][0]}.parquet", spec(spark, data_dir, table)
        incremental.audit_appended(spark, path, described, f"{state}/{table}")
        reports.append(incremental.report_by_load_date(spark, layer.read_table(spark, path).schema, described, f"{state}/{table}"))
    return reduce(DataFrame.unionByName, reports)


# -- versions and increments -------------------------------------------------------------------


def increment_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the contract snapshot batch with what the history loaded (tombstones counted)."""
    p = pair(spark, data_dir, CONTRACT)
    return verops.reconcile(p.history, p.staging, p.spec)


def increment_without_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the balance increment with what the history loaded."""
    p = pair(spark, data_dir, BALANCE)
    return verops.reconcile(p.history, p.staging, p.spec)


def reconcile_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation of both loan pairs, one row each."""
    frames = []
    for t in (CONTRACT, BALANCE):
        p = pair(spark, data_dir, t)
        mode = "with_deletes" if p.spec.has_flag(p.history) else "without_deletes"
        frames.append((t, verops.reconcile(p.history, p.staging, p.spec).select(F.lit(mode).alias("mode"), "*")))
    return _per_table(frames)


def loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows at or after each staging batch's greatest load time."""
    frames = []
    for t in (CONTRACT, BALANCE):
        p = pair(spark, data_dir, t)
        b = verops.batch_bounds(p.staging, p.spec.load_ts)
        bound = F.lit(None).cast("timestamp_ntz") if b.last is None else verops.ts_literal(b.last, p.history, p.spec.load_ts)
        got = verops.loaded_rows(p.history, p.spec, b).select(bound.alias("bound"), F.col("actual").alias("loaded_rows"))
        frames.append((LOAN_TABLES[t][0], got))
    return _per_table(frames)


def staging_load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load times of both staging batches beside the history rows loaded at each."""
    frames = []
    for t in (CONTRACT, BALANCE):
        p = pair(spark, data_dir, t)
        frames.append((LOAN_TABLES[t][1], verops.batch_load_times(p.history, p.staging, p.spec)))
    return _per_table(frames)


def snapshot_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract history as it stood when the batch began."""
    p = pair(spark, data_dir, CONTRACT)
    return verops.snapshot_before(p.history, p.staging, p.spec)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every contract, tombstones included."""
    return verops.latest_per_key(read(spark, data_dir, "ods_contract"), ["contract_id"])


def stg_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract staging batch reduced to its latest row per key."""
    return verops.latest_per_key(read(spark, data_dir, "stg_contract"), ["contract_id"])


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert, update, unchanged, delete, deleted or unknown for every contract key of the batch."""
    p = pair(spark, data_dir, CONTRACT)
    return verops.classify_changes(p.history, p.staging, p.spec)


def increment_rows_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance rows a load must append: new or changed latest staging rows."""
    p = pair(spark, data_dir, BALANCE)
    return verops.increment_rows(p.history, p.staging, p.spec)


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contract registry: latest versions that are not deleted."""
    p = pair(spark, data_dir, CONTRACT)
    return verops.current_snapshot(p.history, p.spec)


def as_of_snapshot(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Contract registry as it stood at a past moment."""
    p = pair(spark, data_dir, CONTRACT)
    return verops.as_of_snapshot(p.history, p.spec, datetime.fromisoformat(as_of))


def deleted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts whose latest state is a tombstone, with when and how many versions."""
    p = pair(spark, data_dir, CONTRACT)
    return verops.deleted_keys(p.history, p.spec)


def redundant_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """History versions that changed nothing against the key's previous version."""
    p = pair(spark, data_dir, CONTRACT)
    return verops.redundant_versions(p.history, p.spec)


def contract_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract states with the time each was valid, to join past events to."""
    p = pair(spark, data_dir, CONTRACT)
    return verops.validity_periods(p.history, p.spec)


def increment_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract, rows the batch implied but the history lacks, and stray loaded rows."""
    p = pair(spark, data_dir, CONTRACT)
    return verops.increment_diff(p.history, p.staging, p.spec)



def quarantine_batch(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Rows of the delivered contract batch that aren't fit to load, with their reasons.

    They and the accepted rows are written to tables in ``folder``, by default a new one.
    """
    _, apart = quarantine(read(spark, data_dir, "stg_contract"), spec(spark, data_dir, CONTRACT),
                          staging_lengths(spark, data_dir, CONTRACT), folder or new_folder(spark, "checked-batches"))
    return apart
