"""The audit: selected checks over many table pairs, published as two reports.

Checks are numbered as users of the audit know them:

 1 duplicate keys in the history        8 length statistics of text columns
 2 empty columns                        9 key skew over hash buckets
 3 text at its declared length         10 staging row count
 4 invalid UTF-8                       11 history row count
 5 history freshness                   12 distinct business keys in the history
 6 increment reconciliation            13 duplicate keys in staging
 7 most frequent values                14 staging freshness

The General report has one row per pair, the Detail report one row per history column.
Per pair the plan reads the history once for every column check and the row-level table
checks (one global aggregate of fixed-width counters, including the hash-bucket counters
of check 9), groups it once by its key for checks 1 and 12, and adds the top-value
aggregation, the staging aggregates and the reconciliation only when they are selected.
A history table without rows is listed apart and left out of both reports.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataudit.functions.sql import ident, text
from strataudit.functions.text import col, is_text_type, load_date, load_date_sql
from strataudit.operators import columns as colops
from strataudit.operators import tables as tabops
from strataudit.operators.versions import reconcile
from strataudit.spec import TableSpec

ALL_CHECKS = tuple(range(1, 15))
DEFAULT_CHECKS = tuple(c for c in ALL_CHECKS if c not in (4, 6, 7))

# General report columns in report order, with the check that produces each.
GENERAL_COLUMNS = (
    ("ods_pk_doubles", 1, "bigint"),
    ("stg_pk_doubles", 13, "bigint"),
    ("ods_row_count", 11, "bigint"),
    ("stg_row_count", 10, "bigint"),
    ("bk_counts", 12, "bigint"),
    ("max_ts_ods", 5, "date"),
    ("max_ts_stg", 14, "date"),
    ("ods_null_fields", 2, "bigint"),
    ("ods_max_length", 3, "bigint"),
    ("ods_not_utf8", 4, "bigint"),
    ("segmentation", 9, "string"),
    ("increment_ok", 6, "boolean"),
)

# Detail report columns after the column identity, with their checks.
DETAIL_COLUMNS = (
    ("null_cols", 2, "int"),
    ("not_utf8", 4, "int"),
    ("max_length", 3, "int"),
    ("top_value", 7, "string"),
    ("top_count", 7, "bigint"),
    ("row_count", 7, "bigint"),
    ("top_pct", 7, "double"),
    ("observed_length", 8, "int"),
    ("declared_length", 8, "int"),
)


@dataclass
class LayerPair:
    """A history table, its staging twin and their description.

    ``statistics_table`` names the history in the session catalog when an audit run is to
    refresh its column statistics before the checks.
    """

    spec: TableSpec
    history: DataFrame
    staging: DataFrame
    statistics_table: str | None = None


@dataclass
class AuditResult:
    general: DataFrame
    detail: DataFrame
    empty_tables: DataFrame
    _cached: list = field(default_factory=list, repr=False)

    def unpersist(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()


def general_columns(checks) -> list[str]:
    chosen = set(checks)
    return ["schema_name", "table_name"] + [n for n, c, _ in GENERAL_COLUMNS if c in chosen]


def detail_columns(checks) -> list[str]:
    chosen = set(checks)
    return ["schema_name", "table_name", "column_name", "ordinal"] + [n for n, c, _ in DETAIL_COLUMNS if c in chosen]


def _history_aggregate(pair: LayerPair, checks: set, buckets: int) -> DataFrame:
    h, spec = pair.history, pair.spec
    exprs = ["count(1) AS _rows"]
    if 5 in checks:
        exprs.append(f"max({load_date_sql(ident(spec.load_ts))}) AS _fresh")
    if checks & {2, 3, 4, 8}:
        exprs += colops.profile_exprs(h)
    if 9 in checks and spec.key:
        exprs += tabops.bucket_count_exprs(h, spec.key, buckets)
    return h.selectExpr(*exprs)


def _column_flag_sums(pair: LayerPair, checks: set) -> dict:
    """General report counts of flagged columns, as SQL over the history aggregate."""
    fields = list(enumerate(pair.history.schema.fields))
    texts = [(i, f) for i, f in fields if is_text_type(f.dataType)]
    out = {}
    if 2 in checks:
        out["ods_null_fields"] = " + ".join(["0"] + [f"CAST(_p{i}_ne = 0 AS BIGINT)" for i, _ in fields])
    if 3 in checks:
        terms = ["0"]
        for i, f in texts:
            n = pair.spec.declared_length(f.name)
            if n is not None:
                terms.append(f"coalesce(CAST(_p{i}_len >= {int(n)} AS BIGINT), 0)")
        out["ods_max_length"] = " + ".join(terms)
    if 4 in checks:
        out["ods_not_utf8"] = " + ".join(["0"] + [f"CAST(_p{i}_bad > 0 AS BIGINT)" for i, _ in texts])
    return out


def table_reports(pair: LayerPair, checks=DEFAULT_CHECKS, buckets: int = 4):
    """General row and Detail rows of one non-empty pair, plus the frames that both share."""
    chosen = set(checks)
    spec, h, s = pair.spec, pair.history, pair.staging
    names = [f"{text(spec.schema)} AS schema_name", f"{text(spec.table)} AS table_name"]
    hagg = _history_aggregate(pair, chosen, buckets)

    values = {}
    if 11 in chosen:
        values["ods_row_count"] = "CAST(_rows AS BIGINT)"
    if 5 in chosen:
        values["max_ts_ods"] = "_fresh"
    if 9 in chosen:
        values["segmentation"] = (
            tabops.segmentation_sql("_rows", [f"_b{i}" for i in range(buckets)]) if spec.key else "CAST(NULL AS STRING)"
        )
    values.update(_column_flag_sums(pair, chosen))
    general = hagg.selectExpr(*names, *[f"{v} AS {k}" for k, v in values.items()])

    extras = []
    if chosen & {1, 12}:
        if spec.key:
            kc = tabops.key_counts(h, spec.key)
            bk = spec.business_key
            if 12 in chosen and bk:
                # One chain serves both checks: duplicated full keys are summed per
                # business key, then business keys are counted.
                per_bk = kc.groupBy(*[col(k) for k in bk]).agg(
                    F.count_if(F.col("rows") > 1).alias("_dups"))
                both = per_bk.agg(F.count(F.lit(1)).alias("bk_counts"),
                                  F.coalesce(F.sum("_dups"), F.lit(0)).cast("bigint").alias("ods_pk_doubles"))
                extras.append(both if 1 in chosen else both.select("bk_counts"))
            else:
                if 1 in chosen:
                    extras.append(kc.agg(F.count_if(F.col("rows") > 1).cast("bigint").alias("ods_pk_doubles")))
                if 12 in chosen:
                    extras.append(tabops.null_row(h, "bk_counts", "bigint"))
        else:
            if 1 in chosen:
                extras.append(tabops.null_row(h, "ods_pk_doubles", "bigint"))
            if 12 in chosen:
                extras.append(tabops.null_row(h, "bk_counts", "bigint"))
    if chosen & {10, 14}:
        sexprs = []
        if 10 in chosen:
            sexprs.append(F.count(F.lit(1)).cast("bigint").alias("stg_row_count"))
        if 14 in chosen:
            sexprs.append(F.max(load_date(col(spec.load_ts))).alias("max_ts_stg"))
        extras.append(s.agg(*sexprs))
    if 13 in chosen:
        extras.append(tabops.duplicate_keys(s, spec.staging_key).withColumnRenamed("duplicate_keys", "stg_pk_doubles"))
    if 6 in chosen:
        extras.append(reconcile(h, s, spec).select("increment_ok"))
    for e in extras:
        general = general.crossJoin(e)
    typed = {n: t for n, _, t in GENERAL_COLUMNS}
    general = general.select(
        "schema_name", "table_name",
        *[F.col(n).cast(typed[n]).alias(n) for n in general_columns(chosen)[2:]],
    )

    if chosen & {2, 3, 4, 8}:
        detail = colops.profile_rows(hagg, h.schema, spec.lengths, keep=names)
    else:
        structs = ", ".join(
            f"named_struct('column_name', {text(f.name)}, 'ordinal', {i + 1}, "
            f"'is_text', {str(is_text_type(f.dataType)).lower()})"
            for i, f in enumerate(h.schema.fields)
        )
        detail = h.sparkSession.range(1).selectExpr(*names, f"inline(array({structs}))")
    dvals = {}
    if 2 in chosen:
        dvals["null_cols"] = F.col("is_empty")
    if 4 in chosen:
        dvals["not_utf8"] = F.when(F.col("is_text"), (F.col("invalid_rows") > 0).cast("int"))
    if 3 in chosen:
        dvals["max_length"] = F.when(F.col("is_text"), F.col("at_limit"))
    if 8 in chosen:
        dvals["observed_length"] = F.col("observed_length")
        dvals["declared_length"] = F.col("declared_length")
    detail = detail.select("schema_name", "table_name", "column_name", F.col("ordinal").cast("int"),
                           *[v.alias(k) for k, v in dvals.items()])
    if 7 in chosen:
        detail = detail.join(colops.top_values(h), "column_name", "left")
    dtyped = {n: t for n, _, t in DETAIL_COLUMNS}
    detail = detail.select(
        "schema_name", "table_name", "column_name", "ordinal",
        *[F.col(n).cast(dtyped[n]).alias(n) for n in detail_columns(chosen)[4:]],
    )
    return general, detail, [hagg]


def probe_empty(history: DataFrame) -> bool:
    """Whether a table has no rows; each task stops after its first row."""
    return history.select(F.lit(1)).limit(1).count() == 0


def audit(spark: SparkSession, pairs: list[LayerPair], checks=DEFAULT_CHECKS, buckets: int = 4,
          parallel: int = 4) -> AuditResult:
    """Audit many pairs with the selected checks (their order does not matter).

    The per-table preparation (the emptiness probe, and the batch bounds when the
    reconciliation is selected) runs from up to ``parallel`` driver threads; the reports
    themselves stay lazy DataFrames.
    """
    chosen = tuple(sorted(set(checks)))

    def prepare(pair: LayerPair):
        if probe_empty(pair.history):
            return pair, None
        return pair, table_reports(pair, chosen, buckets)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        prepared = list(pool.map(prepare, pairs))
    generals, details, cached, empty = [], [], [], []
    for pair, reports in prepared:
        if reports is None:
            empty.append((pair.spec.schema, pair.spec.table))
            continue
        g, d, c = reports
        generals.append(g)
        details.append(d)
        cached += c
    empty_df = spark.createDataFrame(empty, "schema_name string, table_name string")
    general = _union(spark, generals, general_schema(chosen))
    detail = _union(spark, details, detail_schema(chosen))
    return AuditResult(general, detail, empty_df, cached)


def general_schema(checks) -> str:
    typed = {n: t for n, _, t in GENERAL_COLUMNS}
    return ", ".join(["schema_name string", "table_name string"] + [f"{n} {typed[n]}" for n in general_columns(checks)[2:]])


def detail_schema(checks) -> str:
    typed = {n: t for n, _, t in DETAIL_COLUMNS}
    base = ["schema_name string", "table_name string", "column_name string", "ordinal int"]
    return ", ".join(base + [f"{n} {typed[n]}" for n in detail_columns(checks)[4:]])


def _union(spark: SparkSession, frames: list, schema: str) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), frames)
