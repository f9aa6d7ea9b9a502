"""Versioned-table operators: latest versions, snapshots, change classification,
increment reconciliation and incremental loads.

A history table holds one row per business key and load time; a staging table holds the
latest delivered batch. "Latest per key" is a ``row_number() == 1`` window, which Spark
plans with a partial group limit before the shuffle: each input partition keeps one row
per key, so a key holding a large share of the history reaches its reducer as at most one
row per map task.

The batch bounds (least and greatest staging load time) are read first with one small
aggregate over the staging table. They then enter the history plans as literals, so the
Parquet scan of the history can skip row groups by their load-time statistics: the
snapshot before the batch reads only rows older than the batch, and the loaded-rows count
reads only the newest row groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataudit.functions.compare import any_differs_sql, orderable
from strataudit.functions.sql import ident, text
from strataudit.functions.text import all_present, col
from strataudit.spec import TableSpec

RESULT_SCHEMA = (
    "status string, inserts bigint, updates bigint, deletes bigint, expected bigint, "
    "actual bigint, gap_rows bigint, increment_ok boolean"
)

#: Batches of up to so many rows have their keys sent to every task, which spares dealing out the history.
FEW_ROWS = 250_000


def version_order(df: DataFrame, key, load_ts: str, technical=()) -> str:
    """SQL ordering of candidate versions within a key: newest load time first (NULL last),
    then the business columns in table order (NULL last, text by bytes), then the
    remaining technical columns, so exact ties are broken deterministically."""
    skip = {k.lower() for k in key} | {load_ts.lower()}
    tech = {t.lower() for t in technical}
    fields = [f for f in df.schema.fields if f.name.lower() not in skip and orderable(f.dataType)]
    business = [f.name for f in fields if f.name.lower() not in tech]
    rest = [f.name for f in fields if f.name.lower() in tech]
    return ", ".join([f"{ident(load_ts)} DESC NULLS LAST"] + [f"{ident(c)} ASC NULLS LAST" for c in business + rest])


def latest_per_key(df: DataFrame, key, load_ts: str = "tech_load_ts", technical=("tech_job_id", "tech_is_deleted")) -> DataFrame:
    """The latest version of every key, all columns unchanged. NULL keys form one group."""
    part = ", ".join(ident(k) for k in key)
    order = version_order(df, key, load_ts, technical)
    ranked = df.selectExpr("*", f"row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS _rn")
    return ranked.where("_rn = 1").drop("_rn")


@dataclass(frozen=True)
class BatchBounds:
    """Facts about a staging batch that shape the reconciliation plan."""

    rows: int
    first: object  # least non-NULL load time, or None
    last: object  # greatest non-NULL load time, or None
    job: object  # greatest job id of the batch, or None


def batch_bounds(staging: DataFrame, load_ts: str = "tech_load_ts", job: str = "tech_job_id") -> BatchBounds:
    """Read the batch's row count and load-time bounds (one small aggregate)."""
    job_expr = F.max(col(job)) if job in staging.columns else F.lit(None)
    r = staging.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(col(load_ts)).alias("first"),
        F.max(col(load_ts)).alias("last"),
        job_expr.alias("job"),
    ).first()
    return BatchBounds(r["rows"], r["first"], r["last"], r["job"])


def ts_literal(value, df: DataFrame, load_ts: str):
    """A literal of the load-time column's type. Wall-clock times (TIMESTAMP_NTZ) are
    written as text, so neither the driver's nor the session's time zone can shift them."""
    dtype = df.schema[load_ts].dataType
    if isinstance(dtype, T.TimestampNTZType):
        text_value = value if isinstance(value, str) else value.isoformat(sep=" ")
        return F.expr(f"TIMESTAMP_NTZ'{text_value}'")
    return F.lit(value).cast(dtype)


def before(history: DataFrame, load_ts: str, cutoff) -> DataFrame:
    """History rows strictly before ``cutoff`` (a literal, pushed to the scan)."""
    if cutoff is None:
        return history.limit(0)
    return history.where(col(load_ts) < ts_literal(cutoff, history, load_ts))


def snapshot_before(history: DataFrame, staging: DataFrame, spec: TableSpec, bounds: BatchBounds | None = None) -> DataFrame:
    """The history as it stood when the batch began: per key the latest version strictly
    before the batch's least load time, tombstones kept."""
    bounds = bounds or batch_bounds(staging, spec.load_ts)
    key = spec.match_key
    return latest_per_key(before(history, spec.load_ts, bounds.first), key, spec.load_ts, spec.technical)


def loaded_rows(history: DataFrame, spec: TableSpec, bounds: BatchBounds) -> DataFrame:
    """History rows at or after the batch's greatest load time (``actual``) and rows in
    between its least and greatest (``gap_rows``), in one filtered scan."""
    ts = col(spec.load_ts)
    if bounds.last is None:
        return history.sparkSession.range(1).select(
            F.lit(None).cast("bigint").alias("actual"), F.lit(None).cast("bigint").alias("gap_rows")
        )
    first = ts_literal(bounds.first, history, spec.load_ts)
    last = ts_literal(bounds.last, history, spec.load_ts)
    recent = history.where(ts >= first)
    return recent.agg(
        F.count_if(ts >= last).cast("bigint").alias("actual"),
        F.count_if(ts < last).cast("bigint").alias("gap_rows"),
    )


def _pair_frame(staging_latest: DataFrame, baseline: DataFrame, key, business, flag, carry=()) -> DataFrame:
    """Full outer join of latest staging rows (s_*) and baseline rows (b_*) on non-NULL
    key equality, with presence markers, a change flag and the baseline's deletion flag.
    ``carry`` names staging columns passed through as ``x_<name>``."""
    s = staging_latest.selectExpr(
        *[f"{ident(k)} AS s_k{i}" for i, k in enumerate(key)],
        *[f"{ident(c)} AS s_c{j}" for j, c in enumerate(business)],
        *[f"{ident(c)} AS {ident('x_' + c)}" for c in carry],
        "true AS _in_s",
    )
    b = baseline.selectExpr(
        *[f"{ident(k)} AS b_k{i}" for i, k in enumerate(key)],
        *[f"{ident(c)} AS b_c{j}" for j, c in enumerate(business)],
        f"{ident(flag) if flag else '0'} AS _flag",
        "true AS _in_b",
    )
    cond = F.expr(" AND ".join(f"s_k{i} = b_k{i}" for i in range(len(key))))
    joined = s.join(b, cond, "full")
    types = {f.name: f.dataType for f in staging_latest.schema.fields}
    changed = any_differs_sql([(f"s_c{j}", f"b_c{j}", types[c]) for j, c in enumerate(business)])
    return joined.selectExpr(
        *[f"coalesce(s_k{i}, b_k{i}) AS {ident(k)}" for i, k in enumerate(key)],
        "coalesce(_in_s, false) AS in_staging",
        "coalesce(_in_b, false) AS in_history",
        f"{changed} AS _changed",
        "_flag",
        *[f"s_c{j}" for j in range(len(business))],
        *[f"b_c{j}" for j in range(len(business))],
        *[ident("x_" + c) for c in carry],
    )


def _business(staging: DataFrame, spec: TableSpec) -> list:
    return spec.business_columns(staging)


def classify_changes(history: DataFrame, staging: DataFrame, spec: TableSpec,
                     bounds: BatchBounds | None = None) -> DataFrame:
    """Classify each key of the batch or of the pre-batch history.

    ``change`` is ``insert`` (new, or revived after a tombstone), ``update``,
    ``unchanged``, ``delete`` (live in history, absent from the snapshot), ``deleted``
    (already a tombstone, still absent) or ``unknown`` (the baseline flag is NULL).
    Without a deletion flag the batch is an increment: absent keys are ``not_in_batch``.
    """
    bounds = bounds or batch_bounds(staging, spec.load_ts)
    key = list(spec.match_key)
    business = _business(staging, spec)
    flag = spec.deleted_flag if spec.has_flag(history) else None
    s = latest_per_key(staging, key, spec.load_ts, spec.technical)
    b = snapshot_before(history, staging, spec, bounds)
    p = _pair_frame(s, b, key, business, flag)
    ins, inb, changed, fl = F.col("in_staging"), F.col("in_history"), F.col("_changed"), F.col("_flag")
    if flag:
        change = (
            F.when(ins & ~inb, "insert")
            .when(ins & inb & (fl == 1), "insert")
            .when(ins & inb & (fl == 0) & changed, "update")
            .when(ins & inb & (fl == 0), "unchanged")
            .when(~ins & inb & (fl == 0), "delete")
            .when(~ins & inb & (fl == 1), "deleted")
            .otherwise("unknown")
        )
    else:
        change = (
            F.when(ins & ~inb, "insert")
            .when(ins & inb & changed, "update")
            .when(ins & inb, "unchanged")
            .otherwise("not_in_batch")
        )
    return p.select(*[col(k) for k in key], "in_staging", "in_history", change.alias("change"))


def _skipped(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([("skipped", None, None, None, None, None, None, None)], RESULT_SCHEMA)


def reconcile(history: DataFrame, staging: DataFrame, spec: TableSpec) -> DataFrame:
    """Reconcile the batch with what the history loaded; one row.

    inserts + updates (+ deletes when the history has a deletion flag) form ``expected``;
    ``actual`` counts history rows at or after the batch's greatest load time, repeats
    included; ``gap_rows`` counts rows loaded between its least and greatest load time,
    which belong to neither side. ``increment_ok`` is expected = actual. An empty batch, or
    one without a key, gives status ``skipped`` and NULLs.
    """
    if not spec.match_key:
        return _skipped(history)
    bounds = batch_bounds(staging, spec.load_ts)
    if bounds.rows == 0:
        return _skipped(history)
    with_flag = spec.has_flag(history)
    classes = classify_changes(history, staging, spec, bounds)
    counts = classes.agg(
        F.count_if(F.col("change") == "insert").cast("bigint").alias("inserts"),
        F.count_if(F.col("change") == "update").cast("bigint").alias("updates"),
        (F.count_if(F.col("change") == "delete") if with_flag else F.lit(None)).cast("bigint").alias("deletes"),
    )
    loaded = loaded_rows(history, spec, bounds)
    expected = F.col("inserts") + F.col("updates") + (F.col("deletes") if with_flag else F.lit(0))
    return counts.crossJoin(loaded).select(
        F.lit("checked").alias("status"),
        "inserts",
        "updates",
        "deletes",
        expected.cast("bigint").alias("expected"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
        F.coalesce("gap_rows", F.lit(0)).cast("bigint").alias("gap_rows"),
        (expected == F.coalesce("actual", F.lit(0))).alias("increment_ok"),
    )


def increment_rows(history: DataFrame, staging: DataFrame, spec: TableSpec, tombstones: bool = False,
                   bounds: BatchBounds | None = None) -> DataFrame:
    """Rows a load must append to the history, in the history's column order.

    Each latest staging row (NULL keys left out) is appended when its key has no history
    row, its latest history row is a tombstone, or a business column differs (two NULLs
    equal, text byte for byte, arrays in order, structs field by field). Appended rows
    carry the staging values, job and load time with flag 0. With ``tombstones`` the
    staging table is a full snapshot: every key whose latest history row is live (flag 0)
    and which no staging row carries gets a copy of that row with flag 1 at the batch's
    greatest load time. Both come out of one full outer join of the two latest frames.
    A staging row whose load time is NULL and that the history already holds verbatim is
    not appended again, so rerunning a load appends nothing more.
    """
    key = list(spec.match_key)
    business = _business(staging, spec)
    flag = spec.deleted_flag if spec.has_flag(history) else None
    ts, job = spec.load_ts, "tech_job_id"
    live_staging = staging.where(all_present([col(k) for k in key]))
    s = latest_per_key(live_staging, key, ts, spec.technical)
    h = latest_per_key(history, key, ts, spec.technical)
    carry = [c for c in (job, ts) if c in s.columns]
    p = _pair_frame(s, h, key, business, flag, carry)
    ins, inh, changed = F.col("in_staging"), F.col("in_history"), F.col("_changed")
    revived = (F.col("_flag") == 1) if flag else F.lit(False)
    take = ins & (~inh | revived | changed)

    def staged_row() -> list[str]:
        out = []
        for f in history.schema.fields:
            name, t = f.name, f.dataType.simpleString()
            if name in key:
                value = ident(name)
            elif name in business:
                value = f"s_c{business.index(name)}"
            elif flag and name == flag:
                value = "0"
            elif name in carry:
                value = ident("x_" + name)
            else:
                value = "NULL"
            out.append(f"CAST({value} AS {t}) AS {ident(name)}")
        return out

    appended = p.where(take).selectExpr(*staged_row())
    # Rows with a NULL load time that the history already holds verbatim were loaded by an
    # earlier run; they can never become the latest version, so compare them directly.
    if ts in history.columns:
        null_ts_hist = history.where(col(ts).isNull() & ((col(flag) == 0) if flag else F.lit(True)))
        same = F.expr(" AND ".join(f"a.{ident(c)} <=> h.{ident(c)}" for c in appended.columns))
        appended = appended.alias("a").join(null_ts_hist.select(*appended.columns).alias("h"), same, "left_anti")
    if not (tombstones and flag):
        return appended
    bounds = bounds or batch_bounds(staging, ts)
    if bounds.last is None:
        return appended
    gone = p.where(~ins & inh & (F.col("_flag") == 0))
    stones = []
    for f in history.schema.fields:
        name, t = f.name, f.dataType.simpleString()
        if name in key:
            value = ident(name)
        elif name in business:
            value = f"b_c{business.index(name)}"
        elif name == flag:
            value = "1"
        elif name == ts:
            value = "NULL"
        elif name == job and bounds.job is not None:
            value = str(int(bounds.job))
        else:
            value = "NULL"
        stones.append(f"CAST({value} AS {t}) AS {ident(name)}")
    tombstones_df = gone.selectExpr(*stones).withColumn(ts, ts_literal(bounds.last, history, ts))
    return appended.unionByName(tombstones_df.select(*[col(c) for c in history.columns]))


def batch_load_times(history: DataFrame, staging: DataFrame, spec: TableSpec,
                     bounds: BatchBounds | None = None) -> DataFrame:
    """Each load time of a staging batch beside what the history holds at that time.

    One row per distinct staging load time (NULL as its own row): staging_rows,
    staging_keys (distinct non-NULL keys), history_rows (history rows loaded at exactly
    that time) and is_last (the batch's greatest load time, the only one the
    reconciliation counts as loaded). Rows of earlier times are the batch's gap rows.
    History rows are read from the batch's least load time on, a literal filter the scan
    can use to skip older row groups.
    """
    bounds = bounds or batch_bounds(staging, spec.load_ts)
    key = list(spec.match_key)
    ts = ident(spec.load_ts)
    present = " AND ".join(f"{ident(k)} IS NOT NULL" for k in key)
    fields = ", ".join(f"{text(k)}, {ident(k)}" for k in key)
    keys_expr = f"count(DISTINCT CASE WHEN {present} THEN named_struct({fields}) END)"
    per_time = staging.groupBy(col(spec.load_ts)).agg(
        F.count(F.lit(1)).alias("staging_rows"), F.expr(keys_expr).alias("staging_keys"))
    if bounds.first is None:
        loaded = history.limit(0).groupBy(col(spec.load_ts)).agg(F.count(F.lit(1)).alias("history_rows"))
    else:
        loaded = (history.where(col(spec.load_ts) >= ts_literal(bounds.first, history, spec.load_ts))
                  .groupBy(col(spec.load_ts)).agg(F.count(F.lit(1)).alias("history_rows")))
    loaded = loaded.selectExpr(f"{ts} AS _t", "history_rows")
    joined = per_time.join(loaded, F.expr(f"{ts} <=> _t"), "left")
    last = F.lit(None) if bounds.last is None else ts_literal(bounds.last, history, spec.load_ts)
    return joined.select(
        col(spec.load_ts), "staging_rows", F.col("staging_keys").cast("bigint").alias("staging_keys"),
        F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows"),
        F.coalesce(col(spec.load_ts) == last, F.lit(False)).alias("is_last"),
    )


def current_snapshot(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Latest version of every key that is not deleted (flag 0)."""
    latest = latest_per_key(history, list(spec.match_key), spec.load_ts, spec.technical)
    if not spec.has_flag(history):
        return latest
    return latest.where(col(spec.deleted_flag) == 0)


def as_of_snapshot(history: DataFrame, spec: TableSpec, as_of) -> DataFrame:
    """The registry at a past moment: per key the latest version loaded at or before
    ``as_of`` (NULL load times never used), kept when not deleted."""
    ts = col(spec.load_ts)
    rows = history.where(ts.isNotNull() & (ts <= ts_literal(as_of, history, spec.load_ts)))
    latest = latest_per_key(rows, list(spec.match_key), spec.load_ts, spec.technical)
    if not spec.has_flag(history):
        return latest
    return latest.where(col(spec.deleted_flag) == 0)


def deleted_keys(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys whose latest load time carries only tombstones: key, deleted_at, versions.

    Two maxima per key decide it: the latest load time, and the latest one of a row that is
    not a tombstone.
    """
    keys, ts, flag = [col(k) for k in spec.match_key], col(spec.load_ts), col(spec.deleted_flag)
    per_key = history.groupBy(*keys).agg(
        F.max(ts).alias("deleted_at"),
        F.max(F.when(F.coalesce(flag, F.lit(0)) != 1, ts)).alias("_live_at"),
        F.count(F.lit(1)).alias("versions"),
    )
    gone = F.col("_live_at").isNull() | (F.col("_live_at") < F.col("deleted_at"))
    return per_key.where(F.col("deleted_at").isNotNull() & gone).select(*keys, "deleted_at", "versions")


def redundant_versions(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Versions that changed nothing: key and load time t whose rows agree with those of
    the key's previous load time t0, both times being "plain" (all rows at the time agree
    in the business columns and the flag). Returns key, tech_load_ts, previous_load_ts,
    copies.

    Repeated rows are first collapsed by a grouping over their whole width. A time is plain
    when one such group is left, and then the row before it belongs to the previous time.
    """
    key, ts = list(spec.match_key), spec.load_ts
    compare = spec.business_columns(history) + ([spec.deleted_flag] if spec.has_flag(history) else [])
    types = {f.name: f.dataType for f in history.schema.fields}
    rows = (history.where(col(ts).isNotNull()).groupBy(*[col(c) for c in [*key, ts, *compare]])
            .agg(F.count(F.lit(1)).alias("copies")))
    per_key = f"PARTITION BY {', '.join(ident(k) for k in key)} ORDER BY {ident(ts)}"
    counted = rows.selectExpr("*", f"count(1) OVER ({per_key} RANGE BETWEEN CURRENT ROW AND CURRENT ROW) AS _kinds")
    staged = counted.selectExpr(
        "*", f"lag({ident(ts)}) OVER ({per_key}) AS previous_load_ts", f"lag(_kinds) OVER ({per_key}) AS _kinds0",
        *[f"lag({ident(c)}) OVER ({per_key}) AS _v{j}" for j, c in enumerate(compare)])
    changed = any_differs_sql([(ident(c), f"_v{j}", types[c]) for j, c in enumerate(compare)])
    return staged.where(f"_kinds = 1 AND _kinds0 = 1 AND NOT {changed}").select(
        *[col(k) for k in key], col(ts), "previous_load_ts", "copies")


def validity_periods(history: DataFrame, spec: TableSpec) -> DataFrame:
    """The history as periods: key, business columns, valid_from and valid_to.

    A period is a longest run of successive live versions that agree in every business
    column. It ends at the load time of the key's next version, or stays open (NULL). Rows
    sharing a key and load time count as one version, the one that sorts first; rows without
    a load time belong to none. An event at time t belongs to the period with
    ``valid_from <= t`` and ``valid_to`` NULL or after t.
    """
    key, ts, business = list(spec.match_key), spec.load_ts, spec.business_columns(history)
    flag = [spec.deleted_flag] if spec.has_flag(history) else []
    types = {f.name: f.dataType for f in history.schema.fields}
    rows = history.where(col(ts).isNotNull()).select(*[col(c) for c in [*key, *business, ts, *flag]])
    versions = latest_per_key(rows, [*key, ts], ts, flag)
    per_key = f"PARTITION BY {', '.join(ident(k) for k in key)} ORDER BY {ident(ts)}"
    live = f"coalesce({ident(flag[0])} = 0, false)" if flag else "true"
    followed = versions.selectExpr("*", f"{live} AS _live").selectExpr(
        "*", f"coalesce(lag(_live) OVER ({per_key}), false) AS _after_live",
        *[f"lag({ident(c)}) OVER ({per_key}) AS _v{j}" for j, c in enumerate(business)])
    changed = any_differs_sql([(ident(c), f"_v{j}", types[c]) for j, c in enumerate(business)])
    # What is left are the first versions of periods and the versions that belong to none.
    breaks = followed.where(f"NOT (_live AND _after_live) OR {changed}").selectExpr(
        "*", f"lead({ident(ts)}) OVER ({per_key}) AS valid_to")
    return breaks.where("_live").select(*[col(c) for c in [*key, *business]], col(ts).alias("valid_from"), "valid_to")


def successive_rows(history: DataFrame, staging: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows to append when every staging version counts, not only the latest of its key.

    The versions of a key are its latest history row, then its staging rows by load time, one
    per load time. A staging version is appended when none precedes it, or the preceding one
    is a tombstone or differs in a business column. Rows without key or load time are not
    loaded. Loading the load times one by one or together appends the same rows.
    """
    key, ts, business = list(spec.match_key), spec.load_ts, _business(staging, spec)
    flag = spec.deleted_flag if spec.has_flag(history) else None
    types = {f.name: f.dataType for f in history.schema.fields}
    arrived = staging.where(all_present([col(c) for c in [*key, ts]]))
    new = latest_per_key(arrived, [*key, ts], ts, spec.technical)
    # One key may hold a large share of the history. Partial maxima find its latest time, and whole
    # rows are dealt by key and time, so they don't meet in one task.
    same_key = " AND ".join(f"h.{ident(k)} = s.{ident(k)}" for k in key)
    keys = [col(k) for k in key]
    latest = history.groupBy(*keys).agg(F.max(col(ts)).alias("_latest")).alias("h").join(
        arrived.select(*keys).distinct().alias("s"), F.expr(same_key), "left_semi")
    if arrived.count() <= FEW_ROWS:
        latest = F.broadcast(latest)
    touched = history.alias("h").join(latest.alias("s"), F.expr(f"{same_key} AND h.{ident(ts)} <=> s._latest"), "left_semi")
    old = latest_per_key(touched.select(*[col(c) for c in [*key, *business, ts, *([flag] if flag else [])]]),
                         key, ts, spec.technical)

    def typed(frame: DataFrame, fresh: bool) -> DataFrame:
        held = {c.lower(): c for c in frame.columns}
        value = lambda c: "0" if fresh and c == flag else ident(held[c.lower()]) if c.lower() in held else "NULL"
        return frame.selectExpr(
            *[f"CAST({value(c)} AS {types[c].simpleString()}) AS {ident(c)}" for c in history.columns], f"{fresh} AS _new")

    per_key = f"PARTITION BY {', '.join(ident(k) for k in key)} ORDER BY _new, {ident(ts)}"
    chain = typed(old, False).unionByName(typed(new, True)).selectExpr(
        "*", f"lag(_new) OVER ({per_key}) IS NULL AS _first",
        f"coalesce(lag({ident(flag) if flag else '0'}) OVER ({per_key}) = 1, false) AS _revived",
        *[f"lag({ident(c)}) OVER ({per_key}) AS _v{j}" for j, c in enumerate(business)])
    changed = any_differs_sql([(ident(c), f"_v{j}", types[c]) for j, c in enumerate(business)])
    return chain.where(f"_new AND (_first OR _revived OR {changed})").select(*[col(c) for c in history.columns])


def increment_diff(history: DataFrame, staging: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key, rows the batch implies but the history lacks (``missing``) and rows the
    history loaded that the batch does not imply (``stray``), compared as multisets.

    Expected rows come from the classification: inserts and updates with flag 0 and, where the
    history has a deletion flag, deletes with flag 1. Loaded rows are history rows at or after
    the batch's least load time. Expected rows count +1 and loaded ones -1, so one grouping
    by key, business values and flag leaves what the sides don't share.
    """
    bounds = batch_bounds(staging, spec.load_ts)
    key = list(spec.match_key)
    keys = [col(k) for k in key]
    business = _business(staging, spec)
    flag = spec.deleted_flag if spec.has_flag(history) else None
    if bounds.first is None:
        none = F.lit(0).cast("bigint")
        return history.limit(0).select(*keys, none.alias("missing"), none.alias("stray"))
    s = latest_per_key(staging, key, spec.load_ts, spec.technical)
    b = snapshot_before(history, staging, spec, bounds)
    p = _pair_frame(s, b, key, business, flag)
    ins, inb, changed, fl = F.col("in_staging"), F.col("in_history"), F.col("_changed"), F.col("_flag")
    take_s = ins & (~inb | (fl == 1) | ((fl == 0) & changed))
    take_b = (~ins & inb & (fl == 0)) if flag else F.lit(False)
    values = [f"v{j}" for j in range(len(business))]
    expected = p.where(take_s | take_b).select(
        *keys,
        *[F.when(take_s, F.col(f"s_c{j}")).otherwise(F.col(f"b_c{j}")).alias(v) for j, v in enumerate(values)],
        F.when(take_s, F.lit(0)).otherwise(F.lit(1)).alias("f"), F.lit(1).alias("_n"),
    )
    first = ts_literal(bounds.first, history, spec.load_ts)
    loaded = history.where(col(spec.load_ts) >= first).select(
        *keys, *[col(c).alias(v) for c, v in zip(business, values)],
        (col(flag).cast("int") if flag else F.lit(0)).alias("f"), F.lit(-1).alias("_n"),
    )
    surplus = expected.unionByName(loaded).groupBy(*keys, *values, "f").agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return surplus.groupBy(*keys).agg(
        F.sum(F.greatest(F.col("_n"), F.lit(0))).cast("bigint").alias("missing"),
        F.sum(F.greatest(-F.col("_n"), F.lit(0))).cast("bigint").alias("stray"),
    )
