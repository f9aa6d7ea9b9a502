"""Column checks: empty columns, text at its declared length, invalid UTF-8, length
statistics and most frequent values.

The per-column checks share one global aggregate per table: every column adds a few
fixed-width counters (a count, a max of a length) to a single ``agg``, so the table is
scanned once however many columns it has, and the aggregate stays a hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataudit.functions.sql import ident, number, text
from strataudit.functions.text import char_length_sql, is_text_type, value_text_sql

PROFILE_SCHEMA = (
    "column_name string, ordinal int, is_text boolean, is_empty int, invalid_rows bigint, "
    "observed_length int, observed_chars int, declared_length bigint, at_limit int, at_limit_chars int"
)


def _declared(lengths: dict | None, name: str):
    for k, v in (lengths or {}).items():
        if k.lower() == name.lower():
            return v
    return None


def profile_exprs(df: DataFrame, chars: bool = False) -> list[str]:
    """Aggregate expressions (SQL text) for every column of ``df``: a non-empty count, and
    for text columns the invalid-UTF-8 count, the longest value in bytes and optionally in
    characters. Names are ``_p{i}_...`` by column position."""
    exprs = []
    for i, f in enumerate(df.schema.fields):
        c = ident(f.name)
        if is_text_type(f.dataType):
            exprs.append(f"count_if({c} IS NOT NULL AND {c} <> '') AS _p{i}_ne")
            exprs.append(f"count_if(NOT is_valid_utf8({c})) AS _p{i}_bad")
            exprs.append(f"max(octet_length({c})) AS _p{i}_len")
            if chars:
                exprs.append(f"max({char_length_sql(c)}) AS _p{i}_chr")
        else:
            exprs.append(f"count({c}) AS _p{i}_ne")
    return exprs


def profile_rows_sql(schema: T.StructType, lengths: dict | None = None, chars: bool = False) -> str:
    """SQL turning the one-row aggregate of ``profile_exprs`` into one row per column."""
    structs = []
    for i, f in enumerate(schema.fields):
        is_text = is_text_type(f.dataType)
        declared = _declared(lengths, f.name) if is_text else None
        d = f"CAST({number(declared)} AS BIGINT)"
        if is_text:
            length = f"CAST(_p{i}_len AS INT)"
            chr_len = f"CAST(_p{i}_chr AS INT)" if chars else "CAST(NULL AS INT)"
            bad = f"CAST(_p{i}_bad AS BIGINT)"
            at = "0" if declared is None else f"coalesce(CAST({length} >= {declared} AS INT), 0)"
            at_c = "0" if declared is None or not chars else f"coalesce(CAST({chr_len} >= {declared} AS INT), 0)"
        else:
            length = chr_len = at = at_c = "CAST(NULL AS INT)"
            bad = "CAST(NULL AS BIGINT)"
        structs.append(
            f"named_struct('column_name', {text(f.name)}, 'ordinal', {i + 1}, 'is_text', {str(is_text).lower()}, "
            f"'is_empty', CAST(_p{i}_ne = 0 AS INT), 'invalid_rows', {bad}, 'observed_length', {length}, "
            f"'observed_chars', {chr_len}, 'declared_length', {d}, 'at_limit', CAST({at} AS INT), "
            f"'at_limit_chars', CAST({at_c} AS INT))"
        )
    return f"inline(array({', '.join(structs)}))"


def profile_rows(agg: DataFrame, schema: T.StructType, lengths: dict | None = None,
                 chars: bool = False, keep=()) -> DataFrame:
    """One row per column from the aggregate of ``profile_exprs``; ``keep`` lists SQL
    expressions to carry in front (such as the table's name)."""
    return agg.selectExpr(*keep, profile_rows_sql(schema, lengths, chars))


def column_profile(df: DataFrame, lengths: dict | None = None, chars: bool = False) -> DataFrame:
    """One row per column: ordinal, is_text, is_empty, invalid_rows, observed_length,
    observed_chars, declared_length, at_limit, at_limit_chars (one scan of ``df``)."""
    agg = df.selectExpr("count(1) AS _rows", *profile_exprs(df, chars))
    return profile_rows(agg, df.schema, lengths, chars)


def empty_columns(df: DataFrame) -> DataFrame:
    """column_name, is_empty: 1 when every value is NULL (or '' for text)."""
    return column_profile(df).select("column_name", "is_empty")


def _text_columns(df: DataFrame, measure, lengths: dict | None = None) -> DataFrame:
    """column_name, declared_length and value of each text column, ``measure`` being the SQL
    aggregate of a column. Only text columns are read."""
    fields = [f for f in df.schema.fields if is_text_type(f.dataType)]
    if not fields:
        return df.sparkSession.createDataFrame([], "column_name string, declared_length bigint, value bigint")
    rows = ", ".join(
        f"named_struct('column_name', {text(f.name)}, 'declared_length', CAST({number(_declared(lengths, f.name))} AS BIGINT), "
        f"'value', CAST(_c{i} AS BIGINT))" for i, f in enumerate(fields))
    return df.selectExpr(*[f"{measure(ident(f.name))} AS _c{i}" for i, f in enumerate(fields)]).selectExpr(f"inline(array({rows}))")


def length_limits(df: DataFrame, lengths: dict, unit: str = "bytes") -> DataFrame:
    """Text columns whose longest value reaches the declared length: column_name,
    declared_length, at_limit. ``unit`` is ``bytes`` or ``chars``."""
    length = char_length_sql if unit == "chars" else lambda c: f"octet_length({c})"
    return _text_columns(df, lambda c: f"max({length(c)})", lengths).selectExpr(
        "column_name", "declared_length", "coalesce(CAST(value >= declared_length AS INT), 0) AS at_limit")


def invalid_utf8(df: DataFrame) -> DataFrame:
    """Text columns with their count of values that are not valid UTF-8."""
    return _text_columns(df, lambda c: f"count_if(NOT is_valid_utf8({c}))").selectExpr(
        "column_name", "value AS invalid_rows", "CAST(value > 0 AS INT) AS not_utf8")


def length_stats(df: DataFrame, lengths: dict) -> DataFrame:
    """Text columns: longest value in bytes beside the declared length."""
    return _text_columns(df, lambda c: f"max(octet_length({c}))", lengths).selectExpr(
        "column_name", "CAST(value AS INT) AS observed_length", "CAST(declared_length AS INT) AS declared_length")


def _positions(df: DataFrame, names: list) -> DataFrame:
    """A small frame of (pos, column_name) for the listed columns."""
    arr = ", ".join(text(n) for n in names)
    return df.sparkSession.range(len(names)).selectExpr(
        "CAST(id AS INT) AS pos", f"element_at(array({arr}), CAST(id AS INT) + 1) AS column_name"
    )


def _unpivot_sql(values: list[str]) -> str:
    pairs = ", ".join(f"named_struct('pos', {i}, 'value', {v})" for i, v in enumerate(values))
    return f"inline(array({pairs}))"


def top_values(df: DataFrame, columns=None) -> DataFrame:
    """Most frequent value per column with its count, the row total and its share.

    Values compare as their text (see ``value_text``); NULL is a value and may win. Ties
    go to the greater count, then the smaller text by bytes, NULL last. Every value is
    counted once with partial aggregation; each column's greatest count then selects the
    tied values, and only those are compared as text.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    values = [value_text_sql(ident(f.name), f.dataType) for f in fields]
    counts = df.selectExpr(_unpivot_sql(values)).groupBy("pos", "value").agg(F.count(F.lit(1)).alias("n"))
    greatest = counts.groupBy("pos").agg(F.max("n").alias("n"), F.sum("n").alias("_rows"))
    tied = counts.join(F.broadcast(greatest), ["pos", "n"])  # one row per column
    best = tied.groupBy("pos", "n", "_rows").agg(F.min("value").alias("value"))
    out = _positions(df, [f.name for f in fields]).join(best, "pos", "left")
    return out.selectExpr(
        "column_name",
        "value AS top_value",
        "CAST(coalesce(n, 0) AS BIGINT) AS top_count",
        "CAST(coalesce(_rows, 0) AS BIGINT) AS row_count",
        "CAST(floor(try_divide(n * 10000, _rows)) AS DOUBLE) / 100 AS top_pct",
    )


def approx_top_values(df: DataFrame, columns=None, support: float = 0.005) -> DataFrame:
    """Most frequent value of each text column without counting every distinct value.

    A frequent-items sketch (one pass, mergeable, at most 1/support entries per column)
    proposes candidates: every value more frequent than ``support`` of the rows is among
    them. A second pass counts only the candidates exactly (a broadcast semi-join against
    a set whose size is bounded by 1/support per column) and NULLs are counted exactly.
    The returned value's count is therefore exact, and it falls short of the true top
    count by less than ``support`` of the rows. Values are compared as their bytes.
    """
    fields = [f for f in df.schema.fields if is_text_type(f.dataType) and (columns is None or f.name in columns)]
    names = [f.name for f in fields]
    n = len(fields)
    hexed = df.selectExpr(*[f"hex(CAST({ident(f.name)} AS BINARY)) AS h{i}" for i, f in enumerate(fields)])
    sketch = hexed.stat.freqItems([f"h{i}" for i in range(n)], support)
    cands = sketch.selectExpr(
        "inline(array(" + ", ".join(f"named_struct('pos', {i}, 'items', h{i}_freqItems)" for i in range(n)) + "))"
    ).selectExpr("pos", "explode(items) AS value").where("value IS NOT NULL")
    pairs = hexed.selectExpr(_unpivot_sql([f"h{i}" for i in range(n)]))
    counted = (
        pairs.join(F.broadcast(cands.distinct()), ["pos", "value"], "left_semi")
        .groupBy("pos", "value").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("pos").agg(F.expr("min(named_struct('neg', -n, 'value', value, 'n', n))").alias("b"))
    )
    totals = df.selectExpr(
        "count(1) AS _rows", *[f"count_if({ident(f.name)} IS NULL) AS _n{i}" for i, f in enumerate(fields)]
    )
    nulls = totals.selectExpr(
        "_rows",
        "inline(array(" + ", ".join(f"named_struct('pos', {i}, 'nulls', _n{i})" for i in range(n)) + "))",
    )
    out = _positions(df, names).join(nulls, "pos").join(counted, "pos", "left")
    return out.selectExpr(
        "column_name",
        "CASE WHEN nulls > coalesce(b.n, 0) THEN NULL ELSE CAST(unhex(b.value) AS STRING) END AS top_value",
        "CAST(CASE WHEN nulls > coalesce(b.n, 0) THEN nulls ELSE coalesce(b.n, 0) END AS BIGINT) AS approx_count",
        "CAST(_rows AS BIGINT) AS row_count",
    )


def invalid_text_rows(df: DataFrame, key: str | None, load_ts: str | None) -> DataFrame:
    """Every stored text value that is not valid UTF-8: key_value, tech_load_ts,
    column_name, byte_length. Rows are first filtered to those with any invalid value,
    so only those few are unpivoted."""
    fields = [f for f in df.schema.fields if is_text_type(f.dataType)]
    key_sql = ident(key) if key else "CAST(NULL AS BIGINT)"
    ts_sql = ident(load_ts) if load_ts else "CAST(NULL AS TIMESTAMP_NTZ)"
    if not fields:
        return df.selectExpr(f"{key_sql} AS key_value", f"{ts_sql} AS tech_load_ts",
                             "CAST(NULL AS STRING) AS column_name", "CAST(NULL AS INT) AS byte_length").limit(0)
    any_bad = " OR ".join(f"coalesce(NOT is_valid_utf8({ident(f.name)}), false)" for f in fields)
    pairs = ", ".join(f"named_struct('column_name', {text(f.name)}, 'value', {ident(f.name)})" for f in fields)
    return (
        df.where(any_bad)
        .selectExpr(f"{key_sql} AS key_value", f"{ts_sql} AS tech_load_ts", f"inline(array({pairs}))")
        .where("NOT is_valid_utf8(value)")
        .selectExpr("key_value", "tech_load_ts", "column_name", "octet_length(value) AS byte_length")
    )


def limit_length_counts(df: DataFrame, lengths: dict) -> DataFrame:
    """Per text column with a declared length: rows_at_limit (byte length equal to it)
    and rows_over_limit (above it), in one aggregate."""
    fields = [(i, f, _declared(lengths, f.name)) for i, f in enumerate(df.schema.fields) if is_text_type(f.dataType)]
    fields = [(i, f, n) for i, f, n in fields if n is not None]
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "column_name string, declared_length bigint, rows_at_limit bigint, rows_over_limit bigint")
    exprs = []
    for i, f, n in fields:
        exprs += [f"count_if(octet_length({ident(f.name)}) = {n}) AS _a{i}",
                  f"count_if(octet_length({ident(f.name)}) > {n}) AS _o{i}"]
    structs = ", ".join(
        f"named_struct('column_name', {text(f.name)}, 'declared_length', CAST({n} AS BIGINT), "
        f"'rows_at_limit', CAST(_a{i} AS BIGINT), 'rows_over_limit', CAST(_o{i} AS BIGINT))"
        for i, f, n in fields
    )
    return df.selectExpr(*exprs).selectExpr(f"inline(array({structs}))")
