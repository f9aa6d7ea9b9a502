"""Warehouse catalog: which tables to audit and what their columns and keys are.

The catalog relations are ``tables`` (table_schema, table_name), ``columns`` (table_schema,
table_name, column_name, data_type, character_maximum_length, ordinal_position) and
``keys`` (table_schema, table_name, column_name, ordinal_position, constraint_id). They
describe the warehouse, not its data, so they stay small however large the tables grow.
Lookups that shape a plan (a table's key columns, its declared lengths) are read to the
driver; everything else stays a DataFrame.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataudit.spec import DELETED_FLAG, TECHNICAL, TableSpec

HISTORY_PREFIX = "ODS_"
STAGING_PREFIX = "STG_"


def _unique_columns(columns: DataFrame) -> DataFrame:
    # Rows equal in schema, table and column name are copies of one catalog entry.
    return columns.dropDuplicates(["table_schema", "table_name", "column_name"])


def _unique_keys(keys: DataFrame) -> DataFrame:
    return keys.dropDuplicates(["table_schema", "table_name", "column_name"])


def discover_pairs(
    tables: DataFrame,
    schema_like: str = "ODS_%",
    table_like: str = "%",
    history_prefix: str = HISTORY_PREFIX,
    staging_prefix: str = STAGING_PREFIX,
) -> DataFrame:
    """History tables with a staging twin, filtered by LIKE patterns matched ignoring case.

    A history table's schema starts with ``history_prefix``; its twin lives in
    ``staging_prefix`` + the same suffix under the same table name, both compared ignoring
    case. Schema and table are matched part by part, never concatenated, and a table never
    pairs with itself. Returns ods_schema, ods_table, stg_schema, stg_table as stored.
    """
    n = len(history_prefix)
    h = tables.select(
        F.col("table_schema").alias("ods_schema"), F.col("table_name").alias("ods_table")
    ).where(
        (F.lower(F.substring("ods_schema", 1, n)) == history_prefix.lower())
        & F.col("ods_schema").ilike(schema_like)
        & F.col("ods_table").ilike(table_like)
    )
    h = h.withColumn("_suffix", F.lower(F.expr(f"substring(ods_schema, {n + 1})")))
    s = tables.select(
        F.col("table_schema").alias("stg_schema"), F.col("table_name").alias("stg_table")
    ).where(F.lower(F.substring("stg_schema", 1, len(staging_prefix))) == staging_prefix.lower())
    s = s.withColumn("_suffix", F.lower(F.expr(f"substring(stg_schema, {len(staging_prefix) + 1})")))
    pairs = h.join(
        s,
        (h["_suffix"] == s["_suffix"]) & (F.lower(h["ods_table"]) == F.lower(s["stg_table"])),
        "inner",
    ).where(~((h["ods_schema"] == s["stg_schema"]) & (h["ods_table"] == s["stg_table"])))
    return pairs.select("ods_schema", "ods_table", "stg_schema", "stg_table")


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs in audit order: schema descending, then table."""
    return pairs.orderBy(F.col("ods_schema").desc(), F.col("ods_table"), F.col("stg_schema"), F.col("stg_table"))


def compare_layer_columns(tables: DataFrame, columns: DataFrame, schema_like: str = "ODS_%",
                          table_like: str = "%") -> DataFrame:
    """Columns that differ between each history table and its staging twin.

    Technical columns are ignored and names match ignoring case. One row per differing
    column: ods_schema, ods_table, column_name (history spelling, else staging), ods_type,
    stg_type and issue (``only_ods``, ``only_stg`` or ``type_differs``, types compared
    ignoring case).
    """
    pairs = discover_pairs(tables, schema_like, table_like)
    cols = _unique_columns(columns).where(~F.lower("column_name").isin([t.lower() for t in TECHNICAL]))
    ident = ["ods_schema", "ods_table", "stg_schema", "stg_table"]
    h = pairs.join(
        cols, (cols["table_schema"] == pairs["ods_schema"]) & (cols["table_name"] == pairs["ods_table"])
    ).select(*ident, F.lower("column_name").alias("_lc"), F.col("column_name").alias("h_name"),
             F.col("data_type").alias("ods_type"))
    s = pairs.join(
        cols, (cols["table_schema"] == pairs["stg_schema"]) & (cols["table_name"] == pairs["stg_table"])
    ).select(*ident, F.lower("column_name").alias("_lc"), F.col("column_name").alias("s_name"),
             F.col("data_type").alias("stg_type"))
    j = h.join(s, ident + ["_lc"], "full")
    issue = (
        F.when(F.col("s_name").isNull(), "only_ods")
        .when(F.col("h_name").isNull(), "only_stg")
        .when(F.lower("ods_type") != F.lower("stg_type"), "type_differs")
    )
    return j.select(
        "ods_schema", "ods_table", F.coalesce("h_name", "s_name").alias("column_name"),
        "ods_type", "stg_type", issue.alias("issue"),
    ).where(F.col("issue").isNotNull())


def is_text_declared(data_type) -> F.Column:
    """Declared character types: char, varchar, long varchar (arrays and rows are not text)."""
    t = F.lower(F.trim(data_type))
    return t.startswith("char") | t.startswith("varchar") | t.startswith("long varchar")


def column_catalog(columns: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per catalogued column with its position, text flag, declared length, key
    position and role (``technical``, ``key`` or ``business``)."""
    k = _unique_keys(keys).select(
        "table_schema", "table_name", "column_name", F.col("ordinal_position").alias("key_position")
    )
    c = columns.join(k, ["table_schema", "table_name", "column_name"], "left")
    is_text = is_text_declared(F.col("data_type"))
    technical = F.lower("column_name").isin([t.lower() for t in TECHNICAL])
    return c.select(
        "table_schema",
        "table_name",
        "column_name",
        F.col("ordinal_position").cast("int").alias("ordinal_position"),
        is_text.alias("is_text"),
        F.when(is_text, F.col("character_maximum_length")).cast("bigint").alias("declared_length"),
        F.col("key_position").cast("int").alias("key_position"),
        F.when(technical, "technical")
        .when(F.col("key_position").isNotNull(), "key")
        .otherwise("business")
        .alias("role"),
        (F.lower("column_name") == DELETED_FLAG).alias("is_deleted_flag"),
    )


def _entries(relation: DataFrame, tables: list[tuple[str, str]], columns: list[str]) -> list:
    """Catalog rows of the named tables, one per (schema, table, column) name."""
    cond = None
    for schema, table in tables:
        term = (F.col("table_schema") == schema) & (F.col("table_name") == table)
        cond = term if cond is None else cond | term
    seen, out = set(), []
    for r in relation.where(cond).select("table_schema", "table_name", "column_name", *columns).collect():
        ident_ = (r.table_schema, r.table_name, r.column_name)
        if ident_ not in seen:
            seen.add(ident_)
            out.append(r)
    return out


def _key_of(rows, schema: str, table: str) -> tuple[str, ...] | None:
    mine = [r for r in rows if r.table_schema == schema and r.table_name == table]
    if not mine:
        return None
    return tuple(r.column_name for r in sorted(mine, key=lambda r: r.ordinal_position))


def _text_declared(data_type: str) -> bool:
    t = (data_type or "").lower()
    return t.startswith(("char", "varchar", "long varchar"))


def _lengths_of(rows, schema: str, table: str) -> dict:
    return {
        r.column_name: int(r.character_maximum_length)
        for r in rows
        if r.table_schema == schema and r.table_name == table
        and r.character_maximum_length is not None and _text_declared(r.data_type)
    }


def table_key(keys: DataFrame, schema: str, table: str) -> tuple[str, ...] | None:
    """Key columns of one table in key order, or None when it declares none."""
    return _key_of(_entries(keys, [(schema, table)], ["ordinal_position"]), schema, table)


def declared_lengths(columns: DataFrame, schema: str, table: str) -> dict:
    """Declared byte lengths of the character columns of one table."""
    rows = _entries(columns, [(schema, table)], ["data_type", "character_maximum_length"])
    return _lengths_of(rows, schema, table)


def catalog_columns(columns: DataFrame, schema: str, table: str) -> list:
    """(column_name, data_type) of one table in ordinal order."""
    rows = _entries(columns, [(schema, table)], ["data_type", "ordinal_position"])
    return [(r.column_name, r.data_type) for r in sorted(rows, key=lambda r: r.ordinal_position)]


def table_spec(
    keys: DataFrame,
    columns: DataFrame,
    schema: str,
    table: str,
    staging_schema: str | None = None,
    staging_table: str | None = None,
) -> TableSpec:
    """Build the TableSpec of a history/staging pair from the catalog (two small reads)."""
    staging_schema = staging_schema or (STAGING_PREFIX + schema[len(HISTORY_PREFIX):])
    staging_table = staging_table or table
    key_rows = _entries(keys, [(schema, table), (staging_schema, staging_table)], ["ordinal_position"])
    col_rows = _entries(columns, [(schema, table)], ["data_type", "character_maximum_length"])
    return TableSpec(
        schema=schema,
        table=table,
        key=_key_of(key_rows, schema, table),
        staging_key=_key_of(key_rows, staging_schema, staging_table),
        lengths=_lengths_of(col_rows, schema, table),
        staging_schema=staging_schema,
        staging_table=staging_table,
    )


_SIMPLE_TYPES = {
    "int": T.LongType(),
    "integer": T.LongType(),
    "bigint": T.LongType(),
    "smallint": T.LongType(),
    "tinyint": T.LongType(),
    "float": T.DoubleType(),
    "double precision": T.DoubleType(),
    "real": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(),
    "timestamptz": T.TimestampType(),
    "timestamp with time zone": T.TimestampType(),
    "boolean": T.BooleanType(),
    "varbinary": T.BinaryType(),
    "binary": T.BinaryType(),
}


def _split_fields(text: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in text:
        if ch in "([":
            depth += 1
        elif ch in ")]":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur.strip())
    return parts


def spark_type(data_type: str) -> T.DataType:
    """Spark type for a warehouse type text such as ``varchar(60)`` or ``numeric(18,2)``."""
    t = data_type.strip()
    low = t.lower()
    if low.startswith(("char", "varchar", "long varchar")):
        return T.StringType()
    m = re.fullmatch(r"(?:numeric|decimal|number)\s*\((\d+)\s*,\s*(\d+)\)", low)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    m = re.fullmatch(r"array\s*\[(.*)\]", t, flags=re.IGNORECASE | re.DOTALL)
    if m:
        return T.ArrayType(spark_type(m.group(1)))
    m = re.fullmatch(r"row\s*\((.*)\)", t, flags=re.IGNORECASE | re.DOTALL)
    if m:
        fields = []
        for part in _split_fields(m.group(1)):
            name, _, ftype = part.partition(" ")
            fields.append(T.StructField(name, spark_type(ftype)))
        return T.StructType(fields)
    if low in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[low]
    raise ValueError(f"unsupported catalog type {data_type!r}")


def declared_schema(columns: DataFrame, schema: str, table: str) -> T.StructType:
    """The Spark schema a table's catalog entry declares, in ordinal order."""
    cols = catalog_columns(columns, schema, table)
    if not cols:
        raise ValueError(f"{schema}.{table} is not in the column catalog")
    return T.StructType([T.StructField(name, spark_type(dt)) for name, dt in cols])
