"""The session's own catalog as catalog relations: tables, columns and keys.

Spark's catalog has no field for the primary key of a file table or for a text length in bytes.
Both are kept as table properties: ``audit.primary_key``, a JSON list of column names in key
order, and ``audit.byte_length.<column>``. Without the latter, the length of a ``char(n)`` or
``varchar(n)`` column is n.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

KEY_PROPERTY = "audit.primary_key"
LENGTH_PROPERTY = "audit.byte_length."


def quoted(*parts: str) -> str:
    """A table name in SQL, each part quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def declare_table(spark: SparkSession, schema: str, table: str, key: tuple[str, ...] | None = None,
                  lengths: dict[str, int] | None = None) -> None:
    """Store the primary key and the text lengths in bytes of a catalog table with it."""
    properties = {KEY_PROPERTY: json.dumps(list(key))} if key else {}
    properties |= {LENGTH_PROPERTY + column: str(length) for column, length in (lengths or {}).items()}
    if properties:
        pairs = ", ".join(f"{_text(name)} = {_text(value)}" for name, value in properties.items())
        spark.sql(f"ALTER TABLE {quoted(schema, table)} SET TBLPROPERTIES ({pairs})")


def session_relations(spark: SparkSession, schemas_like: tuple[str, ...] = ("ods_*", "stg_*")) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The relations ``tables``, ``columns`` and ``keys`` of the session's current catalog.

    Only schemas that match a pattern are read (``*`` stands for any text). Views and temporary
    views are left out, as they hold no rows of their own. Schema names are given in upper case
    and table names in lower case, since the catalog keeps no case. Metadata only: no table is read.
    """
    tables, columns, keys = [], [], []
    schemas = {found.name for like in schemas_like for found in spark.catalog.listDatabases(like)}
    for schema in sorted(schemas):
        for found in spark.catalog.listTables(quoted(schema)):
            if found.isTemporary or found.tableType == "VIEW":
                continue
            place = (schema.upper(), found.name.lower())
            tables.append(place)
            name = quoted(schema, found.name)
            properties = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
            described = spark.sql(f"DESCRIBE TABLE {name}").take(len(spark.table(name).columns))  # partitions follow
            for position, column in enumerate(described, 1):
                length = properties.get(LENGTH_PROPERTY + column.col_name)
                kind = f"varchar({length})" if length else column.data_type
                if not length and kind.startswith(("char(", "varchar(")):
                    length = kind.partition("(")[2].rstrip(")")
                columns.append((*place, column.col_name, kind, int(length) if length else None, position))
            for position, column in enumerate(json.loads(properties.get(KEY_PROPERTY, "[]")), 1):
                keys.append((*place, column, position, f"{found.name}_key"))
    named = "table_schema string, table_name string"
    return (spark.createDataFrame(tables, named),
            spark.createDataFrame(columns, f"{named}, column_name string, data_type string, character_maximum_length long, ordinal_position int"),
            spark.createDataFrame(keys, f"{named}, column_name string, ordinal_position int, constraint_id string"))
