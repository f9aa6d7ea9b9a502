"""Reading layer tables: Parquet folders, catalog tables and JDBC sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strataudit.functions.text import col

# File types a declared type may be read from without loss; anything else is a mismatch.
_WIDENINGS = {
    (T.IntegerType, T.LongType),
    (T.ShortType, T.LongType),
    (T.ByteType, T.LongType),
    (T.FloatType, T.DoubleType),
    (T.CharType, T.StringType),
    (T.VarcharType, T.StringType),
}


def read_table(spark: SparkSession, source: str, format: str = "parquet", **options) -> DataFrame:
    """Read a layer table: a catalog name (``format="table"``), a JDBC table
    (``format="jdbc"`` with url/partitionColumn options) or files of any Spark format."""
    if format == "table":
        return spark.table(source)
    if format == "jdbc":
        return spark.read.format("jdbc").options(dbtable=source, **options).load()
    return spark.read.format(format).options(**options).load(source)


def _compatible(file_type: T.DataType, declared: T.DataType) -> bool:
    if file_type == declared:
        return True
    if isinstance(declared, T.ArrayType) and isinstance(file_type, T.ArrayType):
        return _compatible(file_type.elementType, declared.elementType)
    if isinstance(declared, T.StructType) and isinstance(file_type, T.StructType):
        if len(file_type.fields) != len(declared.fields):
            return False
        return all(
            a.name.lower() == b.name.lower() and _compatible(a.dataType, b.dataType)
            for a, b in zip(file_type.fields, declared.fields)
        )
    return (type(file_type), type(declared)) in _WIDENINGS


def schema_problems(file_schema: T.StructType, declared: T.StructType) -> list[str]:
    """Differences between a file's columns and the declared ones, matched by name
    ignoring case in ordinal order; an empty list means the file conforms."""
    problems = []
    file_cols = {f.name.lower(): (i, f) for i, f in enumerate(file_schema.fields)}
    decl_cols = {f.name.lower(): (i, f) for i, f in enumerate(declared.fields)}
    for name, (_, f) in decl_cols.items():
        if name not in file_cols:
            problems.append(f"missing column {f.name!r} ({f.dataType.simpleString()})")
    for name, (_, f) in file_cols.items():
        if name not in decl_cols:
            problems.append(f"extra column {f.name!r} ({f.dataType.simpleString()})")
    for name, (i, f) in decl_cols.items():
        if name in file_cols:
            j, ff = file_cols[name]
            if not _compatible(ff.dataType, f.dataType):
                problems.append(
                    f"column {f.name!r} is {ff.dataType.simpleString()}, "
                    f"declared {f.dataType.simpleString()}"
                )
    if not problems:
        order = [f.name.lower() for f in file_schema.fields]
        if order != [f.name.lower() for f in declared.fields]:
            problems.append(f"columns out of ordinal order: {order}")
    return problems


def read_declared(spark: SparkSession, path: str, declared: T.StructType, format: str = "parquet") -> DataFrame:
    """Read files with the schema the catalog declares, after checking the files conform.

    The check uses only the files' footers. A missing, extra, mistyped or reordered
    column raises ValueError naming it. Values are read unchanged: invalid UTF-8 bytes,
    spaces and case are kept, and '' stays distinct from NULL.
    """
    df = spark.read.format(format).load(path)
    problems = schema_problems(df.schema, declared)
    if problems:
        raise ValueError(f"{path} does not match its catalog entry: " + "; ".join(problems))
    by_name = {f.name.lower(): f.name for f in df.schema.fields}
    return df.select(
        [col(by_name[f.name.lower()]).cast(f.dataType).alias(f.name) for f in declared.fields]
    )
