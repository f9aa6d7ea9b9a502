"""Null-safe value comparison used to decide whether a version changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _comparable(c: Column, dt: T.DataType) -> Column:
    # Maps have no equality in Spark; their sorted entries do.
    if isinstance(dt, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


def differs(a: Column, b: Column, dt: T.DataType) -> Column:
    """True when two values differ; two NULLs are equal, text compares byte for byte,
    arrays element by element in order and structs field by field."""
    return ~_comparable(a, dt).eqNullSafe(_comparable(b, dt))


def any_differs(pairs) -> Column:
    """OR of ``differs`` over (left, right, type) triples; false when there are none."""
    terms = [differs(a, b, dt) for a, b, dt in pairs]
    if not terms:
        return F.lit(False)
    return reduce(lambda x, y: x | y, terms)


def differs_sql(a: str, b: str, dt: T.DataType) -> str:
    """SQL form of ``differs`` over two expressions."""
    if isinstance(dt, T.MapType):
        a, b = f"array_sort(map_entries({a}))", f"array_sort(map_entries({b}))"
    return f"NOT ({a} <=> {b})"


def any_differs_sql(pairs) -> str:
    """SQL form of ``any_differs``: false when there are no pairs."""
    terms = [differs_sql(a, b, dt) for a, b, dt in pairs]
    return "(" + " OR ".join(terms) + ")" if terms else "false"


def orderable(dt: T.DataType) -> bool:
    """Whether Spark can sort by a column of this type (maps cannot)."""
    if isinstance(dt, T.MapType):
        return False
    if isinstance(dt, T.ArrayType):
        return orderable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(orderable(f.dataType) for f in dt.fields)
    return type(dt).__name__ != "VariantType"
