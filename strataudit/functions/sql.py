"""Helpers for writing wide projections as SQL expression text.

A projection over every column of a wide table built from ``Column`` objects costs one
round trip to the JVM per function call; the same projection written as expression text
is parsed by Spark in one call. Names and literals are quoted here so that any column
name (dots, spaces, backticks) and any text value is safe.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name quoted for SQL."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal for SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value) -> str:
    """A numeric literal for SQL, or NULL."""
    return "NULL" if value is None else str(int(value))
