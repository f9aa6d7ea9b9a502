"""Column expressions that several text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    plain = F.length(text) == F.octet_length(text)  # all ASCII: the fast built-in does the same
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row: repeated rows share it, rows with null ids still have one."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in columns])


def held_out(row_id: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold: CRC-32 of its id as text, modulo `folds`.

    A row without an id is never held out.
    """
    return F.coalesce(F.crc32(row_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def numbered(docs: DataFrame, *used: str) -> tuple[DataFrame, list[str]]:
    """The table with its columns named by place, so that none clashes with an operator's own.

    Also returns the new names of the columns that are `used`.
    """
    places = {name.lower(): f"column {at}" for at, name in enumerate(docs.columns)}
    return docs.toDF(*places.values()), [places[name.lower()] for name in used]


def renamed(docs: DataFrame, **names: str) -> DataFrame:
    """Only the named columns, under fixed names, whatever else the table holds."""
    return docs.select(*[F.col(f"`{source}`").alias(name) for name, source in names.items()])
