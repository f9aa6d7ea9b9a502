"""Comparing two copies of a table by digests first, then row by row where they differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataudit.functions.text import col
from strataudit.operators.versions import ts_literal


def date_digests(df: DataFrame, load_ts: str = "tech_load_ts") -> DataFrame:
    """Per load date (NULL as its own) the rows and two mixed sums of their hashes, whatever their order."""
    row = F.xxhash64(*[col(c) for c in df.columns])
    other = F.xxhash64(F.lit(1), *[col(c) for c in reversed(df.columns)])
    return df.groupBy(F.to_date(col(load_ts)).alias("date")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(row).alias("mixed"), F.sum((other % 1_000_000_007).cast("long")).alias("added"))


def differing_dates(left: DataFrame, right: DataFrame, load_ts: str = "tech_load_ts") -> list:
    """The load dates on which two tables don't hold the same rows equally often."""
    both = date_digests(left, load_ts).withColumn("side", F.lit(1)).unionByName(date_digests(right, load_ts).withColumn("side", F.lit(2)))
    same = both.groupBy("date", "rows", "mixed", "added").agg(F.count(F.lit(1)).alias("sides"))
    return [r.date for r in same.where("sides = 1").select("date").distinct().collect()]  # dates, not rows


def differing_keys(left: DataFrame, right: DataFrame, key, load_ts: str = "tech_load_ts") -> DataFrame:
    """Key values whose rows differ: key, only_original (unmatched rows of ``left``), only_copy.

    Rows match when all columns are equal, two NULLs included and text by bytes, and each row
    matches one row at most. Digests per load date are compared first, and only the dates that
    differ are read again, with filters on the load time that let a scan skip the rest.
    """
    dates = differing_dates(left, right, load_ts)

    def differing(df: DataFrame) -> DataFrame:
        wanted = F.lit(False)
        for first, last in _stretches([d for d in dates if d is not None]):
            wanted = wanted | ((col(load_ts) >= ts_literal(f"{first} 00:00:00", df, load_ts)) & (col(load_ts) < F.date_add(F.lit(last), 1)))
        return df.where(wanted | col(load_ts).isNull() if None in dates else wanted)

    names = left.columns
    sides = differing(left).withColumn("_side", F.lit(1)).unionByName(differing(right).select(*map(col, names)).withColumn("_side", F.lit(-1)))
    surplus = sides.groupBy(*map(col, names)).agg(F.sum("_side").alias("_n")).where("_n <> 0")
    return surplus.groupBy(*map(col, key)).agg(
        F.sum(F.greatest("_n", F.lit(0))).alias("only_original"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("only_copy"))


def _stretches(dates: list) -> list[tuple]:
    """Runs of successive dates, as first and last date."""
    out: list[list] = []
    for date in sorted(dates):
        if out and (date - out[-1][1]).days == 1:
            out[-1][1] = date
        else:
            out.append([date, date])
    return [tuple(run) for run in out]
