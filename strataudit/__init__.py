"""strataudit: data-quality audits for a two-layer (staging / history) warehouse on Spark.

A staging table holds the latest delivered batch; its history twin is an append-only
table with one row per business key and load time. The package checks both layers
(duplicate keys, empty columns, text at its declared length, invalid UTF-8, dominant
values, key skew, freshness), reconciles a batch against what was loaded, loads
increments, and publishes per-table and per-column reports. Every operator is a
DataFrame-to-DataFrame function built from Spark's own expressions.
"""

from strataudit.spec import TableSpec

__all__ = ["TableSpec"]
