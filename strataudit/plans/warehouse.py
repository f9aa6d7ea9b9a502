"""Work on every table pair that a warehouse's catalog names, whatever the warehouse."""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from strataudit.operators.loads import load_batch
from strataudit.plans.audit import LayerPair
from strataudit.sources.catalog import discover_pairs, ordered_pairs, table_spec
from strataudit.spec import TableSpec


def discovered_specs(tables: DataFrame, columns: DataFrame, keys: DataFrame, schema_like: str = "ODS_%",
                     table_like: str = "%") -> list[TableSpec]:
    """Description of each history table with a staging twin, in audit order.

    Only catalog rows reach the driver: names, keys and declared lengths.
    """
    pairs = ordered_pairs(discover_pairs(tables, schema_like, table_like).distinct()).collect()
    return [table_spec(keys, columns, *pair) for pair in pairs]


def layer_pairs(specs: list[TableSpec], read: Callable[[str, str], DataFrame],
                register: Callable[[str, str, str], str] | None = None) -> list[LayerPair]:
    """The pairs ready for an audit. ``read`` takes a schema and table name and returns the
    table. ``register``, which also takes a name to use, enters a history in the session
    catalog and returns its name there; a run then refreshes its statistics."""
    return [
        LayerPair(spec, read(spec.schema, spec.table), read(spec.staging_schema, spec.staging_table),
                  register(spec.schema, spec.table, re.sub(r"\W", "_", f"{spec.schema}_{spec.table}").lower()) if register else None)
        for spec in specs
    ]


def load_warehouse(spark: SparkSession, specs: list[TableSpec], read: Callable[[str, str], DataFrame],
                   history_path: Callable[[TableSpec], str], parallel: int = 4) -> DataFrame:
    """Load the delivered batch of every pair into its history; one row per pair, see
    ``load_batch``. Up to ``parallel`` pairs are loaded at once."""
    def load(spec: TableSpec) -> DataFrame:
        return load_batch(spark, history_path(spec), read(spec.staging_schema, spec.staging_table), spec)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        loaded = list(pool.map(load, specs))
    if not loaded:
        raise ValueError("the catalog has no history table with a staging twin that matches")
    return reduce(DataFrame.unionByName, loaded)
