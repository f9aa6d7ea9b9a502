"""The current version of every key of a history, in buckets, for loaders that look up a few keys.

A history grows with every load, but a small batch needs only the latest versions of its own keys.
They are kept in a table partitioned by a hash of the key, so a batch reads the buckets of its keys
and nothing else. Loaded versions are added to the buckets as they come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataudit.functions.text import col
from strataudit.operators.versions import latest_per_key
from strataudit.session import delete_at_exit, new_folder, write_once
from strataudit.spec import TableSpec

BUCKETS = 64
#: Loads after which the buckets are written anew, with one version per key again.
MOST_LOADS = 32


class CurrentVersions:
    """Latest versions of a history as it is now, plus the versions that are added later.

    The history is read once. Rows that others append to it afterwards are not seen, so a history
    has one such loader at a time.
    """

    def __init__(self, history: DataFrame, spec: TableSpec, buckets: int = BUCKETS):
        self.spark: SparkSession = history.sparkSession
        self.schema, self.spec, self.buckets = history.schema, spec, buckets
        self._rewrite(history)

    def _bucket(self) -> Column:
        types = {f.name.lower(): f.dataType for f in self.schema.fields}
        keys = [col(k).cast(types[k.lower()]) for k in self.spec.match_key]
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")

    def _rewrite(self, versions: DataFrame) -> None:
        spec = self.spec
        latest = latest_per_key(versions, list(spec.match_key), spec.load_ts, spec.technical)
        # Rows without a load time are never the latest, but a load must not append them twice.
        undated = versions.where(col(spec.load_ts).isNull())
        self.path, self.loads = new_folder(self.spark, "current"), 0
        self._add(latest.unionByName(undated).distinct(), "first")
        delete_at_exit(self.spark, self.path)

    def _add(self, rows: DataFrame, load: str) -> None:
        bucketed = rows.select(*[col(c) for c in self.schema.names], self._bucket().alias("_bucket"))
        write_once(bucketed.repartition("_bucket"), f"{self.path}/_load={load}", partition_by=("_bucket",))

    def _rows(self, buckets: list[int] | None = None) -> DataFrame:
        paths = f"{self.path}/_load=*/_bucket=" + ("*" if buckets is None else "{" + ",".join(map(str, buckets)) + "}")
        return self.spark.read.schema(self.schema).parquet(paths)

    def of(self, batch: DataFrame) -> DataFrame:
        """What the history holds of the batch's keys and their neighbours, latest versions included."""
        buckets = [r[0] for r in batch.select(self._bucket()).distinct().collect()]  # at most one row per bucket
        try:
            return self._rows(buckets)
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return self.spark.createDataFrame([], self.schema)  # no key of these buckets has been loaded yet

    def add(self, rows: DataFrame, load: str) -> None:
        """Add the rows of one load; adding the same load again changes nothing."""
        self._add(rows, load)
        self.loads += 1
        if self.loads > MOST_LOADS:
            self._rewrite(self._rows())
