"""Where jobs keep checkpoints and intermediate tables, and how they write without deleting.

On a cluster the shared folder is ``spark.checkpoint.dir``; jobs read it from the session
and never fall back to a machine-local folder there. Only a local-mode session without
the setting gets a private temporary folder, as tests and single-machine runs need.

Sinks never delete what is already there: every write goes to a folder of its own, and a
write that is replayed after a failure is skipped when its folder was already committed.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, also registered for ``checkpoint()``."""
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not named and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="strataudit-"))
    return named or sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared folder (not created yet)."""
    return f"{shared_dir(spark).rstrip('/')}/strataudit/{purpose}-{uuid.uuid4().hex[:12]}"


def write_id() -> str:
    """A unique id that sorts by time, naming one write among several of the same data."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop path object and its file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its commit marker exists)."""
    marker, files = _file_system(spark, path.rstrip("/") + "/_SUCCESS")
    return files.exists(marker)


def write_once(df: DataFrame, path: str, format: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` to its own folder unless an earlier attempt already committed it.

    A replayed micro-batch or restarted job calls this again with the same folder. Each
    attempt writes beside it, in a folder whose leading underscore hides it from readers,
    and is renamed when complete. An attempt that stopped half-way is therefore never read.
    """
    spark = df.sparkSession
    if committed(spark, path):
        return
    parent, _, name = path.rstrip("/").rpartition("/")
    attempt = f"{parent}/_attempt-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by).format(format).save(attempt)
    source, files = _file_system(spark, attempt)
    target, _ = _file_system(spark, path)
    if not files.rename(source, target):
        raise OSError(f"could not move the finished write {attempt} to {path}")


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the session remove a finished intermediate folder of its own when it ends."""
    folder, files = _file_system(spark, path)
    files.deleteOnExit(folder)


def materialize(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Compute ``df`` once into a new Parquet table in the shared folder and read it back.

    This cuts the lineage (the result no longer depends on the tables it was derived
    from, even if they change or an executor is lost) at the cost of one write, where
    ``checkpoint()`` on an uncached frame would compute it twice. The table lasts as long as
    the session. ``options`` are those of the Parquet writer, such as ``compression``.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    delete_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
