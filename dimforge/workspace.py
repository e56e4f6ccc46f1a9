"""Where jobs keep the tables and checkpoints they write.

Stored models, stream checkpoints and lineage cuts all live under the shared
folder the cluster names in ``spark.checkpoint.dir``, so that every executor
can reach them and they survive the loss of any one machine.  A local session
with no such setting gets a private folder of its own; a cluster session
without it is refused, because a machine-local folder would not be shared.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, setting one up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="dimforge-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_folder_name(name: str) -> str:
    """A folder name that no other job uses."""
    return f"{name}-{uuid.uuid4().hex[:12]}"


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared folder for one job's table."""
    return f"{shared_folder(spark)}/{new_folder_name(name)}"


def _hadoop_path(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark can read."""
    where, store = _hadoop_path(spark, path)
    return store.exists(where) and store.getFileStatus(where).isDirectory()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made under a fresh name."""
    where, store = _hadoop_path(spark, path)
    store.delete(where, True)


@contextmanager
def staged(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """The rows of ``df`` as a copy in the shared folder, deleted on leaving.

    For rows that are looked at more than once; see ``sources.replacements`` for
    jobs that replace the partitions they read.  With ``partition_by``, a look at
    some values of those columns reads only their rows.
    """
    spark = df.sparkSession
    path = new_location(spark, f"staged-{name}")
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    try:
        rows.write.partitionBy(*partition_by).parquet(path)
        yield spark.read.schema(df.schema).parquet(path).select(*df.columns)
    finally:
        delete_own(spark, path)
