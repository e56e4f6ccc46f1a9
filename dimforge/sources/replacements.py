"""Replacing partitions that a job has read itself, without losing them.

Spark deletes a partition before it moves the new one in.  A job that computes a
partition from its old rows would lose them if it stopped between the two.  So the
new rows are first written as a copy, and a journal beside the table says where.
The journal's closing entry comes last, and the copy stays until then.  The next
job that finds an entry without a closing one replaces the partitions again.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimforge.sources.schemas import BIGINT, BOOLEAN, DATE, STRING, table
from dimforge.sources.tables import stored_or_empty, write_partitions
from dimforge.workspace import delete_own, new_folder_name, new_location

JOURNAL = table(("id", STRING), ("copy", STRING), ("through", DATE), ("done", BOOLEAN), ("written_ns", BIGINT))


def _journal(path: str) -> str:
    return f"{path.rstrip('/')}_journal"


def _note(spark: SparkSession, path: str, *entry) -> None:
    spark.createDataFrame([(*entry, time.time_ns())], JOURNAL).coalesce(1).write.mode("append").parquet(_journal(path))


def replace_read_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], *, through: dt.date | None = None
) -> None:
    """Replace the partitions of ``rows``, which may come from those partitions.

    ``through`` is the day that the table holds all data up to afterwards.
    """
    spark = rows.sparkSession
    name = new_folder_name("replacement")
    copy = new_location(spark, name)
    rows.write.parquet(copy)
    _note(spark, path, name, copy, through, False)
    write_partitions(spark.read.schema(rows.schema).parquet(copy), path, partition_by)
    _note(spark, path, name, copy, through, True)
    delete_own(spark, copy)


def finish_replacements(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]
) -> dt.date | None:
    """Repeat replacements that were cut short; to be called before reading ``path``.

    Returns the day up to which the table then holds all data, as last noted.
    """
    entries = stored_or_empty(spark, _journal(path), JOURNAL)
    by_id = entries.groupBy("id", "copy", "through").agg(F.max("done").alias("done"), F.max("written_ns").alias("at"))
    held, unfinished = by_id.agg(
        F.max_by("through", F.when(F.col("done"), F.col("at"))),
        F.collect_list(F.when(~F.col("done"), F.struct("id", "copy", "through"))),
    ).first()
    for entry in unfinished:
        write_partitions(spark.read.schema(schema).parquet(entry.copy), path, partition_by)
        _note(spark, path, entry.id, entry.copy, entry.through, True)
        held = entry.through
    return held


def note_through(spark: SparkSession, path: str, day: dt.date) -> None:
    """Note that the table holds all data up to ``day``."""
    _note(spark, path, new_folder_name("build"), None, day, True)


def held_through(spark: SparkSession, path: str) -> dt.date | None:
    """The day up to which the table holds all data, as last noted."""
    return stored_or_empty(spark, _journal(path), JOURNAL).where("done").agg(F.max_by("through", "written_ns")).first()[0]
