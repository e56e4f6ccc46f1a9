"""Writers and readers for the stored model tables (Parquet, partitioned).

A stored model is a folder of Parquet files partitioned by its period column
(``date``, ``month_start``, ``current_season`` ...).  Writes use dynamic
partition overwrite: a job replaces exactly the partitions present in its
output and leaves every other partition as stored, so rerunning a day or a
season is safe and changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    *,
    mode: str = "replace_partitions",
    spread_by: Sequence[str | Column] = (),
) -> None:
    """Store ``df`` under ``path``, partitioned by ``partition_by``.

    ``mode`` is ``replace_partitions`` (dynamic overwrite: only the partitions
    present in ``df`` are replaced), ``replace_table`` (the whole table is
    rebuilt) or ``append``.

    ``spread_by`` range-partitions the rows on the partition columns followed
    by these columns before writing.  A backfill that writes many partitions
    then has each task write one contiguous slice of one or two partitions,
    instead of every task writing a small file into every partition; a single
    hot partition is still split across tasks.
    """
    if spread_by:
        keys = [F.col(c) for c in partition_by] + [
            F.col(c) if isinstance(c, str) else c for c in spread_by
        ]
        df = df.repartitionByRange(*keys)
    writer = df.write.partitionBy(*partition_by)
    if mode == "replace_partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "replace_table":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    elif mode == "append":
        writer = writer.mode("append")
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored model with its declared schema, columns in declared order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_partition(spark: SparkSession, path: str, schema: StructType, column: str, value) -> DataFrame:
    """One stored partition, read from its own folder: the others aren't even listed."""
    folder = f"{path.rstrip('/')}/{column}={value}"
    return spark.read.schema(schema).option("basePath", path).parquet(folder).select(*schema.fieldNames())


def try_read_stored(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame | None:
    """Like :func:`read_stored`, but ``None`` when nothing is stored yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the file listing
    except AnalysisException:
        return None
    return df.select(*schema.fieldNames())


def stored_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored model, or no rows when nothing was there to store."""
    df = try_read_stored(spark, path, schema)
    return spark.createDataFrame([], schema) if df is None else df


class MissingPeriod(Exception):
    """A step needs the stored snapshot of the period before, which is absent."""


def stored_periods(spark: SparkSession, path: str, schema: StructType, column: str) -> set:
    """All stored values of a partition column (one per day or season)."""
    df = try_read_stored(spark, path, schema)
    return set() if df is None else {r[0] for r in df.select(column).distinct().collect()}


def resume_point(stored: set, periods: list):
    """Where a build over ``periods`` (in order) goes on after a stop.

    Periods of one job may be stored in any order, so it goes back to the first
    missing one, and one before that, in case its write was cut short.
    """
    missing = next((i for i, p in enumerate(periods) if p not in stored), len(periods))
    return periods[max(0, missing - 1)]


def latest_partition(spark: SparkSession, path: str, schema: StructType, column: str):
    """Largest stored value of a partition column, or ``None`` for no table.

    Only the partition column is requested, so the scan reads file listings
    and footers, not data pages.
    """
    df = try_read_stored(spark, path, schema)
    if df is None:
        return None
    return df.agg(F.max(column)).first()[0]
