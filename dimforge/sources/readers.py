"""Batch and stream readers for the raw tables.

Each table is stored as ``<data_dir>/<name>.parquet`` (a file or a folder of
files).  Readers always apply the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.sources.schemas import SOURCE_SCHEMAS
from dimforge.workspace import is_folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one raw table as a stream with its declared schema.

    A table stored as a folder is watched itself, and its part files are read in
    the order they were written, later ones by later micro-batches.  For a
    single file the source watches ``data_dir`` for files of that name.
    """
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return read_stream_folder(spark, path, name, max_files_per_trigger=max_files_per_trigger)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def read_stream_folder(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of part files of one table as a stream (declared schema)."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
