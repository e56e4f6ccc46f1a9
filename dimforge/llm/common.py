"""Reading text tables, storing intermediate tables, and walking Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.workspace import new_location


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One text table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its own tasks, and nothing is computed twice.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and one struct of all columns but the text.

    Columns that a job adds then never clash with those that the table brings.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select("doc_id", "text", others.alias("others"))


def put_back(columns: list[str], text: Column | None = None) -> list[Column]:
    """The columns that :func:`set_aside` put away, with another text if given."""
    text = F.col("text") if text is None else text
    return [(text if c == "text" else F.col("others").getField(c)).alias(c) for c in columns]


def text_batches(
    batches: Iterator[pa.RecordBatch], limit: int = 1 << 22
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches whose ``text`` holds about ``limit`` bytes at most.

    A single longer text makes a slice of its own.  Null texts come as "".
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("text"))
        sizes = [len(t.as_buffer()) if t.is_valid else 0 for t in column]
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > limit:
                piece = batch.slice(start, i - start)
                yield piece, [t or "" for t in column.slice(start, i - start).to_pylist()]
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start), [t or "" for t in column.slice(start).to_pylist()]
