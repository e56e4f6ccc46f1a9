"""Helpers for sinks that ``foreachBatch`` calls."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A sink that keeps its batch while it works, so that its several actions
    don't each repeat the scan and the aggregation behind it."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def touched_partitions(batch: DataFrame, partition_by: Sequence[str]) -> list[tuple]:
    """Distinct partition values of a micro-batch (a handful of days or months)."""
    return [tuple(r) for r in batch.select(*partition_by).distinct().collect()]


def partition_filter(partition_by: Sequence[str], values: list[tuple]):
    cond = None
    for v in values:
        one = None
        for c, x in zip(partition_by, v):
            eq = F.col(c) == F.lit(x)
            one = eq if one is None else one & eq
        cond = one if cond is None else cond | one
    return cond
