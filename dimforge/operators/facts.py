"""Fact-table building blocks: dedup, header enrichment, key checks, rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in ``keys`` are copies.

    Runs as an aggregation with a partial step before the shuffle, so
    repeated deliveries collapse on the map side.
    """
    return df.dropDuplicates(list(keys))


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the first by ``order_by``, then by every other column, NULL last.

    The remaining orderable columns break ties, so the survivor does not
    depend on partitioning or arrival order.  NULL keys group together.  Each
    map task sends one row per key, however many a hot key has.

    Picking whole rows sorts them, so most rows that aren't first are left out before.
    """
    others = [f for f in df.schema.fields if f.name not in keys]
    ties = [f.name for f in others if f.name not in order_by and f.dataType.typeName() != "map"]
    place = F.struct(*[c for name in [*order_by, *ties] for c in (F.col(name).isNull(), F.col(name))])
    first = near_smallest(df, keys, order_by[0]).groupBy(*keys).agg(F.min_by(F.struct(*[f.name for f in others]), place).alias("_first"))
    return first.select(*[F.col(c) if c in keys else F.col("_first")[c].alias(c) for c in df.columns])


def near_smallest(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """The rows with their key's smallest ``column``, and a few others.

    The hash of each key and its smallest value sets one of 2**25 bits, in words of 64
    that are small enough to send to every task.  Rows whose bit isn't set are dropped
    where they are read, without a shuffle or a sort.  The more keys there are, the more
    other rows stay: about a tenth for 3.6 million keys.
    """

    def place(value: str) -> list[Column]:
        bit = F.pmod(F.xxhash64(*keys, value), F.lit(2**25))
        return [F.shiftright(bit, 6).alias("_word"), (bit % 64).cast("int").alias("_bit")]

    mask = F.expr("shiftleft(1L, _bit)")
    smallest = df.groupBy(*keys).agg(F.min(column).alias("_smallest")).select(*place("_smallest"))
    words = smallest.groupBy("_word").agg(F.bit_or(mask).alias("_set"))
    marked = df.select("*", *place(column)).join(F.broadcast(words), "_word")
    return marked.where(F.col("_set").bitwiseAND(mask) != 0).select(*df.columns)


def enrich_details(details: DataFrame, headers: DataFrame, on: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Adds header ``columns`` to detail rows; details without a header drop.

    ``headers`` must hold one row per ``on`` key.  No join strategy is forced:
    adaptive execution broadcasts the headers when their measured size is
    below the broadcast threshold and shuffles both sides otherwise.
    """
    return details.join(headers.select(*on, *columns), list(on), "inner")


def missing_headers(details: DataFrame, headers: DataFrame, on: Sequence[str]) -> DataFrame:
    """Detail rows whose key matches no header (an anti-join)."""
    return details.join(headers.select(*on), list(on), "left_anti")


def primary_key_violations(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Keys a primary key would reject: repeated, or with a NULL part."""
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else any_null | cond
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where((F.col(count_col) > 1) | any_null)
    )


def flag_rate(
    df: DataFrame, by: Sequence[str], flags: Sequence[str], total: str = "rows", latest: Sequence[str] = ()
) -> DataFrame:
    """Per group: rows, rows with each flag true, and each count / rows.

    For each flag column the outputs are ``<flag>__n`` (rows where it is
    true) and ``<flag>__rate`` (that count divided by ``total``, 0 to 1).
    ``latest`` are columns of which each group's largest value comes along.
    """
    aggs = [F.count(F.lit(1)).alias(total), *[F.max(c).alias(c) for c in latest]]
    for flag in flags:
        aggs.append(F.count_if(F.col(flag)).alias(f"{flag}__n"))
    grouped = df.groupBy(*by).agg(*aggs)
    return grouped.withColumns(
        {f"{flag}__rate": F.col(f"{flag}__n") / F.col(total) for flag in flags}
    )
