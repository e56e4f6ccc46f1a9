"""Reduced facts: one row per key and month holding an array of daily values.

Slot ``i`` (1-based) of ``metrics_array`` is the value for day ``i`` of the
month.  Arrays run from day 1 to the month's last day, except in the month
of the last loaded day, where they end at that day, so all arrays of one
month have the same length.  A month of one key's activity is one row, and
a month-level report needs no grouping of events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_counts(counted: DataFrame, *, key: str = "user_id", day: str = "event_date", out: str = "num_site_hits") -> DataFrame:
    """Events per key and day (partial counts merge before the shuffle)."""
    return counted.groupBy(F.col(key), F.col(day).alias("date")).agg(F.count(F.lit(1)).alias(out))


def month_length(month_start: Column, last_day: dt.date) -> Column:
    """Slots of a month's arrays: the month's days, or up to ``last_day``."""
    last_month = F.trunc(F.lit(last_day), "month")
    return F.when(month_start == last_month, F.lit(last_day.day)).otherwise(
        F.dayofmonth(F.last_day(month_start))
    )


def metric_array_backfill(
    counts: DataFrame,
    last_day: dt.date,
    metric: str,
    *,
    key: str = "user_id",
    day: str = "date",
    value: str = "num_site_hits",
) -> DataFrame:
    """Dense monthly arrays through ``last_day`` from per-key daily values.

    Each (key, month) collects at most 31 (day, value) entries into a map,
    then the array is laid out with one lookup per slot.
    """
    month = F.trunc(F.col(day), "month")
    per_month = (
        counts.where(F.col(day) <= F.lit(last_day))
        .groupBy(F.col(key), month.alias("month_start"))
        .agg(F.map_from_entries(F.collect_list(F.struct(F.dayofmonth(day), F.col(value).cast("int")))).alias("_m"))
    )
    n = month_length(F.col("month_start"), last_day)
    arr = F.transform(F.sequence(F.lit(1), n), lambda i: F.coalesce(F.try_element_at("_m", i), F.lit(0)))
    return per_month.select(
        F.col(key), F.col("month_start"), F.lit(metric).alias("metric_name"), arr.alias("metrics_array")
    )


def metric_array_step(
    month_rows: DataFrame,
    day_counts: DataFrame,
    day_value: dt.date,
    metric: str,
    *,
    key: str = "user_id",
    value: str = "num_site_hits",
) -> DataFrame:
    """Rows of ``day_value``'s month after writing that day's slot.

    ``month_rows`` are the stored rows of the month (any metric); only rows
    of ``metric`` are touched.  A new key gets zeros for the earlier days.
    The slot is written, not appended, so repeating a day changes nothing,
    and skipped days are zero-padded.
    """
    month_start = day_value.replace(day=1)
    dom = day_value.day
    prev = month_rows.where(F.col("metric_name") == metric).select(F.col(key), F.col("metrics_array").alias("_a"))
    today = day_counts.select(F.col(key), F.col(value).cast("int").alias("_v"))
    joined = prev.join(today, key, "full")
    size = F.coalesce(F.size("_a"), F.lit(0))
    arr = F.transform(
        F.sequence(F.lit(1), F.greatest(size, F.lit(dom))),
        lambda i: F.when(i == dom, F.coalesce(F.col("_v"), F.lit(0))).otherwise(
            F.coalesce(F.try_element_at(F.col("_a"), i), F.lit(0))
        ),
    )
    return joined.select(
        F.col(key),
        F.lit(month_start).alias("month_start"),
        F.lit(metric).alias("metric_name"),
        arr.alias("metrics_array"),
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """Insert new keys, overwrite ``update_cols`` of matching keys, keep the rest.

    A matched update may set a column to NULL, so values are chosen by the
    match flag, not by ``coalesce``.
    """
    upd = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in update_cols]).withColumn("_matched", F.lit(True))
    joined = target.join(upd, list(keys), "full")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def array_length_histogram(df: DataFrame, col: str = "metrics_array") -> DataFrame:
    """Rows per array length; a well-formed month contributes one length."""
    return df.groupBy(F.size(col).cast("int").alias("array_length")).agg(F.count(F.lit(1)).alias("num_rows"))


def sum_metric_arrays(
    df: DataFrame, by: Sequence[str], n: int, *, col: str = "metrics_array", out: str = "summed_array"
) -> DataFrame:
    """Element-wise sums of the first ``n`` slots across the rows of each group.

    ``n`` fixed sums aggregate in one pass with partial aggregation and no
    explode.  A slot that no array has sums to NULL.
    """
    sums = [F.sum(F.try_element_at(F.col(col), F.lit(i))).cast("bigint") for i in range(1, n + 1)]
    return df.groupBy(*by).agg(F.array(*sums).alias(out), F.max(F.size(col)).alias("_slots"))


def explode_metric_array(
    df: DataFrame,
    *,
    col: str = "metrics_array",
    start_col: str = "month_start",
    value_name: str = "hits",
    index_name: str = "day_index",
    date_name: str = "hit_date",
) -> DataFrame:
    """One row per slot: 1-based index, its date and its value."""
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, F.posexplode(col).alias("_pos", value_name)).select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias(index_name),
        F.date_add(F.col(start_col), F.col("_pos")).alias(date_name),
        F.col(value_name),
    )


def trailing_sums(df: DataFrame, last_day: dt.date, windows: dict[str, int], *, key: str = "user_id") -> DataFrame:
    """Sums over the last ``n`` days (28 at most) for each key and day, one column
    for each window, from monthly arrays that reach to ``last_day``.

    Rows run from the key's first day with a value above 0 through ``last_day``.
    A month's sums need its own slots and the end of the month before, so each
    month is worked on by itself; months without an array count as zeros.
    """
    lead_in = max(windows.values()) - 1
    months = Window.partitionBy(key).orderBy("month_start")
    positive = F.array_position(F.transform("metrics_array", lambda x: x > 0), True).cast("int")
    first = F.min(F.when(positive > 0, F.date_add("month_start", positive - 1))).over(Window.partitionBy(key))
    until = F.coalesce(F.add_months(F.lead("month_start").over(months), -1), F.trunc(F.lit(last_day), "month"))
    stored = df.select(key, "month_start", "metrics_array", first.alias("_first"), until.alias("_until"))
    month = F.explode(F.sequence("month_start", "_until", F.expr("interval 1 month")))
    dense = stored.withColumn("_month", month).select(
        key,
        "_first",
        "_month",
        F.when(F.col("_month") == F.col("month_start"), F.col("metrics_array"))
        .otherwise(F.array_repeat(F.lit(0), month_length(F.col("_month"), last_day)))
        .alias("_slots"),
    )
    before = F.lag("_slots").over(Window.partitionBy(key).orderBy("_month"))
    carried = F.coalesce(F.slice(before, -lead_in, lead_in), F.array_repeat(F.lit(0), lead_in))
    running = F.aggregate(
        F.concat("_carried", "_slots"),
        F.array(F.lit(0).cast("long")),
        lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)),
    )

    def sums(i: Column) -> Column:
        through = F.get("_sums", i + lead_in)
        return F.struct(
            F.date_add("_month", i - 1).alias("date"),
            *[(through - F.get("_sums", i + lead_in - n)).alias(name) for name, n in windows.items()],
        )

    return (
        dense.withColumn("_carried", carried)
        .withColumn("_sums", running)
        .select(key, "_first", F.inline(F.transform(F.sequence(F.lit(1), F.size("_slots")), sums)))
        .where(F.col("date") >= F.col("_first"))
        .drop("_first")
    )


def array_total(col: str = "metrics_array") -> Column:
    """Sum of all slots of an array, as a bigint."""
    return F.aggregate(col, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
