"""Cumulative date lists: per key and snapshot day, the active days so far.

A snapshot for day ``d`` holds, for every key first active on or before
``d``, the distinct active days up to ``d``, newest first.  Idle keys carry
their list over, and no key ever drops out.

The backfill is one set-based plan: each key's days are collected once
(bounded by the number of calendar days, however many events the key has),
and every snapshot row is cut from that list with an array filter.  The
daily step merges yesterday's snapshot with today's active keys in one full
join.  Both give the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_active(counted: DataFrame, *, key: str = "user_id", day: str = "event_date", out: str = "date_active") -> DataFrame:
    """Distinct (key, day) pairs of counted events.

    The distinct runs partially before the shuffle, so repeated rows and heavy
    keys shrink to one row per key and day on each map task.
    """
    return counted.select(F.col(key), F.col(day).alias(out)).distinct()


def _desc_days(day: str) -> F.Column:
    return F.sort_array(F.collect_list(day), asc=False)


def datelist_snapshots(
    active: DataFrame,
    start: dt.date,
    end: dt.date,
    *,
    key: str = "user_id",
    day: str = "date_active",
    previous: DataFrame | None = None,
    list_col: str = "dates_active",
    date_col: str = "date",
) -> DataFrame:
    """Snapshots for every day ``start..end``.

    ``active`` holds distinct (key, day) pairs.  ``previous`` is the stored
    snapshot for ``start - 1`` (columns ``key`` and ``list_col``); without it
    the snapshots are built from the beginning and ``active`` must hold every
    day up to ``end``.  Each key gets one row per day from ``start`` (or its
    first active day, if later) through ``end``.
    """
    new = (
        active.where((F.col(day) >= F.lit(start)) & (F.col(day) <= F.lit(end)))
        .groupBy(key)
        .agg(_desc_days(day).alias("_new_days"), F.min(day).alias("_first_new"))
    )
    if previous is None:
        merged = new.select(
            key,
            F.col("_new_days"),
            F.array().cast("array<date>").alias("_old_days"),
            F.col("_first_new").alias("_begin"),
        )
    else:
        old = previous.select(F.col(key), F.col(list_col).alias("_old_days"))
        merged = old.join(new, key, "full").select(
            key,
            F.coalesce("_new_days", F.array().cast("array<date>")).alias("_new_days"),
            F.coalesce("_old_days", F.array().cast("array<date>")).alias("_old_days"),
            F.when(F.col("_old_days").isNotNull(), F.lit(start))
            .otherwise(F.col("_first_new"))
            .alias("_begin"),
        )
    days = merged.withColumn(date_col, F.explode(F.sequence("_begin", F.lit(end))))
    return days.select(
        F.col(key),
        F.concat(
            F.filter("_new_days", lambda d: d <= F.col(date_col)), F.col("_old_days")
        ).alias(list_col),
        F.col(date_col),
    )


def datelist_step(
    previous: DataFrame,
    active_today: DataFrame,
    today: dt.date,
    *,
    key: str = "user_id",
    list_col: str = "dates_active",
    date_col: str = "date",
) -> DataFrame:
    """Next snapshot: ``today`` prepended for active keys, lists carried over
    for idle ones, ``[today]`` for new keys.  Applying it to a snapshot that
    already holds ``today`` changes nothing."""
    prev = previous.select(F.col(key), F.col(list_col).alias("_prev"))
    act = active_today.select(F.col(key)).distinct().withColumn("_active", F.lit(True))
    joined = prev.join(act, key, "full")
    today_arr = F.array(F.lit(today))
    new_list = F.when(
        F.col("_active"),
        F.array_distinct(F.concat(today_arr, F.coalesce("_prev", F.array().cast("array<date>")))),
    ).otherwise(F.col("_prev"))
    return joined.select(F.col(key), new_list.alias(list_col), F.lit(today).alias(date_col))


def datelist_latest(
    active: DataFrame,
    end: dt.date,
    *,
    key: str = "user_id",
    day: str = "date_active",
    list_col: str = "dates_active",
    date_col: str = "date",
) -> DataFrame:
    """The snapshot for ``end`` alone: each key's active days up to ``end``."""
    return (
        active.where(F.col(day) <= F.lit(end))
        .groupBy(key)
        .agg(_desc_days(day).alias(list_col))
        .withColumn(date_col, F.lit(end))
    )


def cohort_retention(snapshot: DataFrame, *, list_col: str = "dates_active", date_col: str = "date") -> DataFrame:
    """How many keys of each first active day are active again ``k`` days later.

    One row per cohort and day through the snapshot's day, idle days included.
    Each list adds one count per active day before the shuffle; what follows is
    bounded by the calendar.
    """
    first = F.array_min(list_col)
    counts = (
        snapshot.select(first.alias("first_active_date"), F.col(date_col).alias("_last"), F.explode(list_col).alias("_day"))
        .groupBy("first_active_date", F.datediff("_day", "first_active_date").alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"), F.datediff(F.max("_last"), "first_active_date").alias("_end"))
    )
    curve = Window.partitionBy("first_active_date").orderBy("_k")
    until = F.coalesce(F.lead("_k").over(curve) - 1, F.col("_end"))
    return (
        counts.withColumns({"_until": until, "cohort_users": F.first("_n").over(curve)})
        .withColumn("days_since_first", F.explode(F.sequence("_k", "_until")))
        .withColumn("active_users", F.when(F.col("days_since_first") == F.col("_k"), F.col("_n")).otherwise(F.lit(0)))
        .select(
            "first_active_date", "days_since_first", "cohort_users", "active_users",
            (F.col("active_users") / F.col("cohort_users")).alias("retention"),
        )
    )
