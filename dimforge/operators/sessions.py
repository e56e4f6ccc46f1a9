"""Sessions: runs of a key's events without a long pause between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slot_of(ts: Column, pause_minutes: int) -> Column:
    """Which stretch of ``pause_minutes`` of its day a time falls in."""
    return F.floor((F.hour(ts) * 60 + F.minute(ts)) / pause_minutes)


def sessions(
    events: DataFrame, *, key: str, time: str, pause_minutes: int, distinct: str, first: list[str]
) -> DataFrame:
    """One row per session of ``key``: session_start, session_end, hits, the number of
    distinct values of ``distinct``, and the ``first`` columns of its first event.

    A session ends before a pause of more than ``pause_minutes``.  Among several first
    events the smallest values count, NULL last.

    Events are shuffled once, by key and day, so a busy key is spread over its days.
    Only sessions near midnight then meet those of the days beside theirs.
    """
    ts = F.col(time)
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    hits = events.select(
        key, F.to_date(ts).alias("_day"), ts.alias("_start"), ts.alias("_end"), *[F.col(c) for c in dict.fromkeys([distinct, *first])]
    )
    lead = F.struct(
        F.col("_start").alias("ts"),
        *[c for name in first for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name).alias(name))],
    )
    of_day = numbered(hits, [key, "_day"], pause).groupBy(key, "_day", "_session").agg(
        F.min("_start").alias("_start"),
        F.max("_end").alias("_end"),
        F.count(F.lit(1)).alias("hits"),
        F.collect_set(distinct).alias("_values"),
        F.min(lead).alias("_lead"),
    )
    moved = (F.to_date(F.col("_start") - pause) != F.col("_day")) | (F.to_date(F.col("_end") + pause) != F.col("_day"))
    # Never NULL, so that neither use below adds a filter to the events and both share their shuffle.
    near_midnight = F.coalesce(moved, F.lit(True))
    across = numbered(of_day.where(near_midnight).drop("_session"), [key], pause).groupBy(key, "_session").agg(
        F.max("_end").alias("_end"),
        F.sum("hits").alias("hits"),
        F.array_distinct(F.flatten(F.collect_list("_values"))).alias("_values"),
        F.min("_lead").alias("_lead"),
    )
    columns = [key, "_end", "hits", "_values", "_lead"]
    return of_day.where(~near_midnight).select(*columns).unionByName(across.select(*columns)).select(
        key, F.col("_lead.ts").alias("session_start"), F.col("_end").alias("session_end"), "hits",
        F.size("_values").cast("long").alias("distinct_values"),
        *[F.col(f"_lead.{name}").alias(name) for name in first],
    )


def numbered(spans: DataFrame, within: list[str], pause: Column) -> DataFrame:
    """Adds ``_session``, which grows after each ``pause`` between spans of time (_start, _end)."""
    in_order = Window.partitionBy(*within).orderBy("_start")
    opens = F.coalesce(F.col("_start") - F.lag("_end").over(in_order) > pause, F.lit(True))
    return spans.withColumn("_opens", opens.cast("long")).withColumn("_session", F.sum("_opens").over(in_order))


def session_moves(events: DataFrame, *, key: str, time: str, pause_minutes: int, step: str) -> DataFrame:
    """How often sessions (see :func:`sessions`) went from one value of ``step`` to the
    next: from_step, to_step, moves.

    from_step is NULL where a session begins and to_step where it ends.  Events without
    a ``step`` are left out; events at the same time follow each other by its value.

    Equal steps at one time are counted before any shuffle, and the rest is put in order
    slot by slot.  Only the first and last step of a slot then meet in their key's order,
    so a key with very many events is spread over its slots.
    """
    ts = F.col(time)
    steps = events.where(F.col(step).isNotNull()).groupBy(
        key, F.to_date(ts).alias("_day"), slot_of(ts, pause_minutes).alias("_slot"), ts.alias("_ts"), F.col(step).alias("_step")
    ).agg(F.count(F.lit(1)).alias("_n"))
    in_slot = Window.partitionBy(key, "_day", "_slot").orderBy("_ts", "_step")
    ordered = steps.select(
        key, "_ts", "_step", "_n",
        F.lag("_step").over(in_slot).isNull().alias("_first"),
        F.lead("_step").over(in_slot).alias("_next"),
    )

    def moves(target: str, *more: Column) -> Column:
        """Each step's way on, the ways between its copies, and ``more``."""
        here = F.col("_step")
        return F.inline(F.array(move(here, F.col(target), F.lit(1)), move(here, here, F.col("_n") - 1), *more))

    at_edge = F.col("_first") | F.col("_next").isNull()
    within = ordered.where(~at_edge).select(moves("_next"))

    in_order = Window.partitionBy(key).orderBy("_ts", "_step")
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    continues = F.coalesce(F.col("_ts") - F.lag("_ts").over(in_order) <= pause, F.lit(False))
    then = F.when(F.lead("_ts").over(in_order) - F.col("_ts") <= pause, F.lead("_step").over(in_order))
    edges = ordered.where(at_edge).select(
        "_step", "_n", (~continues).cast("int").alias("_begins"), F.coalesce("_next", then).alias("_then")
    )
    begin = move(F.lit(None).cast("string"), F.col("_step"), F.col("_begins"))
    found = within.unionByName(edges.select(moves("_then", begin))).where("moves > 0")
    return found.groupBy("from_step", "to_step").agg(F.sum("moves").alias("moves"))


def move(origin: Column, target: Column, times: Column) -> Column:
    return F.struct(origin.alias("from_step"), target.alias("to_step"), times.cast("long").alias("moves"))
