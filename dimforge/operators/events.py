"""Event-log cleaning: which rows the activity models count, and why not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.timefmt import day_range_predicate, parse_event_time


def counted_events(
    events: DataFrame,
    *,
    key: str = "user_id",
    time_col: str = "event_time",
    first_day=None,
    last_day=None,
) -> DataFrame:
    """Rows with a non-NULL key and a well-formed event time.

    Adds ``event_ts`` (zone-less timestamp) and ``event_date``.  With
    ``first_day``/``last_day`` only events on those days are kept; the bounds
    become a text-range filter that the Parquet scan applies.
    """
    df = events
    if first_day is not None or last_day is not None:
        df = df.where(day_range_predicate(time_col, first_day, last_day))
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("event_ts", parse_event_time(time_col))
        .where(F.col("event_ts").isNotNull())
        .withColumn("event_date", F.to_date("event_ts"))
    )


def event_rejects(events: DataFrame, *, key: str = "user_id", time_col: str = "event_time") -> DataFrame:
    """Rows the activity models cannot use, all columns kept, plus ``reason``.

    ``bad_time``: the event time is NULL or not well formed; otherwise
    ``no_user``: the key is NULL.
    """
    reason = F.when(parse_event_time(time_col).isNull(), F.lit("bad_time")).when(
        F.col(key).isNull(), F.lit("no_user")
    )
    return events.withColumn("reason", reason).where(F.col("reason").isNotNull())


def value_bounds(df: DataFrame, column: str, by: tuple[str, ...] = (), names=("min_value", "max_value")) -> DataFrame:
    """Smallest and largest value of ``column``, overall or per ``by`` key."""
    aggs = [F.min(column).alias(names[0]), F.max(column).alias(names[1])]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def first_last_per_key(
    events: DataFrame, *, key: str = "user_id", time_col: str = "event_time"
) -> DataFrame:
    """Per key (NULL forming its own group): first and last well-formed event
    time and the number of rows.  Partial aggregation runs before the shuffle,
    so a key holding a large share of the rows costs one row per map task."""
    ts = parse_event_time(time_col)
    return events.groupBy(key).agg(
        F.min(ts).alias("first_event_time"),
        F.max(ts).alias("last_event_time"),
        F.count(F.lit(1)).alias("events"),
    )


def first_and_next_day(events: DataFrame, *, key: str = "user_id", day: str = "event_date", within: int = 28) -> DataFrame:
    """Per key its first day (``first_day``) and the next other one (``next_day``).

    ``next_day`` is NULL if it comes more than ``within`` days after the first.  The days
    of each key are bits, one number for each period of ``within`` days, so they are never
    listed or sorted.  The next day lies in the first period or in the one after it; one of
    these has an even number and the other an odd one, so the smallest day of each kind is enough.
    """
    if not 1 <= within <= 62:
        raise ValueError("within must be between 1 and 62")
    number, period, bits = F.unix_date(day), F.col("_period"), F.col("_bits")
    start = F.floor(number / within) * within
    one = F.lit(1).cast("bigint")
    periods = events.groupBy(key, start.alias("_period")).agg(
        F.bit_or(F.call_function("shiftleft", one, (number - start).cast("int"))).alias("_bits")
    )

    def smallest(of: Column) -> Column:
        return F.when(of != 0, period + F.bit_count(of.bitwiseAND(-of) - 1))

    odd = F.pmod(period / within, F.lit(2)) == 1
    found = periods.groupBy(key).agg(
        F.min(F.when(~odd, smallest(bits))).alias("_even"),
        F.min(F.when(odd, smallest(bits))).alias("_odd"),
        F.min(smallest(bits.bitwiseAND(bits - 1))).alias("_second"),
    )
    first = F.least("_even", "_odd")
    other = F.when(F.col("_even") != F.col("_odd"), F.greatest("_even", "_odd"))
    following = F.least(other, "_second")
    return found.select(
        key,
        F.date_from_unix_date(first.cast("int")).alias("first_day"),
        F.date_from_unix_date(F.when(following - first <= within, following).cast("int")).alias("next_day"),
    )
