"""Site hits as a reduced fact: one row per user and month with an array of
daily hit counts (``array_metrics``), plus the reports read from it.

A month of one user's activity is one row, so month-level reports and
per-day totals across users come from the arrays without going back to the
event log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.events import counted_events
from dimforge.operators.metric_arrays import (
    array_length_histogram,
    array_total,
    daily_counts,
    explode_metric_array,
    metric_array_backfill,
    metric_array_step,
    month_length,
    sum_metric_arrays,
    trailing_sums,
)
from dimforge.plans.activity import active_day_bounds, events
from dimforge.plans.stored import ARRAY_METRICS
from dimforge.sources.replacements import finish_replacements, held_through, note_through, replace_read_partitions
from dimforge.sources.tables import (
    MissingPeriod, latest_partition, read_stored, stored_or_empty, try_read_stored, write_partitions,
)
from dimforge.workspace import new_location, staged

METRIC = "site_hits"
ONE_DAY = dt.timedelta(days=1)
MAX_MONTH_DAYS = 31
PARTITIONS = ["month_start", "metric_name"]


def site_hit_counts(events_df: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Counted events per user and day; repeated rows count each time."""
    return daily_counts(counted_events(events_df, first_day=first_day, last_day=last_day))


def daily_site_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site hits per user per day, the daily input of the metric arrays."""
    return site_hit_counts(events(spark, data_dir))


def _counts_through(events_df: DataFrame, last_day: dt.date | None) -> tuple[DataFrame, dt.date | None]:
    """Daily counts and the day they reach to (default: last day of data).

    Without ``last_day`` the daily counts are stored in the checkpoint folder
    first, so the last day and the arrays come from one scan of the events.
    """
    counts = site_hit_counts(events_df, None, last_day)
    if last_day is None:
        counts = counts.checkpoint()
        last_day = counts.agg(F.max("date")).first()[0]
    return counts, last_day


def array_metrics_rows(events_df: DataFrame, last_day: dt.date | None = None) -> DataFrame:
    """The monthly site-hit arrays through ``last_day`` (default: last day of data)."""
    counts, last_day = _counts_through(events_df, last_day)
    if last_day is None:
        return events_df.sparkSession.createDataFrame([], ARRAY_METRICS)
    return metric_array_backfill(counts, last_day, METRIC)


def store_arrays(counts: DataFrame, table: str, last_day: dt.date) -> None:
    """Store the arrays of daily counts through ``last_day`` and note that day."""
    finish_replacements(counts.sparkSession, table, ARRAY_METRICS, PARTITIONS)
    rows = metric_array_backfill(counts, last_day, METRIC)
    write_partitions(rows, table, PARTITIONS, spread_by=["user_id"])
    note_through(counts.sparkSession, table, last_day)


def build_array_metrics(spark: SparkSession, events_df: DataFrame, table: str, last_day: dt.date | None = None) -> None:
    """Store the arrays partitioned by month and metric; a rerun replaces the
    same partitions and changes nothing."""
    counts, last_day = _counts_through(events_df, last_day)
    if last_day:
        store_arrays(counts, table, last_day)


def array_metrics_backfill(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One row per user and month with the daily site-hit array, one pass."""
    table = table or new_location(spark, "array_metrics")
    build_array_metrics(spark, events(spark, data_dir), table)
    return stored_or_empty(spark, table, ARRAY_METRICS)


def array_metrics_multi(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Two metrics side by side in the monthly arrays: site hits and hosts visited.

    One scan of the log gives both.  Months whose site hits are stored up to the
    month's last day keep them as they are; the partitions of ``hosts`` are replaced.
    """
    table = table or new_location(spark, "array_metrics")
    counted = counted_events(events(spark, data_dir))
    # Counted per host first, so that a busy user's events shrink before the shuffle.
    per_host = counted.groupBy("user_id", F.col("event_date").alias("date"), "host").agg(F.count(F.lit(1)).alias("_n"))
    daily = per_host.groupBy("user_id", "date").agg(F.sum("_n").alias(METRIC), F.count("host").alias("hosts")).checkpoint()
    last_day = daily.agg(F.max("date")).first()[0]
    if last_day is None:
        return stored_or_empty(spark, table, ARRAY_METRICS)
    stored = stored_or_empty(spark, table, ARRAY_METRICS).where(F.col("metric_name") == METRIC)
    lengths = stored.groupBy("month_start").agg(F.max(F.size("metrics_array")).alias("_n"))
    months = [r[0] for r in lengths.where(F.col("_n") >= month_length(F.col("month_start"), last_day)).collect()]
    hits = metric_array_backfill(daily, last_day, METRIC, value=METRIC).where(~F.col("month_start").isin(months))
    hosts = metric_array_backfill(daily, last_day, "hosts", value="hosts")
    write_partitions(hits.unionByName(hosts), table, PARTITIONS, spread_by=["user_id"])
    note_through(spark, table, last_day)
    return read_stored(spark, table, ARRAY_METRICS)


def last_held_day(spark: SparkSession, table: str) -> dt.date | None:
    """The last day that the stored arrays hold, with all days before it.

    As noted when they were written, or else the day the newest arrays reach to.
    """
    return held_through(spark, table) or _reach(spark, table)


def _reach(spark: SparkSession, table: str) -> dt.date | None:
    month = latest_partition(spark, table, ARRAY_METRICS, "month_start")
    if month is None:
        return None
    newest = read_stored(spark, table, ARRAY_METRICS).where((F.col("month_start") == F.lit(month)) & (F.col("metric_name") == METRIC))
    slots = newest.agg(F.max(F.size("metrics_array"))).first()[0]
    return month + (slots - 1) * ONE_DAY if slots else None


def step_array_metrics(
    spark: SparkSession, events_df: DataFrame, table: str, day: dt.date, first: dt.date | None = None
) -> None:
    """Upsert one day into the stored arrays.

    Reads only the stored rows of ``day``'s month and the events of ``day``,
    writes the day's slot for every user of the month (new users get zeros
    before it) and replaces that month's partition; other months stay as
    stored.  A replacement that was cut short is finished first.

    Raises ``MissingPeriod`` when the day before isn't stored, unless ``day`` is the
    ``first`` day of data (or the table is empty and ``first`` isn't given).
    """
    held = finish_replacements(spark, table, ARRAY_METRICS, PARTITIONS) or _reach(spark, table)
    if (held and day > held + ONE_DAY) or (not held and first and day > first):
        raise MissingPeriod(f"{table} has no hits of {day - ONE_DAY}, which {day} builds on")
    upsert_day(spark, site_hit_counts(events_df, day, day), table, day, max(day, held or day))


def upsert_day(spark: SparkSession, day_counts: DataFrame, table: str, day: dt.date, through: dt.date) -> None:
    """Write the slot of ``day`` into the stored arrays, which then hold all days ``through``."""
    month = F.col("month_start") == F.lit(day.replace(day=1))
    month_rows = stored_or_empty(spark, table, ARRAY_METRICS).where(month)
    rows = metric_array_step(month_rows, day_counts, day, METRIC)
    replace_read_partitions(rows, table, PARTITIONS, through=through)


def array_metrics_step(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The arrays of the last day's month after upserting the last day.

    Only an empty table is first given the arrays through the day before.
    """
    table = table or new_location(spark, "array_metrics")
    ev = events(spark, data_dir)
    first, last = active_day_bounds(ev)
    if last is None:
        return spark.createDataFrame([], ARRAY_METRICS)
    if last > first and try_read_stored(spark, table, ARRAY_METRICS) is None:
        build_array_metrics(spark, ev, table, last - ONE_DAY)
    step_array_metrics(spark, ev, table, last, first)
    return read_stored(spark, table, ARRAY_METRICS).where(F.col("month_start") == F.lit(last.replace(day=1)))


def loop_array_metrics(spark: SparkSession, events_df: DataFrame, table: str) -> None:
    """Daily upserts from the first day of data, in order; after a stop the loop
    resumes with the day after the last one stored.

    The events are counted once, into one partition per day, and each upsert reads
    its own day's: the log need not be in order of time for that.
    """
    first, last = active_day_bounds(events_df)
    if first is None:
        return
    held = finish_replacements(spark, table, ARRAY_METRICS, PARTITIONS) or _reach(spark, table)
    day = held + ONE_DAY if held else first
    if day > last:
        return
    with staged(site_hit_counts(events_df, day, last), "daily-counts", ["date"]) as counts:
        while day <= last:
            upsert_day(spark, counts.where(F.col("date") == F.lit(day)), table, day, through=day)
            day += ONE_DAY


def array_metrics_loop(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The arrays built by one daily upsert after another from an empty table."""
    table = table or new_location(spark, "array_metrics")
    loop_array_metrics(spark, events(spark, data_dir), table)
    return read_stored(spark, table, ARRAY_METRICS)


def arrays(spark: SparkSession, data_dir: str, table: str | None) -> DataFrame:
    """The stored arrays of ``table``, or, without one, the same from the log."""
    return read_stored(spark, table, ARRAY_METRICS) if table else array_metrics_rows(events(spark, data_dir))


def array_metrics_length_histogram(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Rows per array length over all months."""
    return array_length_histogram(arrays(spark, data_dir, table))


def site_hits_first_days_totals(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Total hits on the first three days of each month, one dated row per day."""
    sums = sum_metric_arrays(arrays(spark, data_dir, table), ["metric_name", "month_start"], 3)
    return sums.select(
        "metric_name", "month_start", "summed_array",
        F.posexplode("summed_array").alias("_pos", "elem"),
    ).select(
        "metric_name", "month_start", "summed_array", "elem",
        (F.col("_pos") + 1).cast("int").alias("index"),
        F.date_add("month_start", F.col("_pos")).alias("adjusted_date"),
    )


def site_hits_daily_totals(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Total hits per day across users, read from the arrays."""
    sums = sum_metric_arrays(
        arrays(spark, data_dir, table), ["metric_name", "month_start"], MAX_MONTH_DAYS, out="_sums"
    )
    return (
        sums.select("metric_name", "month_start", "_slots", F.posexplode("_sums").alias("_pos", "total_hits"))
        .where(F.col("_pos") < F.col("_slots"))
        .select(
            "metric_name",
            "month_start",
            (F.col("_pos") + 1).cast("int").alias("day_index"),
            F.date_add("month_start", F.col("_pos")).alias("hit_date"),
            F.col("total_hits").cast("bigint").alias("total_hits"),
        )
    )


def array_metrics_exploded(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One dated row per user, month and day slot."""
    return explode_metric_array(arrays(spark, data_dir, table)).select(
        "user_id", "month_start", "metric_name", "day_index", "hit_date", "hits"
    )


def monthly_site_hits_per_user(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Hits per user and month: the sum of the month's array."""
    return arrays(spark, data_dir, table).select(
        "user_id", "month_start", "metric_name", array_total().alias("total_hits")
    )


def site_hits_trailing(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Each user's hits over the last 7 and 28 days, for every day, from the stored
    arrays alone (built first where no ``table`` is given)."""
    if table is None:
        table = new_location(spark, "array_metrics")
        build_array_metrics(spark, events(spark, data_dir), table)
    stored = stored_or_empty(spark, table, ARRAY_METRICS).where(F.col("metric_name") == METRIC)
    last = last_held_day(spark, table)
    return trailing_sums(stored, last or dt.date.min, {"hits_7d": 7, "hits_28d": 28})
