"""Site activity: date lists, activity bitmaps and active-user counts.

The models answer "which accounts were active today, this week, this
month?" over a long history without rescanning it: ``users_cumulated`` keeps
per account and day the list of active dates, and the bitmap packs the last
32 days of that list into one integer with daily, weekly and monthly flags.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from dimforge.operators.bitmaps import (
    active_user_counts,
    activity_bitmap,
    activity_calendar,
    activity_changes,
    activity_flags,
    approx_active_users,
    recent_activity,
    month_bounded_bitmap,
)
from dimforge.operators.datelists import (
    cohort_retention as cohort_curves,
    daily_active,
    datelist_latest,
    datelist_snapshots,
    datelist_step,
)
from dimforge.operators.events import counted_events, event_rejects, first_last_per_key, value_bounds
from dimforge.plans.stored import ACTIVITY_BITMAPS, USERS_CUMULATED
from dimforge.functions.bits import any_bit, top_bits_mask
from dimforge.functions.timefmt import parse_event_time
from dimforge.sources.readers import read_table
from dimforge.sources.tables import (
    MissingPeriod,
    latest_partition,
    read_partition,
    read_stored,
    resume_point,
    stored_or_empty,
    stored_periods,
    try_read_stored,
    write_partitions,
)
from dimforge.workspace import new_location, staged

# The snapshot day of the activity-bitmap reports and the month they cover.
SNAPSHOT_DATE = dt.date(2023, 1, 20)
MONTH_FIRST = dt.date(2023, 1, 1)
MONTH_LAST = dt.date(2023, 1, 31)
# First day touched by late rows in the restatement job.
RESTATE_FROM = dt.date(2023, 2, 1)
ONE_DAY = dt.timedelta(days=1)


# --- inputs -----------------------------------------------------------------

def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events")


def active_pairs(events_df: DataFrame, first_day=None, last_day=None, *, as_text: bool = True) -> DataFrame:
    """Distinct (user_id, date_active); user_id as plain digits when ``as_text``."""
    counted = counted_events(events_df, first_day=first_day, last_day=last_day)
    if as_text:
        counted = counted.withColumn("user_id", F.col("user_id").cast("string"))
    return daily_active(counted)


def active_day_bounds(events_df: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest day of any counted event (one aggregate scan)."""
    row = counted_events(events_df).agg(F.min("event_date"), F.max("event_date")).first()
    return row[0], row[1]


# --- simple views -------------------------------------------------------------

def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users active on each day (user_id kept as a decimal)."""
    return active_pairs(events(spark, data_dir), as_text=False)


def event_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest well-formed event time over all rows."""
    times = events(spark, data_dir).select(parse_event_time("event_time").alias("event_time"))
    return value_bounds(times, "event_time", names=("min_event_time", "max_event_time"))


def user_first_last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user (logged-out hits as one group): first/last event time, rows."""
    return first_last_per_key(events(spark, data_dir))


def web_events_rejects(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine the rows the activity models cannot use, with the reason."""
    path = quarantine or new_location(spark, "web_events_rejects")
    event_rejects(events(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def active_user_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly (7 days) and monthly (32 days) distinct active users."""
    return active_user_counts(active_pairs(events(spark, data_dir), as_text=False))


def user_churn_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who became active, came back or lapsed on each day of the log, by
    the daily, weekly and monthly activity flags."""
    windows = {"daily": 1, "weekly": 7, "monthly": 32}
    return activity_changes(active_pairs(events(spark, data_dir), as_text=False), windows).select(
        "date", "flag", "active_users", "new_users", "returned_users", "churned_users"
    )


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per day."""
    counted = counted_events(events(spark, data_dir))
    return approx_active_users(counted, F.col("event_date"), period_name="date")


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per calendar month."""
    counted = counted_events(events(spark, data_dir))
    return approx_active_users(counted, F.trunc("event_date", "month"), period_name="month_start")


# --- users_cumulated ----------------------------------------------------------

def _previous_snapshot(spark: SparkSession, table: str, day: dt.date, first: dt.date | None) -> DataFrame:
    """The stored snapshot of the day before ``day``.

    It may be absent only where no snapshot is expected: up to ``first``, the
    first day of data, or in an empty table when that isn't known.
    """
    stored = stored_periods(spark, table, USERS_CUMULATED, "date")
    if day - ONE_DAY not in stored and (day > first if first else stored):
        raise MissingPeriod(f"{table} has no snapshot of {day - ONE_DAY}, which {day} builds on")
    return _stored_snapshot(spark, table, day - ONE_DAY)


def _stored_snapshot(spark: SparkSession, table: str, day: dt.date) -> DataFrame:
    """The stored snapshot of ``day`` (empty when nothing is stored yet)."""
    stored = try_read_stored(spark, table, USERS_CUMULATED)
    if stored is None:
        return spark.createDataFrame([], USERS_CUMULATED)
    return stored.where(F.col("date") == F.lit(day))


def pair_bounds(pairs: DataFrame, day: str = "date_active") -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest day of distinct (user, day) pairs."""
    row = pairs.agg(F.min(day), F.max(day)).first()
    return row[0], row[1]


def _resume_day(spark: SparkSession, table: str, first: dt.date, last: dt.date) -> dt.date:
    days = [first + n * ONE_DAY for n in range((last - first).days + 1)]
    return resume_point(stored_periods(spark, table, USERS_CUMULATED, "date"), days) if days else first


def build_users_cumulated(
    spark: SparkSession,
    events_df: DataFrame,
    table: str,
    *,
    days_per_job: int = 32,
    through: dt.date | None = None,
) -> dt.date | None:
    """Backfill ``users_cumulated`` at ``table`` (partitioned by ``date``).

    The event log is scanned once: its distinct (user, day) pairs, far fewer
    than events, are persisted and feed both the day bounds and the jobs.
    Snapshots are written ``days_per_job`` days at a time, each job starting
    from the stored snapshot of the day before.  After a stop the build
    resumes one day before the first missing one.  Returns the last day written.
    """
    pairs = active_pairs(events_df).persist()
    try:
        first, last = pair_bounds(pairs)
        if first is None:
            return None
        last = min(last, through) if through else last
        start = _resume_day(spark, table, first, last)
        while start <= last:
            end = min(start + dt.timedelta(days=days_per_job - 1), last)
            previous = _stored_snapshot(spark, table, start - ONE_DAY) if start > first else None
            rows = datelist_snapshots(pairs, start, end, previous=previous)
            write_partitions(rows, table, ["date"], spread_by=["user_id"])
            start = end + ONE_DAY
        return last
    finally:
        pairs.unpersist()


def users_cumulated_backfill(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every daily snapshot of each user's active dates, stored by date."""
    table = table or new_location(spark, "users_cumulated")
    build_users_cumulated(spark, events(spark, data_dir), table)
    return stored_or_empty(spark, table, USERS_CUMULATED)


def step_users_cumulated(
    spark: SparkSession, events_df: DataFrame, table: str, day: dt.date, first: dt.date | None = None
) -> None:
    """Advance the stored snapshots to ``day``: read the ``day - 1`` partition
    and the events of ``day``, replace the ``day`` partition.

    Raises ``MissingPeriod`` when ``day - 1`` isn't stored, unless ``day`` is the
    ``first`` day of data (or the table is empty and ``first`` isn't given).
    """
    previous = _previous_snapshot(spark, table, day, first)
    today = active_pairs(events_df, day, day)
    rows = datelist_step(previous, today, day)
    write_partitions(rows, table, ["date"])


def users_cumulated_step(
    spark: SparkSession, data_dir: str, table: str | None = None, day: dt.date | None = None
) -> DataFrame:
    """The snapshot of ``day`` (default: the last of the log), made by one daily
    step from the day before.

    A ``table`` with snapshots is read as it stands; only an empty one is first
    given the snapshot of the day before.
    """
    table = table or new_location(spark, "users_cumulated")
    ev = events(spark, data_dir)
    first = None
    if day is None:
        first, day = active_day_bounds(ev)
    if day is None:
        return spark.createDataFrame([], USERS_CUMULATED)
    if try_read_stored(spark, table, USERS_CUMULATED) is None and day != first:
        seed_snapshot(active_pairs(ev, None, day - ONE_DAY), table, day - ONE_DAY)
    last = day
    step_users_cumulated(spark, ev, table, last)
    return _stored_snapshot(spark, table, last)


def seed_snapshot(pairs: DataFrame, table: str, day: dt.date) -> None:
    """Store the snapshot of ``day`` alone (the state a daily step starts from)
    from distinct (user_id as text, date_active) pairs."""
    rows = datelist_latest(pairs, day)
    write_partitions(rows.select(*USERS_CUMULATED.fieldNames()), table, ["date"])


def loop_users_cumulated(spark: SparkSession, events_df: DataFrame, table: str) -> None:
    """Build the table one daily step at a time, each reading the partition
    the previous step wrote; resumes before the first missing day.

    The log is searched once for the users of every day, and a step reads two
    partitions, however long the log and the table are.
    """
    first, last = active_day_bounds(events_df)
    if first is None:
        return
    day = _resume_day(spark, table, first, last)
    with staged(active_pairs(events_df, day, last), "daily-users", ["date_active"]) as pairs:
        previous = _stored_snapshot(spark, table, day - ONE_DAY)
        while day <= last:
            today = pairs.where(F.col("date_active") == F.lit(day))
            write_partitions(datelist_step(previous, today, day), table, ["date"])
            previous = read_partition(spark, table, USERS_CUMULATED, "date", day)
            day += ONE_DAY


def users_cumulated_loop(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """users_cumulated built by consecutive daily steps from an empty table."""
    table = table or new_location(spark, "users_cumulated")
    loop_users_cumulated(spark, events(spark, data_dir), table)
    return read_stored(spark, table, USERS_CUMULATED)


def users_cumulated_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current list of active dates, as of the last day of data.

    The per-user lists are built in one pass and stored in the checkpoint
    folder; the last day is then read from their heads, not from the events.
    """
    lists = (
        active_pairs(events(spark, data_dir))
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("date_active"), asc=False).alias("dates_active"))
        .checkpoint()
    )
    last = lists.agg(F.max(F.element_at("dates_active", 1))).first()[0]
    return lists.withColumn("date", F.lit(last).cast("date"))


def cohort_retention(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Retention curve of each day's new users, from the current date lists: the
    latest snapshot of ``table``, or, without one, the same from the event log."""
    if table:
        day = latest_partition(spark, table, USERS_CUMULATED, "date")
        return cohort_curves(_stored_snapshot(spark, table, day))
    return cohort_curves(users_cumulated_latest(spark, data_dir))


def restate_users_cumulated(spark: SparkSession, events_df: DataFrame, table: str, from_day: dt.date) -> dt.date:
    """Rebuild the stored snapshots from ``from_day`` through the last day.

    Starts from the stored snapshot for ``from_day - 1`` and reads events from
    ``from_day`` on; only partitions ``from_day`` and later are replaced.
    """
    first, last = active_day_bounds(events_df)
    previous = _previous_snapshot(spark, table, from_day, first)
    rows = datelist_snapshots(active_pairs(events_df, from_day, last), from_day, last, previous=previous)
    write_partitions(rows, table, ["date"], spread_by=["user_id"])
    return last


def users_cumulated_restate(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Snapshots from the restatement day on, rebuilt after late events."""
    table = table or new_location(spark, "users_cumulated")
    ev = events(spark, data_dir)
    if try_read_stored(spark, table, USERS_CUMULATED) is None:
        build_users_cumulated(spark, ev, table)
    restate_users_cumulated(spark, ev, table, RESTATE_FROM)
    return read_stored(spark, table, USERS_CUMULATED).where(F.col("date") >= F.lit(RESTATE_FROM))


# --- bitmaps ------------------------------------------------------------------

def snapshot_on(spark: SparkSession, data_dir: str, day: dt.date, table: str | None = None) -> DataFrame:
    """users_cumulated as of ``day``: the stored partition of ``table``, or, without
    a table, the same rows from the event log."""
    if table:
        return read_stored(spark, table, USERS_CUMULATED).where(F.col("date") == F.lit(day))
    return datelist_latest(active_pairs(events(spark, data_dir), None, day), day)


BITMAP_COLUMNS = [
    "user_id", "active_bits", "bit_string", "dim_active_daily", "dim_active_weekly",
    "dim_active_monthly", "active_days", "active_age_sum",
]


def bitmap_report(snapshot: DataFrame, day: dt.date) -> DataFrame:
    """32-bit bitmap, flags and totals of a snapshot (bit 31 is ``day``)."""
    return activity_flags(activity_bitmap(snapshot, day)).select(*BITMAP_COLUMNS)


def user_activity_bitmap(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Activity bitmap with daily, weekly and monthly flags at the snapshot day."""
    return bitmap_report(snapshot_on(spark, data_dir, SNAPSHOT_DATE, table), SNAPSHOT_DATE)


def user_activity_bitmap_month_bounded(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The month-bounded bitmap that leaves the snapshot day out of its bits."""
    snap = snapshot_on(spark, data_dir, SNAPSHOT_DATE, table)
    return month_bounded_bitmap(snap, SNAPSHOT_DATE, MONTH_FIRST).select(
        "user_id", "total_days_active", "total_active_bit",
        "dim_active_monthly", "dim_active_weekly", "dim_active_daily",
    )


def activity_calendar_report(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every user of the snapshot paired with every day of its month."""
    snap = snapshot_on(spark, data_dir, SNAPSHOT_DATE, table)
    return activity_calendar(snap, SNAPSHOT_DATE, MONTH_FIRST, MONTH_LAST).select(
        "user_id", "calendar_date", "is_active", "age", "bit_weight"
    )


def recent_activity_report(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Distinct recent-activity patterns of the snapshot (ages under ten)."""
    snap = snapshot_on(spark, data_dir, SNAPSHOT_DATE, table)
    return recent_activity(snap, SNAPSHOT_DATE, MONTH_FIRST, MONTH_LAST)


def user_activity_bitmap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32-bit bitmap and flags of every user on every day of the log.

    One row per user and day from the user's first active day to the last
    day of data: the churn view over the whole history, each day's activity
    of the past 32 days packed into one integer.  Each active day brings the
    31 active days before it and fills the days up to the next, so a row costs
    the same however long the history is.
    """
    pairs = active_pairs(events(spark, data_dir)).checkpoint()
    last = pairs.agg(F.max("date_active")).first()[0]
    days = Window.partitionBy("user_id").orderBy("date_active")
    recent = pairs.select(
        "user_id",
        "date_active",
        F.collect_list("date_active").over(days.rowsBetween(-31, 0)).alias("dates_active"),
        F.coalesce(F.date_sub(F.lead("date_active").over(days), 1), F.lit(last).cast("date")).alias("_until"),
    )
    rows = recent.withColumn("date", F.explode(F.sequence("date_active", "_until")))
    return activity_flags(activity_bitmap(rows, F.col("date"))).select("date", *BITMAP_COLUMNS)


def active_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the users of one week who are active again in the next.

    One row for every day that ends two whole weeks of the log.  Both weeks are
    read from the activity bitmap of that day: ages 7 to 13 and ages 0 to 6.
    """
    bitmaps = user_activity_bitmap_history(spark, data_dir)
    second = any_bit("active_bits", top_bits_mask(7))
    first = any_bit("active_bits", top_bits_mask(14) ^ top_bits_mask(7))
    begin = F.date_add(F.min("date").over(Window.partitionBy()), 13)
    counts = bitmaps.groupBy("date").agg(
        F.count_if(first).alias("week_users"), F.count_if(first & second).alias("retained_users")
    )
    return (
        counts.withColumn("_begin", begin)
        .where(F.col("date") >= F.col("_begin"))
        .select(
            F.col("date").alias("next_week_end"),
            "week_users",
            "retained_users",
            F.try_divide("retained_users", "week_users").alias("retention"),
        )
    )
