"""Audience of each host: distinct users and devices over any number of days.

Distinct counts of single days can't be added up.  These jobs store a summary for
every host and day that can be combined with others: bitmaps of users for exact
counts, sketches of devices for estimates.  A new day adds its own summaries, and
reports never go back to the event log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.events import counted_events
from dimforge.operators.user_bitmaps import distinct_keys, distinct_keys_in_ranges, key_bitmaps, new_numbers
from dimforge.plans.activity import events
from dimforge.plans.stored import DAILY_DEVICES, DAILY_USERS, USER_NUMBERS
from dimforge.sources.tables import stored_or_empty, write_partitions
from dimforge.workspace import new_location

# Registers of a device sketch, as a power of two: a standard error of 0.8%.
SKETCH_SIZE = 14
VISITOR_WINDOWS = {"daily_visitors": 1, "weekly_visitors": 7, "monthly_visitors": 32}


def store_daily_users(
    spark: SparkSession, events_df: DataFrame, root: str, first_day: dt.date | None = None, last_day: dt.date | None = None
) -> None:
    """Store the bitmaps of each host's users on the given days (default: all).

    Users without a number get one first.  Only the partitions of those days are
    replaced, and a rerun gives the same bitmaps, as numbers never change.
    """
    counted = counted_events(events_df, first_day=first_day, last_day=last_day)
    seen = counted.select("user_id", "host", F.col("event_date").alias("date")).distinct().persist()
    try:
        numbers = f"{root}/user_numbers"
        known = stored_or_empty(spark, numbers, USER_NUMBERS)
        new_numbers(seen.select("user_id").distinct(), known, "user_id").write.mode("append").parquet(numbers)
        numbered = seen.join(stored_or_empty(spark, numbers, USER_NUMBERS), "user_id")
        write_partitions(key_bitmaps(numbered, ["host", "date"]), f"{root}/daily_users", ["date"])
    finally:
        seen.unpersist()


def daily_users(spark: SparkSession, root: str) -> DataFrame:
    return stored_or_empty(spark, f"{root}/daily_users", DAILY_USERS)


def users_between(spark: SparkSession, root: str, start: dt.date, end: dt.date, host: str | None = None) -> int:
    """Distinct users of one host, or of all, from ``start`` through ``end``."""
    rows = daily_users(spark, root).where(F.col("date").between(F.lit(start), F.lit(end)))
    return distinct_keys(rows if host is None else rows.where(F.col("host") == host))


def unique_users_any_range(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Exact distinct users of every host, and of all together (host NULL), in every
    range of days.  A ``root`` with stored days is read as it stands."""
    root = root or new_location(spark, "audience")
    stored = daily_users(spark, root)
    if stored.isEmpty():
        store_daily_users(spark, events(spark, data_dir), root)
        stored = daily_users(spark, root)
    everywhere = stored.groupBy("date", "bucket").agg(F.bitmap_or_agg("users").alias("users"))
    hosts = stored.unionByName(everywhere.withColumn("host", F.lit(None).cast("string")))
    return distinct_keys_in_ranges(hosts, "host")


def store_daily_devices(
    spark: SparkSession, events_df: DataFrame, root: str, first_day: dt.date | None = None, last_day: dt.date | None = None
) -> None:
    """Store a sketch of each host's devices on the given days (default: all),
    logged-out visitors included.  Sketches merge before the shuffle."""
    visits = counted_events(events_df, key="device_id", first_day=first_day, last_day=last_day)
    sketches = visits.groupBy("host", F.col("event_date").alias("date")).agg(
        F.hll_sketch_agg("device_id", F.lit(SKETCH_SIZE)).alias("devices")
    )
    write_partitions(sketches, f"{root}/daily_devices", ["date"])


def approx_visitors_trailing(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Estimated distinct devices of each host over the last 1, 7 and 32 days.

    A ``root`` with stored sketches is read as it stands.  A day's sketch takes
    part in the windows of the 31 days after it, so the work is bounded by the
    calendar, whatever the number of visits.
    """
    root = root or new_location(spark, "audience")
    sketches = stored_or_empty(spark, f"{root}/daily_devices", DAILY_DEVICES)
    if sketches.isEmpty():
        store_daily_devices(spark, events(spark, data_dir), root)
        sketches = stored_or_empty(spark, f"{root}/daily_devices", DAILY_DEVICES)
    first, last = sketches.agg(F.min("date"), F.max("date")).first()
    longest = max(VISITOR_WINDOWS.values())
    until = F.least(F.date_add("date", longest - 1), F.lit(last).cast("date"))
    reach = sketches.select(
        "host", "devices", F.col("date").alias("_day"), F.explode(F.sequence("date", until)).alias("date")
    )
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    nothing = sketches.select("host").distinct().select(
        "host", F.lit(None).cast("binary").alias("devices"), F.lit(None).cast("date").alias("_day"), F.explode(days).alias("date")
    )
    age = F.datediff("date", "_day")

    def estimate(window: int):
        inside = F.when(age < window, F.col("devices"))
        united = F.hll_sketch_estimate(F.hll_union_agg(inside))
        return F.when(F.count(inside) > 0, united).otherwise(0)

    return reach.unionByName(nothing).groupBy("host", "date").agg(
        *[estimate(n).cast("long").alias(name) for name, n in VISITOR_WINDOWS.items()]
    )
