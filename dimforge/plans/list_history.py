"""The whole history of the date lists, one row for each change of a list.

``users_cumulated`` writes every list again every day.  Here a list is written on
the days its user was active, and holds until the user's next active day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.plans.activity import active_pairs, events
from dimforge.plans.stored import DATE_LIST_CHANGES
from dimforge.sources.tables import stored_or_empty, write_partitions
from dimforge.workspace import new_location


def build_list_changes(events_df: DataFrame, table: str, last_day: dt.date | None = None) -> None:
    """Store every change of every list through ``last_day`` (default: all)."""
    so_far = Window.partitionBy("user_id").orderBy("date_active").rowsBetween(Window.unboundedPreceding, 0)
    changes = active_pairs(events_df, None, last_day).select(
        "user_id",
        F.reverse(F.collect_list("date_active").over(so_far)).alias("dates_active"),
        F.col("date_active").alias("valid_from"),
    )
    write_partitions(changes, table, ["valid_from"], spread_by=["user_id"])


def step_list_changes(spark: SparkSession, events_df: DataFrame, table: str, day: dt.date) -> None:
    """Add the changes of one day after all stored ones: a row for each of its
    active users.  That row also ends the user's last one; no stored row changes."""
    today = active_pairs(events_df, day, day).select("user_id")
    before = stored_or_empty(spark, table, DATE_LIST_CHANGES).where(F.col("valid_from") < F.lit(day))
    lists = lists_from(before.join(today, "user_id", "left_semi"))
    none = F.array().cast("array<date>")
    changed = today.join(lists, "user_id", "left").select(
        "user_id",
        F.concat(F.array(F.lit(day)), F.coalesce("dates_active", none)).alias("dates_active"),
        F.lit(day).alias("valid_from"),
    )
    write_partitions(changed, table, ["valid_from"])


def lists_from(changes: DataFrame) -> DataFrame:
    """Each user's newest list among the changes."""
    return changes.groupBy("user_id").agg(F.max_by("dates_active", "valid_from").alias("dates_active"))


def lists_on(spark: SparkSession, table: str, day: dt.date) -> DataFrame:
    """The snapshot of ``users_cumulated`` for any past day, from the changes."""
    changes = stored_or_empty(spark, table, DATE_LIST_CHANGES).where(F.col("valid_from") <= F.lit(day))
    return lists_from(changes).withColumn("date", F.lit(day))


def users_cumulated_intervals(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every list with the days it holds for; ``valid_to`` is NULL while it still does."""
    if table is None:
        table = new_location(spark, "date_list_changes")
        build_list_changes(events(spark, data_dir), table)
    following = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    return stored_or_empty(spark, table, DATE_LIST_CHANGES).select(
        "user_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "dates_active"
    )
