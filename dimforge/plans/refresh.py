"""The daily entry point of the activity models.

For the newest day it advances the date lists, upserts the day into the
monthly site-hit arrays and publishes that day's activity bitmaps.  Every
write replaces exactly the partitions of that day (or its month), so a
rerun after a failure completes the day without duplicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.tables import conform_schema
from dimforge.functions.tiers import SCORING_CLASSES
from dimforge.plans.activity import (
    active_day_bounds,
    BITMAP_COLUMNS,
    ONE_DAY,
    _stored_snapshot,
    bitmap_report,
    events,
    seed_snapshot,
    step_users_cumulated,
)
from dimforge.plans.players import snapshots
from dimforge.plans.site_hits import site_hit_counts, step_array_metrics, store_arrays
from dimforge.plans.stored import ACTIVITY_BITMAPS, PLAYER_SNAPSHOTS
from dimforge.sources.tables import read_stored, write_partitions
from dimforge.workspace import is_folder, new_location


def refresh_day(
    spark: SparkSession,
    events_df: DataFrame,
    day: dt.date,
    *,
    users_table: str,
    metrics_table: str,
    bitmaps_table: str,
) -> None:
    """Advance all activity models to ``day`` (state through ``day - 1`` stored)."""
    step_users_cumulated(spark, events_df, users_table, day)
    step_array_metrics(spark, events_df, metrics_table, day)
    bitmaps = bitmap_report(_stored_snapshot(spark, users_table, day), day).withColumn("date", F.lit(day))
    write_partitions(bitmaps, bitmaps_table, ["date"])


def daily_activity_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the newest day of data and return its bitmap rows.

    The state stored under ``root`` is advanced as it stands.  Only where there is
    none, the snapshot of the day before and the arrays through it are made first.
    """
    root = root or new_location(spark, "activity")
    tables = {
        "users_table": f"{root}/users_cumulated",
        "metrics_table": f"{root}/array_metrics",
        "bitmaps_table": f"{root}/activity_bitmaps",
    }
    ev = events(spark, data_dir)
    first, last = active_day_bounds(ev)
    if last is None:
        return spark.createDataFrame([], ACTIVITY_BITMAPS).select(*BITMAP_COLUMNS)
    if last > first and not is_folder(spark, tables["users_table"]):
        counts = site_hit_counts(ev).persist()
        pairs = counts.select(F.col("user_id").cast("string").alias("user_id"), F.col("date").alias("date_active"))
        seed_snapshot(pairs, tables["users_table"], last - ONE_DAY)
        store_arrays(counts, tables["metrics_table"], last - ONE_DAY)
        counts.unpersist()
    refresh_day(spark, ev, last, **tables)
    stored = read_stored(spark, tables["bitmaps_table"], ACTIVITY_BITMAPS)
    return stored.where(F.col("date") == F.lit(last)).select(*BITMAP_COLUMNS)


def target_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player snapshots cast to their stored layout, tier labels checked."""
    return conform_schema(snapshots(spark, data_dir), PLAYER_SNAPSHOTS, {"scoring_class": SCORING_CLASSES})
