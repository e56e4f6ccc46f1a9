"""The stored tables as a whole: building them all, and checking them.

A first load builds every table from the raw inputs in order of dependency.  The
audit compares the activity tables with the event log day by day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators.datelists import datelist_snapshots
from dimforge.operators.facts import primary_key_violations
from dimforge.operators.metric_arrays import explode_metric_array, metric_array_backfill
from dimforge.operators.scd import scd2_backfill, scd2_incremental
from dimforge.plans import activity, games, players, site_hits
from dimforge.plans.stored import ARRAY_METRICS, FCT_GAME_DETAILS, PLAYER_SNAPSHOTS, PLAYERS_SCD, USERS_CUMULATED
from dimforge.sources.replacements import finish_replacements, note_through
from dimforge.sources.tables import read_stored, stored_or_empty, write_partitions
from dimforge.workspace import new_location, staged

# Each table's layout, the column that its partitions go by, and what they count.
TABLES = {
    "fct_game_details": (FCT_GAME_DETAILS, "dim_season", "dim_player_id"),
    "users_cumulated": (USERS_CUMULATED, "date", "user_id"),
    "array_metrics": (ARRAY_METRICS, "month_start", "user_id"),
    "players": (PLAYER_SNAPSHOTS, "current_season", "player_name"),
    "players_scd": (PLAYERS_SCD, "current_season", "player_name"),
}


class RepeatedKey(Exception):
    """Rows that were to be stored repeat a key within a partition."""


def replace_table(rows: DataFrame, path: str, partition_by: Sequence[str], key: Sequence[str]) -> None:
    """Replace a whole table, old partitions included, unless a key repeats."""
    with staged(rows, "table") as copy:
        bad = primary_key_violations(copy, [*partition_by, *key]).limit(1).collect()
        if bad:
            raise RepeatedKey(f"{path}: key repeats, e.g. {bad[0].asDict()}")
        write_partitions(copy, path, partition_by, mode="replace_table", spread_by=key[:1])


def _build_activity(spark: SparkSession, data_dir: str, root: str) -> None:
    """Date lists and monthly arrays, from one scan of the log."""
    users, arrays = f"{root}/users_cumulated", f"{root}/array_metrics"
    finish_replacements(spark, arrays, ARRAY_METRICS, site_hits.PARTITIONS)
    counts = site_hits.site_hit_counts(activity.events(spark, data_dir)).checkpoint()
    first, last = activity.pair_bounds(counts, "date")
    if last is None:
        lists, hits = (spark.createDataFrame([], layout) for layout in (USERS_CUMULATED, ARRAY_METRICS))
    else:
        pairs = counts.select(F.col("user_id").cast("string").alias("user_id"), F.col("date").alias("date_active"))
        lists = datelist_snapshots(pairs, first, last)
        hits = metric_array_backfill(counts, last, site_hits.METRIC)
    replace_table(lists, users, ["date"], ["user_id"])
    replace_table(hits, arrays, site_hits.PARTITIONS, ["user_id"])
    if last:
        note_through(spark, arrays, last)


def _build_players(spark: SparkSession, data_dir: str, root: str) -> None:
    """Player snapshots, and from those as stored the type-2 versions."""
    table, key, tracked = f"{root}/players", "player_name", players.TRACKED
    replace_table(players.snapshots(spark, data_dir), table, ["current_season"], [key])
    seen = read_stored(spark, table, PLAYER_SNAPSHOTS).select(key, "current_season", *tracked)
    before, after = players.SCD_AS_OF, players.SCD_NEXT
    versions = scd2_backfill(seen, key, "current_season", tracked, before)
    advanced = scd2_incremental(versions, seen, key, tracked, before, after)
    replace_table(versions.unionByName(advanced), f"{root}/players_scd", ["current_season"], [key, "start_season"])


def build_warehouse(spark: SparkSession, data_dir: str, root: str) -> None:
    """Build all tables under ``root`` from the raw inputs, whatever is stored there.

    A rerun after a failure completes the build; nothing is doubled.
    """
    replace_table(games.fact(spark, data_dir), f"{root}/fct_game_details", ["dim_season"], games.FACT_KEY)
    _build_activity(spark, data_dir, root)
    _build_players(spark, data_dir, root)


def warehouse_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build all tables and report the rows and entities of every partition."""
    root = root or new_location(spark, "warehouse")
    build_warehouse(spark, data_dir, root)
    report = None
    for name, (layout, partition, entity) in TABLES.items():
        counts = stored_or_empty(spark, f"{root}/{name}", layout).groupBy(
            F.lit(name).alias("table_name"), F.col(partition).cast("string").alias("partition_value")
        ).agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(entity).alias("entities"))
        report = counts if report is None else report.unionByName(counts)
    return report


def activity_tables_audit(
    spark: SparkSession, data_dir: str, users_table: str | None = None, arrays_table: str | None = None
) -> DataFrame:
    """Compare the stored date lists and arrays with the event log, day by day.

    Days that a table skipped, lost or doubled say ``different``.  Tables that aren't
    given are built first.
    """
    log = activity.events(spark, data_dir)
    if users_table is None:
        users_table = new_location(spark, "users_cumulated")
        activity.build_users_cumulated(spark, log, users_table)
    if arrays_table is None:
        arrays_table = new_location(spark, "array_metrics")
        site_hits.build_array_metrics(spark, log, arrays_table)

    counts = site_hits.site_hit_counts(log).checkpoint()
    by_day = counts.groupBy("date").agg(F.count(F.lit(1)).alias("active_users"), F.sum("num_site_hits").alias("hits"))
    new = counts.groupBy("user_id").agg(F.min("date").alias("date")).groupBy("date").agg(F.count(F.lit(1)).alias("_new"))
    days = counts.agg(F.min("date").alias("_f"), F.max("date").alias("_l")).where("_f is not null")
    lists = stored_or_empty(spark, users_table, USERS_CUMULATED).groupBy("date").agg(
        F.count(F.lit(1)).alias("list_users"),
        F.count_if(F.array_contains("dates_active", F.col("date"))).alias("list_active_users"),
    )
    slots = explode_metric_array(stored_or_empty(spark, arrays_table, ARRAY_METRICS).where(F.col("metric_name") == site_hits.METRIC))
    arrays = slots.groupBy(F.col("hit_date").alias("date")).agg(
        F.count_if(F.col("hits") > 0).alias("array_active_users"), F.sum("hits").alias("array_hits")
    )
    # One row per calendar day from here on.
    found = days.select(F.explode(F.sequence("_f", "_l")).alias("date"))
    for part in (by_day, new, lists, arrays):
        found = found.join(part, "date", "left")
    found = found.na.fill(0).withColumn("known_users", F.sum("_new").over(Window.orderBy("date")))
    same = (
        (F.col("list_users") == F.col("known_users"))
        & (F.col("list_active_users") == F.col("active_users"))
        & (F.col("array_active_users") == F.col("active_users"))
        & (F.col("array_hits") == F.col("hits"))
    )
    return found.select(
        "date", "known_users", "list_users", "active_users", "list_active_users", "array_active_users", "hits", "array_hits",
        F.when(same, "match").otherwise("different").alias("result"),
    )
