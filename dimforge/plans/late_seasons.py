"""Player records of past seasons that arrive after the tables were built.

The stored snapshots and type-2 versions are corrected where the late records
change them; all other players keep what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.cumulative import cumulative_dim_backfill, dimension_snapshots, insert_late_records
from dimforge.operators.metric_arrays import upsert
from dimforge.operators.scd import scd2_backfill
from dimforge.plans.players import FIRST_SEASON, LAST_SEASON, PLAYER_SPEC, TRACKED, build_players, player_records
from dimforge.plans.stored import ATTRIBUTES, PLAYER_SNAPSHOTS, PLAYERS, PLAYERS_SCD
from dimforge.sources.replacements import finish_replacements, replace_read_partitions
from dimforge.sources.tables import read_stored, stored_periods, write_partitions
from dimforge.workspace import new_location

PARTITIONS = ["current_season"]
# The season whose records arrive late in the report below.
LATE_SEASON = 2015


def store_changes(corrected: DataFrame, stored: DataFrame, table: str) -> None:
    """Write the corrected player rows that differ from the ``stored`` ones of
    ``table``; seasons in which nothing changes are not written."""
    changed = corrected.select(*stored.columns).exceptAll(stored).checkpoint()
    seasons = [r[0] for r in changed.select("current_season").distinct().collect()]
    if seasons:
        key = ["player_name", "current_season"]
        values = [c for c in stored.columns if c not in key]
        rows = upsert(stored.where(F.col("current_season").isin(seasons)), changed, key, values)
        replace_read_partitions(rows, table, PARTITIONS)


def correct_snapshots(spark: SparkSession, late: DataFrame, table: str) -> None:
    """Put late records into the stored one-pass snapshots."""
    finish_replacements(spark, table, PLAYER_SNAPSHOTS, PARTITIONS)
    stored = read_stored(spark, table, PLAYER_SNAPSHOTS)
    store_changes(insert_late_records(stored, late, PLAYER_SPEC, FIRST_SEASON, LAST_SEASON), stored, table)


def correct_players(spark: SparkSession, recs: DataFrame, late: DataFrame, table: str) -> None:
    """Put late records into the stored cumulative dimension ``players``.

    Its attributes are the latest known ones, and the table doesn't say which season
    they come from.  So the players with late records are made again from all their
    records (``recs``, late ones included), from the first late season on.
    """
    finish_replacements(spark, table, PLAYERS, PARTITIONS)
    first = late.agg(F.min("season")).first()[0]
    if first is None:
        return
    last = max(stored_periods(spark, table, PLAYERS, "current_season"))
    theirs = recs.join(late.select("player_name").distinct(), "player_name", "left_semi")
    stored = read_stored(spark, table, PLAYERS).where(F.col("current_season") >= first)
    store_changes(cumulative_dim_backfill(theirs, PLAYER_SPEC, last, start=first), stored, table)


def splice_versions(spark: SparkSession, late: DataFrame, snapshot_table: str, table: str) -> None:
    """Rebuild the versions of players with late records from their corrected
    snapshots, in every stored as-of season; other players' versions stay."""
    finish_replacements(spark, table, PLAYERS_SCD, PARTITIONS)
    players = late.select("player_name").distinct()
    snapshots = read_stored(spark, snapshot_table, PLAYER_SNAPSHOTS).join(players, "player_name", "left_semi")
    for season in sorted(stored_periods(spark, table, PLAYERS_SCD, "current_season")):
        stored = read_stored(spark, table, PLAYERS_SCD).where(F.col("current_season") == season)
        versions = scd2_backfill(
            snapshots.select("player_name", "current_season", *TRACKED), "player_name", "current_season", TRACKED, season
        ).checkpoint()
        theirs = stored.join(players, "player_name", "left_semi")
        if not (versions.exceptAll(theirs).isEmpty() and theirs.exceptAll(versions).isEmpty()):
            others = stored.join(players, "player_name", "left_anti")
            replace_read_partitions(others.unionByName(versions), table, PARTITIONS)


def load_late_records(spark: SparkSession, late: DataFrame, snapshot_table: str, scd_table: str) -> None:
    """Take late player records into both stored tables; a rerun changes nothing."""
    correct_snapshots(spark, late, snapshot_table)
    splice_versions(spark, late, snapshot_table, scd_table)


def late_season_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What the late arrival of one season's records changes in the versions.

    The tables are first built without that season and then corrected; every
    version before or after is ``kept``, ``removed`` or ``added``.
    """
    root = root or new_location(spark, "late-season")
    snapshot_table, scd_table = f"{root}/players_snapshots", f"{root}/players_scd"
    records = player_records(spark, data_dir).checkpoint()
    on_time = records.where(F.col("season") != LATE_SEASON)
    snapshots = dimension_snapshots(on_time, PLAYER_SPEC, FIRST_SEASON, LAST_SEASON)
    write_partitions(snapshots, snapshot_table, PARTITIONS, spread_by=["player_name"])
    tracked = read_stored(spark, snapshot_table, PLAYER_SNAPSHOTS).select("player_name", "current_season", *TRACKED)
    write_partitions(scd2_backfill(tracked, "player_name", "current_season", TRACKED, LAST_SEASON), scd_table, PARTITIONS)

    before = read_stored(spark, scd_table, PLAYERS_SCD).checkpoint()
    load_late_records(spark, records.where(F.col("season") == LATE_SEASON), snapshot_table, scd_table)
    both = before.withColumn("_new", F.lit(0)).unionByName(
        read_stored(spark, scd_table, PLAYERS_SCD).withColumn("_new", F.lit(1))
    )
    change = F.when(F.count(F.lit(1)) == 2, "kept").when(F.max("_new") == 1, "added").otherwise("removed")
    return both.groupBy("player_name", "start_season", "end_season", *TRACKED).agg(change.alias("change")).select(
        "player_name", "change", "start_season", "end_season", *TRACKED
    )


def players_late_attributes(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """What the late arrival of one season's records changes in ``players``.

    The dimension is first built without that season and then corrected.  One row per
    player and season: ``kept``, ``changed`` or ``added``, the number of seasons in the
    history before and after, and the attributes that got another value.
    """
    table = table or new_location(spark, "players-late")
    recs = player_records(spark, data_dir).checkpoint()
    build_players(spark, recs.where(F.col("season") != LATE_SEASON), table)
    before = read_stored(spark, table, PLAYERS).checkpoint()
    correct_players(spark, recs, recs.where(F.col("season") == LATE_SEASON), table)

    key = ["player_name", "current_season"]
    values = [c for c in before.columns if c not in key]
    old = before.select(*key, F.struct(*values).alias("_old"))
    both = read_stored(spark, table, PLAYERS).select(*key, F.struct(*values).alias("_new")).join(old, key, "left")
    other = [F.when(~F.col("_new")[a].eqNullSafe(F.col("_old")[a]), F.lit(a)) for a in ATTRIBUTES]
    return both.select(
        *key,
        F.when(F.col("_old").isNull(), "added").when(F.col("_old") == F.col("_new"), "kept").otherwise("changed").alias("change"),
        F.coalesce(F.size("_old.seasons_stats"), F.lit(0)).alias("seasons_before"),
        F.size("_new.seasons_stats").alias("seasons_after"),
        F.array_compact(F.array(*other)).alias("changed_attributes"),
    )
