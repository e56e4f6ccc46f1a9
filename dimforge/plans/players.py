"""Players: cumulative dimension, one-pass snapshots and the type-2 SCD.

``players`` keeps one row per player and season with the season history as
an array of structs, so a career is read from one row.  The one-pass
snapshots feed ``players_scd``, a type-2 dimension of scoring tier and
activity with inclusive season ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.tiers import tier_of
from dimforge.operators.cumulative import (
    DimensionSpec,
    cumulative_dim_backfill,
    cumulative_dim_step,
    dimension_snapshots,
    explode_history,
    first_last_ratio,
    period_spine,
    records,
    static_attributes,
)
from dimforge.operators.facts import primary_key_violations
from dimforge.operators.scd import (
    change_streaks,
    scd2_backfill,
    scd2_classify,
    scd2_incremental,
    versions_as_of,
)
from dimforge.plans.stored import ATTRIBUTES, PLAYER_SNAPSHOTS, PLAYERS, PLAYERS_SCD
from dimforge.sources.readers import read_table
from dimforge.sources.tables import (
    MissingPeriod,
    read_stored,
    resume_point,
    stored_periods,
    try_read_stored,
    write_partitions,
)
from dimforge.workspace import new_location

PLAYER_SPEC = DimensionSpec(
    key="player_name",
    period="season",
    history=("season", "gp", "pts", "reb", "ast"),
    attributes=ATTRIBUTES,
    tier_field="pts",
)
TRACKED = ["scoring_class", "is_active"]
# Seasons covered by the one-pass snapshots.
FIRST_SEASON, LAST_SEASON = 1996, 2022
# Season the snapshot analyses read, the SCD2 backfill's as-of season, the
# season its increment adds, and the season of the point-in-time lookup.
ANALYSIS_SEASON = 2001
SCD_AS_OF = 2021
SCD_NEXT = 2022
LOOKUP_SEASON = 2010


def player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player and season (repeated rows are copies)."""
    return records(read_table(spark, data_dir, "player_seasons"), PLAYER_SPEC)


def season_bounds(recs: DataFrame) -> tuple[int, int]:
    row = recs.agg(F.min("season"), F.max("season")).first()
    return row[0], row[1]


# --- cumulative dimension -------------------------------------------------------

def build_players(spark: SparkSession, recs: DataFrame, table: str, *, seasons_per_job: int = 8) -> None:
    """Backfill ``players`` partitioned by ``current_season``.

    A season's rows depend only on records up to it, so the build writes a
    few seasons per job and, after a stop, resumes one season before the first
    missing one.
    """
    first, last = season_bounds(recs)
    start = resume_point(stored_periods(spark, table, PLAYERS, "current_season"), list(range(first, last + 1)))
    while start <= last:
        end = min(start + seasons_per_job - 1, last)
        rows = cumulative_dim_backfill(recs, PLAYER_SPEC, end, start=start)
        write_partitions(rows, table, ["current_season"], spread_by=["player_name"])
        start = end + 1


def players_cumulative_backfill(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Cumulative player dimension for every season, stored by season."""
    table = table or new_location(spark, "players")
    build_players(spark, player_records(spark, data_dir), table)
    return read_stored(spark, table, PLAYERS)


def step_players(spark: SparkSession, recs: DataFrame, table: str, season: int) -> None:
    """Advance ``players`` to ``season``: read the previous season's partition
    and this season's records, replace this season's partition.

    Raises ``MissingPeriod`` when the previous season isn't stored.
    """
    if season - 1 not in stored_periods(spark, table, PLAYERS, "current_season"):
        raise MissingPeriod(f"{table} has no season {season - 1}, which {season} builds on")
    previous = read_stored(spark, table, PLAYERS).where(F.col("current_season") == season - 1)
    rows = cumulative_dim_step(previous, recs, PLAYER_SPEC, season)
    write_partitions(rows, table, ["current_season"])


def players_cumulative_step(
    spark: SparkSession, data_dir: str, table: str | None = None, season: int | None = None
) -> DataFrame:
    """The snapshot of ``season`` (default: the last), made by one step from the
    season before."""
    table = table or new_location(spark, "players")
    recs = player_records(spark, data_dir)
    last = season or season_bounds(recs)[1]
    if try_read_stored(spark, table, PLAYERS) is None:
        seed = cumulative_dim_backfill(recs, PLAYER_SPEC, last - 1, start=last - 1)
        write_partitions(seed, table, ["current_season"])
    step_players(spark, recs, table, last)
    return read_stored(spark, table, PLAYERS).where(F.col("current_season") == last)


def loop_players(spark: SparkSession, recs: DataFrame, table: str) -> None:
    """One seasonal step after another from the first season; resumes before
    the first missing season."""
    first, last = season_bounds(recs)
    season = resume_point(stored_periods(spark, table, PLAYERS, "current_season"), list(range(first, last + 1)))
    if season == first:
        rows = cumulative_dim_step(spark.createDataFrame([], PLAYERS), recs, PLAYER_SPEC, first)
        write_partitions(rows, table, ["current_season"])
        season += 1
    while season <= last:
        step_players(spark, recs, table, season)
        season += 1


def players_cumulative_loop(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """``players`` built by consecutive seasonal steps from an empty table."""
    table = table or new_location(spark, "players")
    loop_players(spark, player_records(spark, data_dir), table)
    return read_stored(spark, table, PLAYERS)


def snapshot_for(spark: SparkSession, data_dir: str, season: int, table: str | None = None) -> DataFrame:
    """The cumulative snapshot of one season: the stored one of ``table``, or,
    without one, the same from the raw records."""
    if table:
        return read_stored(spark, table, PLAYERS).where(F.col("current_season") == season)
    return cumulative_dim_backfill(player_records(spark, data_dir), PLAYER_SPEC, season, start=season)


def player_improvement(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """First and latest points per game and their ratio, from one snapshot."""
    ratio = first_last_ratio(
        snapshot_for(spark, data_dir, ANALYSIS_SEASON, table), "player_name", "seasons_stats", "pts",
        names=("first_season", "latest_season", "improve_pct"),
    )
    return ratio


def players_history_flat(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The history of one snapshot unnested to one row per player and season."""
    return explode_history(snapshot_for(spark, data_dir, ANALYSIS_SEASON, table), "player_name", "seasons_stats")


def player_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring tier of every player season."""
    return player_records(spark, data_dir).select(
        "player_name", "season", "pts", tier_of("pts").alias("scoring_class")
    )


def player_season_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last season and distinct seasons played per player."""
    return player_records(spark, data_dir).groupBy("player_name").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("seasons_played"),
    )


def player_static_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, each attribute's all-time largest value by text order."""
    return static_attributes(read_table(spark, data_dir, "player_seasons"), "player_name", ATTRIBUTES)


def player_season_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense player-by-season grid from the first season (or 1996) to 2022."""
    return period_spine(player_records(spark, data_dir), "player_name", "season", FIRST_SEASON, LAST_SEASON)


def player_seasons_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-season keys a primary key would reject in the raw table."""
    return primary_key_violations(read_table(spark, data_dir, "player_seasons"), ["player_name", "season"])


# --- one-pass snapshots and SCD2 ---------------------------------------------------

def snapshots(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One-pass snapshots 1996-2022 with all-time static attributes: those stored
    in ``table``, or, without one, the same from the raw records."""
    if table:
        return read_stored(spark, table, PLAYER_SNAPSHOTS)
    return dimension_snapshots(player_records(spark, data_dir), PLAYER_SPEC, FIRST_SEASON, LAST_SEASON)


def players_snapshots(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Store the one-pass snapshots (the whole table is replaced) and return them."""
    table = table or new_location(spark, "players_snapshots")
    write_partitions(snapshots(spark, data_dir), table, ["current_season"], mode="replace_table", spread_by=["player_name"])
    return read_stored(spark, table, PLAYER_SNAPSHOTS)


def player_change_streaks(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Tier/activity changes and streak numbers per player, through 2021."""
    snaps = snapshots(spark, data_dir, table).where(F.col("current_season") <= SCD_AS_OF)
    streaks = change_streaks(
        snaps.select("player_name", "current_season", *TRACKED), "player_name", "current_season", TRACKED
    )
    return streaks.select(
        "player_name", "current_season", "scoring_class", "is_active",
        "previous_scoring_class", "previous_is_active", "change_indicator", "streak_identifier",
    )


def scd_versions(spark: SparkSession, data_dir: str, as_of: int = SCD_AS_OF, table: str | None = None) -> DataFrame:
    """The type-2 versions as of a season: those stored in ``table``, or, without
    one, the same from the raw records."""
    if table:
        return read_stored(spark, table, PLAYERS_SCD).where(F.col("current_season") == as_of)
    snaps = snapshots(spark, data_dir).select("player_name", "current_season", *TRACKED)
    return scd2_backfill(snaps, "player_name", "current_season", TRACKED, as_of)


def players_scd_backfill(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Type-2 dimension of tier and activity as of 2021, stored by as-of season."""
    table = table or new_location(spark, "players_scd")
    write_partitions(scd_versions(spark, data_dir), table, ["current_season"])
    return read_stored(spark, table, PLAYERS_SCD).where(F.col("current_season") == SCD_AS_OF)


def advance_scd(spark: SparkSession, data_dir: str, table: str, previous: int, season: int) -> None:
    """Write the ``season`` partition of ``players_scd`` from the ``previous``
    partition and the season's snapshot; the ``previous`` partition stays."""
    scd = read_stored(spark, table, PLAYERS_SCD).where(F.col("current_season") == previous)
    snap = snapshots(spark, data_dir).where(F.col("current_season") == season)
    rows = scd2_incremental(scd, snap, "player_name", TRACKED, previous, season)
    write_partitions(rows, table, ["current_season"])


def players_scd_incremental(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The dimension advanced from 2021 to 2022 by one increment."""
    table = table or new_location(spark, "players_scd")
    if SCD_AS_OF not in stored_periods(spark, table, PLAYERS_SCD, "current_season"):
        write_partitions(scd_versions(spark, data_dir), table, ["current_season"])
    advance_scd(spark, data_dir, table, SCD_AS_OF, SCD_NEXT)
    return read_stored(spark, table, PLAYERS_SCD).where(F.col("current_season") == SCD_NEXT)


def players_scd_change_report(
    spark: SparkSession, data_dir: str, table: str | None = None, snapshot_table: str | None = None
) -> DataFrame:
    """Unchanged / changed / new / missing between open versions and 2022."""
    scd = scd_versions(spark, data_dir, table=table)
    open_ = scd.where(F.col("end_season") == SCD_AS_OF)
    snap = snapshots(spark, data_dir, snapshot_table).where(F.col("current_season") == SCD_NEXT)
    return scd2_classify(open_, snap, "player_name", TRACKED).select(
        "player_name", "change_type", "old_scoring_class", "old_is_active",
        "new_scoring_class", "new_is_active",
    )


def players_scd_as_of(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Each player's tier and activity as they stood in the lookup season."""
    return versions_as_of(scd_versions(spark, data_dir, table=table), "player_name", TRACKED, LOOKUP_SEASON)


def scoring_class_transitions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Players moving between tiers from one season to the next."""
    w = Window.partitionBy("player_name").orderBy("current_season")
    snaps = snapshots(spark, data_dir, table).select("player_name", "current_season", "scoring_class")
    moves = snaps.select(
        "current_season",
        F.lag("scoring_class").over(w).alias("from_class"),
        F.lag("current_season").over(w).alias("_prev"),
        F.col("scoring_class").alias("to_class"),
    ).where(
        (F.col("_prev") == F.col("current_season") - 1) & (F.col("from_class") != F.col("to_class"))
    )
    return moves.groupBy("current_season", "from_class", "to_class").agg(F.count(F.lit(1)).alias("players"))


def players_scd_history_check(
    spark: SparkSession, data_dir: str, table: str | None = None, snapshot_table: str | None = None
) -> DataFrame:
    """Compare the type-2 versions, season by season, with the snapshots.

    Both are read as stored; what isn't given or stored is built first.  On
    correct tables every row says ``match``.
    """
    table = table or new_location(spark, "players_scd")
    stored = stored_periods(spark, table, PLAYERS_SCD, "current_season")
    if not {SCD_AS_OF, SCD_NEXT} <= stored:
        players_scd_incremental(spark, data_dir, table)
    if snapshot_table:
        snaps = read_stored(spark, snapshot_table, PLAYER_SNAPSHOTS)
    else:
        snaps = players_snapshots(spark, data_dir)
    versions = read_stored(spark, table, PLAYERS_SCD).select(
        F.col("current_season").alias("as_of_season"),
        "player_name",
        F.explode(F.sequence("start_season", "end_season")).alias("season"),
        "start_season",
        "end_season",
        F.col("scoring_class").alias("scd_scoring_class"),
        F.col("is_active").alias("scd_is_active"),
        F.lit(True).alias("_v"),
    ).where(F.col("as_of_season").isin(SCD_AS_OF, SCD_NEXT))
    seen = snaps.select(
        F.explode(F.array(F.lit(SCD_AS_OF), F.lit(SCD_NEXT))).alias("as_of_season"),
        "player_name",
        F.col("current_season").alias("season"),
        F.col("scoring_class").alias("snapshot_scoring_class"),
        F.col("is_active").alias("snapshot_is_active"),
        F.lit(True).alias("_s"),
    ).where(F.col("season") <= F.col("as_of_season"))
    same = F.col("scd_scoring_class").eqNullSafe(F.col("snapshot_scoring_class")) & F.col(
        "scd_is_active"
    ).eqNullSafe(F.col("snapshot_is_active"))
    return versions.join(seen, ["as_of_season", "player_name", "season"], "full").select(
        "as_of_season", "player_name", "season", "start_season", "end_season",
        "scd_scoring_class", "scd_is_active", "snapshot_scoring_class", "snapshot_is_active",
        F.when(F.col("_s").isNull(), "no_snapshot")
        .when(F.col("_v").isNull(), "no_version")
        .when(same, "match")
        .otherwise("different")
        .alias("result"),
    )
