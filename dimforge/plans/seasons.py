"""Jobs that bring the game facts and the player dimension together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans.games import fact, reload_season
from dimforge.plans.players import (
    SCD_NEXT,
    TRACKED,
    players_cumulative_step,
    players_scd_incremental,
    scd_versions,
    snapshots,
)
from dimforge.plans.stored import FCT_GAME_DETAILS, PLAYERS_SCD
from dimforge.sources.tables import read_stored, stored_or_empty
from dimforge.workspace import new_location


def game_fact_with_player_versions(
    spark: SparkSession, data_dir: str, fact_table: str | None = None, scd_table: str | None = None
) -> DataFrame:
    """Every game fact with the player version valid in the game's season.

    Facts and versions come from the stored tables where given, else from the raw
    ones.  A player's versions never overlap, so no fact is repeated.
    """
    facts = read_stored(spark, fact_table, FCT_GAME_DETAILS) if fact_table else fact(spark, data_dir)
    if scd_table:
        versions = read_stored(spark, scd_table, PLAYERS_SCD).where(F.col("current_season") == SCD_NEXT)
    else:
        versions = scd_versions(spark, data_dir, SCD_NEXT)
    valid = (F.col("dim_player_name") == F.col("player_name")) & F.col("dim_season").between(
        F.col("start_season"), F.col("end_season")
    )
    return facts.join(versions, valid, "left").select(
        "dim_game_date", "dim_season", "dim_team_id", "dim_player_id", "dim_player_name", "m_minutes", "m_pts",
        *TRACKED, "start_season", "end_season",
    )


def season_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring facts, player dimension and its versions to the newest season, and
    return each player's standing in it.

    Each step replaces only that season's partition of its table under ``root``,
    so a rerun completes a failed season and changes nothing in a complete one.
    A repeated fact key stops the job before anything is written.  Where ``root``
    has no state of the season before, that is made first.
    """
    root = root or new_location(spark, "seasons")
    season = SCD_NEXT
    reload_season(spark, data_dir, f"{root}/fct_game_details", season)
    players_cumulative_step(spark, data_dir, f"{root}/players", season)
    versions = players_scd_incremental(spark, data_dir, f"{root}/players_scd")

    def standing(of: int):
        return F.max(F.when(F.col("current_season") == of, F.struct(*TRACKED)))

    players = (
        snapshots(spark, data_dir)
        .where(F.col("current_season").isin(season - 1, season))
        .groupBy("player_name")
        .agg(standing(season).alias("_now"), standing(season - 1).alias("_before"))
        .where(F.col("_now").isNotNull())
    )
    change = (
        F.when(F.col("_before").isNull(), "new").when(F.col("_now") == F.col("_before"), "unchanged").otherwise("changed")
    )
    since = versions.where(F.col("end_season") == season).select("player_name", F.col("start_season").alias("since_season"))
    played = (
        stored_or_empty(spark, f"{root}/fct_game_details", FCT_GAME_DETAILS)
        .where((F.col("dim_season") == season) & F.col("m_pts").isNotNull())
        .groupBy(F.col("dim_player_name").alias("player_name"))
        .agg(F.count(F.lit(1)).alias("games_played"), F.sum("m_pts").alias("points"))
    )
    return players.join(since, "player_name", "left").join(played, "player_name", "left").select(
        "player_name", "_now.*", "since_season", change.alias("change_type"),
        F.coalesce("games_played", F.lit(0)).alias("games_played"), F.coalesce("points", F.lit(0)).alias("points"),
    )
