"""Basketball box scores: the deduplicated game fact table and its reports.

``fct_game_details`` holds one row per player, team and game, with the game's
date and season, the home flag, did-not-play / did-not-dress /
not-with-team flags parsed from the comment, and minutes parsed from text.
Repeated deliveries collapse, and box-score rows of unknown games are kept
out of the fact and quarantined instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.text import clock_to_minutes, token_flags
from dimforge.operators.facts import (
    drop_copies,
    enrich_details,
    flag_rate,
    missing_headers,
    primary_key_violations,
)
from dimforge.plans.stored import FCT_GAME_DETAILS
from dimforge.sources.readers import read_table
from dimforge.sources.schemas import GAME_DETAILS
from dimforge.sources.tables import read_stored, try_read_stored, write_partitions
from dimforge.workspace import new_location, staged

DETAIL_KEY = ["game_id", "team_id", "player_id"]
FACT_KEY = ["dim_game_date", "dim_team_id", "dim_player_id"]
HEADER_COLUMNS = ["game_date_est", "season", "home_team_id", "visitor_team_id"]
# Season whose box scores the reload job rebuilds.
RELOAD_SEASON = 2022
# Box-score counts copied into the fact, as (source column, fact column).
MEASURES = [
    ("fgm", "m_fgm"), ("fga", "m_fga"), ("fg3m", "m_fg3m"), ("fg3a", "m_fg3a"),
    ("ftm", "m_ftm"), ("fta", "m_fta"), ("oreb", "m_oreb"), ("dreb", "m_dreb"),
    ("reb", "m_reb"), ("ast", "m_ast"), ("stl", "m_stl"), ("blk", "m_blk"),
    ("TO", "m_turnovers"), ("pf", "m_pf"), ("pts", "m_pts"), ("plus_minus", "m_plus_minus"),
]


class FactKeyViolation(ValueError):
    """The built fact rows repeat a (game date, team, player) key."""


def games(spark: SparkSession, data_dir: str, season: int | None = None) -> DataFrame:
    """Game headers, one row per game (repeated deliveries dropped)."""
    df = read_table(spark, data_dir, "games")
    if season is not None:
        df = df.where(F.col("season") == season)
    return drop_copies(df, ["game_id"])


def game_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_details")


def fact_columns(enriched: DataFrame) -> DataFrame:
    """Project enriched box-score rows onto the fact layout."""
    flags = token_flags("comment")
    return enriched.select(
        F.col("game_date_est").alias("dim_game_date"),
        F.col("season").alias("dim_season"),
        F.col("team_id").alias("dim_team_id"),
        F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        *[col.alias(name) for name, col in flags.items()],
        clock_to_minutes("min").cast("float").alias("m_minutes"),
        *[F.col(src).alias(dst) for src, dst in MEASURES],
    )


def fact_rows(details: DataFrame, headers: DataFrame) -> DataFrame:
    """Deduplicated box scores joined to their games, in the fact layout."""
    return fact_columns(enrich_details(drop_copies(details, DETAIL_KEY), headers, ["game_id"], HEADER_COLUMNS))


def store_fact(rows: DataFrame, table: str) -> None:
    """Check the fact key, then replace the seasons present in ``rows``.

    The rows are materialised once in the checkpoint folder; the key check
    and the write both read that copy.  Nothing is written when a key
    repeats.
    """
    with staged(rows, "facts") as copy:
        bad = primary_key_violations(copy, FACT_KEY).limit(1).collect()
        if bad:
            raise FactKeyViolation(f"fact key repeats, e.g. {bad[0].asDict()}")
        write_partitions(copy, table, ["dim_season"], spread_by=["dim_game_date", "dim_team_id"])


def game_fact_load(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Build ``fct_game_details`` partitioned by season and return it."""
    table = table or new_location(spark, "fct_game_details")
    store_fact(fact_rows(game_details(spark, data_dir), games(spark, data_dir)), table)
    return read_stored(spark, table, FCT_GAME_DETAILS)


def reload_season(spark: SparkSession, data_dir: str, table: str, season: int) -> None:
    """Rebuild one season's partition from its games and their box scores;
    other seasons stay as stored."""
    headers = games(spark, data_dir, season)
    details = game_details(spark, data_dir).join(headers.select("game_id"), "game_id", "left_semi")
    store_fact(fact_rows(details, headers), table)


def game_fact_season_reload(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The reloaded season's fact rows, after a full load and one reload."""
    table = table or new_location(spark, "fct_game_details")
    if try_read_stored(spark, table, FCT_GAME_DETAILS) is None:
        game_fact_load(spark, data_dir, table)
    reload_season(spark, data_dir, table, RELOAD_SEASON)
    return read_stored(spark, table, FCT_GAME_DETAILS).where(F.col("dim_season") == RELOAD_SEASON)


def fact(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The facts stored in ``table``, or, without one, the same from the raw tables."""
    if table:
        return read_stored(spark, table, FCT_GAME_DETAILS)
    return fact_rows(game_details(spark, data_dir), games(spark, data_dir))


def not_with_team_rate(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Per player name: fact rows, rows not with the team, and their share."""
    rates = flag_rate(fact(spark, data_dir, table), ["dim_player_name"], ["dim_not_with_team"], total="num_games")
    return rates.select(
        "dim_player_name", "num_games",
        F.col("dim_not_with_team__n").alias("bailed_num"),
        F.col("dim_not_with_team__rate").alias("bailed_pct"),
    ).orderBy(F.col("bailed_pct").desc())


def game_flag_rates(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Per player id: did-not-play, did-not-dress and not-with-team counts and rates."""
    flags = {"dim_did_not_play": "dnp", "dim_did_not_dress": "dnd", "dim_not_with_team": "nwt"}
    f = fact(spark, data_dir, table)
    rates = flag_rate(f, ["dim_player_id"], list(flags), total="games", latest=["dim_player_name"])
    return rates.select(
        "dim_player_id", "dim_player_name", "games",
        *[F.col(f"{c}__n").alias(f"{n}_games") for c, n in flags.items()],
        *[F.col(f"{c}__rate").alias(f"{n}_rate") for c, n in flags.items()],
    )


def player_season_box_averages(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Per player and season: games with points, and per-game pts, reb, ast."""
    return fact(spark, data_dir, table).groupBy("dim_player_id", "dim_season").agg(
        F.max("dim_player_name").alias("dim_player_name"),
        F.count("m_pts").alias("gp"),
        F.avg("m_pts").alias("pts"),
        F.avg("m_reb").alias("reb"),
        F.avg("m_ast").alias("ast"),
    )


def game_fact_rollup(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The facts summed for the league, each season, team and player on a team.

    Facts are summed once per player, team and season; the higher levels add up
    those few rows, and count a player with two teams once.
    """
    keys = ["dim_season", "dim_team_id", "dim_player_id"]
    sums = ["appearances", "not_with_team", "points", "minutes"]
    players = fact(spark, data_dir, table).groupBy(*keys).agg(
        F.max("dim_player_name").alias("_name"),
        F.count("m_pts").alias("appearances"),
        F.count_if("dim_not_with_team").alias("not_with_team"),
        F.sum("m_pts").alias("points"),
        F.sum("m_minutes").alias("minutes"),
    )
    levels = {"all": 0, "season": 1, "team": 2, "player": 3}
    sets = [[F.col(k) for k in keys[:n]] for n in levels.values()]
    summed = players.withColumn("_player", F.col("dim_player_id")).groupingSets(sets, *keys).agg(
        F.element_at(F.array(*[F.lit(name) for name in levels]), 4 - sum(F.grouping(k).cast("int") for k in keys)).alias("level"),
        F.max("_name").alias("_name"),
        F.count_distinct("_player").alias("players"),
        *[F.sum(c).alias(c) for c in sums],
    )
    teams = read_table(spark, data_dir, "teams").select(
        F.col("team_id").alias("dim_team_id"), F.col("abbreviation").alias("team_abbreviation")
    )
    return summed.join(teams, "dim_team_id", "left").select(
        "level", *keys, "team_abbreviation",
        F.when(F.col("level") == "player", F.col("_name")).alias("dim_player_name"),
        "players", *sums,
    )


def standings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's wins, losses, share of wins and place after every game day of a season.

    Undecided games don't count.  A team appears from its first decided game on, also
    on days it doesn't play; teams with equal shares have the same place.
    """
    decided = games(spark, data_dir).where("home_team_wins in (0, 1)")
    day = ["season", F.col("game_date_est").alias("game_date")]
    home = decided.select(*day, F.col("home_team_id").alias("team_id"), F.col("home_team_wins").alias("won"))
    away = decided.select(*day, F.col("visitor_team_id").alias("team_id"), (1 - F.col("home_team_wins")).alias("won"))
    results = home.unionByName(away).groupBy("season", "team_id", "game_date").agg(
        F.sum("won").alias("won"), F.sum(1 - F.col("won")).alias("lost")
    )
    # Every team of a season on every game day of that season.
    days = results.select("season", "game_date").distinct()
    grid = results.select("season", "team_id").distinct().join(days, "season")
    so_far = Window.partitionBy("season", "team_id").orderBy("game_date")
    table = (
        grid.join(results, ["season", "team_id", "game_date"], "left")
        .withColumn("wins", F.sum("won").over(so_far))
        .withColumn("losses", F.sum("lost").over(so_far))
        .where(F.col("wins").isNotNull())
        .withColumn("win_share", F.col("wins") / (F.col("wins") + F.col("losses")))
    )
    place = F.rank().over(Window.partitionBy("season", "game_date").orderBy(F.col("win_share").desc()))
    return table.select("season", "game_date", "team_id", "wins", "losses", "win_share", place.alias("place"))


def game_details_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One box-score row per game, team and player (no join, no parsing)."""
    return drop_copies(game_details(spark, data_dir), DETAIL_KEY).select(*GAME_DETAILS.fieldNames())


def game_details_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-score rows with their game's date, season and teams; repeats kept."""
    return enrich_details(game_details(spark, data_dir), games(spark, data_dir), ["game_id"], HEADER_COLUMNS).select(
        *GAME_DETAILS.fieldNames(), *HEADER_COLUMNS
    )


def game_comment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment text turned into the three did-not-play style flags."""
    return game_details(spark, data_dir).select(
        *DETAIL_KEY, "comment", *[c.alias(n) for n, c in token_flags("comment").items()]
    )


def minutes_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes-played text converted to fractional minutes."""
    return game_details(spark, data_dir).select(
        *DETAIL_KEY, "min", clock_to_minutes("min").cast("float").alias("m_minutes")
    )


def game_details_orphans(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Box-score rows of unknown games, written to a quarantine folder."""
    path = quarantine or new_location(spark, "fct_game_details_orphans")
    orphans = missing_headers(game_details(spark, data_dir), games(spark, data_dir), ["game_id"])
    orphans.select(*GAME_DETAILS.fieldNames()).write.mode("overwrite").parquet(path)
    return spark.read.schema(GAME_DETAILS).parquet(path)


def game_details_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-score keys a primary key on game, team and player would reject."""
    return primary_key_violations(game_details(spark, data_dir), DETAIL_KEY)


def fact_key_violations(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Fact keys (date, team, player) that repeat or have a NULL part."""
    return primary_key_violations(fact(spark, data_dir, table), FACT_KEY)
