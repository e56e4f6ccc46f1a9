"""Declared layouts of the stored model tables."""

from pyspark.sql.types import ArrayType, StructField, StructType

from dimforge.sources.schemas import (
    BIGINT, BINARY, BOOLEAN, DATE, FLOAT, INT, STRING, USER_ID, same_type, table,
)

USERS_CUMULATED = table(("user_id", STRING), ("dates_active", ArrayType(DATE)), ("date", DATE))

ARRAY_METRICS = table(
    ("user_id", USER_ID), ("month_start", DATE), ("metric_name", STRING),
    ("metrics_array", ArrayType(INT)),
)

# One row for each change of a user's date list, valid until the next.
DATE_LIST_CHANGES = table(("user_id", STRING), ("dates_active", ArrayType(DATE)), ("valid_from", DATE))

# Users by number, and each host's users and devices on each day as sets that can
# be combined: bitmaps over buckets of numbers, and sketches.
USER_NUMBERS = table(("user_id", USER_ID), ("number", BIGINT))
DAILY_USERS = table(("host", STRING), ("bucket", BIGINT), ("users", BINARY), ("date", DATE))
DAILY_DEVICES = table(("host", STRING), ("devices", BINARY), ("date", DATE))

ACTIVITY_BITMAPS = table(
    ("user_id", STRING), ("active_bits", BIGINT), ("bit_string", STRING),
    *same_type("dim_active_daily dim_active_weekly dim_active_monthly", BOOLEAN),
    ("active_days", INT), ("active_age_sum", INT), ("date", DATE),
)

FCT_GAME_DETAILS = table(
    ("dim_game_date", DATE), ("dim_season", INT), ("dim_team_id", BIGINT), ("dim_player_id", BIGINT),
    ("dim_player_name", STRING), ("dim_start_position", STRING),
    *same_type("dim_is_playing_at_home dim_did_not_play dim_did_not_dress dim_not_with_team", BOOLEAN),
    ("m_minutes", FLOAT),
    *same_type(
        "m_fgm m_fga m_fg3m m_fg3a m_ftm m_fta m_oreb m_dreb m_reb m_ast m_stl m_blk "
        "m_turnovers m_pf m_pts m_plus_minus",
        INT,
    ),
)

SEASON_STAT = StructType(
    [StructField("season", INT), StructField("gp", INT), StructField("pts", FLOAT),
     StructField("reb", FLOAT), StructField("ast", FLOAT)]
)
SEASON_STATS = ArrayType(SEASON_STAT)

ATTRIBUTES = ("height", "college", "country", "draft_year", "draft_round", "draft_number")

PLAYERS = table(
    ("player_name", STRING), *[(a, STRING) for a in ATTRIBUTES],
    ("seasons_stats", SEASON_STATS), ("scoring_class", STRING),
    ("years_since_last_season", INT), ("current_season", INT),
)

PLAYER_SNAPSHOTS = table(
    ("player_name", STRING), *[(a, STRING) for a in ATTRIBUTES],
    ("seasons", SEASON_STATS), ("scoring_class", STRING),
    ("years_since_last_active", INT), ("is_active", BOOLEAN), ("current_season", INT),
)

PLAYERS_SCD = table(
    ("player_name", STRING), ("scoring_class", STRING), ("is_active", BOOLEAN),
    ("start_season", INT), ("end_season", INT), ("current_season", INT),
)
