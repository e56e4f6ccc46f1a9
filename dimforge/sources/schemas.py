"""Declared schemas of the raw input tables.

Reading with a declared schema (instead of inferring it from the files) keeps
types stable across deliveries: ``user_id`` stays ``decimal(38,0)`` and never
passes through a floating-point type, and a missing or renamed column fails
loudly at read time rather than deep inside a job.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
BINARY = BinaryType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()
USER_ID = DecimalType(38, 0)


def table(*columns: tuple) -> StructType:
    """A nullable schema from ``(name, type)`` pairs."""
    return StructType([StructField(name, dtype, True) for name, dtype in columns])


def same_type(names: str, dtype) -> list[tuple]:
    return [(n, dtype) for n in names.split()]


GAMES = table(
    ("game_id", BIGINT), ("game_date_est", DATE), ("game_status_text", STRING),
    ("home_team_id", BIGINT), ("visitor_team_id", BIGINT), ("season", INT),
    ("pts_home", INT), ("pts_away", INT), ("home_team_wins", INT),
)

GAME_DETAILS = table(
    ("game_id", BIGINT), ("team_id", BIGINT), ("team_abbreviation", STRING), ("team_city", STRING),
    ("player_id", BIGINT), ("player_name", STRING), ("nickname", STRING), ("start_position", STRING),
    ("comment", STRING), ("min", STRING), ("fgm", INT), ("fga", INT), ("fg_pct", FLOAT),
    ("fg3m", INT), ("fg3a", INT), ("fg3_pct", FLOAT), ("ftm", INT), ("fta", INT), ("ft_pct", FLOAT),
    *same_type("oreb dreb reb ast stl blk TO pf pts plus_minus", INT),
)

PLAYER_SEASONS = table(
    ("player_name", STRING), ("team_abbreviation", STRING), ("age", INT), ("height", STRING),
    ("weight", INT), ("college", STRING), ("country", STRING), ("draft_year", STRING),
    ("draft_round", STRING), ("draft_number", STRING), ("gp", INT), ("pts", FLOAT),
    ("reb", FLOAT), ("ast", FLOAT), ("net_rating", FLOAT), ("season", INT),
)

TEAMS = table(
    ("team_id", BIGINT), ("abbreviation", STRING), ("nickname", STRING), ("city", STRING),
    ("yearfounded", INT), ("arenacapacity", INT),
)

WEB_EVENTS = table(
    ("url", STRING), ("referrer", STRING), ("user_id", USER_ID), ("device_id", BIGINT),
    ("host", STRING), ("event_time", STRING),
)

SOURCE_SCHEMAS = {
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "player_seasons": PLAYER_SEASONS,
    "teams": TEAMS,
    "web_events": WEB_EVENTS,
}
