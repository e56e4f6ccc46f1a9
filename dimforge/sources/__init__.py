"""Declared schemas, readers and writers for the model tables."""

from dimforge.sources.schemas import (
    GAME_DETAILS,
    GAMES,
    PLAYER_SEASONS,
    SOURCE_SCHEMAS,
    TEAMS,
    WEB_EVENTS,
)
from dimforge.sources.readers import read_stream, read_table

__all__ = [
    "GAMES",
    "GAME_DETAILS",
    "PLAYER_SEASONS",
    "SOURCE_SCHEMAS",
    "TEAMS",
    "WEB_EVENTS",
    "read_stream",
    "read_table",
]
