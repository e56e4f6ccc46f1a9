"""Text-to-value conversions for box-score rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comment tokens that mark a player who did not play, did not dress, or was
# not with the team; matched as case-sensitive substrings.
COMMENT_TOKENS = {
    "dim_did_not_play": "DNP",
    "dim_did_not_dress": "DND",
    "dim_not_with_team": "NWT",
}

# A field of the minutes text: optional sign, digits with an optional point.
_DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_token(text: str | Column, token: str) -> Column:
    """True when ``text`` contains ``token`` (case-sensitive); NULL text is false."""
    return F.coalesce(_col(text).contains(token), F.lit(False))


def token_flags(text: str | Column, tokens: Mapping[str, str] = COMMENT_TOKENS) -> dict[str, Column]:
    """One boolean column per token, keyed by output column name."""
    return {name: contains_token(text, tok) for name, tok in tokens.items()}


def _number(field: Column) -> Column:
    f = F.trim(field)
    return F.when(f.rlike(_DECIMAL_NUMBER), f.try_cast("double"))


def clock_to_minutes(text: str | Column) -> Column:
    """Fractional minutes of a ``MM:SS`` clock text, as a double.

    The text is split at colons: the first field is minutes, the second
    seconds (0 when there is no colon), later fields are ignored.  Each field,
    blanks trimmed, must be a decimal number, otherwise the result is NULL, as
    it is for NULL or empty text.  ``'27.000000:42'`` gives 27.7 and
    ``'14:18:00'`` gives 14.3.
    """
    t = _col(text)
    parts = F.split(t, ":")
    minutes = _number(parts.getItem(0))
    seconds = F.when(F.size(parts) > 1, _number(parts.getItem(1))).otherwise(F.lit(0.0))
    return F.when(t.isNotNull() & (t != ""), minutes + seconds / 60.0)
