"""Labelled tiers from numeric thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring tiers by points per game: strictly above 20 is star, above 15 good,
# above 10 average; anything else, NULL included, is bad.
SCORING_TIERS = (("star", 20.0), ("good", 15.0), ("average", 10.0))
SCORING_DEFAULT = "bad"
SCORING_CLASSES = ("bad", "average", "good", "star")


def tier_of(
    value: str | Column,
    thresholds: Sequence[tuple[str, float]] = SCORING_TIERS,
    default: str = SCORING_DEFAULT,
) -> Column:
    """First label whose threshold ``value`` strictly exceeds, else ``default``."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for label, bound in thresholds:
        cond = v > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
