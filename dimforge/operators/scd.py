"""Type-2 slowly changing dimensions from dense periodic snapshots.

A version is a maximal run of consecutive periods with equal tracked values,
compared null-safely (a change to or from NULL counts), stored with both ends
inclusive.  A return to earlier values opens a new version, so A, B, A gives
three.  The backfill derives all versions in one window pass; the increment
touches only open versions and the new period's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _changed(tracked: Sequence[str], left: str, right: str):
    cond = None
    for c in tracked:
        diff = ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
        cond = diff if cond is None else cond | diff
    return cond


def change_streaks(df: DataFrame, key: str, period: str, tracked: Sequence[str]) -> DataFrame:
    """Adds ``previous_<c>``, ``change_indicator`` (0 on a key's first row) and
    ``streak_identifier`` (running sum of changes).

    Both windows share one partitioning by key, so this is a single shuffle
    whose groups are one key's periods.
    """
    w = Window.partitionBy(key).orderBy(period)
    out = df.withColumns({f"previous_{c}": F.lag(c).over(w) for c in tracked})
    first_row = F.lag(period).over(w).isNull()
    indicator = F.when(first_row, F.lit(0)).when(_changed(tracked, "", "previous_"), F.lit(1)).otherwise(F.lit(0))
    out = out.withColumn("change_indicator", indicator.cast("int"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("streak_identifier", F.sum("change_indicator").over(running).cast("bigint"))


def scd2_backfill(
    df: DataFrame, key: str, period: str, tracked: Sequence[str], as_of: int, *, stamp_col: str = "current_season"
) -> DataFrame:
    """Collapse each streak up to ``as_of`` into ``[start, end]`` stamped ``as_of``.

    Grouping by (key, streak) reuses the key partitioning of the streak
    windows, so no second shuffle is planned.
    """
    streaks = change_streaks(df.where(F.col(period) <= as_of), key, period, tracked)
    return streaks.groupBy(key, "streak_identifier", *tracked).agg(
        F.min(period).cast("int").alias("start_season"),
        F.max(period).cast("int").alias("end_season"),
    ).select(key, *tracked, "start_season", "end_season", F.lit(as_of).cast("int").alias(stamp_col))


def scd2_classify(
    open_versions: DataFrame, snapshot: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """One row per key in either input with ``change_type`` and both sides.

    ``unchanged``/``changed`` when both exist (compared null-safely), ``new``
    when only the snapshot has the key, ``missing`` when only the open
    version does.  The ``old_``/``new_`` columns are NULL on the absent side.
    """
    old = open_versions.select(
        key, *[F.col(c).alias(f"old_{c}") for c in tracked], "start_season", F.lit(True).alias("_old")
    )
    new = snapshot.select(key, *[F.col(c).alias(f"new_{c}") for c in tracked], F.lit(True).alias("_new"))
    j = old.join(new, key, "full")
    kind = (
        F.when(F.col("_old").isNull(), F.lit("new"))
        .when(F.col("_new").isNull(), F.lit("missing"))
        .when(_changed(tracked, "old_", "new_"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.withColumn("change_type", kind).drop("_old", "_new")


def scd2_incremental(
    scd: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked: Sequence[str],
    previous_period: int,
    period: int,
    *,
    stamp_col: str = "current_season",
) -> DataFrame:
    """Advance the dimension from ``previous_period`` to ``period``.

    Closed versions are kept as they are.  Only the open versions (ending at
    ``previous_period``) meet the new snapshot, in one full join: an
    unchanged key extends its version, a changed key keeps the old version
    closed and opens a new one, a new key opens one, and a key missing from
    the snapshot keeps its version unchanged.  Every row is stamped with
    ``period``.
    """
    closed = scd.where(F.col("end_season") < previous_period)
    open_ = scd.where(F.col("end_season") == previous_period)
    cls = scd2_classify(open_, snapshot.where(F.col("current_season") == period), key, tracked)
    def old_version(end: int):
        return F.struct(
            *[F.col(f"old_{c}").alias(c) for c in tracked], F.col("start_season").alias("start_season"),
            F.lit(end).cast("int").alias("end_season"),
        )

    kept = old_version(previous_period)
    opened = F.struct(
        *[F.col(f"new_{c}").alias(c) for c in tracked], F.lit(period).cast("int").alias("start_season"),
        F.lit(period).cast("int").alias("end_season"),
    )
    versions = (
        F.when(F.col("change_type") == "unchanged", F.array(old_version(period)))
        .when(F.col("change_type") == "changed", F.array(kept, opened))
        .when(F.col("change_type") == "new", F.array(opened))
        .otherwise(F.array(kept))
    )
    moved = cls.select(key, F.inline(versions))
    return closed.select(key, *tracked, "start_season", "end_season").unionByName(moved).withColumn(
        stamp_col, F.lit(period).cast("int")
    )


def versions_as_of(scd: DataFrame, key: str, tracked: Sequence[str], period: int) -> DataFrame:
    """Each key's tracked values in ``period``: the version covering it."""
    return scd.where((F.col("start_season") <= period) & (F.col("end_season") >= period)).select(key, *tracked)
