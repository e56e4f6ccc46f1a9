"""Activity bitmaps, calendars and active-user counts from date lists.

A bitmap packs the last ``width`` days of a date list into one bigint, so
that "active today / this week / this month" become mask tests and a long
history of activity costs one integer per key.  Everything here works row by
row on a snapshot: no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.bits import (
    LOW_32_BITS,
    ages,
    any_bit,
    bit_string,
    bit_weight,
    pack_ages,
    top_bits_mask,
)

# Activity flags: name and how many of the most recent days each looks at.
ACTIVITY_WINDOWS = {"dim_active_daily": 1, "dim_active_weekly": 7, "dim_active_monthly": 32}


def activity_bitmap(
    snapshot: DataFrame,
    snapshot_date: dt.date | Column,
    *,
    list_col: str = "dates_active",
    width: int = 32,
    first_age: int = 0,
    since: dt.date | None = None,
) -> DataFrame:
    """Adds ``active_bits``, ``bit_string``, ``active_days`` and ``active_age_sum``.

    An active day of age ``k`` (days before ``snapshot_date``) sets bit
    ``width - 1 - (k - first_age)``, so the most significant bit is age
    ``first_age``.  ``snapshot_date`` is a date or a date column (one
    snapshot day per row).  ``since`` ignores active days before that date.
    ``active_days`` counts the set bits and ``active_age_sum`` sums the ages
    behind them.
    """
    days = F.col(list_col)
    if since is not None:
        days = F.filter(days, lambda d: d >= F.lit(since))
    snap = snapshot_date if isinstance(snapshot_date, Column) else F.lit(snapshot_date)
    age_list = ages(days, snap)
    top = width - 1 + first_age
    in_bits = F.filter(age_list, lambda k: (k >= first_age) & (k <= top))
    return (
        snapshot.withColumn("_ages", in_bits)
        .withColumn("active_bits", pack_ages(F.col("_ages"), width=width, first_age=first_age))
        .withColumn("bit_string", bit_string("active_bits", width))
        .withColumn("active_days", F.size("_ages").cast("int"))
        .withColumn("active_age_sum", F.aggregate("_ages", F.lit(0), lambda a, k: a + k))
        .drop("_ages")
    )


def activity_flags(
    bitmaps: DataFrame,
    *,
    bits_col: str = "active_bits",
    windows: dict[str, int] = ACTIVITY_WINDOWS,
    width: int = 32,
) -> DataFrame:
    """One boolean per window: any of its most recent ``n`` bits is set."""
    return bitmaps.withColumns(
        {name: any_bit(bits_col, top_bits_mask(n, width)) for name, n in windows.items()}
    )


def month_bounded_bitmap(
    snapshot: DataFrame,
    snapshot_date: dt.date,
    since: dt.date,
    *,
    list_col: str = "dates_active",
) -> DataFrame:
    """The month-bounded variant: weight ``2^(32 - age)`` kept to 32 bits.

    Only active days from ``since`` through the snapshot count.  Age 0 (the
    snapshot day itself) falls outside the 32 bits, so "daily" means the day
    before and "weekly" ages 1-7.  ``total_days_active`` is the sum of the
    ages of the counted days, the figure month-bounded reports show.
    """
    days = F.filter(list_col, lambda d: (d >= F.lit(since)) & (d <= F.lit(snapshot_date)))
    counted_ages = ages(days, F.lit(snapshot_date))
    bitmaps = (
        snapshot.withColumn("_ages", counted_ages)
        .withColumn("_bits", pack_ages(F.col("_ages"), width=32, first_age=1))
        .withColumn(
            "total_days_active",
            F.aggregate("_ages", F.lit(0).cast("bigint"), lambda a, k: a + k),
        )
        .withColumn("total_active_bit", bit_string("_bits"))
    )
    return activity_flags(bitmaps, bits_col="_bits").drop("_ages", "_bits")


def activity_calendar(
    snapshot: DataFrame,
    snapshot_date: dt.date,
    first_day: dt.date,
    last_day: dt.date,
    *,
    list_col: str = "dates_active",
    calendar_col: str = "calendar_date",
) -> DataFrame:
    """One row per key and calendar day with ``is_active``, ``age`` and
    ``bit_weight`` (``2^(31 - age)`` when active, else 0).

    The calendar is generated per snapshot row with ``sequence``, which pairs
    each key with each day without a join.
    """
    cal = snapshot.withColumn(calendar_col, F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
    active = F.array_contains(F.col(list_col), F.col(calendar_col)) & (
        F.col(calendar_col) <= F.lit(snapshot_date)
    )
    age = F.when(active, F.datediff(F.lit(snapshot_date), F.col(calendar_col))).otherwise(F.lit(0))
    return (
        cal.withColumn("is_active", active)
        .withColumn("age", age.cast("int"))
        .withColumn(
            "bit_weight",
            F.when(F.col("is_active"), bit_weight("age")).otherwise(F.lit(0).cast("bigint")),
        )
    )


def recent_activity(
    snapshot: DataFrame,
    snapshot_date: dt.date,
    first_day: dt.date,
    last_day: dt.date,
    *,
    max_age: int = 10,
    list_col: str = "dates_active",
) -> DataFrame:
    """Distinct (date, list, age, bit) patterns with ages below ``max_age``.

    For each key and calendar day, ``last_days_active`` is the day's age when
    active, else 0, and ``last_days_active_bit`` is ``2^(32 - age)`` kept to 32
    bits as text (all zeros when idle).  Ordered by age, oldest first.
    """
    cal = snapshot.select(
        F.col(list_col),
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("_c"),
    )
    active = F.array_contains(F.col(list_col), F.col("_c")) & (F.col("_c") <= F.lit(snapshot_date))
    lda = F.when(active, F.datediff(F.lit(snapshot_date), F.col("_c"))).otherwise(F.lit(0))
    weight = F.when(active, bit_weight(lda, width=32, first_age=1)).otherwise(F.lit(0).cast("bigint"))
    return (
        cal.select(
            F.lit(snapshot_date).alias("date"),
            F.col(list_col),
            lda.cast("int").alias("last_days_active"),
            bit_string(weight.bitwiseAND(F.lit(LOW_32_BITS).cast("bigint"))).alias("last_days_active_bit"),
        )
        .where(F.col("last_days_active") < max_age)
        .distinct()
        .orderBy(F.col("last_days_active").desc())
    )


def activity_changes(active: DataFrame, windows: dict[str, int], *, key: str = "user_id", day: str = "date_active") -> DataFrame:
    """Per calendar day and window: active keys, and who came, came back or left.

    ``active`` holds distinct (key, day) pairs.  A key is active in a window of
    ``n`` days on its active day ``a`` and the ``n - 1`` days after it.  So it
    leaves on ``a + n`` unless it is active again by then, and it comes back on
    ``a`` when its previous active day is more than ``n`` days ago.  Each pair
    emits these changes for every window, and their running sum is the exact
    number of active keys: the work grows with the pairs, not with pairs times
    window length.

    The running sum is a window over the totals of one day each, so its
    partitions are bounded by the calendar, not by the data.  ``flag`` names the
    window; days without activity have rows too.
    """
    by_day = Window.partitionBy(key).orderBy(day)
    pairs = active.select(
        F.col(day).alias("_a"), F.lag(day).over(by_day).alias("_p"), F.lead(day).over(by_day).alias("_b")
    )
    none = F.lit(0)
    changes = []
    for name, n in windows.items():
        came = F.col("_p").isNull().cast("int")
        back = F.coalesce(F.datediff("_a", "_p") > n, F.lit(False)).cast("int")
        left = F.coalesce(F.datediff("_b", "_a") > n, F.lit(True)).cast("int")
        for date, counts in ((F.col("_a"), (came, back, none, F.lit(1))), (F.date_add("_a", n), (none, none, left, none))):
            named = zip(counts, ("new_users", "returned_users", "churned_users", "_seen"))
            changes.append(F.struct(date.alias("_d"), F.lit(name).alias("flag"), *[c.alias(as_) for c, as_ in named]))
    moves = ["new_users", "returned_users", "churned_users"]
    per_day = pairs.select(F.inline(F.array(*changes))).groupBy("flag", "_d").agg(*[F.sum(c).alias(c) for c in [*moves, "_seen"]])
    days = Window.partitionBy("flag").orderBy("_d")
    last = F.max(F.when(F.col("_seen") > 0, F.col("_d"))).over(Window.partitionBy("flag"))
    totals = per_day.select(
        "flag", "_d", *moves,
        F.sum(F.col("new_users") + F.col("returned_users") - F.col("churned_users")).over(days).alias("active_users"),
        F.date_sub(F.lead("_d").over(days), 1).alias("_until"),
        last.alias("_last"),
    ).where(F.col("_d") <= F.col("_last"))
    # Nothing changes between one day with changes and the next.
    filled = totals.withColumn("date", F.explode(F.sequence("_d", F.least("_until", "_last"))))
    return filled.select(
        "date", "flag", "active_users",
        *[F.when(F.col("date") == F.col("_d"), F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c) for c in moves],
    )


def active_user_counts(
    active: DataFrame,
    *,
    key: str = "user_id",
    day: str = "date_active",
    windows: dict[str, int] | None = None,
) -> DataFrame:
    """Distinct active keys per day over trailing windows of ``n`` days, one
    column for each window, from distinct (key, day) pairs."""
    windows = windows or {
        "daily_active_users": 1,
        "weekly_active_users": 7,
        "monthly_active_users": 32,
    }
    per_window = activity_changes(active, windows, key=key, day=day)
    return per_window.groupBy("date").agg(
        *[F.max(F.when(F.col("flag") == name, F.col("active_users"))).alias(name) for name in windows]
    )


def approx_active_users(
    counted: DataFrame,
    period: F.Column,
    *,
    key: str = "user_id",
    period_name: str = "date",
    rsd: float = 0.01,
) -> DataFrame:
    """Estimated distinct keys per period (HyperLogLog++ sketches).

    Sketches merge before the shuffle, so the cost per period is a few
    kilobytes whatever the number of events or keys.  ``rsd`` 0.01 keeps the
    estimates well inside a 5% relative error.
    """
    return counted.groupBy(period.alias(period_name)).agg(
        F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_users")
    )
