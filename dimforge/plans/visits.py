"""Visits to the sites, and which visitors are about to stay away."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators.events import counted_events
from dimforge.operators.sessions import sessions
from dimforge.plans.activity import active_day_bounds, active_pairs, events

# A pause longer than this ends a visit.
PAUSE_MINUTES = 30
# Past weeks whose outcome a forecast learns from, and the days of history it looks at.
WEEKS_LEARNED = 6
HISTORY_DAYS = 28
# Users that a group's parent counts for when the group's own churn rate is estimated.
PARENT_WEIGHT = 20


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits of each user, over all hosts, with the page and referrer they began at."""
    found = sessions(
        counted_events(events(spark, data_dir)),
        key="user_id", time="event_ts", pause_minutes=PAUSE_MINUTES, distinct="host", first=["url", "referrer"],
    )
    return found.select(
        "user_id", "session_start", "session_end", "hits", F.col("distinct_values").alias("hosts"),
        F.col("url").alias("entry_url"), F.col("referrer").alias("entry_referrer"),
    )


def weekly_histories(active: DataFrame, until: dt.date | None) -> DataFrame:
    """Users active in the week up to ``until`` (week 0) or in one of those before it.

    ``active`` holds distinct (user_id, date_active) pairs.  Columns: user_id, week;
    ``idle`` days since the last active one, ``week_days`` and ``month_days`` active, as
    known at the end of that week; and ``churned``, whether the user stayed away for the
    next seven days.  A day counts in five weeks at most, so the work grows with the pairs.
    """
    back = F.datediff(F.lit(until).cast("date"), "date_active")
    first = F.greatest(F.lit(0), F.ceil((back - (HISTORY_DAYS - 1)) / 7)).cast("int")
    last = F.least(F.lit(WEEKS_LEARNED), F.floor((back + 7) / 7)).cast("int")
    age = F.col("_back") - 7 * F.col("week")
    return (
        active.select("user_id", back.alias("_back"), first.alias("_first"), last.alias("_last"))
        .where("_first <= _last")
        .select("user_id", "_back", F.explode(F.sequence("_first", "_last")).alias("week"))
        .groupBy("user_id", "week")
        .agg(
            F.min(F.when(age >= 0, age)).alias("idle"),
            F.count_if(age.between(0, 6)).alias("week_days"),
            F.count_if(age >= 0).alias("month_days"),
            (F.count_if(age < 0) == 0).alias("churned"),
        )
        .where("week_days > 0")
    )


def churn_rates(histories: DataFrame) -> DataFrame:
    """Churn probability of every group of like histories, learned from past weeks.

    Groups get finer in steps.  A group's rate is drawn towards that of its parent, the
    more the fewer users it had, so groups never seen before have their parent's rate.
    There are at most 7 x 7 x ``HISTORY_DAYS`` groups, whatever the number of users.
    """
    features = ["week_days", "idle", "month_days"]
    past = F.col("week") > 0
    groups = histories.groupBy(*features).agg(
        F.count_if(past).alias("_users"), F.count_if(past & F.col("churned")).alias("_churned")
    )
    rate = F.lit(0.5)
    for depth in range(len(features) + 1):
        alike = Window.partitionBy(*[F.col(f) for f in features[:depth]] or [F.lit(0)])
        users, churned = F.sum("_users").over(alike), F.sum("_churned").over(alike)
        groups = groups.withColumn("churn_probability", (churned + PARENT_WEIGHT * rate) / (users + PARENT_WEIGHT))
        rate = F.col("churn_probability")
    return groups.drop("_users", "_churned")


def user_churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether last week's users stay away this week: forecast and outcome.

    The forecast for the newest seven days of the log uses only the days before them.
    """
    log = events(spark, data_dir)
    newest = active_day_bounds(log)[1]
    histories = weekly_histories(active_pairs(log), newest and newest - dt.timedelta(days=7))
    rates = churn_rates(histories)
    return histories.where("week = 0").join(rates, ["week_days", "idle", "month_days"]).select(
        "user_id", "churn_probability", "churned"
    )
