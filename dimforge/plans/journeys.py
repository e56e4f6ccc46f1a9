"""How users come to the sites, whether they return, and the ways they take there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.events import counted_events, first_and_next_day
from dimforge.operators.facts import dedup_keep_first
from dimforge.operators.sessions import session_moves
from dimforge.plans.activity import active_day_bounds, events
from dimforge.plans.visits import PAUSE_MINUTES

# Days after a user's first one within which a return counts.
RETURN_DAYS = (7, 28)


def user_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each user was first seen: time, host, page, referrer and device.

    Among several hits at that time the smallest values count, NULL last.
    """
    hits = counted_events(events(spark, data_dir)).select(
        "user_id", F.col("event_ts").alias("first_seen"), "host", "url", "referrer", "device_id"
    )
    return dedup_keep_first(hits, ["user_id"], ["first_seen", "host", "url", "referrer", "device_id"])


def acquisition_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users won by each host and referring site come back.

    ``returned_7d`` counts users active again one to seven days after their first day,
    among the ``followed_7d`` whose seven days the log covers; the same for 28 days.
    referrer_host is NULL for users who came without a referrer.
    """
    log = events(spark, data_dir)
    newest = active_day_bounds(log)[1]
    # A user's second active day says whether they returned within any number of days.
    days = first_and_next_day(counted_events(log), within=max(RETURN_DAYS))
    users = user_first_touch(spark, data_dir).join(days, "user_id").select(
        "host",
        F.nullif(F.regexp_extract("referrer", r"^[a-z]+://([^/?#:]+)", 1), F.lit("")).alias("referrer_host"),
        F.datediff(F.lit(newest).cast("date"), "first_day").alias("_followed"),
        F.datediff("next_day", "first_day").alias("_returned"),
    )
    counts = [F.count(F.lit(1)).alias("new_users")]
    for n in RETURN_DAYS:
        followed = F.col("_followed") >= n
        counts += [
            F.count_if(followed).alias(f"followed_{n}d"),
            F.count_if(followed & (F.col("_returned") <= n)).alias(f"returned_{n}d"),
        ]
    return users.groupBy("host", "referrer_host").agg(*counts)


def page_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visits went from one page to the next.

    from_url is NULL for the first page of a visit and to_url for the last, so the moves
    from a page add up to its hits.
    """
    return session_moves(
        counted_events(events(spark, data_dir)), key="user_id", time="event_ts", pause_minutes=PAUSE_MINUTES, step="url"
    ).select(F.col("from_step").alias("from_url"), F.col("to_step").alias("to_url"), "moves")
