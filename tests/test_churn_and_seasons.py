"""Churn, retention curves, the second array metric and the season refresh, on
small logs made up for the tests and on stored state."""

import datetime as dt
import os

import pytest

from dimforge.operators.bitmaps import active_user_counts, activity_changes
from dimforge.operators.datelists import cohort_retention
from dimforge.plans import players as P
from dimforge.plans import seasons
from dimforge.plans import site_hits as S
from dimforge.plans.stored import ARRAY_METRICS, FCT_GAME_DETAILS, PLAYERS, PLAYERS_SCD, USERS_CUMULATED
from dimforge.sources.tables import read_stored
from tests.test_late_rows_and_gaps import log


def pairs(spark, days):
    rows = [(u, dt.date(2023, 1, d)) for u, ds in days.items() for d in ds]
    return spark.createDataFrame(rows, "user_id long, date_active date")


def test_users_come_leave_and_return(spark):
    # User 1 pauses for three days; user 2 is there on days 2 and 3; day 4 is idle.
    active = pairs(spark, {1: [1, 5], 2: [2, 3]})
    got = {
        (r.flag, r.date.day): (r.active_users, r.new_users, r.returned_users, r.churned_users)
        for r in activity_changes(active, {"daily": 1, "three": 3}).collect()
    }
    assert got == {
        ("daily", 1): (1, 1, 0, 0), ("daily", 2): (1, 1, 0, 1), ("daily", 3): (1, 0, 0, 0),
        ("daily", 4): (0, 0, 0, 1), ("daily", 5): (1, 0, 1, 0),
        ("three", 1): (1, 1, 0, 0), ("three", 2): (2, 1, 0, 0), ("three", 3): (2, 0, 0, 0),
        ("three", 4): (1, 0, 0, 1), ("three", 5): (2, 0, 1, 0),
    }


def test_idle_days_keep_their_counts(spark):
    counts = active_user_counts(pairs(spark, {1: [1], 2: [12]}), windows={"day": 1, "week": 7}).orderBy("date").collect()
    assert [r.date.day for r in counts] == list(range(1, 13))
    assert [r.day for r in counts] == [1] + [0] * 10 + [1]
    assert [r.week for r in counts] == [1] * 7 + [0] * 4 + [1]


def test_no_activity_gives_no_rows(spark):
    empty = spark.createDataFrame([], "user_id long, date_active date")
    assert activity_changes(empty, {"daily": 1}).isEmpty()
    assert cohort_retention(spark.createDataFrame([], USERS_CUMULATED)).isEmpty()


def test_cohorts_have_a_row_for_every_later_day(spark):
    day = lambda d: dt.date(2023, 1, d)
    lists = [("1", [day(4), day(1)], day(4)), ("2", [day(1)], day(4)), ("3", [day(3)], day(4))]
    got = cohort_retention(spark.createDataFrame(lists, USERS_CUMULATED)).collect()
    assert {(r.first_active_date.day, r.days_since_first): (r.cohort_users, r.active_users, r.retention) for r in got} == {
        (1, 0): (2, 2, 1.0), (1, 1): (2, 0, 0.0), (1, 2): (2, 0, 0.0), (1, 3): (2, 1, 0.5),
        (3, 0): (1, 1, 1.0), (3, 1): (1, 0, 0.0),
    }


def files(*tables):
    """Every data file below the tables with its time of writing."""
    return {
        os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
        for table in tables for folder, _, names in os.walk(table) for name in names if name.endswith(".parquet")
    }


def test_second_metric_leaves_stored_hits_alone(spark, scratch):
    hits = [(1, "2023-01-30 10:00:00"), (1, "2023-01-30 11:00:00"), (2, "2023-02-02 10:00:00")]
    log(spark, hits).write.parquet(os.path.join(scratch, "web_events.parquet"))
    table = os.path.join(scratch, "arrays")
    S.array_metrics_backfill(spark, scratch, table)
    before = files(table)
    for _ in range(2):
        rows = S.array_metrics_multi(spark, scratch, table).collect()
        assert sorted((int(r.user_id), r.metric_name, r.metrics_array[-2:]) for r in rows) == [
            (1, "hosts", [1, 0]), (1, "site_hits", [2, 0]), (2, "hosts", [0, 1]), (2, "site_hits", [0, 1]),
        ]
        assert before.items() <= files(table).items()
    assert read_stored(spark, table, ARRAY_METRICS).count() == 4


def test_season_refresh_can_run_again(spark, sf0001, scratch):
    first = seasons.season_refresh(spark, sf0001, scratch).collect()
    stored = {n: read_stored(spark, f"{scratch}/{n}", s).count() for n, s in
              (("fct_game_details", FCT_GAME_DETAILS), ("players", PLAYERS), ("players_scd", PLAYERS_SCD))}
    earlier = {f: t for f, t in files(scratch).items() if f"current_season={P.SCD_AS_OF}" in f}
    again = seasons.season_refresh(spark, sf0001, scratch).collect()
    assert sorted(first) == sorted(again) and first
    assert earlier and earlier.items() <= files(scratch).items()
    for name, schema in (("fct_game_details", FCT_GAME_DETAILS), ("players", PLAYERS), ("players_scd", PLAYERS_SCD)):
        assert read_stored(spark, f"{scratch}/{name}", schema).count() == stored[name]
    assert all((r.since_season == P.SCD_NEXT) == (r.change_type != "unchanged") for r in first)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_facts_carry_the_tier_of_their_season(spark, request, which):
    data = request.getfixturevalue(which)
    facts = seasons.game_fact_with_player_versions(spark, data).selectExpr(
        "dim_player_name AS player_name", "dim_season AS current_season", "scoring_class AS tier", "is_active AS active")
    snaps = P.snapshots(spark, data).select("player_name", "current_season", "scoring_class", "is_active")
    both = facts.join(snaps, ["player_name", "current_season"], "left")
    assert both.where("NOT (tier <=> scoring_class AND active <=> is_active)").isEmpty()
