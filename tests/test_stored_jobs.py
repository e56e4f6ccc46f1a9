"""Stored-table behaviour: resume after a stop, reruns, untouched partitions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dimforge.plans import activity as A
from dimforge.plans import games as G
from dimforge.plans import players as P
from dimforge.plans import refresh as R
from dimforge.plans import site_hits as S
from dimforge.plans.stored import ARRAY_METRICS, PLAYERS, USERS_CUMULATED
from dimforge.sources.tables import read_stored
from tests.oracle import assert_same, spark_rows, sql_text
from tests.test_visits import event_log


def test_users_cumulated_resumes_after_stop(spark, sf001, scratch):
    ev = A.events(spark, sf001)
    table = os.path.join(scratch, "users_cumulated")
    A.build_users_cumulated(spark, ev, table, through=dt.date(2022, 12, 20))
    A.build_users_cumulated(spark, ev, table, days_per_job=20)
    assert_same(read_stored(spark, table, USERS_CUMULATED), sql_text("users_cumulated_backfill"), sf001)


def test_users_cumulated_step_rerun_changes_nothing(spark, sf001, scratch):
    table = os.path.join(scratch, "users_cumulated")
    first = spark_rows(A.users_cumulated_step(spark, sf001, table))
    _, last = A.active_day_bounds(A.events(spark, sf001))
    A.step_users_cumulated(spark, A.events(spark, sf001), table, last)
    again = read_stored(spark, table, USERS_CUMULATED).where(F.col("date") == last)
    assert spark_rows(again) == first


def test_restate_leaves_earlier_partitions(spark, sf001, scratch):
    table = os.path.join(scratch, "users_cumulated")
    ev = A.events(spark, sf001)
    A.build_users_cumulated(spark, ev, table)
    before = spark_rows(read_stored(spark, table, USERS_CUMULATED).where(F.col("date") < A.RESTATE_FROM))
    A.restate_users_cumulated(spark, ev, table, A.RESTATE_FROM)
    after = read_stored(spark, table, USERS_CUMULATED)
    assert spark_rows(after.where(F.col("date") < A.RESTATE_FROM)) == before
    assert_same(after, sql_text("users_cumulated_backfill"), sf001)


@pytest.mark.parametrize("loop", [S.loop_array_metrics, A.loop_users_cumulated], ids=lambda loop: loop.__name__)
def test_daily_loops_read_the_log_once_not_once_a_day(spark, scratch, loop):
    rows = [("/", None, user, 1, "x", f"2023-01-{day:02d} 10:00:00") for user in range(3) for day in range(1, 9)]
    event_log(spark, rows).write.parquet(f"{scratch}/log")
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    noted = F.udf(counted, "string").asNondeterministic()
    log = spark.read.parquet(f"{scratch}/log").withColumn("event_time", noted("event_time"))
    loop(spark, log, f"{scratch}/table")
    assert read.value <= 3 * len(rows)  # the bounds of the log and the steps, not each of eight days


def test_array_metrics_rerun_replaces_same_partitions(spark, sf001, scratch):
    table = os.path.join(scratch, "array_metrics")
    S.array_metrics_backfill(spark, sf001, table)
    S.array_metrics_backfill(spark, sf001, table)
    assert_same(read_stored(spark, table, ARRAY_METRICS), sql_text("array_metrics_backfill"), sf001)


def test_players_build_resumes(spark, sf001, scratch):
    table = os.path.join(scratch, "players")
    recs = P.player_records(spark, sf001)
    P.build_players(spark, recs.where(F.col("season") <= 2005), table)
    P.build_players(spark, recs, table, seasons_per_job=5)
    assert_same(read_stored(spark, table, PLAYERS), sql_text("players_cumulative_backfill"), sf001)


def test_fact_load_refuses_repeated_key(spark, scratch):
    # invented box scores: one player twice for one team on one date, in two games
    games = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), 2019, 10, 20), (2, dt.date(2020, 1, 1), 2019, 10, 30)],
        "game_id long, game_date_est date, season int, home_team_id long, visitor_team_id long",
    )
    details = spark.createDataFrame(
        [(1, 10, 7, "P", None, None, "10:00"), (2, 10, 7, "P", None, None, "11:00")],
        "game_id long, team_id long, player_id long, player_name string, start_position string, "
        "comment string, min string",
    )
    for src, _ in G.MEASURES:
        details = details.withColumn(src, F.lit(None).cast("int"))
    table = os.path.join(scratch, "fct")
    with pytest.raises(G.FactKeyViolation):
        G.store_fact(G.fact_rows(details, games), table)
    assert not os.path.exists(table)


def test_daily_refresh_rerun(spark, sf001, scratch):
    root = os.path.join(scratch, "activity")
    first = spark_rows(R.daily_activity_refresh(spark, sf001, root))
    again = spark_rows(R.daily_activity_refresh(spark, sf001, root))
    assert first == again
    assert_same(R.daily_activity_refresh(spark, sf001, root), sql_text("daily_activity_refresh"), sf001)
