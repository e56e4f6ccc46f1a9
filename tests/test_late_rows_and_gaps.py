"""Late rows, gaps and stored state, on small event logs made up for the tests."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dimforge.plans import activity as A
from dimforge.plans import games as G
from dimforge.plans import players as P
from dimforge.plans import site_hits as S
from dimforge.plans.stored import PLAYERS, USERS_CUMULATED
from dimforge.sources.readers import read_stream
from dimforge.sources.schemas import SOURCE_SCHEMAS
from dimforge.sources.tables import MissingPeriod, read_stored
from dimforge.streaming import activity_streams as AS
from dimforge.streaming import fact_stream as FS


def log(spark, hits):
    """Event rows from (user, time) pairs."""
    rows = [("/", None, u, None, "h", t) for u, t in hits]
    return spark.createDataFrame(rows, "url string, referrer string, user_id long, device_id long, host string, event_time string").withColumn(
        "user_id", F.col("user_id").cast(SOURCE_SCHEMAS["web_events"]["user_id"].dataType)
    )


def deliver(spark, folder, batches):
    """A table stored as a folder, one part file for each batch, oldest first."""
    path = os.path.join(folder, "web_events.parquet")
    os.makedirs(path)
    for i, hits in enumerate(batches):
        part = os.path.join(path, f"part-{i:03d}.parquet")
        pq.write_table(log(spark, hits).toArrow(), part)
        os.utime(part, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_streams_keep_rows_almost_three_days_late(spark, scratch):
    batches = [[(1, "2023-01-13 11:00:00")], [(1, "2023-01-13 11:30:00")], [(1, "2023-01-13 11:45:00")]]
    batches += [[(2, "2023-01-10 12:45:00")], [(1, "2023-01-13 11:50:00")]]
    folder = deliver(spark, scratch, batches)
    stream = read_stream(spark, folder, "web_events", max_files_per_trigger=1)
    got = AS.site_hits_stream(spark, folder, stream_source=stream).collect()
    assert sorted((int(r.user_id), r.date.day, r.num_site_hits) for r in got) == [(1, 13, 4), (2, 10, 1)]


def test_date_list_stream_survives_logged_out_batches(spark, scratch):
    folder = deliver(spark, scratch, [[(1, "2023-01-13 11:00:00")], [(None, "2023-01-13 12:00:00")], [(1, "2023-01-14 01:00:00")]])
    stream = read_stream(spark, folder, "web_events", max_files_per_trigger=1)
    got = AS.users_cumulated_stream(spark, folder, stream_source=stream).collect()
    assert [(r.user_id, len(r.dates_active)) for r in got] == [("1", 2)]


def test_fact_stream_refuses_two_games_under_one_key(spark, scratch):
    columns = SOURCE_SCHEMAS["game_details"].fieldNames()
    rows = [{c: None for c in columns} | {"game_id": g, "team_id": 10, "player_id": 7, "player_name": "P"} for g in (1, 2)]
    path = os.path.join(scratch, "game_details.parquet")
    spark.createDataFrame([tuple(r.values()) for r in rows], SOURCE_SCHEMAS["game_details"]).coalesce(1).write.parquet(path)
    games = [(g, dt.date(2020, 1, 1), "Final", 10, 20, 2019, None, None, None) for g in (1, 2)]
    names = "game_id long, game_date_est date, game_status_text string, home_team_id long, visitor_team_id long, season int, pts_home int, pts_away int, home_team_wins int"
    spark.createDataFrame(games, names).coalesce(1).write.parquet(os.path.join(scratch, "games.parquet"))
    with pytest.raises(Exception, match="fact key repeats"):
        FS.game_details_stream_dedup(spark, scratch)


HITS = [(1, "2023-01-03 10:00:00"), (2, "2023-01-04 10:00:00"), (3, "2023-01-05 10:00:00"), (1, "2023-01-06 10:00:00")]


def snapshots(spark, table):
    return sorted((str(r.date), r.user_id, len(r.dates_active)) for r in read_stored(spark, table, USERS_CUMULATED).collect())


def test_build_fills_gaps_of_an_interrupted_one(spark, scratch):
    events, whole, table = log(spark, HITS), os.path.join(scratch, "whole"), os.path.join(scratch, "gap")
    A.build_users_cumulated(spark, events, whole)
    read_stored(spark, whole, USERS_CUMULATED).where("date = date'2023-01-05'").write.partitionBy("date").parquet(table)
    A.build_users_cumulated(spark, events, table)
    assert snapshots(spark, table) == snapshots(spark, whole)
    assert len(snapshots(spark, whole)) == 1 + 2 + 3 + 3


def test_step_needs_the_day_before_and_reads_it(spark, scratch):
    events, table = log(spark, HITS), os.path.join(scratch, "users")
    A.build_users_cumulated(spark, events, table, through=dt.date(2023, 1, 4))
    with pytest.raises(MissingPeriod):
        A.step_users_cumulated(spark, events, table, dt.date(2023, 1, 6))
    events.write.parquet(os.path.join(scratch, "web_events.parquet"))
    # A user only the stored snapshot knows stays, and stored files are untouched.
    extra = spark.createDataFrame([("9", [dt.date(2023, 1, 2)], dt.date(2023, 1, 5))], USERS_CUMULATED)
    extra.write.mode("append").partitionBy("date").parquet(table)
    before = {f: os.stat(f).st_mtime_ns for d in os.listdir(table) if "=" in d for f in [os.path.join(table, d, x) for x in os.listdir(os.path.join(table, d))]}
    got = A.users_cumulated_step(spark, scratch, table).collect()
    assert sorted(r.user_id for r in got) == ["1", "9"]
    assert all(os.stat(f).st_mtime_ns == t for f, t in before.items())


def test_players_build_fills_missing_seasons(spark, sf0001, scratch):
    records = P.player_records(spark, sf0001)
    whole, table = os.path.join(scratch, "whole"), os.path.join(scratch, "gap")
    P.build_players(spark, records, whole)
    read_stored(spark, whole, PLAYERS).where("current_season = 2005").write.partitionBy("current_season").parquet(table)
    P.build_players(spark, records, table)
    assert read_stored(spark, table, PLAYERS).exceptAll(read_stored(spark, whole, PLAYERS)).isEmpty()
    assert read_stored(spark, table, PLAYERS).count() == read_stored(spark, whole, PLAYERS).count()


def test_log_without_countable_events_gives_empty_tables(spark, scratch):
    log(spark, [(None, "2023-01-13 12:00:00"), (1, "soon"), (1, "2023-01-13 12:00:00\n")]).write.parquet(os.path.join(scratch, "web_events.parquet"))
    for job in (A.users_cumulated_backfill, A.users_cumulated_step, S.array_metrics_backfill, S.array_metrics_step):
        assert job(spark, scratch).isEmpty()


def test_reports_read_a_stored_table_alone(spark, sf0001, scratch):
    users, arrays = os.path.join(scratch, "users"), os.path.join(scratch, "arrays")
    A.build_users_cumulated(spark, A.events(spark, sf0001), users)
    S.array_metrics_backfill(spark, sf0001, arrays)
    for job, table in ((A.user_activity_bitmap, users), (A.activity_calendar_report, users), (S.site_hits_daily_totals, arrays)):
        stored, fresh = job(spark, sf0001, table), job(spark, sf0001)
        assert "web_events" not in stored._jdf.queryExecution().toString()
        assert stored.exceptAll(fresh).isEmpty() and fresh.exceptAll(stored).isEmpty()


def test_retention_over_two_weeks(spark, scratch):
    days = {1: [1, 9], 2: [3], 3: [14], 4: [7, 8, 15]}
    hits = [(u, f"2023-01-{d:02d} 10:00:00") for u, ds in days.items() for d in ds]
    log(spark, hits).write.parquet(os.path.join(scratch, "web_events.parquet"))
    got = {r.next_week_end.day: (r.week_users, r.retained_users) for r in A.active_user_retention(spark, scratch).collect()}
    assert got == {14: (3, 2), 15: (2, 1)}


def test_versions_match_their_snapshots(spark, sf0001):
    got = P.players_scd_history_check(spark, sf0001)
    assert got.where("result != 'match'").isEmpty() and not got.isEmpty()


def test_flag_rates_scan_each_table_once(spark, sf0001):
    plan = G.game_flag_rates(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 2
