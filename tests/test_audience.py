"""Distinct users and devices over ranges of days, the history of date lists and
trailing hits: against SQL, and day by day from stored tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dimforge.operators.events import counted_events
from dimforge.plans import activity as A
from dimforge.plans import audience as U
from dimforge.plans import list_history as L
from dimforge.plans import site_hits as S
from tests.oracle import assert_same, spark_rows, sql_text
from tests.test_late_rows_and_gaps import log

CASES = [
    ("unique_users_any_range", U.unique_users_any_range),
    ("users_cumulated_intervals", L.users_cumulated_intervals),
    ("site_hits_trailing", S.site_hits_trailing),
]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, name, job):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql_text(name), data_dir)


def test_days_stored_one_by_one_answer_any_range(spark, sf0001, scratch):
    events = A.events(spark, sf0001)
    days = [dt.date(2023, 1, d) for d in (3, 4, 5)]
    for day in [*days, days[1]]:  # one day comes twice
        U.store_daily_users(spark, events, scratch, day, day)
    numbers = spark.read.parquet(os.path.join(scratch, "user_numbers"))
    assert numbers.count() == numbers.select("user_id").distinct().count() == numbers.select("number").distinct().count()
    seen = counted_events(events, first_day=days[0], last_day=days[2]).select("user_id", "host", "event_date").distinct()
    for start, end in ((0, 0), (0, 2), (1, 2)):
        inside = seen.where(F.col("event_date").between(F.lit(days[start]), F.lit(days[end])))
        assert U.users_between(spark, scratch, days[start], days[end]) == inside.select("user_id").distinct().count()
        host = inside.first().host
        assert U.users_between(spark, scratch, days[start], days[end], host) == inside.where(F.col("host") == host).select("user_id").distinct().count()
    got = U.unique_users_any_range(spark, "no such folder", scratch)
    assert "no such folder" not in got._jdf.queryExecution().toString() and got.where("host is null").count() == 6


def test_numbers_fill_their_bitmaps(spark, scratch):
    users = spark.range(100_000).select(F.col("id").cast("decimal(38,0)").alias("user_id"), F.lit("h").alias("host"))
    for day in ("2023-01-01", "2023-01-02"):
        U.store_daily_users(spark, users.withColumn("event_time", F.lit(f"{day} 10:00:00")), scratch)
    bitmaps = U.daily_users(spark, scratch)
    assert bitmaps.select("bucket").distinct().count() <= 100_000 // 32_768 + 1 + 8
    assert U.users_between(spark, scratch, dt.date(2023, 1, 1), dt.date(2023, 1, 2)) == 100_000


def test_visitor_estimates_stay_close(spark, sf001):
    got = U.approx_visitors_trailing(spark, sf001)
    visits = counted_events(A.events(spark, sf001), key="device_id").select("host", "event_date", "device_id").distinct()
    last = visits.agg(F.max("event_date")).first()[0]
    rows = got.withColumnRenamed("date", "d").join(visits.hint("broadcast"), "host").where(F.datediff("d", "event_date").between(0, 31))
    exact = {
        (r.host, r.d): r[2:]
        for r in rows.groupBy("host", "d").agg(
            *[F.count_distinct(F.when(F.datediff("d", "event_date") < n, F.col("device_id"))) for n in U.VISITOR_WINDOWS.values()]
        ).collect()
    }
    hosts, first = visits.select("host").distinct().count(), visits.agg(F.min("event_date")).first()[0]
    estimates = got.collect()
    assert len(estimates) == hosts * ((last - first).days + 1)
    for r in estimates:
        for estimate, true in zip(r[2:], exact.get((r.host, r.date), (0, 0, 0))):
            assert abs(estimate - true) <= 0.05 * true


def test_list_history_gives_back_every_snapshot(spark, sf0001, scratch):
    events, table = A.events(spark, sf0001), os.path.join(scratch, "changes")
    L.build_list_changes(events, table, dt.date(2022, 12, 30))
    before = {f: os.path.getmtime(os.path.join(table, f)) for f in os.listdir(table) if "=" in f}
    for n in range(1, 5):
        L.step_list_changes(spark, events, table, dt.date(2022, 12, 30) + n * A.ONE_DAY)
    assert all(os.path.getmtime(os.path.join(table, f)) == t for f, t in before.items())
    whole = A.users_cumulated_backfill(spark, sf0001)
    for day in (dt.date(2022, 11, 20), dt.date(2022, 12, 31), dt.date(2023, 1, 3)):
        assert spark_rows(L.lists_on(spark, table, day)) == spark_rows(whole.where(F.col("date") == F.lit(day)))


def test_trailing_hits_run_across_idle_months(spark, scratch):
    hits = [(1, "2022-11-30 10:00:00"), (1, "2022-11-30 11:00:00"), (1, "2023-02-02 10:00:00"), (2, "2023-01-31 10:00:00"), (2, "2023-02-03 10:00:00")]
    log(spark, hits).write.parquet(os.path.join(scratch, "web_events.parquet"))
    got = {(int(r.user_id), str(r.date)): (r.hits_7d, r.hits_28d) for r in S.site_hits_trailing(spark, scratch).collect()}
    assert len(got) == 66 + 4
    assert got[1, "2022-12-06"] == (2, 2) and got[1, "2022-12-07"] == (0, 2) and got[1, "2022-12-27"] == (0, 2)
    assert got[1, "2022-12-28"] == got[1, "2023-02-01"] == (0, 0) and got[1, "2023-02-03"] == (1, 1)
    assert got[2, "2023-02-03"] == (2, 2)
