"""Visits, the churn forecast and league tables, against SQL and on small rows."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from dimforge.plans import games, visits
from tests.oracle import assert_same, sql_text

EVENT = "url string, referrer string, user_id long, device_id long, host string, event_time string"


def event_log(spark, rows):
    return spark.createDataFrame(rows, EVENT).withColumn("user_id", F.col("user_id").cast("decimal(38,0)"))


@pytest.mark.parametrize("name,job", [("web_sessions", visits.web_sessions), ("standings_by_day", games.standings_by_day)])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql_text(name), data_dir)


def test_only_a_pause_over_thirty_minutes_ends_a_visit(spark, scratch):
    rows = [
        ("/b", "r", 1, 1, "x", "2023-01-01 23:40:00"),
        ("/a", None, 1, 1, "y", "2023-01-01 23:40:00"),
        ("/a", "q", 1, 1, "x", "2023-01-01 23:40:00"),
        ("/c", None, 1, 1, "x", "2023-01-02 00:10:00"),  # exactly 30 minutes, past midnight
        ("/d", None, 1, 1, "x", "2023-01-02 00:40:00.000001"),
        ("/e", None, None, 1, "x", "2023-01-02 00:41:00"),
        ("/f", None, 2, 1, "x", "2023-01-02"),
    ]
    event_log(spark, rows).write.parquet(f"{scratch}/web_events.parquet")
    first, second = visits.web_sessions(spark, scratch).orderBy("session_start").collect()
    assert (first.hits, first.hosts, first.entry_url, first.entry_referrer) == (4, 2, "/a", "q")
    assert first.session_end == dt.datetime(2023, 1, 2, 0, 10)
    assert (second.hits, second.session_start) == (1, dt.datetime(2023, 1, 2, 0, 40, 0, 1))


def test_a_visit_may_last_for_days_and_a_hit_at_midnight_joins_it(spark, scratch):
    start = dt.datetime(2023, 1, 1, 23, 30)
    times = [start + dt.timedelta(minutes=30 * n) for n in range(100)] + [dt.datetime(2023, 1, 5, 0, 30), dt.datetime(2023, 1, 5, 12)]
    rows = [(f"/{n}", None, 1, 1, f"host{n % 3}", str(t)) for n, t in enumerate(times)]
    event_log(spark, rows).write.parquet(f"{scratch}/web_events.parquet")
    found = visits.web_sessions(spark, scratch).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.hits, r.hosts, r.entry_url) for r in found] == [
        (start, times[99], 100, 3, "/0"), (times[100], times[100], 1, 1, "/100"), (times[101], times[101], 1, 1, "/101"),
    ]


def test_only_visits_near_midnight_are_shuffled_by_user_alone(spark, scratch, capsys):
    event_log(spark, []).write.parquet(f"{scratch}/web_events.parquet")
    visits.web_sessions(spark, scratch).explain()
    below = re.split(r"hashpartitioning\(user_id#\d+, \d+\)", capsys.readouterr().out)[1:]
    assert below and all("Filter" in part.split("Exchange")[0] for part in below)


def forecast(spark, events, folder):
    events.write.parquet(f"{folder}/web_events.parquet")
    return {r.user_id: r for r in visits.user_churn_forecast(spark, folder).collect()}


def test_forecast_knows_only_the_past_and_separates_regular_from_rare_users(spark, scratch):
    start = dt.date(2023, 1, 1)
    rows = []
    for user in range(300):  # even users come daily, odd ones every third week
        for day in range(70):
            if user % 2 == 0 or (day + user) % 21 == 0:
                rows.append(("/", None, user, 1, "x", f"{start + dt.timedelta(days=day)} 10:00:00"))
    log = event_log(spark, rows)
    known = forecast(spark, log, f"{scratch}/whole")
    assert all(r.churned == (int(u) % 2 == 1) for u, r in known.items())
    assert max(r.churn_probability for u, r in known.items() if int(u) % 2 == 0) < 0.1
    assert min(r.churn_probability for u, r in known.items() if int(u) % 2 == 1) > 0.8
    last = "2023-03-11"
    fewer = log.where((F.col("event_time") < "2023-03-05") | ((F.col("user_id") == 0) & (F.col("event_time") > last)))
    changed = forecast(spark, fewer, f"{scratch}/fewer")
    assert {u: r.churn_probability for u, r in changed.items()} == {u: r.churn_probability for u, r in known.items()}
    assert sum(not r.churned for r in changed.values()) == 1


def test_an_empty_log_has_no_visits_and_no_forecast(spark, scratch):
    event_log(spark, []).write.parquet(f"{scratch}/web_events.parquet")
    assert visits.web_sessions(spark, scratch).isEmpty()
    assert visits.user_churn_forecast(spark, scratch).isEmpty()
