"""First touch, returning users and ways through the sites, against SQL and on small rows."""

import pytest

from dimforge.plans import journeys
from tests.oracle import assert_same, sql_text
from tests.test_visits import event_log

JOBS = [journeys.user_first_touch, journeys.acquisition_retention, journeys.page_flows]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql_text(job.__name__), data_dir)


def test_moves_run_on_across_slots_and_midnight_and_count_copies(spark, scratch):
    rows = [
        ("/a", None, 1, 1, "x", "2023-01-01 23:59:00"),
        ("/a", None, 1, 1, "x", "2023-01-01 23:59:00"),
        ("/b", None, 1, 1, "x", "2023-01-01 23:59:30"),
        ("/c", None, 1, 1, "x", "2023-01-02 00:29:30"),  # exactly 30 minutes later
        ("/a", None, 1, 1, "x", "2023-01-02 01:00:00"),
        (None, None, 1, 1, "x", "2023-01-02 01:01:00"),
        ("/a", None, 2, 1, "x", "2023-01-02 01:00:00"),
    ]
    event_log(spark, rows).write.parquet(f"{scratch}/web_events.parquet")
    got = {(r.from_url, r.to_url): r.moves for r in journeys.page_flows(spark, scratch).collect()}
    assert got == {
        (None, "/a"): 3, ("/a", "/a"): 1, ("/a", "/b"): 1, ("/b", "/c"): 1, ("/c", None): 1, ("/a", None): 2,
    }


@pytest.mark.parametrize("job", JOBS[:2], ids=lambda job: job.__name__)
def test_later_hits_are_left_out_before_first_ones_are_picked(spark, scratch, capsys, job):
    event_log(spark, []).write.parquet(f"{scratch}/web_events.parquet")
    job(spark, scratch).explain()
    picked = capsys.readouterr().out.split("partial_min_by(")[1]
    assert "BroadcastHashJoin" in picked.split("Scan parquet")[0]


def test_active_days_are_neither_listed_nor_sorted(spark, scratch, capsys):
    event_log(spark, []).write.parquet(f"{scratch}/web_events.parquet")
    journeys.acquisition_retention(spark, scratch).explain()
    assert "collect_list" not in capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_an_empty_log_gives_no_rows(spark, scratch, job):
    event_log(spark, []).write.parquet(f"{scratch}/web_events.parquet")
    assert job(spark, scratch).isEmpty()
