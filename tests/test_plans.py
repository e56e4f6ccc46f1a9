"""Plan checks: bitmap operators run without a shuffle, and the jobs keep all
work in JVM expressions (no Python evaluation nodes)."""

import datetime as dt

import pytest
from pyspark.sql.types import ArrayType

from dimforge.operators.bitmaps import activity_bitmap, activity_flags, month_bounded_bitmap
from dimforge.plans import activity, games, players, site_hits
from dimforge.sources.schemas import DATE, STRING, table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bitmaps_do_not_shuffle(spark):
    snap = spark.createDataFrame(
        [("1", [dt.date(2023, 1, 20), dt.date(2023, 1, 3)]), ("2", [])],
        table(("user_id", STRING), ("dates_active", ArrayType(DATE))),
    )
    for df in (
        activity_flags(activity_bitmap(snap, dt.date(2023, 1, 20))),
        month_bounded_bitmap(snap, dt.date(2023, 1, 20), dt.date(2023, 1, 1)),
    ):
        assert "Exchange" not in physical_plan(df)


@pytest.mark.parametrize(
    "job",
    [
        activity.user_activity_bitmap,
        activity.active_user_counts_by_day,
        activity.users_cumulated_latest,
        site_hits.site_hits_daily_totals,
        games.game_flag_rates,
        players.players_scd_as_of,
        players.scoring_class_transitions,
    ],
)
def test_no_python_evaluation(spark, sf0001, job):
    plan = physical_plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_event_scan_reads_two_columns_with_pushed_day_range(spark, sf0001):
    pairs = activity.active_pairs(activity.events(spark, sf0001), dt.date(2023, 2, 4), dt.date(2023, 2, 4))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = pairs._jdf.queryExecution().explainString(mode)
    assert "ReadSchema: struct<user_id:decimal(38,0),event_time:string>" in plan
    assert "GreaterThanOrEqual(event_time,2023-02-04)" in plan and "LessThan(event_time,2023-02-05)" in plan
