"""The build of all tables against each table's SQL, and the activity audit."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from dimforge.plans import activity as A
from dimforge.plans import site_hits as S
from dimforge.plans import warehouse as H
from dimforge.plans.stored import ARRAY_METRICS
from dimforge.sources.tables import read_stored, write_partitions
from tests.oracle import assert_same, spark_rows, sql_text

PARTS = [
    ("fct_game_details", "game_fact_load"), ("users_cumulated", "users_cumulated_backfill"),
    ("array_metrics", "array_metrics_backfill"), ("players", "players_snapshots"),
    ("players_scd", "players_scd_backfill"), ("players_scd", "players_scd_incremental"),
]


def test_a_repeated_key_replaces_nothing(spark, scratch):
    table = os.path.join(scratch, "t")
    rows = spark.createDataFrame([(1, "a"), (2, "a")], "p int, k string")
    H.replace_table(rows, table, ["p"], ["k"])
    with pytest.raises(H.RepeatedKey):
        H.replace_table(rows.union(rows.limit(1)), table, ["p"], ["k"])
    assert spark_rows(spark.read.parquet(table).select("p", "k")) == [(1, "a"), (2, "a")]


def test_audit_finds_lost_and_doubled_days(spark, sf0001, scratch):
    users, arrays = os.path.join(scratch, "users"), os.path.join(scratch, "arrays")
    log = A.events(spark, sf0001)
    A.build_users_cumulated(spark, log, users)
    S.build_array_metrics(spark, log, arrays)
    good = H.activity_tables_audit(spark, sf0001, users, arrays).collect()
    assert_same(H.activity_tables_audit(spark, sf0001), sql_text("activity_tables_audit"), sf0001)
    assert {r.result for r in good} == {"match"} and len(good) == (good[-1].date - good[0].date).days + 1

    shutil.rmtree(os.path.join(users, "date=2022-12-05"))
    doubled = read_stored(spark, arrays, ARRAY_METRICS).where("month_start = date'2023-01-01'").withColumn(
        "metrics_array", F.transform("metrics_array", lambda x, i: F.when(i == 9, 2 * x).otherwise(x))
    ).checkpoint()
    write_partitions(doubled, arrays, ["month_start", "metric_name"])
    rows = H.activity_tables_audit(spark, sf0001, users, arrays).where("result = 'different'").collect()
    assert sorted(str(r.date) for r in rows) == ["2022-12-05", "2023-01-10"]
