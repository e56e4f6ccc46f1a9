"""Late player records against tables built afresh from all records."""

import os

import pytest
from pyspark.sql import functions as F

from dimforge.operators.scd import scd2_backfill
from dimforge.plans import late_seasons as L
from dimforge.plans import players as P
from dimforge.plans.stored import PLAYER_SNAPSHOTS, PLAYERS, PLAYERS_SCD
from dimforge.sources.tables import read_stored, write_partitions
from tests.oracle import assert_same, spark_rows, sql_text


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(L.late_season_load(spark, data_dir), sql_text("late_season_load"), data_dir)


def files(folder):
    return {(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_late_records_give_what_a_fresh_build_gives(spark, sf0001, scratch):
    records = P.player_records(spark, sf0001).checkpoint()
    few = records.select("player_name").distinct().orderBy("player_name").limit(9)
    late = records.where(F.col("season").between(2006, 2009)).join(few, "player_name", "left_semi").checkpoint()
    snapshots, versions = os.path.join(scratch, "snapshots"), os.path.join(scratch, "scd")

    def build(recs):
        return P.dimension_snapshots(recs, P.PLAYER_SPEC, P.FIRST_SEASON, P.LAST_SEASON)

    def history(snaps, season):
        return scd2_backfill(snaps.select("player_name", "current_season", *P.TRACKED), "player_name", "current_season", P.TRACKED, season)

    on_time = build(records.join(late.select("player_name", "season"), ["player_name", "season"], "left_anti"))
    write_partitions(on_time, snapshots, ["current_season"])
    for season in (P.SCD_AS_OF, P.SCD_NEXT):
        write_partitions(history(on_time, season), versions, ["current_season"])
    L.load_late_records(spark, late, snapshots, versions)
    whole = build(records)
    assert spark_rows(read_stored(spark, snapshots, PLAYER_SNAPSHOTS)) == spark_rows(whole.select(*PLAYER_SNAPSHOTS.fieldNames()))
    want = history(whole, P.SCD_AS_OF).unionByName(history(whole, P.SCD_NEXT))
    assert spark_rows(read_stored(spark, versions, PLAYERS_SCD)) == spark_rows(want)

    before = files(snapshots) | files(versions)
    L.load_late_records(spark, late, snapshots, versions)
    assert files(snapshots) | files(versions) == before


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_late_records_correct_the_cumulative_dimension(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    table = os.path.join(scratch, "players")
    report = L.players_late_attributes(spark, data_dir, table).collect()
    recs = P.player_records(spark, data_dir).checkpoint()
    whole = P.cumulative_dim_backfill(recs, P.PLAYER_SPEC, P.season_bounds(recs)[1])
    assert spark_rows(read_stored(spark, table, PLAYERS)) == spark_rows(whole.select(*PLAYERS.fieldNames()))

    late = recs.where(F.col("season") == L.LATE_SEASON)
    players = {r.player_name for r in late.collect()}
    touched = {(r.player_name, r.current_season) for r in report if r.change != "kept"}
    assert touched == {(r.player_name, r.current_season) for r in report if r.player_name in players and r.current_season >= L.LATE_SEASON}
    assert all(r.seasons_after - r.seasons_before == (r.change != "kept") for r in report if r.change != "added")

    before = files(table)
    L.correct_players(spark, recs, late, table)
    assert files(table) == before


def test_a_late_record_gives_attributes_only_until_the_next_known_value(spark, scratch):
    table = os.path.join(scratch, "players")
    fields = "player_name string, season int, gp int, pts float, reb float, ast float, " + ", ".join(
        f"{a} string" for a in P.PLAYER_SPEC.attributes
    )

    def record(season, college):
        return ("A", season, 1, 1.0, 1.0, 1.0, None, college, None, None, None, None)

    on_time = spark.createDataFrame([record(2000, "X"), record(2002, None), record(2003, "Z")], fields)
    late = spark.createDataFrame([record(2001, "Y")], fields)
    P.build_players(spark, on_time, table)
    L.correct_players(spark, on_time.unionByName(late), late, table)
    got = {r.current_season: r.college for r in read_stored(spark, table, PLAYERS).collect()}
    assert got == {2000: "X", 2001: "Y", 2002: "Y", 2003: "Z"}
    L.correct_players(spark, on_time, late.limit(0), table)
