"""Reports over stored tables read those alone and say the same as from raw rows."""

import os

from dimforge.plans import games as G
from dimforge.plans import players as P
from tests.oracle import spark_rows

RAW = ("game_details.parquet", "games.parquet", "player_seasons.parquet")


def test_reports_read_stored_tables_alone(spark, sf0001, scratch):
    at = {name: os.path.join(scratch, name) for name in ("facts", "players", "snapshots", "versions")}
    G.game_fact_load(spark, sf0001, at["facts"])
    P.players_cumulative_backfill(spark, sf0001, at["players"])
    P.players_snapshots(spark, sf0001, at["snapshots"])
    P.players_scd_backfill(spark, sf0001, at["versions"])
    reports = {
        "facts": [G.not_with_team_rate, G.game_flag_rates, G.player_season_box_averages, G.game_fact_rollup, G.fact_key_violations],
        "players": [P.player_improvement, P.players_history_flat],
        "snapshots": [P.player_change_streaks, P.scoring_class_transitions],
        "versions": [P.players_scd_as_of],
    }
    found = [(job, {"table": at[name]}) for name, jobs in reports.items() for job in jobs]
    found.append((P.players_scd_change_report, {"table": at["versions"], "snapshot_table": at["snapshots"]}))
    for job, tables in found:
        stored = job(spark, sf0001, **tables)
        plan = stored._jdf.queryExecution().toString()
        assert not any(raw in plan for raw in RAW), job.__name__
        assert spark_rows(stored) == spark_rows(job(spark, sf0001)), job.__name__
