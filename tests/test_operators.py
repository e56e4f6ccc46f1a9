"""Operators on small hand-built rows, including odd ones (NULLs, repeats,
boundary ages).  Expected values are worked out by hand."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from dimforge.functions.text import clock_to_minutes, token_flags
from dimforge.operators.bitmaps import activity_bitmap, activity_flags, month_bounded_bitmap
from dimforge.operators.cumulative import (
    DimensionSpec,
    cumulative_dim_backfill,
    cumulative_dim_step,
    dimension_snapshots,
    first_last_ratio,
)
from dimforge.operators.datelists import datelist_snapshots, datelist_step
from dimforge.operators.events import counted_events, first_and_next_day
from dimforge.operators.facts import dedup_keep_first, near_smallest, primary_key_violations
from dimforge.operators.metric_arrays import metric_array_backfill, metric_array_step, sum_metric_arrays, upsert
from dimforge.operators.scd import scd2_backfill, scd2_incremental
from dimforge.operators.tables import conform_schema
from dimforge.sources.schemas import DATE, INT, STRING, table

D = dt.date


def snapshot_df(spark, rows):
    schema = table(("user_id", STRING), ("dates_active", ArrayType(DATE)))
    return spark.createDataFrame(rows, schema)


def test_bitmap_conventions(spark):
    day = D(2023, 1, 20)

    def ago(*ks):
        return [day - dt.timedelta(days=k) for k in ks]

    rows = [
        ("a", ago(0, 1, 7)), ("b", ago(0)), ("c", ago(1)), ("d", ago(7)), ("e", ago(8, 18)),
        ("f", ago(31, 32, 64)),
    ]
    snap = snapshot_df(spark, rows)
    got = {
        r.user_id: r
        for r in activity_flags(activity_bitmap(snap, day)).collect()
    }
    assert got["a"].active_bits == 3238002688 and got["a"].bit_string == "11000001" + "0" * 24
    assert (got["a"].dim_active_daily, got["a"].dim_active_weekly, got["a"].dim_active_monthly) == (True, True, True)
    assert got["b"].active_bits == 2147483648
    assert got["c"].active_bits == 1073741824 and not got["c"].dim_active_daily and got["c"].dim_active_weekly
    assert got["d"].active_bits == 16777216 and not got["d"].dim_active_weekly and got["d"].dim_active_monthly
    assert got["e"].active_bits == 8396800 and (got["e"].active_days, got["e"].active_age_sum) == (2, 26)
    # ages 32 and 64 fall outside the 32 bits and must not wrap around
    assert got["f"].active_bits == 1 and got["f"].active_days == 1 and got["f"].active_age_sum == 31

    ref = {r.user_id: r for r in month_bounded_bitmap(snap, day, D(2022, 12, 1)).collect()}
    assert int(ref["a"].total_active_bit, 2) == 2181038080 and ref["a"].total_days_active == 8
    assert int(ref["b"].total_active_bit, 2) == 0 and not ref["b"].dim_active_monthly
    assert int(ref["c"].total_active_bit, 2) == 2147483648 and ref["c"].dim_active_daily
    assert int(ref["d"].total_active_bit, 2) == 33554432 and ref["d"].dim_active_weekly
    assert int(ref["e"].total_active_bit, 2) == 16793600 and ref["e"].total_days_active == 26


def test_minutes_text(spark):
    texts = ["30:30", "12", "27.000000:42", "14:18:00", " 7:49 ", "", None, "ab:10", "10:x"]
    df = spark.createDataFrame([(t,) for t in texts], "min string")
    got = [r.m for r in df.select(clock_to_minutes("min").alias("m")).collect()]
    assert got[:4] == [30.5, 12.0, 27.7, 14.3]
    assert got[4] == pytest.approx(7 + 49 / 60)
    assert got[5:] == [None, None, None, None]


def test_comment_flags_are_case_sensitive(spark):
    df = spark.createDataFrame([("DNP - Rest",), ("dnp - rest",), (" NWT - x ",), (None,)], "comment string")
    got = df.select(*[c.alias(n) for n, c in token_flags("comment").items()]).collect()
    assert [tuple(r) for r in got] == [
        (True, False, False), (False, False, False), (False, False, True), (False, False, False)
    ]


def test_counted_events_reject_misshapen_times(spark):
    # invented event rows for the test
    rows = [
        (Decimal(1), "2023-01-02 10:00:00"), (Decimal(1), "2023-01-02 10:00:00.123456"),
        (Decimal(1), "2023-01-02T10:00:00"), (Decimal(1), "2023-01-02 10:00:00.1234567"),
        (Decimal(1), "2023-02-30 10:00:00"), (None, "2023-01-02 10:00:00"), (Decimal(2), None),
    ]
    df = spark.createDataFrame(rows, "user_id decimal(38,0), event_time string")
    assert counted_events(df).count() == 2


def test_datelist_fold_equals_backfill(spark):
    pairs = spark.createDataFrame(
        [("1", D(2023, 1, 1)), ("1", D(2023, 1, 2)), ("1", D(2023, 1, 4)), ("2", D(2023, 1, 3))],
        "user_id string, date_active date",
    )
    back = datelist_snapshots(pairs, D(2023, 1, 1), D(2023, 1, 4))
    got = {(r.user_id, r.date): r.dates_active for r in back.collect()}
    assert got[("1", D(2023, 1, 3))] == [D(2023, 1, 2), D(2023, 1, 1)]
    assert got[("1", D(2023, 1, 4))] == [D(2023, 1, 4), D(2023, 1, 2), D(2023, 1, 1)]
    assert ("2", D(2023, 1, 2)) not in got and got[("2", D(2023, 1, 4))] == [D(2023, 1, 3)]
    state = spark.createDataFrame([], "user_id string, dates_active array<date>")
    folded = {}
    for i in range(1, 5):
        day = D(2023, 1, i)
        state = datelist_step(state, pairs.where(F.col("date_active") == day), day).cache()
        folded.update({(r.user_id, r.date): r.dates_active for r in state.collect()})
    assert folded == got
    again = datelist_step(state, pairs.where(F.col("date_active") == D(2023, 1, 4)), D(2023, 1, 4))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, state.collect()))


def test_metric_arrays_step_and_backfill(spark):
    counts = spark.createDataFrame(
        [(1, D(2023, 1, 1), 1), (1, D(2023, 1, 2), 2), (1, D(2023, 1, 4), 1), (2, D(2023, 1, 3), 1)],
        "user_id int, date date, num_site_hits long",
    )
    back = {r.user_id: r.metrics_array for r in metric_array_backfill(counts, D(2023, 1, 4), "site_hits").collect()}
    assert back == {1: [1, 2, 0, 1], 2: [0, 0, 1, 0]}
    rows = spark.createDataFrame([], "user_id int, month_start date, metric_name string, metrics_array array<int>")
    for i in range(1, 5):
        day = D(2023, 1, i)
        rows = metric_array_step(rows, counts.where(F.col("date") == day), day, "site_hits").cache()
    assert {r.user_id: r.metrics_array for r in rows.collect()} == back
    rerun = metric_array_step(rows, counts.where(F.col("date") == D(2023, 1, 4)), D(2023, 1, 4), "site_hits")
    assert {r.user_id: r.metrics_array for r in rerun.collect()} == back
    sums = sum_metric_arrays(metric_array_backfill(counts, D(2023, 1, 4), "site_hits"), ["metric_name"], 3)
    assert sums.first().summed_array == [1, 2, 1]


def test_metric_arrays_month_boundary(spark):
    counts = spark.createDataFrame(
        [(1, D(2023, 1, 30), 3), (1, D(2023, 2, 2), 1), (2, D(2023, 2, 1), 5)],
        "user_id int, date date, num_site_hits long",
    )
    got = {(r.user_id, r.month_start): r.metrics_array for r in metric_array_backfill(counts, D(2023, 2, 2), "m").collect()}
    assert len(got[(1, D(2023, 1, 1))]) == 31 and got[(1, D(2023, 1, 1))][29] == 3
    assert got[(1, D(2023, 2, 1))] == [0, 1] and got[(2, D(2023, 2, 1))] == [5, 0]


def test_upsert_may_set_null(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, w int")
    updates = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    got = sorted(map(tuple, upsert(target, updates, ["k"], ["v"]).collect()), key=lambda r: r[0])
    assert got == [(1, "a", 10), (2, None, 20), (3, "c", None)]


def test_dedup_keep_first_is_deterministic(spark):
    rows = [(1, "x", 3), (1, "x", 1), (1, "y", 1), (None, "z", 2), (None, "a", 2)]
    df = spark.createDataFrame(rows, "k int, t string, o int")
    for parts in (1, 3):
        got = sorted(map(tuple, dedup_keep_first(df.repartition(parts), ["k"], ["o"]).collect()), key=repr)
        assert got == sorted([(1, "x", 1), (None, "a", 2)], key=repr)


def test_rows_far_from_first_are_left_out_before_they_are_sorted(spark):
    df = spark.range(20_000).selectExpr("nullif(id % 50, 0) AS k", "if(id % 50 = 1, NULL, id div 50) AS o", "id AS v")
    near = [r.v for r in near_smallest(df, ["k"], "o").collect()]
    assert set(range(50)) <= set(near)
    assert len(near) < 50 + 400 + 100  # key 1 has no other value than NULL, so all its 400 rows stay
    assert sorted(r.v for r in dedup_keep_first(df, ["k"], ["o"]).collect()) == list(range(50))


@pytest.mark.parametrize("within", [1, 7, 28, 62])
def test_first_and_next_day_match_sorted_days(spark, within):
    draw = random.Random(within)
    start = dt.date(1969, 11, 1)  # days before and after 1970
    rows = [(k, start + dt.timedelta(days=draw.randrange(150))) for k in range(300) for _ in range(1 + k % 9)]
    want = {}
    for k in range(300):
        first, *later = sorted({d for key, d in rows if key == k})
        want[k] = (first, later[0] if later and (later[0] - first).days <= within else None)
    df = spark.createDataFrame(rows, "user_id int, event_date date")
    assert {r[0]: (r[1], r[2]) for r in first_and_next_day(df, within=within).collect()} == want


def test_primary_key_violations_include_nulls(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 3)], "a int, b int")
    got = sorted(map(tuple, primary_key_violations(df, ["a", "b"]).collect()), key=repr)
    assert got == sorted([(1, 1, 2), (2, None, 1)], key=repr)


SPEC = DimensionSpec(key="p", period="season", history=("season", "pts"), attributes=("college",), tier_field="pts")


def test_cumulative_dimension_example(spark):
    recs = spark.createDataFrame(
        [("A", 1996, 20.0, "Z"), ("A", 1997, 25.0, None), ("A", 1999, 10.0, "M"),
         ("B", 1998, 0.0, None), ("B", 1999, 12.0, None)],
        "p string, season int, pts float, college string",
    )
    back = {(r.p, r.current_season): r for r in cumulative_dim_backfill(recs, SPEC, 1999).collect()}
    assert [s.season for s in back[("A", 1998)].seasons_stats] == [1996, 1997]
    assert (back[("A", 1998)].scoring_class, back[("A", 1998)].years_since_last_season) == ("star", 1)
    assert back[("A", 1996)].scoring_class == "good" and back[("A", 1999)].scoring_class == "bad"
    assert back[("A", 1999)].college == "M" and back[("A", 1997)].college == "Z"
    assert back[("B", 1999)].scoring_class == "average" and back[("B", 1999)].college is None
    state = spark.createDataFrame([], cumulative_dim_backfill(recs, SPEC, 1999).schema)
    for season in range(1996, 2000):
        state = cumulative_dim_step(state, recs, SPEC, season).cache()
        for r in state.collect():
            assert r == back[(r.p, season)]
    ratio = {r.p: tuple(r)[1:] for r in first_last_ratio(state, "p", "seasons_stats", "pts").collect()}
    assert ratio == {"A": (20.0, 10.0, 0.5), "B": (0.0, 12.0, 12.0)}
    snaps = {(r.p, r.current_season): r for r in dimension_snapshots(recs, SPEC, 1996, 1999).collect()}
    assert snaps[("A", 1999)].college == "Z" and snaps[("A", 1998)].is_active is False


def test_scd2_example_and_null_changes(spark):
    seasons = {
        "U": ["good", "good", "good", "good"], "C": [None, "good", "good", "star"],
        "R": ["bad", "good", "bad", "bad"], "N": [None, None, None, "bad"], "M": [None, None, "good", None],
    }
    rows = [(p, 2019 + i, c, True) for p, cs in seasons.items() for i, c in enumerate(cs) if c]
    rows += [("Q", 2019, "good", True), ("Q", 2020, None, True), ("Q", 2021, "good", True)]
    snaps = spark.createDataFrame(rows, "p string, current_season int, scoring_class string, is_active boolean")
    snaps = snaps.withColumnRenamed("p", "player_name")
    tracked = ["scoring_class", "is_active"]
    back = scd2_backfill(snaps, "player_name", "current_season", tracked, 2021)
    inc = scd2_incremental(back, snaps, "player_name", tracked, 2021, 2022)
    full = scd2_backfill(snaps, "player_name", "current_season", tracked, 2022)

    def as_set(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert as_set(inc) == as_set(full)
    got = {(r.player_name, r.start_season): (r.scoring_class, r.end_season) for r in inc.collect()}
    assert got[("C", 2022)] == ("star", 2022) and got[("R", 2021)] == ("bad", 2022)
    assert got[("N", 2022)] == ("bad", 2022) and got[("M", 2021)] == ("good", 2021)
    assert [k for k in got if k[0] == "Q"] == [("Q", 2019), ("Q", 2020), ("Q", 2021)]


def test_conform_schema_rejects_unknown_labels(spark):
    target = table(("scoring_class", STRING), ("n", INT))
    ok = spark.createDataFrame([("bad", 1), (None, 2)], "scoring_class string, n long")
    assert conform_schema(ok, target, {"scoring_class": ["bad", "good"]}).count() == 2
    wrong = spark.createDataFrame([("great", 1)], "scoring_class string, n long")
    with pytest.raises(Exception):
        conform_schema(wrong, target, {"scoring_class": ["bad", "good"]}).collect()
