"""Jobs that stop while they replace partitions they have read."""

import datetime as dt
import os
import shutil

import pytest

from dimforge.plans import site_hits as S
from dimforge.plans.stored import ARRAY_METRICS
from dimforge.sources import replacements
from dimforge.sources.tables import MissingPeriod, read_stored
from tests.test_late_rows_and_gaps import log


def hits(*days):
    return [(u, f"2023-{m:02d}-{d:02d} 10:00:00") for m, d in days for u in (1, 2) if u == 1 or d % 2]


def arrays(spark, table):
    rows = read_stored(spark, table, ARRAY_METRICS).collect()
    return sorted((int(r.user_id), r.month_start.month, r.metrics_array) for r in rows)


def test_a_stop_between_deleting_and_replacing_loses_nothing(spark, scratch, monkeypatch):
    events, table = log(spark, hits((1, 1), (1, 2), (1, 3), (1, 4))), os.path.join(scratch, "arrays")
    S.build_array_metrics(spark, events, table, dt.date(2023, 1, 2))

    def stop(rows, path, partition_by):
        shutil.rmtree(os.path.join(path, "month_start=2023-01-01"))
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(replacements, "write_partitions", stop)
        with pytest.raises(OSError):
            S.step_array_metrics(spark, events, table, dt.date(2023, 1, 3))
    S.step_array_metrics(spark, events, table, dt.date(2023, 1, 3))
    assert arrays(spark, table) == [(1, 1, [1, 1, 1]), (2, 1, [1, 0, 1])]
    S.loop_array_metrics(spark, events, table)
    assert arrays(spark, table) == [(1, 1, [1, 1, 1, 1]), (2, 1, [1, 0, 1, 0])]


def test_a_step_never_skips_a_day(spark, scratch):
    events, table = log(spark, hits((1, 30), (1, 31), (2, 2), (2, 3))), os.path.join(scratch, "arrays")
    with pytest.raises(MissingPeriod):
        S.step_array_metrics(spark, events, table, dt.date(2023, 1, 31), dt.date(2023, 1, 30))
    S.build_array_metrics(spark, events, table, dt.date(2023, 1, 30))
    for day in (dt.date(2023, 2, 1), dt.date(2023, 2, 2)):
        with pytest.raises(MissingPeriod):
            S.step_array_metrics(spark, events, table, day)
    S.step_array_metrics(spark, events, table, dt.date(2023, 1, 31))
    S.step_array_metrics(spark, events, table, dt.date(2023, 2, 1))  # a day without hits
    S.step_array_metrics(spark, events, table, dt.date(2023, 2, 2))
    S.step_array_metrics(spark, events, table, dt.date(2023, 1, 31))  # late rows of an earlier day
    assert S.last_held_day(spark, table) == dt.date(2023, 2, 2)
    assert arrays(spark, table) == [(1, 1, [0] * 29 + [1, 1]), (1, 2, [0, 1]), (2, 1, [0] * 30 + [1])]


def test_a_second_metric_completes_months_cut_short(spark, scratch):
    events = log(spark, hits((1, 1), (1, 2), (1, 3), (1, 5)))
    events.write.parquet(os.path.join(scratch, "web_events.parquet"))
    table = os.path.join(scratch, "arrays")
    S.build_array_metrics(spark, events, table, dt.date(2023, 1, 3))
    assert {len(r.metrics_array) for r in S.array_metrics_multi(spark, scratch, table).collect()} == {5}
