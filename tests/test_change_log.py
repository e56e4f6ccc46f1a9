"""Change logs: what a micro-batch writes, compaction, replays and late rows."""

import datetime as dt
import os

import pytest

from dimforge.sources.readers import read_stream
from dimforge.streaming import activity_streams as S
from tests.oracle import spark_rows
from tests.test_late_rows_and_gaps import deliver, log


def size(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet"))


def lists(spark, changes):
    rows = [(u, [dt.date(2023, 1, d) for d in days]) for u, days in changes]
    return spark.createDataFrame(rows, S.CURRENT_LISTS)


def test_a_batch_writes_its_own_rows_alone(spark, scratch):
    changes = S.lists_log(scratch)
    changes.append(lists(spark, [(str(u), [1, 2]) for u in range(100_000)]), 0)
    changes.append(lists(spark, [("5", [3])]), 1)
    changes.compact(spark)
    changes.append(lists(spark, [("6", [3])]), 2)
    first, *later = [size(f"{changes.folder}/changes/batch={b}") for b in range(3)]
    assert all(x < first / 50 for x in later)
    got = {r.user_id: [d.day for d in r.dates_active] for r in changes.current(spark).where("user_id in (5, 6, 7)").collect()}
    assert got == {"5": [3, 2, 1], "6": [3, 2, 1], "7": [2, 1]}


def test_compaction_changes_no_result_and_survives_a_stop(spark, scratch, monkeypatch):
    changes = S.lists_log(scratch)
    assert changes.compact(spark) is None and changes.current(spark).isEmpty()
    for b, days in enumerate([[5], [6, 2], [7]]):
        changes.append(lists(spark, [("1", days), (str(b + 2), days)]), b)
        before = spark_rows(changes.current(spark))
        assert changes.compact(spark) == (b - 1 if b else None)  # the newest batch may come again
        assert spark_rows(changes.current(spark)) == before
    assert changes.compact(spark) == 1  # nothing new
    changes.append(lists(spark, [("1", [7]), ("4", [7])]), 2)  # replayed
    assert spark_rows(changes.current(spark)) == before

    # Stopped after the new state is written and before its record is.
    changes.append(lists(spark, [("1", [8])]), 3)
    before = spark_rows(changes.current(spark))
    with monkeypatch.context() as patched:
        patched.setattr(spark, "createDataFrame", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            changes.compact(spark)
    assert spark_rows(changes.current(spark)) == before
    assert changes.compact(spark) == 2 and spark_rows(changes.current(spark)) == before


JOBS = [(S.site_hits_stream, S.hits_log), (S.users_cumulated_stream, S.lists_log), (S.array_metrics_stream, S.arrays_log)]


@pytest.mark.parametrize("job,changes", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_late_rows_after_compaction(spark, scratch, job, changes):
    batches = [
        [(1, "2023-01-30 10:00:00"), (2, "2023-01-31 10:00:00")],
        [(1, "2023-01-30 11:00:00"), (1, "2023-02-01 10:00:00")],
        [(2, "2023-01-30 09:00:00"), (3, "2023-02-02 10:00:00")],
    ]
    incoming, root = os.path.join(scratch, "in"), os.path.join(scratch, "job")
    os.makedirs(incoming)
    folder = deliver(spark, incoming, batches)

    def run():
        return job(spark, folder, root=root, stream_source=read_stream(spark, folder, "web_events", max_files_per_trigger=1))

    run()
    assert changes(root).compact(spark) == 1
    # Rows of an earlier day arrive late, in a file of their own.
    late = [(1, "2023-01-30 12:00:00"), (4, "2023-01-31 12:00:00")]
    log(spark, late).coalesce(1).write.mode("append").parquet(os.path.join(folder, "web_events.parquet"))
    got = spark_rows(run())
    whole = os.path.join(scratch, "whole")
    log(spark, [h for b in [*batches, late] for h in b]).write.parquet(os.path.join(whole, "web_events.parquet"))
    assert got == spark_rows(job(spark, whole))
