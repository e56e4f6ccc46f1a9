"""Parsing of zone-less event-time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, one blank, time, and an optional fraction of
# one to six digits, e.g. "2023-01-20 08:15:00" or "2023-01-20 08:15:00.123456".
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: str | Column) -> Column:
    """Zone-less timestamp of well-formed event-time text, else NULL.

    The shape is checked first, so text Spark would also accept (a bare date,
    a ``T`` separator, seven fraction digits) is rejected; an impossible date
    such as 2023-02-30 also gives NULL.
    """
    t = _col(text)
    return F.when(t.rlike(EVENT_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def day_range_predicate(text: str | Column, first_day, last_day) -> Column:
    """Text-range test that selects event times on days ``first_day..last_day``.

    Well-formed event-time text sorts like the time it holds, so this plain
    string comparison is pushed down to the Parquet scan and skips row groups
    outside the range.  It is a pre-filter: the exact test is still
    :func:`parse_event_time` on the surviving rows.
    """
    import datetime as _dt

    t = _col(text)
    cond = F.lit(True)
    if first_day is not None:
        cond = cond & (t >= F.lit(first_day.isoformat()))
    if last_day is not None:
        cond = cond & (t < F.lit((last_day + _dt.timedelta(days=1)).isoformat()))
    return cond
