"""Estimated user counts stay within 5% of exact ones, period by period."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimforge.plans import activity


@pytest.mark.parametrize(
    "job,column,period",
    [
        (activity.approx_daily_active_users, "date", "day"),
        (activity.approx_monthly_active_users, "month_start", "trunc(day, 'month')"),
    ],
    ids=["daily", "monthly"],
)
def test_estimates_lie_near_exact_counts(spark, sf001, job, column, period):
    pairs = activity.active_pairs(activity.events(spark, sf001), as_text=False).toDF("user_id", "day")
    exact = {r.p: r.n for r in pairs.groupBy(F.expr(period).alias("p")).agg(F.count_distinct("user_id").alias("n")).collect()}
    found = {r[column]: r.approx_users for r in job(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[p] - n) <= 0.05 * n for p, n in exact.items())
