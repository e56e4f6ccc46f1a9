"""Streaming site-activity models: hits per day, active users per day,
current date lists and monthly hit arrays, all fed by the event log.

Rows may arrive up to three days after their event time.  The counting
streams aggregate per user and event-time day under a three-day watermark,
so state for a day is dropped once no more rows can arrive for it, and emit
running totals in update mode.  Each micro-batch appends what it changes to a
change log, from which the tables are read; see ``change_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.events import counted_events
from dimforge.operators.metric_arrays import month_length
from dimforge.plans.stored import ARRAY_METRICS, USERS_CUMULATED
from dimforge.sources.readers import read_stream
from dimforge.sources.schemas import BIGINT, DATE, STRING, USER_ID, table
from dimforge.streaming.change_log import ChangeLog
from dimforge.workspace import new_location

# Rows may come three days after their event.  The watermark runs on the start of
# an event's day, and a day closes once the start of the fourth day after it is seen.
LATENESS = "4 days"
METRIC = "site_hits"
MONTH_DAYS = 31

DAILY_HITS = table(("user_id", USER_ID), ("date", DATE), ("num_site_hits", BIGINT))
CURRENT_LISTS = table(("user_id", STRING), ("dates_active", USERS_CUMULATED["dates_active"].dataType))


def hits_per_user_day(stream: DataFrame) -> DataFrame:
    """Running count per user and event day under the lateness watermark.

    The watermark runs on the start of the event's day (a session-zone
    timestamp of the zone-less date), which is also a grouping key, so a
    day's state is dropped once rows can no longer arrive for it.
    """
    counted = counted_events(stream).withColumn("_day_start", F.col("event_date").cast("timestamp"))
    return (
        counted.withWatermark("_day_start", LATENESS)
        .groupBy("user_id", "_day_start", "event_date")
        .agg(F.count(F.lit(1)).alias("num_site_hits"))
        .select("user_id", F.col("event_date").alias("date"), "num_site_hits")
    )


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _source(spark: SparkSession, data_dir: str, stream_source: DataFrame | None) -> DataFrame:
    return stream_source if stream_source is not None else read_stream(spark, data_dir, "web_events")


def hits_log(root: str) -> ChangeLog:
    """Hits per user and day.  Totals only grow, so the largest is the newest."""

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id", "date").agg(F.max("num_site_hits").alias("num_site_hits"))

    return ChangeLog(f"{root}/daily_site_hits", DAILY_HITS, newest)


def run_site_hits(spark: SparkSession, stream: DataFrame, root: str) -> ChangeLog:
    """Append every change of a user's daily total to the log of daily hits."""
    log = hits_log(root)
    _run(hits_per_user_day(stream).writeStream.outputMode("update").foreachBatch(log.append), f"{root}/_checkpoint_hits")
    return log


def site_hits_stream(spark: SparkSession, data_dir: str, root: str | None = None, stream_source: DataFrame | None = None) -> DataFrame:
    """Hits per user per day kept current from the event stream."""
    root = root or new_location(spark, "site_hits_stream")
    return run_site_hits(spark, _source(spark, data_dir, stream_source), root).current(spark)


def daily_active_users_stream(spark: SparkSession, data_dir: str, root: str | None = None, stream_source: DataFrame | None = None) -> DataFrame:
    """Exact distinct active users per day: the users with hits in the log that
    the stream keeps current."""
    root = root or new_location(spark, "daily_active_users_stream")
    hits = run_site_hits(spark, _source(spark, data_dir, stream_source), root).current(spark)
    return hits.groupBy("date").agg(F.count(F.lit(1)).alias("active_users"))


def lists_log(root: str) -> ChangeLog:
    """Active dates of each user, newest first, merged by set union."""

    def union(rows: DataFrame) -> DataFrame:
        days = F.array_distinct(F.flatten(F.collect_list("dates_active")))
        return rows.groupBy("user_id").agg(F.sort_array(days, asc=False).alias("dates_active"))

    return ChangeLog(f"{root}/users_current", CURRENT_LISTS, union)


def run_users_cumulated(spark: SparkSession, stream: DataFrame, root: str) -> ChangeLog:
    """Append the active days of each micro-batch's users to their date lists."""
    log = lists_log(root)
    counted = counted_events(stream).select(F.col("user_id").cast("string").alias("user_id"), "event_date")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Distinct first, so that a busy user's rows shrink before the shuffle.
        log.append(batch.distinct().groupBy("user_id").agg(F.collect_list("event_date").alias("dates_active")), batch_id)

    _run(counted.writeStream.foreachBatch(sink), f"{root}/_checkpoint_lists")
    return log


def users_cumulated_stream(spark: SparkSession, data_dir: str, root: str | None = None, stream_source: DataFrame | None = None) -> DataFrame:
    """Current date list per user, as of the latest day seen in the stream."""
    root = root or new_location(spark, "users_cumulated_stream")
    log = run_users_cumulated(spark, _source(spark, data_dir, stream_source), root)
    last = log.rows(spark).agg(F.max(F.array_max("dates_active"))).first()[0]
    return log.current(spark).withColumn("date", F.lit(last).cast("date"))


def arrays_log(root: str) -> ChangeLog:
    """Monthly hit arrays, each up to the last day its user was active.

    Slots hold running totals, so merging takes the largest value of each.
    """

    def newest(rows: DataFrame) -> DataFrame:
        slots = [F.max(F.coalesce(F.try_element_at("metrics_array", F.lit(i)), F.lit(0))) for i in range(1, MONTH_DAYS + 1)]
        merged = rows.groupBy("user_id", "month_start", "metric_name").agg(
            F.array(*slots).alias("_slots"), F.max(F.size("metrics_array")).alias("_n")
        )
        return merged.withColumn("metrics_array", F.slice("_slots", F.lit(1), F.col("_n")))

    return ChangeLog(f"{root}/array_metrics", ARRAY_METRICS, newest)


def run_array_metrics(spark: SparkSession, stream: DataFrame, root: str) -> ChangeLog:
    """Append the monthly rows that each micro-batch changes, with its new totals."""
    log = arrays_log(root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        totals = F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("date"), F.col("num_site_hits").cast("int"))))
        changed = batch.groupBy("user_id", F.trunc("date", "month").alias("month_start")).agg(
            totals.alias("_m"), F.max(F.dayofmonth("date")).alias("_n")
        )
        slots = F.transform(F.sequence(F.lit(1), F.col("_n")), lambda i: F.coalesce(F.try_element_at("_m", i), F.lit(0)))
        log.append(changed.withColumns({"metric_name": F.lit(METRIC), "metrics_array": slots}), batch_id)

    _run(hits_per_user_day(stream).writeStream.outputMode("update").foreachBatch(sink), f"{root}/_checkpoint_arrays")
    return log


def array_metrics_stream(spark: SparkSession, data_dir: str, root: str | None = None, stream_source: DataFrame | None = None) -> DataFrame:
    """Monthly site-hit arrays kept current from the event stream.

    All arrays of a month are filled up to its last day, or, in the newest month,
    to the latest day seen.
    """
    root = root or new_location(spark, "array_metrics_stream")
    log = run_array_metrics(spark, _source(spark, data_dir, stream_source), root)
    last = log.rows(spark).agg(F.max(F.date_add("month_start", F.size("metrics_array") - 1))).first()[0]
    if last is None:
        return log.current(spark)
    missing = month_length(F.col("month_start"), last) - F.size("metrics_array")
    return log.current(spark).withColumn(
        "metrics_array", F.concat("metrics_array", F.array_repeat(F.lit(0), missing))
    )
