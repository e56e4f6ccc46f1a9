"""Sets of keys as bitmaps that can be combined, and counts of distinct keys.

Every key has a number of its own, given once.  The keys of one day are then bits
of a few bitmaps, each for a bucket of numbers, and the keys of any set of days are
the union of those days' bitmaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def new_numbers(keys: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Numbers (``number``) for the distinct ``keys`` that ``known`` doesn't hold.

    Numbers run on within a partition and start where no number was given before,
    so that bitmaps are densely filled without counting all keys in one place.
    """
    highest = known.agg(F.max("number")).first()[0]
    partition_bits = 33  # of monotonically_increasing_id: the row number in its partition
    start = 0 if highest is None else ((highest >> partition_bits) + 1) << partition_bits
    fresh = keys.join(known.select(key), key, "left_anti")
    return fresh.select(key, (F.monotonically_increasing_id() + F.lit(start)).alias("number"))


def key_bitmaps(numbered: DataFrame, by: list[str]) -> DataFrame:
    """One bitmap (``users``) for each group and bucket of numbers."""
    return numbered.groupBy(*by, F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users")
    )


def distinct_keys(bitmaps: DataFrame) -> int:
    """Number of distinct keys in all of the bitmaps together."""
    union = bitmaps.groupBy("bucket").agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("n"))
    return union.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def distinct_keys_in_ranges(bitmaps: DataFrame, group: str) -> DataFrame:
    """Distinct keys of every group in every range of days with any bitmap.

    ``bitmaps`` has the group, ``date``, ``bucket`` and ``users``.  For each start
    the bitmaps of the days after it are united one by one, and each day adds the
    keys it brings in.  Those counts are bounded by the calendar.
    """
    days = sorted(r[0] for r in bitmaps.select("date").distinct().collect())
    all_days = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    # The windows below reuse this partitioning, so bitmaps are sent only once.
    started = bitmaps.repartition(group, "bucket").withColumn(
        "start_date", F.explode(F.filter(all_days, lambda d: d <= F.col("date")))
    )
    by_day = Window.partitionBy(group, "bucket", "start_date").orderBy("date")
    so_far = F.bitmap_count(F.bitmap_or_agg("users").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    counts = started.select(group, "bucket", "start_date", "date", so_far.alias("_n"))
    added = F.col("_n") - F.coalesce(F.lag("_n").over(by_day), F.lit(0))
    per_day = (
        counts.select(group, "start_date", F.col("date").alias("end_date"), added.alias("_added"))
        .groupBy(group, "start_date", "end_date")
        .agg(F.sum("_added").alias("_added"))
    )
    ranges = (
        bitmaps.select(group).distinct()
        .withColumn("start_date", F.explode(all_days))
        .withColumn("end_date", F.explode(F.filter(all_days, lambda d: d >= F.col("start_date"))))
        .withColumn("_added", F.lit(0).cast("long"))
    )
    running = Window.partitionBy(group, "start_date").orderBy("end_date")
    return (
        per_day.unionByName(ranges)
        .groupBy(group, "start_date", "end_date")
        .agg(F.sum("_added").alias("_added"))
        .select(group, "start_date", "end_date", F.sum("_added").over(running).alias("active_users"))
    )
