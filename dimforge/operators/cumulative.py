"""Cumulative dimensions: per key and period, the full history as an array.

A snapshot row for period ``s`` carries the key's records up to ``s`` as an
array of structs, descriptive attributes, a tier from the latest record and
the periods since that record.  History travels with the row, so analyses
of a key's trajectory need no grouping, and a new period is one full join
with the previous snapshot.

Records are collected once per key (bounded by the number of periods a key
can have, whatever the table size) and each snapshot row is cut from that
array, so the backfill is a single shuffle on the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.tiers import SCORING_DEFAULT, SCORING_TIERS, tier_of


@dataclass(frozen=True)
class DimensionSpec:
    """What a cumulative dimension is built from.

    ``key`` and ``period`` identify a record; ``history`` lists the record
    fields kept in the history array (the period first); ``attributes`` are
    descriptive columns carried beside it; the tier is computed from
    ``tier_field`` of the latest record with ``thresholds``/``default``.
    """

    key: str
    period: str
    history: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    tier_field: str | None = None
    thresholds: tuple[tuple[str, float], ...] = field(default=SCORING_TIERS)
    default: str = SCORING_DEFAULT


def records(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per (key, period); rows equal in both are copies."""
    return df.dropDuplicates([spec.key, spec.period])


def history_struct(spec: DimensionSpec, source: str | None = None) -> Column:
    """The history element of a record, fields bound by name."""
    prefix = f"{source}." if source else ""
    return F.struct(*[F.col(f"{prefix}{f}").alias(f) for f in spec.history])


def _project_history(arr: Column, spec: DimensionSpec) -> Column:
    return F.transform(arr, lambda r: F.struct(*[r[f].alias(f) for f in spec.history]))


def _tier(value: Column, spec: DimensionSpec) -> Column:
    return tier_of(value, spec.thresholds, spec.default)


def collect_records(recs: DataFrame, spec: DimensionSpec, extra: Sequence[str] = ()) -> Column:
    """Aggregate: the key's records (history fields plus ``extra``), oldest first."""
    fields = [*spec.history, *[c for c in extra if c not in spec.history]]
    return F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in fields])))


def cumulative_dim_backfill(
    recs: DataFrame,
    spec: DimensionSpec,
    end: int,
    *,
    start: int | None = None,
    history_col: str = "seasons_stats",
    since_col: str = "years_since_last_season",
    period_col: str = "current_season",
) -> DataFrame:
    """Snapshots for every period from each key's first record through ``end``.

    Attributes take the latest non-NULL value among the records so far.  With
    ``start`` only periods from ``start`` on are emitted (the history still
    holds everything before).
    """
    per_key = recs.where(F.col(spec.period) <= end).groupBy(spec.key).agg(
        collect_records(recs, spec, spec.attributes).alias("_all"),
        F.min(spec.period).alias("_first"),
    )
    begin = F.col("_first") if start is None else F.greatest(F.col("_first"), F.lit(start))
    rows = per_key.where(begin <= end).withColumn(period_col, F.explode(F.sequence(begin, F.lit(end))))
    rows = rows.withColumn("_h", F.filter("_all", lambda r: r[spec.period] <= F.col(period_col)))
    latest = F.try_element_at(F.col("_h"), F.lit(-1))
    attrs = {a: _latest_known("_h", a) for a in spec.attributes}
    return rows.select(
        F.col(spec.key),
        *[col.alias(a) for a, col in attrs.items()],
        _project_history(F.col("_h"), spec).alias(history_col),
        _tier(latest[spec.tier_field], spec).alias("scoring_class"),
        (F.col(period_col) - latest[spec.period]).cast("int").alias(since_col),
        F.col(period_col).cast("int"),
    )


def cumulative_dim_step(
    previous: DataFrame,
    current: DataFrame,
    spec: DimensionSpec,
    period_value: int,
    *,
    history_col: str = "seasons_stats",
    since_col: str = "years_since_last_season",
    period_col: str = "current_season",
) -> DataFrame:
    """Next snapshot from the previous one and this period's records.

    A key with a record appends it to its history, takes its tier, resets the
    counter and prefers the record's non-NULL attributes.  A key without one
    keeps history, attributes and tier, and its counter grows by 1.
    """
    prev = previous.select(
        F.col(spec.key), *[F.col(a).alias(f"_p_{a}") for a in spec.attributes],
        F.col(history_col).alias("_ph"), F.col("scoring_class").alias("_pc"), F.col(since_col).alias("_ps"),
    )
    cur = current.where(F.col(spec.period) == period_value).select(
        F.col(spec.key), *[F.col(a).alias(f"_c_{a}") for a in spec.attributes],
        history_struct(spec).alias("_rec"),
    )
    j = prev.join(cur, spec.key, "full")
    has = F.col("_rec").isNotNull()
    empty = F.array().cast(f"array<{_history_type(previous, history_col)}>")
    history = F.when(has, F.concat(F.coalesce("_ph", empty), F.array("_rec"))).otherwise(F.col("_ph"))
    return j.select(
        F.col(spec.key),
        *[F.coalesce(F.col(f"_c_{a}"), F.col(f"_p_{a}")).alias(a) for a in spec.attributes],
        history.alias(history_col),
        F.when(has, _tier(F.col("_rec")[spec.tier_field], spec)).otherwise(F.col("_pc")).alias("scoring_class"),
        F.when(has, F.lit(0)).otherwise(F.col("_ps") + 1).cast("int").alias(since_col),
        F.lit(period_value).cast("int").alias(period_col),
    )


def _latest_known(history: str, attr: str) -> Column:
    """``attr`` of the last element of ``history`` where it is not NULL."""
    known = F.filter(history, lambda r: r[attr].isNotNull())
    return F.try_element_at(known, F.lit(-1))[attr]


def _history_type(df: DataFrame, history_col: str) -> str:
    return df.schema[history_col].dataType.elementType.simpleString()


def period_spine(df: DataFrame, key: str, period: str, start: int, end: int, out: str | None = None) -> DataFrame:
    """One row per key and period from ``max(first seen, start)`` to ``end``."""
    out = out or period
    first = df.groupBy(key).agg(F.min(period).alias("_first"))
    begin = F.greatest(F.col("_first"), F.lit(start))
    return first.where(begin <= end).select(key, F.explode(F.sequence(begin, F.lit(end))).alias(out))


def static_attributes(df: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Per key, each attribute's all-time largest non-NULL value (text order)."""
    return df.groupBy(key).agg(*[F.max(a).alias(a) for a in attrs])


def dimension_snapshots(
    recs: DataFrame,
    spec: DimensionSpec,
    start: int,
    end: int,
    *,
    history_col: str = "seasons",
    period_col: str = "current_season",
) -> DataFrame:
    """One-pass snapshots with all-time static attributes.

    One row per key and period from ``max(first record, start)`` through
    ``end``; the history holds the records from ``start`` up to the period.
    Attributes are each key's all-time maxima, identical in every period.
    The tier comes from the latest record (``default`` for an empty
    history), ``years_since_last_active`` counts periods since it and
    ``is_active`` says whether it is this period (both NULL when empty).
    Collecting records and taking maxima share one aggregation.
    """
    per_key = recs.groupBy(spec.key).agg(
        collect_records(recs, spec).alias("_all"),
        F.min(spec.period).alias("_first"),
        *[F.max(a).alias(a) for a in spec.attributes],
    )
    begin = F.greatest(F.col("_first"), F.lit(start))
    rows = per_key.where(begin <= end).withColumn(period_col, F.explode(F.sequence(begin, F.lit(end))))
    rows = rows.withColumn(
        "_h", F.filter("_all", lambda r: (r[spec.period] >= start) & (r[spec.period] <= F.col(period_col)))
    )
    return _snapshot_columns(rows, spec, history_col, period_col)


def _snapshot_columns(rows: DataFrame, spec: DimensionSpec, history_col: str, period_col: str) -> DataFrame:
    """Snapshots from rows with attributes, period and the records so far (``_h``)."""
    latest = F.try_element_at(F.col("_h"), F.lit(-1))
    return rows.select(
        F.col(spec.key),
        *[F.col(a) for a in spec.attributes],
        _project_history(F.col("_h"), spec).alias(history_col),
        _tier(latest[spec.tier_field], spec).alias("scoring_class"),
        (F.col(period_col) - latest[spec.period]).cast("int").alias("years_since_last_active"),
        (latest[spec.period] == F.col(period_col)).alias("is_active"),
        F.col(period_col).cast("int"),
    )


def insert_late_records(
    stored: DataFrame,
    late: DataFrame,
    spec: DimensionSpec,
    start: int,
    end: int,
    *,
    history_col: str = "seasons",
    period_col: str = "current_season",
) -> DataFrame:
    """The snapshots of all keys with ``late`` records, as if those had been there.

    ``stored`` are one-pass snapshots (see :func:`dimension_snapshots`) made
    without them.  Each late record is put in its place in the histories from its
    period on and replaces one of the same period; attributes rise to its values,
    and a key whose first record came late gets the periods it lacked.
    """
    arrived = late.groupBy(spec.key).agg(
        collect_records(late, spec).alias("_late"),
        F.min(spec.period).alias("_first_late"),
        *[F.max(a).alias(f"_late_{a}") for a in spec.attributes],
    )
    known = stored.join(arrived.select(spec.key), spec.key, "left_semi")
    before = known.groupBy(spec.key).agg(
        F.min(period_col).alias("_first_stored"), *[F.max(a).alias(f"_old_{a}") for a in spec.attributes]
    )
    begin = F.greatest(F.least("_first_late", "_first_stored"), F.lit(start))
    periods = (
        arrived.join(before, spec.key, "left")
        .where(begin <= end)
        .withColumn(period_col, F.explode(F.sequence(begin, F.lit(end))))
    )
    histories = known.select(spec.key, period_col, F.col(history_col).alias("_stored"))
    late_periods = F.transform("_late", lambda r: r[spec.period])
    so_far = F.filter("_late", lambda r: (r[spec.period] >= start) & (r[spec.period] <= F.col(period_col)))
    others = F.filter("_stored", lambda r: ~F.array_contains(late_periods, r[spec.period]))
    rows = periods.join(histories, [spec.key, period_col], "left").select(
        spec.key,
        period_col,
        *[F.greatest(f"_late_{a}", f"_old_{a}").alias(a) for a in spec.attributes],
        F.when(F.col("_stored").isNull(), so_far).otherwise(F.array_sort(F.concat(others, so_far))).alias("_h"),
    )
    return _snapshot_columns(rows, spec, history_col, period_col)


def explode_history(snapshot: DataFrame, key: str, history_col: str) -> DataFrame:
    """One flat row per history element."""
    return snapshot.select(F.col(key), F.inline(history_col))


def first_last_ratio(
    snapshot: DataFrame, key: str, history_col: str, field_name: str,
    names: tuple[str, str, str] = ("first_value", "latest_value", "ratio"),
) -> DataFrame:
    """First and latest value of a history field and latest / first.

    A first value of 0 divides by 1 instead; NULL when either is NULL.
    """
    first = F.try_element_at(F.col(history_col), F.lit(1))[field_name]
    latest = F.try_element_at(F.col(history_col), F.lit(-1))[field_name]
    divisor = F.when(first == 0, F.lit(1.0)).otherwise(first.cast("double"))
    return snapshot.select(
        F.col(key),
        first.alias(names[0]),
        latest.alias(names[1]),
        (latest.cast("double") / divisor).alias(names[2]),
    )
