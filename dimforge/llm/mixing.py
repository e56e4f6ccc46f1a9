"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words.  Among all ways to reach it, the mix
takes the one closest in relative entropy to taking each document once, with no
document taken more than twice.  Its rates are exponentially tilted: the odds
rate / (2 - rate) equal exp(tilt * size).  The tilts solve a convex dual problem,
whose Newton steps are sums over the documents of a source.  Rates then become
whole copies, so that rounding errors cancel within each source.

Documents of one source and size share a rate, so the sums run over such cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dimforge.llm.common import store, table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
STEPS = 12
RANKED = 1000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, *, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS
) -> DataFrame:
    """Target words of every source: source, source_size, target.

    The sources, in code point order and null last, carry ``weights`` in turn and
    share ``share`` times all words.  A target stops at twice its source's words;
    what it leaves goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    most = MOST * F.col("source_size")
    # In order of what a unit of weight can take, all sources before a full one are full.
    order = W.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy(F.lit(1))
    level = (
        share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    ) / F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    return (
        sources.withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("full", F.col("level") * F.col("weight") >= most)
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.when(F.col("full"), most.cast("double")).otherwise(F.col("level") * F.col("weight")).alias("target"),
        )
    )


def _tilts(cells: DataFrame, targets: DataFrame, steps: int) -> DataFrame:
    """Newton's method for the tilt of every source, from 0.

    The words taken rise with the tilt and bend towards their limit, so each step
    stops short of the target and the steps converge.
    """
    tilted = targets.withColumn("tilt", F.lit(0.0))
    per_source = cells.select("source", "size", "n")
    for _ in range(steps):
        joined = per_source.join(
            tilted.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
        )
        x = F.col("size") / F.col("mean_size")
        part = 1 / (1 + F.exp(-F.col("tilt") * x))
        words = F.col("n") * F.col("size")
        tilted = joined.groupBy("source").agg(
            *[F.first(c).alias(c) for c in ("source_size", "target", "mean_size")],
            F.first("tilt").alias("old"),
            F.sum(MOST * words * part).alias("reached"),
            F.sum(MOST * words * x * part * (1 - part)).alias("slope"),
        ).select(
            "source",
            "source_size",
            "target",
            "mean_size",
            F.when(
                F.col("slope") > 1e-9 * F.col("source_size"),
                F.col("old") + (F.col("target") - F.col("reached")) / F.col("slope"),
            )
            .otherwise(F.col("old"))
            .alias("tilt"),
        )
    return tilted


def _copies(cells: DataFrame) -> DataFrame:
    """Whole copies for every cell, from expected ones.

    Expected copies are summed from the largest size down and rounded there, so
    a source misses its target by half its largest document at most.  Two
    corrections then move copies of the size that closes most of the gap.
    """
    order = W.partitionBy("source").orderBy(F.col("size").desc())
    total = F.sum(F.col("n") * F.col("rate")).over(order.rowsBetween(W.unboundedPreceding, 0))
    out = (
        cells.withColumn("rounded", F.floor(total + 0.5))
        .withColumn("copies", F.col("rounded") - F.coalesce(F.lag("rounded").over(order), F.lit(0)))
        .withColumn("copies", F.least(F.greatest("copies", F.lit(0)), MOST * F.col("n")))
    )
    source = W.partitionBy("source")
    for _ in range(2):
        gap = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
        free = F.when(F.col("gap") > 0, MOST * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
        moved = F.least(free, F.floor(F.abs("gap") / F.col("size") + 0.5))
        left = F.abs(F.abs(F.col("gap")) - F.col("moved") * F.col("size"))
        best = F.min(F.when(F.col("moved") > 0, F.struct("left", "size"))).over(source)
        out = (
            out.withColumn("gap", gap)
            .withColumn("moved", F.when(F.col("size") > 0, moved).otherwise(0))
            .withColumn("left", left)
            .withColumn("best", best)
            .withColumn(
                "copies",
                F.col("copies")
                + F.when(
                    (F.col("best.size") == F.col("size")) & (F.col("best.left") < F.abs("gap")),
                    F.signum("gap").cast("long") * F.col("moved"),
                ).otherwise(0),
            )
        )
    return out.select("source", "size", "n", "source_size", "target", "rate", "copies")


def mix(docs: DataFrame, *, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS, steps: int = STEPS) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs doc_id, source and text.  Returns doc_id, source, size (words;
    null text: 0), source_size, target, rate, copies and taken (copies * size), a
    row for each row of ``docs``.  Documents without words are taken once.  A null
    source is a source of its own.  Which documents of one source and size get
    the odd copies depends on a hash of the id, so reruns agree.
    """
    sizes = store(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    cells = store(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), "size-cells")
    targets = source_targets(sizes, share=share, weights=weights)
    mean = cells.groupBy(F.col("source").alias("of")).agg(
        F.greatest(F.sum(F.col("size") * F.col("n")) / F.sum("n"), F.lit(1.0)).alias("mean_size")
    )
    start = store(targets.join(mean, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "source-targets")
    tilts = store(_tilts(cells, start, steps), "source-tilts").withColumnRenamed("source", "of")
    tilt = MOST / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean_size")))
    rate = (
        F.when(F.col("size") == 0, 1.0)
        .when(F.col("target") >= MOST * F.col("source_size"), float(MOST))
        .otherwise(tilt)
    )
    rated = cells.join(tilts, F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", rate)
    copies = store(_copies(rated), "copies-by-size").withColumnsRenamed({"source": "of", "size": "of_size"})

    # Rank documents within a cell by parts of about RANKED rows, then add the parts before.
    part = F.pmod(F.xxhash64("doc_id"), 1 + F.floor(F.col("n") / RANKED))
    placed = sizes.join(
        copies, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size"))
    ).withColumn("part", part)
    cell = W.partitionBy("p_source", "p_size").orderBy("p_part")
    parts = (
        placed.filter(F.col("n") > RANKED)
        .groupBy(F.col("source").alias("p_source"), F.col("size").alias("p_size"), F.col("part").alias("p_part"))
        .agg(F.count("*").alias("rows"))
        .withColumn("before", F.sum("rows").over(cell.rowsBetween(W.unboundedPreceding, -1)))
    )
    rank = F.row_number().over(W.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id"), "doc_id"))
    odd = F.col("copies") - F.floor(F.col("copies") / F.col("n")) * F.col("n")
    each = F.floor(F.col("copies") / F.col("n")) + F.when(
        F.col("rank") + F.coalesce("before", F.lit(0)) <= odd, 1
    ).otherwise(0)
    return (
        placed.withColumn("rank", rank)
        .join(
            parts,
            F.col("source").eqNullSafe(F.col("p_source"))
            & (F.col("size") == F.col("p_size"))
            & (F.col("part") == F.col("p_part")),
            "left",
        )
        .withColumn("copies", each)
        .select(
            "doc_id", "source", "size", "source_size", "target", "rate", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mix(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )
