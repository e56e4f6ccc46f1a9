"""Removal of repeated passages, found as windows of three consecutive lines.

Every window of three non-blank lines is hashed.  Of the windows that occur
more than once, the first occurrence (smallest doc_id, then earliest line)
stays; the lines that later occurrences cover are merged and removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import put_back, set_aside, store, table

WINDOW = 3
BLANKS = " \t\r\f\x0b"


def _windows(docs: DataFrame) -> DataFrame:
    """One row per window: where it starts among the non-blank lines (``w``), the
    numbers of its lines, and its hash."""
    hashes = F.transform(
        F.split("text", "\n", -1),
        lambda line, i: F.struct(
            i.alias("n"),
            F.when(F.trim(line, F.lit(BLANKS)) != "", F.xxhash64(F.trim(line, F.lit(BLANKS)))).alias("h"),
        ),
    )
    lines = docs.select("doc_id", "version", F.filter(hashes, lambda x: x["h"].isNotNull()).alias("lines"))

    def window(i: Column) -> Column:
        at = [F.col("lines")[i + k] for k in range(WINDOW)]
        return F.struct(
            i.alias("w"),
            F.array(*[a["n"] for a in at]).alias("numbers"),
            F.xxhash64(*[a["h"] for a in at]).alias("hash"),
        )

    return (
        lines.filter(F.size("lines") >= WINDOW)
        .select(
            "doc_id",
            "version",
            F.explode(F.transform(F.sequence(F.lit(0), F.size("lines") - WINDOW), window)).alias("x"),
        )
        .select("doc_id", "version", "x.*")
    )


def drop_repeated_windows(docs: DataFrame) -> DataFrame:
    """Remove later occurrences of repeated three-line windows from ``text``.

    Returns all columns of ``docs`` with the shortened text, plus ``n_lines``
    and ``n_lines_removed`` (existing columns of those names are replaced).
    Lines are compared without surrounding blanks; blank lines join no window
    and go only when they lie inside a removed one.  Texts of under three
    non-blank lines stay whole, null stays null with 0 lines.  A window that
    overlaps its own first occurrence removes only the lines beyond it.  Rows
    equal in doc_id and text count as one document and are treated alike.
    """
    docs = docs.drop("n_lines", "n_lines_removed")
    columns = docs.columns
    keyed = set_aside(docs).withColumn("version", F.xxhash64("text"))
    windows = store(_windows(keyed.select("doc_id", "version", "text")), "line-windows")
    first = F.min(F.struct("doc_id", "version", "w"))
    repeated = store(
        windows.groupBy("hash")
        .agg(first.alias("first"), F.max(F.struct("doc_id", "version", "w")).alias("last"))
        .filter(~F.col("first").eqNullSafe(F.col("last")))
        .select("hash", "first"),
        "repeated-windows",
    )
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
    # Lines of the window that its own first occurrence holds.
    shared = F.when(same, F.greatest(F.lit(0), F.col("first.w") + WINDOW - F.col("w"))).otherwise(0)
    covered = (
        windows.join(repeated, "hash")
        .withColumn("shared", shared)
        .filter(F.col("shared") < WINDOW)
        .select(
            "doc_id",
            "version",
            F.explode(F.sequence(F.element_at("numbers", F.col("shared") + 1), F.element_at("numbers", -1))).alias("n"),
        )
        .groupBy("doc_id", "version")
        .agg(F.collect_set("n").alias("covered"))
        .withColumnsRenamed({"doc_id": "covered_id", "version": "covered_version"})
    )
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("covered"))
    text = F.when(F.col("covered").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    )
    # Both sides grow with the corpus, so neither is sent to every executor.
    return keyed.join(
        covered.hint("merge"),
        F.col("doc_id").eqNullSafe(F.col("covered_id")) & (F.col("version") == F.col("covered_version")),
        "left",
    ).select(
        *put_back(columns, text),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(F.col("covered").isNull(), 0).otherwise(F.size("covered")).alias("n_lines_removed"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier place already holds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_windows(docs).select("doc_id", "n_lines", "n_lines_removed", "text")
