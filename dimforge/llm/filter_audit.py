"""How text filters interact: what each removes in every order of applying them.

Every document gets a mask with a bit for each filter that it fails.  Counts by
mask say all there is to know about the filters' order, so each part of the
corpus comes down to 32 cells.  A walk through all 32 sets of filters in Gray-code
order switches one filter at a time.  It keeps, for every cell, how many active
filters fail it, and a running count of survivors, which changes only by the cells
whose failures begin or end.  The steps of every order are differences between the
survivors of two sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import store, table

FILTERS = "ABCDE"
MASKS = 1 << len(FILTERS)
COUNTS = ("documents", "good", "toxic")
PARTS = 64  # parts whose steps are held at a time
STEPS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(text: Column) -> list[Column]:
    """What filters A to D reject: under 200 words; fewer than half of the words
    distinct; over 2% capitals; symbols of markup or code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+", -1), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)).cast("long") < 50 * F.size(words).cast("long"),
        100 * capitals.cast("long") > 2 * F.char_length(text).cast("long"),
        text.rlike(r"[#$%&*|]"),
    ]


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and failed filters: part, mask, documents, good, toxic.

    ``part`` is the source, "" if null.  Bit k of ``mask`` is set for a document
    that fails the k-th filter.  The last one rejects a text that a smaller doc_id
    has too; a null text equals the empty one, and a null doc_id never fails it.
    Rows equal in doc_id and text are treated alike.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failures(F.col("text")))), F.lit(0))
    flagged = store(
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text")).select(
            "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask")
        ),
        "failed-filters",
    )
    # Only the first document of each text is looked up, by its own id, so that
    # many copies of one text never meet in one task.
    first = flagged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << FILTERS.index("E")).otherwise(0)
    return (
        flagged.join(first, ["doc_id", "digest"], "left")
        .join(marks, "doc_id", "left")
        .groupBy("part", F.col("mask").bitwiseOR(copy).alias("mask"))
        .agg(
            F.count("*").alias("documents"),
            F.count(F.when(F.col("quality") == 1, 1)).alias("good"),
            F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"),
        )
    )


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left under each set of filters.

    ``cells`` counts by mask in its second axis; in the result that axis is the
    set of active filters.
    """
    masks = np.arange(MASKS)
    left = np.empty_like(cells)
    left[:, 0] = running = cells.sum(axis=1)
    failed = np.zeros(MASKS, np.int64)  # active filters that each cell fails
    active = 0
    for step in range(1, MASKS):
        switched = step & -step  # the one bit in which neighbouring Gray codes differ
        fails = masks & switched > 0
        active ^= switched
        if active & switched:
            running = running - cells[:, fails & (failed == 0)].sum(axis=1)
            failed += fails
        else:
            failed -= fails
            running = running + cells[:, fails & (failed == 0)].sum(axis=1)
        left[:, active] = running
    return left


def _all_orders(left: np.ndarray) -> dict[str, np.ndarray]:
    """Every step of every order, one array of (parts, orders, steps) a column."""
    orders = np.array(list(permutations(range(len(FILTERS)))))
    bits = 1 << orders
    after = np.cumsum(bits, axis=1)
    lost = left[:, after - bits] - left[:, after]
    kept, removed = left[:, after, 0], lost[..., 0]
    alone = left[:, :1, 0] - left[:, 1 << np.arange(len(FILTERS)), 0]
    only = left[:, MASKS - 1 - (1 << np.arange(len(FILTERS))), 0] - left[:, -1:, 0]
    total = np.stack([removed[:, orders == f].sum(axis=1) for f in range(len(FILTERS))], axis=1)
    values = [kept, removed, alone[:, orders] - removed, only[:, orders], lost[..., 1], lost[..., 2], total[:, orders]]
    return dict(zip(STEPS, values))


def audit(cells: DataFrame) -> DataFrame:
    """All steps of all 120 orders of the filters, for each part.

    ``cells`` is what :func:`failure_cells` returns.  Documents are counted as
    kept after the step, removed in it, redundant (failing its filter, removed
    earlier), unique_fails (failing no other filter), and good_lost and toxic_lost
    among the removed; shapley sums what the filter removes over all orders.  No
    cells give no rows.
    """
    names = ["".join(FILTERS[f] for f in order) for order in permutations(range(len(FILTERS)))]
    steps = len(FILTERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PARTS):
                parts = batch.slice(start, PARTS).to_pylist()
                counts = np.zeros((len(parts), MASKS, len(COUNTS)), np.int64)
                for i, part in enumerate(parts):
                    for cell in part["cells"]:
                        counts[i, cell["mask"]] = [cell[c] for c in COUNTS]
                columns = _all_orders(survivors(counts))
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([p["part"] for p in parts for _ in range(len(names) * steps)], pa.string()),
                        "filter_order": pa.array([name for name in names for _ in range(steps)] * len(parts)),
                        "step": pa.array(np.tile(np.arange(1, steps + 1), len(names) * len(parts)), pa.int32()),
                        **{c: pa.array(v.ravel(), pa.int64()) for c, v in columns.items()},
                    }
                )

    schema = f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in STEPS)}"
    return cells.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("cells")).mapInArrow(run, schema)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five filters over all documents, for each source."""
    return audit(failure_cells(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")))
