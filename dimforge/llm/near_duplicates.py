"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct word shingles.  Two collections of HALVES short
MinHash keys are computed per set; every pair of a key from the first and one
from the second is the key of one table, so HALVES ** 2 tables cost only
2 * HALVES keys.  Documents that share a table entry are candidates.  Candidates
are compared on their full sets, and only similarities at or above the threshold
count as links.  Documents connected by links form a group.

Documents with equal sets are linked through one of them.  Candidates meet in the
group of the smallest document of their table entry, its center.  A group of many
or long documents is cut into blocks, and each block is compared with the center and within itself.
Members connected to the center that way need no further comparison with each
other; only the rest are compared with every block.  So a large group of near
copies costs about one row for each member, no task holds a group whole, and
pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import store, table, text_batches

HALVES = 7
PER_KEY = 2
BLOCK = 250
SHINGLES = 1 << 22  # distinct shingles of a block, or of one document that has more
_rng = np.random.default_rng(20)
BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
MINHASH = _rng.integers(1, 1 << 63, 2 * 16 * PER_KEY, dtype=np.uint64) | np.uint64(1)
ODD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A text with fewer words gives one shingle of all of them, one without
    words none.
    """
    data = [t.encode("utf-8", "replace").lower() for t in texts]
    raw = np.frombuffer(b" ".join([b"", *data, b""]), dtype=np.uint8)
    inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return [np.empty(0, np.uint64)] * len(texts)
    sizes = ends - starts
    powers = np.cumprod(np.full(int(sizes.max()), ODD, np.uint64))
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    word = _mix(np.add.reduceat(BYTE[raw[inside]] * powers[place], first))
    lengths = np.array([len(d) + 1 for d in data])
    begin = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]) + 1)
    run = word[: len(word) - words + 1].copy() if len(word) >= words else word[:0]
    for k in range(1, words):
        run = run * ODD + word[k : len(word) - words + 1 + k]
    run = _mix(run)
    out = []
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        if b - a >= words:
            s = np.sort(run[a : b - words + 1])
            out.append(s[np.append(True, s[1:] != s[:-1])])
        elif b > a:
            h = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                h = h * ODD + word[k : k + 1]
            out.append(_mix(h))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def _set_id(s: np.ndarray) -> bytes:
    return blake2b(s.tobytes(), digest_size=16).digest()


def _sketches(docs: DataFrame, words: int, halves: int) -> DataFrame:
    """doc_id, n_shingles, set_id and the short keys of both collections."""
    factors = MINHASH[: 2 * halves * PER_KEY, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, 1 << 20):
            sets = shingle_sets(texts, words)
            keys = np.zeros((len(sets), 2 * halves), np.uint64)
            for i, s in enumerate(sets):
                if len(s):
                    low = np.min([(s[a : a + 4096] * factors).min(axis=1) for a in range(0, len(s), 4096)], axis=0)
                    low = _mix(low).reshape(-1, PER_KEY)
                    keys[i] = _mix(low[:, 0] * ODD + low[:, 1])
            flat = pa.array(keys.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_id(s) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, 2 * halves), pa.int32()), flat),
                ],
                names=["doc_id", "n_shingles", "set_id", "keys"],
            )

    schema = "doc_id long, n_shingles long, set_id binary, keys array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _candidate_groups(sets: DataFrame, halves: int, block: int) -> DataFrame:
    """Sets that share a table entry with another, by group: center, doc_id, its
    block, and the number of blocks."""
    pairs = F.explode(
        F.flatten(
            F.transform(
                F.slice("keys", 1, halves),
                lambda a, i: F.transform(F.slice("keys", halves + 1, halves), lambda b, j: F.xxhash64(i, j, a, b)),
            )
        )
    )
    entries = sets.select("doc_id", pairs.alias("entry"))
    centers = store(
        entries.groupBy("entry")
        .agg(F.min("doc_id").alias("center"), F.max("doc_id").alias("other"))
        .filter("center < other")
        .select("entry", "center"),
        "table-entries",
    )
    members = store(entries.join(centers, "entry").select("center", "doc_id").distinct(), "candidates")
    members = members.join(sets.select("doc_id", "n_shingles"), "doc_id")
    blocks = members.groupBy("center").agg(_cuts(block).alias("blocks"))
    return members.join(store(blocks, "group-sizes"), "center").select(
        "center",
        "doc_id",
        "n_shingles",
        F.pmod(F.xxhash64("doc_id", "center"), F.col("blocks")).alias("block"),
        "blocks",
    )


def _cuts(block: int) -> Column:
    """Into how many parts to cut a group, so that a task can hold one."""
    return F.greatest(F.ceil(F.count("*") / block), F.ceil(F.sum("n_shingles") / SHINGLES))


def _linked(percent: int):
    """Compares all sets that meet in one place and returns each document (``a``)
    with the smallest one it is connected to there (``b``, itself if none)."""

    def run(rows: pa.Table) -> pa.Table:
        ids = rows["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, sets = ids[order], rows["shingles"].take(pa.array(order)).to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in sets]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, name, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[name] > 1
        owner, name = owner[shared], name[shared]
        by = np.argsort(name, kind="stable")
        owner, name = owner[by], np.cumsum(np.diff(name[by], prepend=-1) != 0) - 1 if len(by) else name
        common = np.zeros((len(ids), len(ids)), np.float32)
        last = int(name[-1]) + 1 if len(name) else 0
        width = max(64, (1 << 22) // len(ids))
        for a in range(0, last, width):
            i, j = np.searchsorted(name, [a, a + width])
            has = np.zeros((len(ids), min(width, last - a)), np.float32)
            has[owner[i:j], name[i:j] - a] = 1
            common += has @ has.T
        common = np.rint(common).astype(np.int64)
        link = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        label = np.arange(len(ids))
        while True:
            low = np.where(link, label[None, :], len(ids)).min(axis=1)
            low = np.minimum(low, label)[np.minimum(low, label)]
            if (low == label).all():
                break
            label = low
        return pa.table({"center": rows["center"], "a": pa.array(ids), "b": pa.array(ids[label])})

    return run


def _compared(docs: DataFrame, places: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare documents that meet in a place: center, a, b.

    ``places`` has doc_id, set_id and an array of (center, blocks, parts); the
    document is in every place (center, one of blocks, one of parts).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, 1 << 20):
            sets = shingle_sets(texts, words)
            same = [_set_id(s) == x for s, x in zip(sets, batch.column("set_id").to_pylist())]
            out = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("places"), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["doc_id", "places", "shingles"],
            )
            yield out.filter(pa.array(same))

    schema = "doc_id long, places array<struct<center:long,blocks:array<long>,parts:array<long>>>, shingles binary"
    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(places, "doc_id")
        .select("doc_id", "places", "set_id", "text")
        .mapInArrow(run, schema)
        .select("doc_id", "shingles", F.explode("places").alias("at"))
        .select("doc_id", "shingles", "at.center", "at.parts", F.explode("at.blocks").alias("block"))
        .select("doc_id", "shingles", "center", "block", F.explode("parts").alias("part"))
        .groupBy("center", "block", "part")
        .applyInArrow(_linked(percent), "center long, a long, b long")
    )


def _links(docs: DataFrame, sets: DataFrame, members: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """Links (a, b) that connect whatever is connected within each group."""

    def places(rows: DataFrame, name: str) -> DataFrame:
        at = F.collect_list(F.struct("center", "blocks", "parts")).alias("places")
        return store(rows.groupBy("doc_id").agg(at).join(sets.select("doc_id", "set_id"), "doc_id"), name)

    def all_of(count: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    in_block = F.array("block")
    is_center = F.col("doc_id") == F.col("center")
    by_block = members.select(
        "doc_id",
        "center",
        F.when(is_center, all_of("blocks")).otherwise(in_block).alias("blocks"),
        F.array(F.lit(0).cast("long")).alias("parts"),
    )
    # Both sides grow with the corpus, so neither is sent to every executor.
    near = store(_compared(docs, places(by_block, "blocks").hint("merge"), words, percent), "links-in-blocks")
    links = near.filter("a <> b").select("a", "b")

    apart = near.filter("b <> center").select("center", F.col("a").alias("doc_id")).distinct()
    rest = store(members.filter("blocks > 1").join(apart, ["center", "doc_id"]), "apart-from-center")
    if rest.isEmpty():
        return links
    parts = store(rest.groupBy("center").agg(_cuts(block).alias("parts")), "parts-apart")
    part = F.pmod(F.xxhash64("center", "doc_id"), F.col("parts"))
    across = (
        members.join(parts, "center")
        .select("doc_id", "center", in_block.alias("blocks"), all_of("parts").alias("parts"))
        .union(rest.join(parts, "center").select("doc_id", "center", all_of("blocks"), F.array(part)))
    )
    more = store(_compared(docs, places(across, "blocks-and-parts"), words, percent), "links-across-blocks")
    return links.union(more.filter("a <> b").select("a", "b"))


def connected(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from each id of the edges (a, b): doc_id, smallest.

    Labels fall to the lowest neighbour's, then to that label's own label, until
    nothing changes.
    """
    both = store(edges.union(edges.select("b", "a")).distinct(), "links")
    labels = store(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        seen = labels.withColumnsRenamed({"a": "b", "label": "near"})
        lower = store(
            both.join(seen, "b").groupBy("a").agg(F.min("near").alias("near")), "neighbour-labels"
        )
        lower = lower.join(labels, "a").select("a", "label", F.least("near", "label").alias("next"))
        jump = labels.withColumnsRenamed({"a": "next", "label": "beyond"})
        moved = store(
            lower.join(jump, "next").select("a", "label", F.least("next", "beyond").alias("next")), "labels"
        )
        labels = moved.select("a", F.col("next").alias("label"))
        if moved.filter("next < label").isEmpty():
            return labels.select(F.col("a").alias("doc_id"), F.col("label").alias("smallest"))


def near_duplicate_groups(
    docs: DataFrame, *, words: int = 5, percent: int = 80, halves: int = HALVES, block: int = BLOCK
) -> DataFrame:
    """The group of every document: doc_id, n_shingles, component_id.

    Documents whose sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more are linked; ``component_id`` is the smallest doc_id
    reachable.  Texts that are null or without words are linked with nothing.  A
    repeated doc_id counts as one document; a null one is in no group (null).
    More ``halves`` find more of the pairs near the threshold.  ``block`` is about
    how many documents of a large group are compared at a time.
    """
    sketches = store(_sketches(docs, words, halves), "sketches")
    sets = store(
        sketches.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("keys").alias("keys"), F.any_value("n_shingles").alias("n_shingles")),
        "distinct-sets",
    )
    members = store(_candidate_groups(sets, halves, block), "candidate-groups")
    components = connected(_links(docs, sets, members, words, percent, block)).withColumnRenamed("doc_id", "of")
    of_set = store(
        sets.select("set_id", "doc_id")
        .join(components, F.col("doc_id") == F.col("of"), "left")
        .select("set_id", F.coalesce("smallest", "doc_id").alias("smallest")),
        "set-groups",
    )
    return sketches.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("smallest")))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents: three-word shingles, similarity 0.85."""
    docs = table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, words=3, percent=85).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
