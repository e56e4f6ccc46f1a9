"""Near-duplicate documents by SimHash, joined over a Gray-order index.

Fingerprints are sorted by their rank in Gray code, in which neighbours differ in
few bits.  Runs of neighbours form the nodes of a tree: a node holds the bits that
everything below it shares, less those that its parent holds already.  A search
goes from the root down and adds up the differing bits of the nodes on its way.
Where they exceed the limit, the whole group below is left out.

The upper part of the tree is small (at most ``NODES`` nodes) and goes to every
task.  There each fingerprint finds the nodes that may hold a partner, and goes
there in a pack with its neighbours, most of which have the same way.  Each task
then builds and searches the tree below one node.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import store, table, text_batches
from dimforge.llm.near_duplicates import connected

SHINGLE = 3
DIFFERENT = 2
FAN = 16
NODE = 1 << 14  # fingerprints below a node of the upper tree, in a small corpus
NODES = 1 << 18
VISITS = 16  # visitors of a node that a task takes, in multiples of its members
FRONT = 1 << 17  # places in a tree that a search looks at together
PIECE = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def fingerprint(text: str, words: int = SHINGLE) -> int:
    """64-bit SimHash of all word shingles, repeats included; 0 without words."""
    data = text.encode("utf-8", "replace").lower()
    ones, total, start, run = np.zeros(64, np.int64), 0, 0, []
    while start < len(data):  # a piece at a time, so that long texts need no more memory
        space = SPACE.search(data, start + PIECE) if start + PIECE < len(data) else None
        end = space.start() if space else len(data)
        run += data[start:end].split()
        start = end
        last = start == len(data)
        shingles = [b" ".join(x) for x in zip(*[run[k:] for k in range(words)])]
        if last and run and not shingles and not total:
            shingles = [b" ".join(run)]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
        for a in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[a : a + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        total += len(shingles)
        run = run[max(0, len(run) - words + 1) :]
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE) -> DataFrame:
    """doc_id and fingerprint (its bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            codes = np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes)], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def gray_rank(code: Column) -> Column:
    """Place of a code among all in Gray order.

    As signed numbers the ranks start in the middle of that order and go round,
    which keeps neighbours together just as well.
    """
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


class Tree:
    """Search tree over nodes in Gray order.

    Each node is given by the bits that all below it share: ``mask`` says which,
    ``bits`` how they are set.  A single fingerprint shares all of its bits.
    """

    def __init__(self, bits: np.ndarray, mask: np.ndarray):
        levels = [(bits & mask, mask)]
        while len(levels[-1][0]) > FAN:
            bits, mask = levels[-1]
            cuts = np.arange(0, len(bits), FAN)
            set_, clear = np.bitwise_and.reduceat(bits, cuts), np.bitwise_and.reduceat(~bits & mask, cuts)
            levels.append((set_, set_ | clear))
        self.levels = []  # from the root down, each mask without what the parent's holds
        for k in range(len(levels) - 1, -1, -1):
            bits, mask = levels[k]
            held = np.repeat(levels[k + 1][1], FAN)[: len(mask)] if k + 1 < len(levels) else np.uint64(0)
            self.levels.append((bits, mask & ~held))

    def search(self, codes: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All (position in ``codes``, leaf) that differ in ``limit`` known bits at
        most, a bounded number at a time."""
        todo = [(0, np.arange(len(codes)), np.zeros(len(codes), np.int64), np.zeros(len(codes), np.uint8))]
        while todo:
            level, *front = todo.pop()
            if len(front[0]) > FRONT:
                todo += [(level, *(x[a : a + FRONT] for x in front)) for a in range(0, len(front[0]), FRONT)]
                continue
            bits, mask = self.levels[level]
            who, node, apart = front
            below = node[:, None] * FAN + np.arange(FAN)
            inside = below < len(bits)
            node = below[inside]
            who, apart = (np.repeat(x, FAN)[inside.ravel()] for x in (who, apart))
            apart = apart + np.bitwise_count((codes[who] ^ bits[node]) & mask[node])
            near = apart <= limit
            if level + 1 == len(self.levels):
                yield who[near], node[near]
            else:
                todo.append((level + 1, who[near], node[near], apart[near]))


def _union(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (the smallest position of each component) after linking a with b."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def _matches(limit: int):
    """Links the members of one node with each other and with its visitors, and
    returns every fingerprint that has partners with one it is connected to."""

    def run(rows: pa.Table) -> pa.Table:
        packs = zip(rows["visits"].to_pylist(), rows["codes"].to_pylist())
        members, visitors = [], []
        for visits, codes in packs:
            (visitors if visits else members).append(np.frombuffer(codes, np.uint64))
        members = np.concatenate(members)
        rank = members.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(shift)
        members = members[np.argsort(rank)]
        codes = np.concatenate([members, *visitors])
        label = np.arange(len(codes))
        for who, leaf in Tree(members, np.full(len(members), ~np.uint64(0))).search(codes, limit):
            label = _union(label, who, leaf)
        linked = label != np.arange(len(codes))
        codes = codes.view(np.int64)
        return pa.table({"a": pa.array(codes[linked]), "b": pa.array(codes[label[linked]])})

    return run


def links(codes: DataFrame, limit: int = DIFFERENT, node: int = NODE) -> DataFrame:
    """Links (a, b) that connect all fingerprints with partners; ``codes`` has each
    fingerprint once."""
    n = codes.count()
    size = 1 << max(node, -(-2 * n // NODES)).bit_length() - 1
    # Row numbers run on within a partition, so equal quotients are neighbours.
    ordered = codes.repartitionByRange(max(1, -(-n // (16 * size))), gray_rank(F.col("fingerprint")))
    leaves = store(
        ordered.sortWithinPartitions(gray_rank(F.col("fingerprint"))).select(
            F.shiftright(F.monotonically_increasing_id(), size.bit_length() - 1).alias("node"), "fingerprint"
        ),
        "gray-order",
    )
    upper = (
        leaves.groupBy("node")
        .agg(F.bit_and("fingerprint").alias("ones"), F.bit_and(F.bitwise_not("fingerprint")).alias("zeros"))
        .orderBy("node")
        .toArrow()
    )
    names = upper["node"].to_numpy()
    ones, zeros = (upper[c].to_numpy().view(np.uint64) for c in ("ones", "zeros"))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree(ones, ones | zeros)
        for batch in batches:
            home = np.searchsorted(names, batch.column("node").to_numpy())
            codes = batch.column("fingerprint").to_numpy().view(np.uint64)
            for who, to in tree.search(codes, limit):
                # Of two nodes, one visits the other: which one, changes from pair to pair.
                goes = (home[who] == to) | ((home[who] < to) == ((home[who] + to) % 2 == 1))
                who, to = who[goes], to[goes]
                pack = 2 * to + (home[who] != to)
                order = np.argsort(pack, kind="stable")
                packs, starts = np.unique(pack[order], return_index=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "node": pa.array(names[packs // 2], pa.int64()),
                        "visits": pa.array(packs % 2 == 1),
                        "codes": pa.array([x.tobytes() for x in np.split(codes[who[order]], starts[1:])][: len(packs)], pa.binary()),
                    }
                )

    routed = store(leaves.mapInArrow(route, "node long, visits boolean, codes binary"), "visits")
    # A node with many visitors is copied, and each copy takes a share of them.
    visitors = F.sum(F.when(F.col("visits"), F.length("codes") / 8).otherwise(0))
    shares = routed.groupBy("node").agg(F.greatest(F.lit(1), F.ceil(visitors / (VISITS * size))).alias("copies"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)
    share = F.pmod(F.xxhash64("codes"), F.col("copies"))
    return (
        routed.join(store(shares, "node-copies"), "node")
        .withColumn("share", F.explode(F.when(F.col("visits"), F.array(share)).otherwise(everywhere)))
        .groupBy("node", "share")
        .applyInArrow(_matches(limit), "a long, b long")
    )


def simhash_groups(docs: DataFrame, *, words: int = SHINGLE, limit: int = DIFFERENT, node: int = NODE) -> DataFrame:
    """The group of every document: doc_id, fingerprint (hexadecimal), component_id.

    Documents whose fingerprints differ in ``limit`` bits or fewer are linked;
    ``component_id`` is the smallest doc_id reachable.  Texts that are null or
    without words have fingerprint 0, which links like any other.  Rows that repeat
    a doc_id are grouped by their own text; a null doc_id is in no group (null).
    ``node`` is about how many fingerprints a task compares with others.
    """
    codes = store(fingerprints(docs, words), "fingerprints")
    distinct = store(
        codes.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        "distinct-fingerprints",
    )
    linked = connected(links(distinct.select("fingerprint"), limit, node)).withColumnsRenamed(
        {"doc_id": "fingerprint", "smallest": "group"}
    )
    named = store(distinct.join(linked, "fingerprint", "left"), "fingerprint-groups")
    smallest = named.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    groups = named.join(smallest, "group", "left").select(
        "fingerprint", F.coalesce("smallest", "doc_id").alias("component_id")
    )
    return codes.join(groups, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits or fewer."""
    return simhash_groups(table(spark, data_dir, "documents"))
