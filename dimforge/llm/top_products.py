"""Exact top-k search by inner product over a bit-sliced index.

Vector components become whole numbers, and every binary digit of every
component a bitmap over the rows of a block.  For a query, the bitmaps are added
with bitwise operations into the bitmaps of the scores' digits.  The best rows
are then picked from the highest digit down; rows tied at the boundary go by id.

The bitmaps of a block are built once and stored.  Queries travel to them in small
blocks, one after another, and the best rows of each block are merged.  Blocks are
limited in bytes, so long vectors make blocks of fewer rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dimforge.llm.common import store, table

# Bytes of the whole numbers in a block of the index, and in a block of queries.
INDEX_BYTES = 1 << 25
QUERY_BYTES = 1 << 17
# Blocks of queries that one task sends to one block of the index.
WAVE = 4


class BitSlices:
    """Bitmaps of the digits of each column of a whole-number matrix."""

    def __init__(self, values: np.ndarray):
        self.least = values.min(axis=0)
        raised = (values - self.least).astype(np.uint64)
        self.digits = max(1, int(raised.max()).bit_length())
        self.n = len(values)
        size = -(-self.n // 64) * 8
        self.maps = np.zeros((values.shape[1], self.digits, size), np.uint8)
        for b in range(self.digits):
            bits = np.packbits((raised >> np.uint64(b) & np.uint64(1)).astype(np.uint8).T, axis=1, bitorder="little")
            self.maps[:, b, : bits.shape[1]] = bits
        self.maps = self.maps.view(np.uint64)
        every = np.zeros(size * 8, np.uint8)
        every[: self.n] = 1
        self.every = np.packbits(every, bitorder="little").view(np.uint64)

    def to_bytes(self) -> bytes:
        shape = np.array([self.n, self.digits, len(self.least)], np.int64)
        return b"".join(a.tobytes() for a in (shape, self.least, self.every, self.maps))

    @classmethod
    def from_bytes(cls, data: bytes) -> BitSlices:
        self, words = cls.__new__(cls), np.frombuffer(data, np.int64)
        self.n, self.digits, length = words[:3].tolist()
        size = -(-self.n // 64)
        self.least = words[3 : 3 + length]
        self.every, maps = np.split(words[3 + length :].view(np.uint64), [size])
        self.maps = maps.reshape(length, self.digits, size)
        return self

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of the digits of every row's score, and what to add to it.

        Components with a negative factor enter as their distance from the
        highest value, so only positive numbers are added.
        """
        top = (1 << self.digits) - 1
        size = np.abs(query)
        add = int(query @ self.least) - int(size[query < 0].sum()) * top
        by_digit: list[list[np.ndarray]] = [[] for _ in range(int(size.max()).bit_length() + self.digits + 1)]
        flip = np.where(query < 0, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))[:, None]
        for j in range(int(size.max()).bit_length()):
            at = np.flatnonzero(size >> j & 1)
            for b in range(self.digits):
                by_digit[j + b].append(self.maps[at, b] ^ flip[at])
        out, w = [], 0
        while w < len(by_digit):
            maps = np.concatenate([np.zeros((0, len(self.every)), np.uint64), *by_digit[w]])
            if not len(maps):
                maps = np.zeros((1, len(self.every)), np.uint64)
            while len(maps) > 1:
                if w + 1 == len(by_digit):
                    by_digit.append([])
                if len(maps) == 2:
                    by_digit[w + 1].append((maps[0] & maps[1])[None])
                    maps = (maps[0] ^ maps[1])[None]
                    break
                n = len(maps) // 3
                a, b, c = maps[:n], maps[n : 2 * n], maps[2 * n : 3 * n]
                half = a ^ b
                by_digit[w + 1].append((a & b) | (c & half))
                maps = np.concatenate([half ^ c, maps[3 * n :]])
            out.append(maps[0])
            w += 1
        return out, add

    def best(self, query: np.ndarray, k: int, skip: range) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` highest scores outside ``skip``; ties to earlier places."""
        digits, add = self.scores(query)
        sure, open_ = np.zeros_like(self.every), self.every.copy()
        for place in skip:
            open_[place // 64] &= ~(np.uint64(1) << np.uint64(place % 64))
        for digit in reversed(digits):
            more = sure | (open_ & digit)
            n = int(np.bitwise_count(more).sum())
            if n > k:
                open_ &= digit
            else:
                sure = more
                open_ &= ~digit
                if n == k:
                    open_[:] = 0
                    break
        place = np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little"))
        tied = np.flatnonzero(np.unpackbits(open_.view(np.uint8), bitorder="little"))[: k - len(place)]
        place = np.concatenate([place, tied])
        word, bit = place // 64, (place % 64).astype(np.uint64)
        score = np.full(len(place), add, np.int64)
        for w, digit in enumerate(digits):
            score += (digit[word] >> bit & np.uint64(1)).astype(np.int64) << w
        return place, score


def _blocks(vectors: DataFrame, size: int, pack: Callable[[np.ndarray], bytes], name: str) -> DataFrame:
    """Vectors of one length in blocks of about ``size`` bytes: length, block number,
    ids in order, and what ``pack`` makes of the values."""

    def gather(group: pa.Table) -> pa.Table:
        ids = group["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        values = group["values"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]
        return pa.table(
            {
                "length": group["length"][:1],
                name: group["block"][:1],
                "ids": pa.array([ids[order].tobytes()], pa.binary()),
                "data": pa.array([pack(values.astype(np.int64))], pa.binary()),
            }
        )

    blocks = vectors.groupBy("length").agg(F.ceil(F.count(F.lit(1)) * F.col("length") * 8 / size).alias("blocks"))
    grouped = (
        vectors.join(blocks, "length")
        .select("length", "vec_id", "values", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"))
        .groupBy("length", "block")
        .applyInArrow(gather, f"length int, {name} long, ids binary, data binary")
    )
    return store(grouped, f"{name}-blocks")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query: query_id, rank, vec_id, score.

    Both tables have vec_id and whole-number ``values``.  A query is compared with
    all vectors of its length except those of its own id; ties go to the smaller
    id, and with fewer than ``k`` others all are returned.  Repeated vectors are
    vectors of their own; of queries with the same id one counts.
    """
    vectors, queries = (x.withColumn("length", F.size("values")).filter("length > 0") for x in (vectors, queries))
    index = _blocks(vectors, INDEX_BYTES, lambda values: BitSlices(values).to_bytes(), "index")
    asked = _blocks(queries.dropDuplicates(["vec_id"]), QUERY_BYTES, np.ndarray.tobytes, "asked").withColumn(
        "wave", F.floor(F.col("asked") / WAVE)
    )
    # A block of the index comes first, then the queries of one wave.
    place = ["length", "index", "wave", "asked"]
    waves = asked.select("length", "wave").distinct()
    first = index.join(waves, "length").withColumn("asked", F.lit(-1).cast("long"))
    then = asked.join(index.select("length", "index"), "length")
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (
        first.select(*place, "ids", "data")
        .unionByName(then.select(*place, "ids", "data"))
        .repartition(tasks, *place[:3])
        .sortWithinPartitions(*place)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, number, row_ids, data in zip(*(batch[c] for c in ("length", "asked", "ids", "data"))):
                if number.as_py() < 0:
                    ids, slices = np.frombuffer(row_ids.as_buffer(), np.int64).copy(), BitSlices.from_bytes(data.as_py())
                    continue
                asked_ids = np.frombuffer(row_ids.as_buffer(), np.int64)
                values = np.frombuffer(data.as_buffer(), np.int64).reshape(-1, length.as_py())
                own = np.searchsorted(ids, asked_ids), np.searchsorted(ids, asked_ids, "right")
                found = [slices.best(v, k, range(*at)) for v, *at in zip(values, *own)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(asked_ids, [len(at) for at, _ in found])),
                        pa.array(np.concatenate([ids[at] for at, _ in found])),
                        pa.array(np.concatenate([score for _, score in found])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    found = met.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and floor(scale * x) of every component; vectors that are null or
    hold a null, infinite or undefined component are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.filter(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("values")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = store(quantised(table(spark, data_dir, "embeddings")), "whole-vectors")
    return top_products(vectors, vectors.filter("vec_id % 20 = 0"))
