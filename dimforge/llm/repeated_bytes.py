"""Removal of byte strings that occur more than once anywhere in a corpus.

The first STRING bytes of suffixes are compared by their hashes, one bucket of
hashes at a time, so a task holds a bucket and never the corpus.  Most suffixes
need no comparing.  A difference cover of the numbers modulo PERIOD holds positions such
that any two suffixes reach a covered position after the same number of steps,
fewer than PERIOD.  The strings at covered positions, a tenth of all, are compared
first.  Only where such a string repeats can a longer one repeat, and only those
suffixes enter the buckets.

Texts are kept in packs, stored by bucket of their number, so that what the
buckets find can be joined to them without moving the texts again.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import store, table, text_batches
from dimforge.workspace import new_location

STRING = 200
PERIOD = 133
# Every difference modulo 133 occurs between two of these.
COVER = (1, 11, 16, 40, 41, 43, 52, 60, 74, 78, 121, 128)
SHORT = STRING - PERIOD + 1
PACK = 1 << 20
# Buckets: at least this many, and one for this number of packs.
BUCKETS = 64
PACKS_PER_BUCKET = 16
# Beyond this many, what a pack sends to a bucket would be smaller than its row.
MOST_BUCKETS = 1 << 14

_factor = np.uint64(0x9E3779B97F4A7C15)
_inverse = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_byte = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class Pack:
    """Texts in a row; ``ends`` are where each stops."""

    def __init__(self, data: bytes, ends: np.ndarray):
        self.data, self.ends = np.frombuffer(data, np.uint8), ends
        n = len(self.data)
        up = np.cumprod(np.append(np.uint64(1), np.full(n, _factor)))
        self.down = np.cumprod(np.append(np.uint64(1), np.full(n, _inverse)))
        self.sums = np.append(np.uint64(0), np.cumsum(_byte[self.data] * up[:n]))

    def starts(self, length: int) -> np.ndarray:
        """Whether a string of ``length`` bytes fits its text, for each position."""
        ok = np.zeros(len(self.data) + 1, np.int32)
        begins = np.append(0, self.ends[:-1])
        fits = self.ends - begins >= length
        np.add.at(ok, begins[fits], 1)
        np.add.at(ok, self.ends[fits] - length + 1, -1)
        return np.cumsum(ok[:-1]) > 0

    def hashes(self, at: np.ndarray, length: int) -> np.ndarray:
        h = (self.sums[at + length] - self.sums[at]) * self.down[at]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))

    def covered(self) -> np.ndarray:
        """Positions of the cover at which a string of SHORT bytes fits."""
        at = (np.arange(0, len(self.data), PERIOD)[:, None] + np.array(COVER)[None, :]).ravel()
        at = at[at < len(self.data)]
        return at[self.starts(SHORT)[at]]

    def candidates(self, repeated: np.ndarray) -> np.ndarray:
        """Positions whose first PERIOD steps reach one of the ``repeated``."""
        marks = np.zeros(len(self.data) + 1, np.int32)
        marks[repeated + 1] = 1
        marks = np.cumsum(marks)
        at = np.flatnonzero(self.starts(STRING))
        return at[marks[at + PERIOD] > marks[at]]


def bucket_count(packs: int) -> int:
    """Buckets that hold as many keys as PACKS_PER_BUCKET packs send, up to a quarter of
    a terabyte of text; then what a bucket holds and their number grow with its root."""
    even = MOST_BUCKETS * PACKS_PER_BUCKET
    if packs > even:
        return math.ceil(MOST_BUCKETS * math.sqrt(packs / even))
    return max(BUCKETS, math.ceil(packs / PACKS_PER_BUCKET))


def _begins(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins among sorted hashes."""
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return np.searchsorted(bucket.astype(np.int64), np.arange(buckets + 1))


def _flags(answers: list[dict] | None, hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Which of a pack's hashes occur more than once, in the pack itself or by
    the buckets' answers in other packs too."""
    keys, where, n = np.unique(hashes, return_inverse=True, return_counts=True)
    begins, out = _begins(keys, buckets), n > 1
    for a in answers or []:
        i, j = begins[a["bucket"]], begins[a["bucket"] + 1]
        out[i:j] |= np.unpackbits(np.frombuffer(a["flags"], np.uint8), count=j - i).astype(bool)
    return out[where]


def _repeats(width: int):
    """For one bucket: which keys of each pack another pack has too."""

    def run(rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k, np.uint8).reshape(-1, width) for k in rows["keys"].to_pylist()]
        wide = np.zeros((sum(map(len, parts)), 8), np.uint8)
        wide[:, :width] = np.concatenate(parts)
        keys = wide.view(np.uint64).ravel()
        ranked = np.sort(keys)
        twice = ranked[1:][ranked[1:] == ranked[:-1]]
        twice = twice[np.append(True, twice[1:] != twice[:-1])] if len(twice) else twice
        at = np.minimum(np.searchsorted(twice, keys), max(len(twice) - 1, 0))
        found = twice[at] == keys if len(twice) else np.zeros(len(keys), bool)
        flags = [np.packbits(f).tobytes() for f in np.split(found, np.cumsum([len(p) for p in parts])[:-1])]
        return pa.table({"pack": rows["pack"], "bucket": rows["bucket"], "flags": pa.array(flags, pa.binary())})

    return run


def _packs(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch, texts in text_batches(batches, PACK):
            data = [t.encode("utf-8", "replace") for t in texts]
            ends = np.cumsum([len(d) for d in data]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number], pa.int64()),
                    pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                    pa.array([ends.tobytes()], pa.binary()),
                    pa.array([b"".join(data)], pa.binary()),
                ],
                names=["pack", "ids", "ends", "data"],
            )
            number += 1

    return docs.select("doc_id", "text").mapInArrow(run, "pack long, ids array<long>, ends binary, data binary")


def _each_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Pack]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, Pack(row.pop("data"), np.frombuffer(row["ends"], np.int64))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a repeated string of STRING bytes.

    Returns a row for each row of ``docs``: doc_id, n_bytes, n_removed, n_spans
    (removed runs) and kept_sha256 of the remaining bytes.  All occurrences go,
    the first included; strings are judged on the texts as given and never reach
    over the end of a text.  Null texts count as empty.  Repeated rows are
    repeated texts.  Strings are compared by 62-bit hashes.
    """
    spark = docs.sparkSession
    name = f"text_packs_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _packs(docs).write.bucketBy(parts, "pack").option("path", new_location(spark, "text-packs")).saveAsTable(name)
    packs = spark.table(name)
    buckets = bucket_count(packs.count())
    keys = "pack long, bucket int, keys binary"

    def send(number: int, hashes: np.ndarray, width: int) -> pa.RecordBatch:
        # Each key once: a long run of one character has the same key at every position.
        hashes = np.sort(hashes)
        hashes = hashes[np.diff(hashes, prepend=~hashes[:1]) != 0]
        begins = _begins(hashes, buckets)
        raw = hashes.view(np.uint8).reshape(-1, 8)[:, :width]
        full = np.flatnonzero(np.diff(begins))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(full), number)),
                pa.array(full, pa.int32()),
                pa.array([raw[begins[b] : begins[b + 1]].tobytes() for b in full], pa.binary()),
            ],
            names=["pack", "bucket", "keys"],
        )

    def cover_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, pack in _each_pack(batches):
            yield send(row["pack"], pack.hashes(pack.covered(), SHORT), 4)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, pack in _each_pack(batches):
            at = pack.covered()
            at = pack.candidates(at[_flags(row["cover"], pack.hashes(at, SHORT), buckets)])
            yield send(row["pack"], pack.hashes(at, STRING), 7)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, pack in _each_pack(batches):
            at = pack.covered()
            at = pack.candidates(at[_flags(row["cover"], pack.hashes(at, SHORT), buckets)])
            at = at[_flags(row["found"], pack.hashes(at, STRING), buckets)]
            edge = np.zeros(len(pack.data) + 1, np.int32)
            edge[at] += 1
            edge[at + STRING] -= 1
            gone, out, begin = np.cumsum(edge[:-1]) > 0, [], 0
            for doc_id, end in zip(row["ids"], pack.ends.tolist()):
                g = gone[begin:end]
                spans = int(g[:1].sum() + (g[1:] & ~g[:-1]).sum())
                rest = hashlib.sha256(pack.data[begin:end][~g].tobytes()).hexdigest()
                out.append((doc_id, end - begin, int(g.sum()), spans, rest))
                begin = end
            types = [*[pa.int64()] * 4, pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), types)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    def sort_buckets(sent: DataFrame, width: int, column: str) -> DataFrame:
        answers = sent.groupBy("bucket").applyInArrow(_repeats(width), "pack long, bucket int, flags binary")
        return store(answers.groupBy("pack").agg(F.collect_list(F.struct("bucket", "flags")).alias(column)), column)

    cover = sort_buckets(packs.select("pack", "ends", "data").mapInArrow(cover_strings, keys), 4, "cover")
    ranked = packs.join(cover.hint("shuffle_hash"), "pack", "left")
    found = sort_buckets(ranked.select("pack", "ends", "data", "cover").mapInArrow(suffixes, keys), 7, "found")
    return ranked.join(found.hint("shuffle_hash"), "pack", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once repeated 200-byte strings are gone."""
    return remove_repeated_strings(table(spark, data_dir, "documents"))
