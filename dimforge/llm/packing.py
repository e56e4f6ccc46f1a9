"""Packing documents into fixed-length token sequences, with a certified count.

Documents are tokenised and closed with an end token.  Those longer than a
sequence are cut so that only the first piece is short.  Pieces are dealt to
groups, and each group is packed by best-fit decreasing.  A lower bound from
dual feasible functions tells how many sequences a group needs at least.  Groups
above their bound give up the pieces of their unfilled sequences; these meet in
fewer, mixed groups and are packed again.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import store, table, text_batches

CAPACITY = 1024
END = 2
GROUP = 60_000
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_encoder(path: str) -> Callable[[str], list[int]]:
    """Text to ids by a byte-level BPE tokenizer file; where a text holds the
    string of an added token, that token's id stands for it.

    The fast encoder gives up on very long runs of white space.  Such a text is
    encoded by the slower one, with the same ids.
    """
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    # The file writes each byte as a printable character: itself, or one of
    # those from 256 on for bytes that don't print.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in w): i for w, i in tokenizer["model"]["vocab"].items() if w not in added}
    encoding = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
    fast = partial(encoding.encode, allowed_special=set(added), disallowed_special=())
    slow = cache(lambda: tokenizers.Tokenizer.from_file(path))

    def encode(text: str) -> list[int]:
        try:
            return fast(text)
        except ValueError:
            return slow().encode(text, add_special_tokens=False).ids

    return encode


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32.

    Null and empty texts give one piece that holds the end token alone.
    """
    end = np.array([END], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(tokenizer_file)
        for batch, texts in text_batches(batches):
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts):
                ids = array("I", encode(text)).tobytes() + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                out += [
                    (doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b]))
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:]))
                ]
            columns = list(zip(*out))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def fewest_bins(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A number of bins that no packing can beat.

    Each function maps lengths so that what fits one bin still sums to at most
    the capacity; the mapped total then bounds the number of bins.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    x = np.arange(capacity + 1)
    best = int(counts @ x)
    for k in range(1, capacity // 2 + 1):
        best = max(best, int(counts @ np.where(x > capacity - k, capacity, np.where(x < k, 0, x))))
    bound = -(-best // capacity)
    for k in range(1, 51):
        whole = (k + 1) * x % capacity == 0
        # In units of capacity / k / (k + 1), to stay in whole numbers.
        mapped = np.where(whole, x * k * (k + 1) // capacity, (k + 1) * x // capacity * (k + 1))
        bound = max(bound, -(-int(counts @ mapped) // (k * (k + 1))))
    return bound


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece; each goes where it leaves the least room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0  # rooms: bit r is set if a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, opened
            opened += 1
        bins[i], offsets[i] = b, capacity - room
        if room > size:
            with_room[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins, offsets


def _packer(level: int, capacity: int) -> Callable[[pa.Table], pa.Table]:
    """Packs one group; ``open`` marks pieces of unfilled sequences in a group
    that needs more sequences than its bound."""

    def pack(rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        order = np.lexsort([rows["piece"].to_numpy(), rows["doc_id"].fill_null(-1).to_numpy(), -lengths])
        rows, lengths = rows.take(pa.array(order)), lengths[order]
        bins, offsets = best_fit_decreasing(lengths, capacity)
        used = int(bins.max()) + 1
        sequence = (bins << 28 | rows["group"][0].as_py()) << 3 | level
        if level:
            before = np.unique(rows["sequence_id"].to_numpy())
            if len(before) <= used:  # no gain: all stay where they were
                return rows.drop(["group"]).set_column(rows.schema.get_field_index("open"), "open", pa.array(np.zeros(len(bins), bool)))
        filled = np.bincount(bins, weights=lengths)[bins] == capacity
        gap = used > fewest_bins(lengths, capacity)
        return pa.table(
            {
                **{c: rows[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")},
                "sequence_id": pa.array(sequence),
                "offset": pa.array(offsets),
                "open": pa.array(~filled & gap),
            }
        )

    return pack


def pack(
    pieces: DataFrame, *, capacity: int = CAPACITY, group: int = GROUP, rounds: int = 3
) -> DataFrame:
    """Give every piece a sequence and an offset, in as few sequences as found.

    ``pieces`` is what :func:`cut_into_pieces` returns, stored.  A group holds
    about ``group`` pieces.  Each further round repacks the pieces that lie in
    unfilled sequences of groups above their lower bound, in half as many
    groups, until every group is certified or ``rounds`` are done; a group that
    gains nothing keeps its packing.  An empty input gives an empty result.
    """
    schema = f"{PIECES}, sequence_id long, offset long, open boolean"
    done, todo, n = [], pieces, pieces.count()
    for level in range(rounds):
        groups = max(1, -(-n // group) >> level)
        if level:
            # Whole sequences move, so a group can always fall back on what it had.
            key = F.pmod(F.xxhash64("sequence_id", F.lit(level)), F.lit(groups))
        else:
            key = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
        packed = store(
            todo.withColumn("group", key).groupBy("group").applyInArrow(_packer(level, capacity), schema),
            f"packed-{level}",
        )
        last = level + 1 == rounds
        n = 0 if last else packed.filter("open").count()
        done.append(packed.filter("not open") if n else packed)
        if not n:
            break
        todo = packed.filter("open")
    out = done[0]
    for x in done[1:]:
        out = out.unionByName(x)
    return out.drop("open")


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenise, cut and pack documents; one row per piece."""
    return pack(store(cut_into_pieces(docs, tokenizer_file), "pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 byte-level BPE tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, data_dir, "documents"), path)
