"""Document quality from a byte-level convolutional network.

Filters over six bytes run along every byte of a document.  Their largest
response in each chunk of 512 bytes (chunks overlap by half) gives the chunk a
logit; the mean, highest and lowest chunk logits give the document one
probability.  The network is trained here, in numpy, on a bounded sample of
labelled documents; scoring covers whole texts, chunk by chunk, so memory does
not grow with a document's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import table, text_batches

WIDTH = 6
HALF = 256
KEEP_FROM = 0.3


@dataclass
class ByteNetwork:
    """``filters``: (WIDTH, 256, n); ``weights``: n and a bias; ``joint``: mean,
    highest and lowest chunk logit and a bias."""

    filters: np.ndarray
    weights: np.ndarray
    joint: np.ndarray


def _layout(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in blocks of HALF, each text ending in zeros, after one
    leading block of zeros; and the number of blocks of each text."""
    data = [t.encode("utf-8", "replace") for t in texts]
    blocks = np.array([(len(d) + WIDTH - 1 + HALF - 1) // HALF for d in data], dtype=np.int64)
    out = np.zeros((1 + int(blocks.sum())) * HALF, dtype=np.uint8)
    at = HALF
    for d, n in zip(data, blocks):
        out[at : at + len(d)] = np.frombuffer(d, dtype=np.uint8)
        at += int(n) * HALF
    return out, blocks


class Scorer:
    """Applies a network; the filters become three tables over byte pairs."""

    def __init__(self, net: ByteNetwork):
        self.net = net
        f = net.filters.astype(np.float32)
        self.pairs = [
            (f[k][:, None, :] + f[k + 1][None, :, :]).reshape(65536, -1) for k in (0, 2, 4)
        ]

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Largest response of each filter in each block after the first."""
        pair = data[:-1].astype(np.uint16) << 8 | data[1:]
        out = np.empty((len(data) // HALF - 1, self.pairs[0].shape[1]), np.float32)
        step = 128 * HALF
        for a in range(HALF, len(data), step):
            b = min(a + step, len(data))
            x = self.pairs[0].take(pair[a - 5 : b - 5], axis=0)
            x += self.pairs[1].take(pair[a - 3 : b - 3], axis=0)
            x += self.pairs[2].take(pair[a - 1 : b - 1], axis=0)
            out[a // HALF - 1 : b // HALF - 1] = x.reshape(-1, HALF, x.shape[1]).max(axis=1)
        return out

    def chunk_summary(self, texts: list[str]) -> np.ndarray:
        """Mean, highest and lowest chunk logit of each text."""
        data, blocks = _layout(texts)
        top = self.responses(data)
        first = np.concatenate([[0], np.cumsum(blocks)[:-1]]).astype(np.int64)
        last = np.zeros(len(top), dtype=bool)
        last[first + blocks - 1] = True
        pooled = top.copy()
        np.maximum(top[:-1], top[1:], out=pooled[:-1], where=~last[:-1, None])
        logits = np.maximum(pooled, 0) @ self.net.weights[:-1] + self.net.weights[-1]
        # A text's last block is the second half of its last chunk, unless it is the only one.
        spare = last.copy()
        spare[first[blocks == 1]] = False
        count = np.maximum(blocks - 1, 1)
        mean = np.add.reduceat(np.where(spare, 0, logits), first) / count
        high = np.maximum.reduceat(np.where(spare, -np.inf, logits), first)
        low = np.minimum.reduceat(np.where(spare, np.inf, logits), first)
        return np.stack([mean, high, low], axis=1)

    def score(self, texts: list[str]) -> np.ndarray:
        x = self.chunk_summary(texts) @ self.net.joint[:-1] + self.net.joint[-1]
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Adam:
    def __init__(self, rate: float):
        self.rate, self.t, self.state = rate, 0, {}

    def step(self, params: dict[str, np.ndarray], grads: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k, g in grads.items():
            m, v = self.state.setdefault(k, (np.zeros_like(g), np.zeros_like(g)))
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            params[k] -= self.rate * (m / (1 - 0.9**self.t)) / (np.sqrt(v / (1 - 0.99**self.t)) + 1e-8)


def train(
    texts: list[str],
    labels: np.ndarray,
    *,
    filters: int = 16,
    epochs: int = 8,
    chunks_per_text: int = 6,
    seed: int = 7,
) -> ByteNetwork:
    """Fit the filters on chunks of the texts, then the joint part on whole texts.

    Each text gives up to ``chunks_per_text`` chunks, evenly spaced, with its own
    label.  Without two classes the network scores every text with the share of
    good labels (0.5 without any).
    """
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, dtype=np.float32)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    params = {
        "f": rng.normal(0, 0.1, (WIDTH, 256, filters)).astype(np.float32),
        "w": np.append(rng.normal(0, 0.3, filters), np.log(share / (1 - share))).astype(np.float32),
    }
    if len(set(labels.tolist())) < 2:
        params["w"][:-1] = 0
        return ByteNetwork(params["f"], params["w"], np.array([1, 0, 0, 0], np.float32))
    rows, y = [], []
    for text, label in zip(texts, labels):
        data, blocks = _layout([text])
        starts = np.arange(max(1, int(blocks[0]) - 1))
        for s in starts[:: max(1, -(-len(starts) // chunks_per_text))]:
            at = HALF * (1 + int(s))
            rows.append(np.resize(np.append(data[at - 5 : at + 2 * HALF], np.zeros(2 * HALF, np.uint8)), 2 * HALF + 5))
            y.append(label)
    x, y = np.stack(rows), np.array(y, dtype=np.float32)
    adam, span = _Adam(0.01), np.arange(filters)
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for a in range(0, len(x), 64):
            part = x[order[a : a + 64]]
            f, w = params["f"], params["w"]
            z = sum(f[j].take(part[:, j : j + 2 * HALF], axis=0) for j in range(WIDTH))
            best = z.argmax(axis=1)
            top = np.take_along_axis(z, best[:, None, :], axis=1)[:, 0]
            act = np.maximum(top, 0)
            p = 1 / (1 + np.exp(-np.clip(act @ w[:-1] + w[-1], -30, 30)))
            err = (p - y[order[a : a + 64]]) / len(part)
            down = err[:, None] * w[:-1] * (top > 0)
            grad = np.zeros_like(f)
            for j in range(WIDTH):
                seen = part[np.arange(len(part))[:, None], best + j]
                np.add.at(grad[j], (seen, span[None, :]), down)
            adam.step(params, {"f": grad, "w": np.append(err @ act, err.sum()).astype(np.float32)})
    net = ByteNetwork(params["f"], params["w"], np.array([1, 0, 0, 0], np.float32))
    scorer = Scorer(net)
    seen = np.concatenate([scorer.chunk_summary([t]) for t in texts])
    joint, adam = {"j": np.array([0.5, 0.25, 0.25, 0], dtype=np.float64)}, _Adam(0.02)
    for _ in range(1500):
        p = 1 / (1 + np.exp(-np.clip(seen @ joint["j"][:-1] + joint["j"][-1], -30, 30)))
        err = (p - labels) / len(labels)
        adam.step(joint, {"j": np.append(err @ seen, err.sum()) + 1e-4 * joint["j"]})
    net.joint = joint["j"]
    return net


def held_out(doc_id: str = "doc_id"):
    """Documents kept out of training: one in five, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(
    docs: DataFrame, labels: DataFrame, *, sample: int = 4000, longest: int = 50_000
) -> ByteNetwork:
    """Train on at most ``sample`` labelled documents.

    Of one over ``longest`` characters the network learns from as many, taken in equal
    parts from its beginning, middle and end.  The sample is drawn by a hash of the id,
    so reruns agree.  Rows without text, without a label, or held out take no part.
    """
    chosen = (
        labels.filter(F.col("quality").isNotNull() & ~held_out())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample)
    )
    size, part = F.char_length("text"), longest // 3
    begins = F.lit(1), F.floor((size - part) / 2).cast("int") + 1, size - part + 1
    parts = F.concat(*[F.substring("text", at, F.lit(part)) for at in begins])
    rows = (
        docs.filter("text is not null")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", F.when(size <= longest, F.col("text")).otherwise(parts).alias("text"))
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.quality, r.text))
    return train([r.text for r in rows], np.array([r.quality for r in rows]))


def score_documents(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to every row.

    Null and empty texts get the network's score of no bytes.  An existing
    column of that name is replaced.
    """
    docs = docs.drop("quality_score")
    schema = docs.select("*", F.lit(0.0).alias("quality_score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(net)
        for batch, texts in text_batches(batches):
            score = pa.array(scorer.score(texts), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, score], names=[*batch.schema.names, "quality_score"]
            )

    return docs.mapInArrow(run, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the held-out ones marked."""
    docs = table(spark, data_dir, "documents")
    net = fit(docs, table(spark, data_dir, "labels"))
    scored = score_documents(docs.select("doc_id", "text"), net)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
