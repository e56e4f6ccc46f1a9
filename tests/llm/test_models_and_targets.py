"""The quality network against a plain convolution, what it learns from long texts,
and the mix's targets against resharing step by step; all texts are made up."""

import numpy as np
import pytest

from dimforge.llm import mixing, quality
from tests.llm.test_text_operators import ODD, prose


def plain_score(net, text):
    """Every filter at every byte, then the largest response of each chunk."""
    data = text.encode()
    blocks = -(-(len(data) + quality.WIDTH - 1) // quality.HALF)
    data = bytes(quality.WIDTH - 1) + data
    data += bytes(quality.WIDTH - 1 + blocks * quality.HALF - len(data))
    responses = np.array(
        [sum(net.filters[k, data[p + k]] for k in range(quality.WIDTH)) for p in range(blocks * quality.HALF)]
    )
    logits = []
    for chunk in range(max(1, blocks - 1)):
        top = responses[chunk * quality.HALF : (chunk + 2) * quality.HALF].max(axis=0)
        logits.append(np.maximum(top, 0) @ net.weights[:-1] + net.weights[-1])
    x = np.array([np.mean(logits), max(logits), min(logits), 1]) @ net.joint
    return 1 / (1 + np.exp(-x))


def test_scores_match_a_plain_convolution():
    rng = np.random.default_rng(3)
    net = quality.ByteNetwork(
        rng.normal(0, 0.3, (quality.WIDTH, 256, 5)).astype(np.float32), rng.normal(0, 0.3, 6), np.array([0.5, 0.3, 0.4, -0.2])
    )
    texts = [t or "" for t in ODD] + [prose(1, 300), "x" * 251, "x" * 252, "é" * 300]
    assert quality.Scorer(net).score(texts) == pytest.approx([plain_score(net, t) for t in texts], abs=1e-4)


def test_a_label_of_long_texts_alone_is_learned(spark):
    marks = ["#%&", "$$|", "*#*", "&&%"]
    rows = [(i, prose(i, 60), 1) for i in range(60)] + [(i, prose(i, 900, marks), 0) for i in range(60, 120)]
    docs = spark.createDataFrame(rows + [(500, None, 1)], "doc_id long, text string, quality int")
    net = quality.fit(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), longest=1200)
    good, bad = quality.Scorer(net).score([prose(700, 60), prose(701, 900, marks)])
    assert good > 0.8 and bad < 0.2


def reshared(sizes, share, weights):
    """Targets by resharing what full sources leave until none is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = set()
    while True:
        rest = share * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        out = {s: 2 * sizes[s] if s in full else rest * weight[s] / total for s in names}
        above = {s for s in names if s not in full and out[s] > 2 * sizes[s]}
        if not above:
            return out
        full |= above


@pytest.mark.parametrize("seed", range(6))
def test_targets_match_resharing(spark, seed):
    rng = np.random.default_rng(seed)
    sources = [*"aBcéd"[: 2 + seed % 4], None]
    sizes = {s: int(10 ** rng.uniform(0, 5)) for s in sources}
    rows = [(s, part) for s, n in sizes.items() for part in (n - n // 3, n // 3)]
    got = mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()
    want = reshared(sizes, mixing.SHARE, mixing.WEIGHTS)
    assert {r.source: r.target for r in got} == {s: pytest.approx(t) for s, t in want.items()}
