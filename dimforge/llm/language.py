"""Language identification with interpolated Kneser-Ney character models.

One model per language gives the probability of every letter after up to
ORDER - 1 letters of its word.  The models share one sorted array of n-gram
hashes; beside each hash stand the log probability and the back-off weight in
every language.  A text gets the language with the lowest cross-entropy per
letter.  Held-out training texts calibrate how high that may be before a text
counts as unlike every known language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import table, text_batches

ORDER = 5
SLICE = 1 << 23  # probabilities (symbols times languages) held at a time
UNKNOWN = "und"
STEP = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class LanguageModels:
    """``log_p`` and ``log_backoff`` have a row for each hash and a column for
    each language; ``floor`` is the log probability of an unseen letter; ``usual``
    and ``spread`` are what cross-entropy held-out texts have."""

    languages: list[str]
    hashes: np.ndarray
    log_p: np.ndarray
    log_backoff: np.ndarray
    floor: np.ndarray
    usual: np.ndarray
    spread: np.ndarray


def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def word_symbols(texts: list[str], is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with a 0 before and after each word; the
    place of each symbol in its word; and where each text begins.

    Only letters count: digits, marks and signs separate words.
    """
    low = [t.lower() for t in texts]
    points = np.frombuffer("\n".join(["", *low, ""]).encode("utf-32-le", "replace"), dtype=np.uint32)
    symbols = np.where(is_letter[points], points, 0).astype(np.uint32)
    keep = np.append(True, (symbols[1:] != 0) | (symbols[:-1] != 0))
    ends = np.cumsum([len(t) + 1 for t in low])
    begins = np.concatenate([[1], np.cumsum(keep)[ends]])
    symbols = symbols[keep]
    at = np.arange(len(symbols))
    start = np.maximum.accumulate(np.where(symbols == 0, at, 0))
    # A closing 0 belongs to the word before it.
    place = at - np.append(0, start[:-1]) if len(at) else at
    return symbols, place, begins


def _grams(symbols: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` symbols that end at each place."""
    x = symbols.astype(np.uint64) + np.uint64(1)
    h = np.zeros(len(x), np.uint64)
    for k in range(order - 1, -1, -1):
        h *= STEP
        h[k:] += x[: len(x) - k]
    h = (h + np.uint64(order)) * SPREAD
    return h ^ (h >> np.uint64(31))


def _counts(symbols: np.ndarray, place: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For each order: distinct n-grams, their counts, and the hashes of their
    contexts and of their endings (both one symbol shorter)."""
    out = []
    shorter = np.zeros(len(symbols), np.uint64)
    for order in range(1, ORDER + 1):
        grams = _grams(symbols, order)
        valid = np.flatnonzero((place >= order - 1) & (place > 0))
        seen, first, n = np.unique(grams[valid], return_index=True, return_counts=True)
        at = valid[first]
        out.append((seen, n.astype(np.float64), shorter[at - 1], shorter[at]))
        shorter = grams
    return out


def _kneser_ney(counts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Hashes, interpolated probabilities, back-off weights, unseen probability.

    Below the highest order an n-gram counts once for each symbol seen before it,
    except at the beginning of a word, where nothing can stand before it.
    """
    hashes, probs = [], []
    weight_keys, weight_values = [], []
    floor = lower_hash = lower_p = None
    for order, (seen, n, context, ending) in enumerate(counts, 1):
        if order < len(counts):
            longer = counts[order]
            at = np.searchsorted(seen, longer[3])
            found = (at < len(seen)) & (seen[np.minimum(at, len(seen) - 1)] == longer[3])
            before = np.bincount(at[found], minlength=len(seen)).astype(np.float64)
            n = np.where(before > 0, before, n)
        once, twice = (n == 1).sum(), (n == 2).sum()
        discount = once / (once + 2 * twice) if once else 0.5
        names, where = np.unique(context, return_inverse=True)
        total = np.bincount(where, weights=n)
        spare = discount * np.bincount(where) / total
        if order == 1:
            floor = float(spare[0]) / (len(seen) + 1000)
            base = np.full(len(seen), floor / spare[0])
        else:
            base = lower_p[np.searchsorted(lower_hash, ending)]
            weight_keys.append(names)
            weight_values.append(spare)
        lower_hash, lower_p = seen, (n - discount) / total[where] + spare[where] * base
        hashes.append(seen)
        probs.append(lower_p)
    keys, values = np.concatenate(weight_keys), np.concatenate(weight_values)
    order = np.argsort(keys)
    all_hashes, all_probs = np.concatenate(hashes), np.concatenate(probs)
    by = np.argsort(all_hashes)
    all_hashes, all_probs = all_hashes[by], all_probs[by]
    at = np.searchsorted(keys[order], all_hashes)
    at = np.minimum(at, len(keys) - 1)
    backoff = np.where(keys[order][at] == all_hashes, values[order][at], 1.0)
    return all_hashes, all_probs, backoff, floor


def _log_probabilities(models: LanguageModels, symbols: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Log probability of each symbol in each language, given its word so far."""
    out = np.zeros((len(symbols), len(models.languages)), np.float32)
    last = len(models.hashes) - 1
    grams = [None, *[_grams(symbols, k) for k in range(1, ORDER + 1)]]
    todo = np.flatnonzero(place > 0)
    order = np.minimum(place[todo] + 1, ORDER)
    for k in range(ORDER, 0, -1):
        now = todo[order >= k]
        at = np.minimum(np.searchsorted(models.hashes, grams[k][now]), last)
        hit = models.hashes[at] == grams[k][now]
        out[now[hit]] += models.log_p[at[hit]]
        missed = now[~hit]
        if k == 1:
            out[missed] += models.floor
        elif len(missed):
            context = grams[k - 1][missed - 1]
            at = np.minimum(np.searchsorted(models.hashes, context), last)
            known = models.hashes[at] == context
            out[missed[known]] += models.log_backoff[at[known]]
        keep = order < k
        todo, order = np.concatenate([todo[keep], missed]), np.concatenate([order[keep], np.full(len(missed), k - 1)])
    return out


def cross_entropy(models: LanguageModels, texts: list[str], is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per symbol (nats) of each text in each language, and the
    number of symbols, 0 for texts without a letter."""
    symbols, place, begins = word_symbols(texts, is_letter)
    total = np.zeros((len(texts), len(models.languages)))
    size = max(1 << 10, SLICE // max(1, len(models.languages)))
    for a in range(0, len(symbols), size):
        # Words that a slice cuts are read from ORDER symbols before it.
        b, from_ = min(a + size, len(symbols)), max(0, a - ORDER)
        log_p = _log_probabilities(models, symbols[from_:b], place[from_:b])[a - from_ :]
        # Only sums are kept, so a long text takes no more memory for more languages.
        text = np.searchsorted(begins, np.arange(a, b), side="right") - 1
        first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        total[text[first]] += np.add.reduceat(log_p, first, axis=0, dtype=np.float64)
    n = np.concatenate([[0], np.cumsum(place > 0)])
    n = np.diff(n[begins])
    return -total / np.maximum(n, 1)[:, None], n


def train(samples: dict[str, list[str]]) -> LanguageModels:
    """Fit a model on the first four fifths of each language's texts and calibrate
    on the rest (on all texts where there are under five)."""
    is_letter, fitted, checks = _letters(), [], []
    names = []
    for name, texts in sorted(samples.items()):
        cut = len(texts) * 4 // 5 if len(texts) >= 5 else len(texts)
        symbols, place, _ = word_symbols(texts[:cut], is_letter)
        if (symbols != 0).sum() > 1:
            fitted.append(_kneser_ney(_counts(symbols, place)))
            checks.append(texts[cut:] or texts)
            names.append(name)
    if not names:
        nothing = np.zeros((0, 0), np.float32)
        return LanguageModels([], np.zeros(0, np.uint64), nothing, nothing, *[np.zeros(0)] * 3)
    hashes = np.unique(np.concatenate([f[0] for f in fitted]))
    shape = (len(hashes), len(names))
    # An n-gram that a language lacks is marked, and filled from its shorter ending below.
    log_p, backoff = np.full(shape, np.nan, np.float32), np.zeros(shape, np.float32)
    for k, (seen, p, weight, _) in enumerate(fitted):
        at = np.searchsorted(hashes, seen)
        log_p[at, k], backoff[at, k] = np.log(p), np.log(weight)
    floor = np.log(np.array([f[3] for f in fitted], np.float32))
    models = LanguageModels(names, hashes, log_p, backoff, floor, np.zeros(len(names)), np.ones(len(names)))
    _fill(models, samples, is_letter)
    for k, texts in enumerate(checks):
        h, n = cross_entropy(models, texts, is_letter)
        own = h[n > 0, k]
        models.usual[k] = own.mean() if len(own) else 0
        models.spread[k] = np.sqrt((((own - models.usual[k]) ** 2) * n[n > 0]).mean()) if len(own) else 1
    return models


def _fill(models: LanguageModels, samples: dict[str, list[str]], is_letter: np.ndarray) -> None:
    """Give n-grams that some language lacks their backed-off probability there."""
    for texts in samples.values():
        symbols, place, _ = word_symbols(texts, is_letter)
        shorter = None
        for order in range(1, ORDER + 1):
            grams = _grams(symbols, order)
            valid = np.flatnonzero((place >= order - 1) & (place > 0))
            seen, first = np.unique(grams[valid], return_index=True)
            at = np.minimum(np.searchsorted(models.hashes, seen), len(models.hashes) - 1)
            same = models.hashes[at] == seen
            at, where = at[same], valid[first[same]]
            if order == 1:
                below = np.broadcast_to(models.floor, (len(at), len(models.languages)))
            else:
                end = np.minimum(np.searchsorted(models.hashes, shorter[where]), len(models.hashes) - 1)
                start = np.minimum(np.searchsorted(models.hashes, shorter[where - 1]), len(models.hashes) - 1)
                has = models.hashes[start] == shorter[where - 1]
                below = models.log_p[end] + np.where(has[:, None], models.log_backoff[start], 0)
            models.log_p[at] = np.where(np.isnan(models.log_p[at]), below, models.log_p[at])
            shorter = grams
    np.nan_to_num(models.log_p, copy=False, nan=float(models.floor.min()))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept out of training: one in four, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, *, sample: int = 400, longest: int = 20_000) -> LanguageModels:
    """Train on about ``sample`` documents of each language, drawn by a hash of the
    id from those that hold a letter and are not held out.

    Of a longer document the models learn from ``longest`` characters, beginning
    with its first letter, so a language of long texts alone is learned as well.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out())
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return train({})
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], sample / r["count"])])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    passage = F.substring(F.regexp_extract("text", r"(?s)\p{L}.*", 0), 1, longest)
    rows = known.filter(drawn < share[F.col("lang")]).select("doc_id", "lang", passage.alias("text")).collect()
    samples: dict[str, list[str]] = {}
    for r in sorted(rows):
        samples.setdefault(r.lang, []).append(r.text)
    return train(samples)


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """doc_id, lang_pred, score, entropy and reliable for every row.

    ``score`` is the probability of the language among the learned ones.  Null
    texts and texts without a letter give ``und`` and 0.  ``reliable`` is false
    for them and where the text fits no learned language: its cross-entropy is
    over four standard errors above what that language's texts have.
    """
    schema = "doc_id long, lang_pred string, score double, entropy double, reliable boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_letter, names = _letters(), np.array([*models.languages, UNKNOWN], dtype=object)
        for batch, texts in text_batches(batches, 1 << 20):
            best = np.full(len(texts), len(names) - 1)
            score, low = np.zeros(len(texts)), np.zeros(len(texts))
            sure = np.zeros(len(texts), bool)
            if models.languages:
                h, n = cross_entropy(models, texts, is_letter)
                has = n > 0
                low, lead = h.min(axis=1), h.argmin(axis=1)
                best = np.where(has, lead, best)
                odds = np.exp(-np.minimum((h - low[:, None]) * np.minimum(n, 200)[:, None], 50))
                score = np.where(has, 1 / odds.sum(axis=1), 0)
                limit = models.usual[lead] + 4 * models.spread[lead] / np.sqrt(np.maximum(n, 1))
                sure = has & (low <= limit + 0.05)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array(names[best], pa.string()),
                    pa.array(score),
                    pa.array(low),
                    pa.array(sure),
                ],
                names=["doc_id", "lang_pred", "score", "entropy", "reliable"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with the held-out ones marked."""
    docs = table(spark, data_dir, "documents")
    return identify(docs, fit(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "entropy", "reliable"
    )
