"""Fill-in-the-middle samples: a document's lines cut into prefix, middle and suffix.

Documents are treated a record batch at a time with Arrow's compute functions.
Texts are split into lists of lines, the lists are flattened with the number of
their text, each line gets its place in its text and from that its role, the
lines of each role become lists again, and those are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import table, text_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SAMPLE = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _draws(seed: int) -> Column:
    """Four whole numbers that depend on the seed and doc_id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines with their line breaks, the text of each, and its place there."""
    pieces = pc.split_pattern(texts, "\n")
    text = pc.list_parent_indices(pieces).to_numpy()
    last = np.append(text[1:] != text[:-1], True)[: len(text)]
    ends = pc.if_else(pa.array(last), "", "\n")
    lines = pc.binary_join_element_wise(pc.list_flatten(pieces), ends, "")
    there = pc.greater(pc.binary_length(lines), 0)
    text = text[there.to_numpy(zero_copy_only=False)]
    first = np.searchsorted(text, np.arange(len(texts)))
    return lines.filter(there), text, np.arange(len(text)) - first[text]


def _joined(lines: pa.Array, text: np.ndarray, role: np.ndarray, n: int) -> pa.Array:
    """The lines of one role as one string for each of ``n`` texts."""
    ends = np.cumsum(np.bincount(text[role], minlength=n))
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), lines.filter(pa.array(role)))
    return pc.binary_join(lists, "")


def _transform(texts: pa.Array, draws: np.ndarray, percent: int, spm_percent: int) -> dict[str, pa.Array]:
    n = len(texts)
    lines, text, place = _lines(texts)
    count = np.bincount(text, minlength=n)
    cuts = np.sort(draws[:, :2] % (count[:, None] + 1), axis=1)
    roles = place < cuts[text, 0], place < cuts[text, 1]
    prefix = _joined(lines, text, roles[0], n)
    middle = _joined(lines, text, roles[1] & ~roles[0], n)
    suffix = _joined(lines, text, ~roles[1], n)
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    marked = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    plain = pc.or_(pc.or_(pc.equal(texts, ""), marked), pa.array(draws[:, 2] % 100 >= percent))
    first = pa.array(draws[:, 3] % 100 < spm_percent)
    none = pa.scalar(None, pa.int64())
    return {
        "n": pa.array(count, pa.int64()),
        "form": pc.if_else(plain, "plain", pc.if_else(first, "spm", "psm")),
        "prefix_chars": pc.if_else(plain, none, pc.utf8_length(prefix).cast(pa.int64())),
        "middle_chars": pc.if_else(plain, none, pc.utf8_length(middle).cast(pa.int64())),
        "output": pc.if_else(plain, texts, pc.if_else(first, spm, psm)),
    }


def fill_in_middle(docs: DataFrame, *, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """One sample per document: doc_id, n, form, prefix_chars, middle_chars, output.

    ``n`` counts the lines.  About ``percent`` of the documents are transformed,
    and ``spm_percent`` of those put the suffix first (form ``spm``), the others
    the prefix (``psm``).  Texts that are null, empty or hold one of the markers
    stay as they are (``plain``; null gives ""), without lengths.  A sample
    depends on the seed, doc_id and text alone, so repeated rows give equal
    samples; a null doc_id counts as empty.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in text_batches(batches):
            texts = pc.fill_null(batch.column("text"), "")
            draws = pc.list_flatten(batch.column("draws")).to_numpy().reshape(-1, 4)
            made = _transform(texts, draws, percent, spm_percent)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **made})

    return docs.select(F.col("doc_id").cast("long"), "text", _draws(seed).alias("draws")).mapInArrow(run, SAMPLE)


def restore(output: Column, form: Column) -> Column:
    """The text that a sample was made from."""

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), start, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def infilling_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's sample and of the text restored from it."""
    samples = fill_in_middle(table(spark, data_dir, "documents"))
    return samples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
