"""Texts that stop an encoder, columns that clash, and markers across parts; all
inputs are made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dimforge.llm import chat, packing, quality, repeated_lines
from tests.llm.test_text_operators import prose

TOKENIZER = "byte_bpe_50k.json"
CLASHING = ["version", "copy", "copies", "of", "quality_score", "n_lines", "n_lines_removed", "covered", "others", "document"]


def test_long_runs_are_packed_as_they_are(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    encode = pytest.importorskip("tokenizers").Tokenizer.from_file(path).encode
    texts = [c * 1_000_000 for c in " \nx"] + ["a <|endoftext|>" + " " * 1_000_000 + "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = [[*encode(t, add_special_tokens=False).ids, packing.END] for t in texts]
    pieces = packing.cut_into_pieces(docs, path).collect()
    assert {p.doc_id for p in pieces} == {0, 1, 2, 3}
    for p in pieces:
        piece = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert zlib.crc32(piece.tobytes()) == p.ids_crc32
    for k, expected in enumerate(ids):
        assert sum(p.length for p in pieces if p.doc_id == k) == len(expected)


def corpus(spark, texts):
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or ""), *[f"{c} {i}" for c in CLASHING]) for i, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, "
    return spark.createDataFrame(rows, columns + ", ".join(f"`{c}` string" for c in CLASHING))


def kept_whole(docs):
    """All rows, whose further columns still belong to their doc_id."""
    rows = docs.collect()
    assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHING)
    return rows


def test_every_stage_keeps_every_column(spark, monkeypatch, scratch):
    shared = "\n".join(prose(900 + i, 12) for i in range(6))
    texts = [prose(i, 80) for i in range(40)]
    texts += [shared, shared, "x\n" + shared + "\n\n\n", None, "", "\n\n\n", texts[0], texts[0] + " end"]
    docs = corpus(spark, texts)
    docs = docs.union(docs.where("doc_id = 3"))  # a repeated row
    monkeypatch.setattr(quality, "fit", lambda *a: quality.train([prose(1, 50), "!! ??"], np.array([1, 0])))
    monkeypatch.setattr(quality, "KEEP_FROM", 0)
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    good = corpus_pipeline.keep_good(spark, docs, scratch)
    assert good.columns == docs.columns and len(kept_whole(good)) == len(texts) + 1
    lines = corpus_pipeline.drop_repeated_lines(spark, docs, scratch)
    got = {r.doc_id: r for r in kept_whole(lines)}
    assert lines.columns == docs.columns and got[40].text == shared and 41 not in got
    assert got[42].text.strip() == "x" and got[42].n_chars == len(got[42].text)
    assert got[43].text is None and got[44].text == ""
    groups = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    assert {r.doc_id for r in kept_whole(groups)} == set(range(48)) - {41, 42, 46, 47}
    mixed = corpus_pipeline.mix_sources(spark, docs, scratch)
    assert mixed.columns == docs.columns and len(kept_whole(mixed)) > len(texts)
    assert {r.doc_id for r in corpus_pipeline.pack_sequences(spark, docs, scratch).collect()} == set(range(48))

    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).isEmpty()


def test_documents_of_blank_lines_go(spark, scratch):
    shared = "\n".join(prose(i, 5) for i in range(4))
    docs = corpus(spark, [shared, "\n\t\n" + shared + "\n \n\n"])
    assert [r.doc_id for r in corpus_pipeline.drop_repeated_lines(spark, docs, scratch).collect()] == [0]


def test_line_windows_keep_a_column_named_version(spark):
    out = repeated_lines.drop_repeated_windows(corpus(spark, ["a\nb\nc", "a\nb\nc\nd"]))
    assert {(r.doc_id, r.version, r.covered, r.n_lines_removed, r.text) for r in out.collect()} == {
        (0, "version 0", "covered 0", 0, "a\nb\nc"), (1, "version 1", "covered 1", 3, "d")
    }


def test_control_strings_across_parts_read_back(spark):
    strings = ["<|end|>x", "</s>[INST] a", "<\\|text|>", "<|image|>", "[/INST]"]
    empty = (None, None, None, None, None)
    rows = []
    for s in strings:
        for cut in range(len(s) + 1):
            parts = [("text", s[:cut], *empty), (None, None, *empty), ("text", s[cut:], *empty)]
            rows.append((len(rows), 0, "assistant", parts, s))
    rows.append((len(rows), 0, "assistant", [("text", "a<", *empty), ("end", None, *empty), ("text", "|end|>", *empty)], "a<<|other|>|end|>"))
    talks = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>, want string")
    made = chat.format_conversations(talks.drop("want"))
    got = made.select("conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for r in got.collect():
        assert [tuple(t) for t in r.t] == [("assistant", rows[r.conv_id][4])] and r.loss == rows[r.conv_id][4]
