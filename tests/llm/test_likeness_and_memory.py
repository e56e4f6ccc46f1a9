"""How likeness follows edits, and how blocks and sums bound the memory of long
texts; all texts are made up for the tests."""

import random

import numpy as np

from dimforge.llm import language, merkle, near_duplicates, top_products
from tests.llm.test_text_operators import WORDS, documents, prose


def compared(spark, pairs):
    rows = [(i, a, b, None) for i, (a, b) in enumerate(pairs)]
    got = merkle.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, next string"))
    return [got_row for got_row in sorted(got.collect())]


def test_likeness_follows_the_size_of_the_edit(spark):
    text = prose(1, 90)
    half = len(text) // 2
    swapped = "\n".join([prose(2, 20), prose(3, 20)]), "\n".join([prose(3, 20), prose(2, 20)])
    pairs = [
        (text, text), (text, "x" + text), (text, text[:half] + "x" + text[half:]), (text, text[:half] + prose(7, 45)),
        (text, prose(5, 90)), ("\n\n\n", ""), (None, ""), swapped, ("é" * 500, "é" * 501), ("a\r\nb", "a\n\nb"),
    ]
    rows = compared(spark, pairs)
    near = [r.near_edited for r in rows]
    assert near[0] == near[6] == 1
    assert 0.8 < near[1] < 1 and 0.8 < near[2] < 1 and 0.3 < near[3] < 0.7 and near[4] < 0.2
    assert 0 <= near[5] < 1 and 0.5 < near[7] < 1 and near[8] < 1 and near[9] < 1
    assert all((r.near_edited == 1) == (r.fingerprint == r.edited_fingerprint) for r in rows)


def test_every_edit_changes_the_root(spark):
    r, pairs = random.Random(1), []
    for i in range(200):
        text = "".join(r.choices(["\n", "\n\n", " ", "a", "bc ", "é.", "\r", "\t", " "], k=r.randrange(1, 40)))
        at = r.randrange(len(text))
        pairs.append((text, text[:at] + r.choice(["", "\n", " ", "q"]) + text[at + 1 :]))
    for (a, b), row in zip(pairs, compared(spark, pairs)):
        assert (a == b) == (row.fingerprint == row.edited_fingerprint) == (row.near_edited == 1), (a, b)


def test_entropy_is_summed_slice_by_slice(monkeypatch):
    kinds = {"aa": WORDS, "bb": [w[::-1] for w in WORDS]}
    models = language.train({k: [prose(i, 80, w) for i in range(30)] for k, w in kinds.items()})
    texts = ["", prose(1, 900), "12", prose(2, 3), "", prose(3, 700, kinds["bb"]), ""]
    whole = language.cross_entropy(models, texts, language._letters())
    alone = [language.cross_entropy(models, [t], language._letters()) for t in texts]
    monkeypatch.setattr(language, "SLICE", 1)
    sliced = language.cross_entropy(models, texts, language._letters())
    assert np.allclose(whole[0], sliced[0]) and (whole[1] == sliced[1]).all()
    assert np.allclose(whole[0], np.concatenate([h for h, _ in alone]))


def test_groups_of_long_documents_are_cut(spark, monkeypatch):
    base = prose(4, 400).split()
    texts = [" ".join([*base[:k], f"new{k}", *base[k:]]) for k in range(30)]
    want = [0] * len(texts)
    monkeypatch.setattr(near_duplicates, "SHINGLES", 2000)  # five documents
    got = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert [r.component_id for r in sorted(got)] == want


def test_blocks_of_long_vectors_hold_fewer_rows_and_are_indexed_once(spark, monkeypatch):
    stored, store = {}, top_products.store
    monkeypatch.setattr(top_products, "store", lambda df, name: stored.setdefault(name, store(df, name)))
    values = np.random.default_rng(4).integers(-99, 99, (2600, 4096))
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(1, values[1].tolist()), (9000, [5]), (9001, [-5]), (9001, [-5]), (9002, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, values array<long>")
    queries = vectors.where("vec_id in (1, 700, 9000, 9001, 9002)")
    got = {}
    for r in sorted(top_products.top_products(vectors, queries, 5).collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in (1, 700):
        score = np.append(values, values[1:2], axis=0) @ values[q]
        ids = np.append(np.arange(2600), 1)
        assert got[q] == [(ids[j], score[j]) for j in np.lexsort([ids, -score]) if ids[j] != q][:5]
    assert got[9000] == [(9001, -25), (9001, -25)] and got[9001] == [(9000, -25)] and 9002 not in got
    blocks = [(r.length, r.n) for r in stored["index-blocks"].selectExpr("length", "length(ids) / 8 as n").collect()]
    assert sum(n for length, n in blocks if length == 4096) == 2601 and len(blocks) == 4
    assert max(n for _, n in blocks) * 4096 * 8 < 1.2 * top_products.INDEX_BYTES
