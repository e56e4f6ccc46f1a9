"""Text operators against brute-force versions, round trips and held-out
accuracy, on small texts made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm import chat, language, merkle, mixing, near_duplicates, packing, quality
from dimforge.llm import repeated_bytes, repeated_lines, top_products

WORDS = [a + b for a in "ka lo mi ne pu ra so ti vu ze".split() for b in "bel dor fin gus hap jit".split()]


def prose(seed, n, words=WORDS):
    r = random.Random(seed)
    return " ".join(r.choice(words) for _ in range(n))


def documents(spark, texts, sources=None):
    rows = [(i, t, (sources or {}).get(i, "a"), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, quality_score string")


ODD = [None, "", " ", "\n\n", "é", "one", "one", "x " * 3000]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 4])
def test_near_duplicates_match_brute_force(spark, block):
    base = prose(1, 120).split()
    texts = [*ODD, *[prose(s, 60) for s in range(20)]]
    for k in range(30):
        w = base[:]
        for _ in range(k % 8):
            w[random.Random(k * 31 + _).randrange(len(w))] = f"new{k}{_}"
        texts.append(" ".join(w).upper() if k % 3 else " ".join(w))
    texts.append(texts[-1])
    groups = near_duplicates.near_duplicate_groups(documents(spark, texts), words=3, percent=85, block=block)
    got = {r.doc_id: r for r in groups.collect()}
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            x, y = sorted((group[a], group[b]))
            group = [x if g == y else g for g in group]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


@pytest.mark.parametrize("buckets", [repeated_bytes.BUCKETS, 5000])
def test_repeated_strings_match_brute_force(spark, monkeypatch, buckets):
    monkeypatch.setattr(repeated_bytes, "BUCKETS", buckets)
    shared = prose(5, 60)
    texts = [*ODD, prose(6, 50) + shared + prose(7, 9), shared[50:330] + "é" * 150, "ab" * 300, prose(8, 80)]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    got = {r.doc_id: r for r in repeated_bytes.remove_repeated_strings(documents(spark, texts)).collect()}
    for k, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        r = got[k]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(d), gone.sum(), spans), k
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_a_run_of_one_character_sends_one_key(spark, monkeypatch):
    stored, store = {}, repeated_bytes.store
    monkeypatch.setattr(repeated_bytes, "store", lambda df, name: stored.setdefault(name, store(df, name)))
    texts = ["-" * 300_000, prose(1, 30) + "-" * 200, prose(2, 30) + "-" * 199]
    docs = documents(spark, texts).repartitionByRange(3, "doc_id")
    got = {r.doc_id: r.n_removed for r in repeated_bytes.remove_repeated_strings(docs).collect()}
    assert got == {0: 300_000, 1: 200, 2: 0}
    for name in ("cover", "found"):  # a byte for each pack and bucket holds eight answers
        answers = stored[name].select(F.explode(name).alias("a"))
        assert answers.agg(F.sum(F.length("a.flags"))).first()[0] <= 3 * repeated_bytes.BUCKETS, name


def test_buckets_keep_their_size_as_texts_grow():
    held = [packs / repeated_bytes.bucket_count(packs) for packs in (1, 1024, 1025, 30_000, 250_000)]
    assert max(held) <= repeated_bytes.PACKS_PER_BUCKET
    assert repeated_bytes.bucket_count(1 << 20) == 2 * repeated_bytes.MOST_BUCKETS


def test_difference_cover_holds_every_difference():
    cover = repeated_bytes.COVER
    assert {(a - b) % repeated_bytes.PERIOD for a in cover for b in cover} == set(range(repeated_bytes.PERIOD))


def test_later_occurrences_of_line_windows_go(spark):
    texts = ["a\nb\n\nc\nd", "x\na\nb\nc\ny", "a\nb\n c \nd", "a\nb", None, "", "q\nq\nq\nq\nq", "a\nb\nc"]
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in repeated_lines.drop_repeated_windows(documents(spark, texts)).collect()}
    assert got[0] == (texts[0], 0)
    assert got[1] == ("x\ny", 3)
    assert got[2] == ("", 4)
    assert got[3] == ("a\nb", 0) and got[4] == (None, 0) and got[5] == ("", 0)
    assert got[6] == ("q\nq\nq", 2)  # its own first window stays whole
    assert got[7] == ("", 3)


def test_mix_comes_near_its_targets(spark):
    r = random.Random(3)
    texts = [prose(i, r.randrange(1, 200)) for i in range(3000)] + [None, "", "w"] + ["same text here"] * 2500
    sources = {i: [None, "a", "b", "c", "tiny"][0 if i % 50 == 1 else 1 + i % 3 if i % 200 else 4] for i in range(len(texts))}
    docs = documents(spark, texts, sources)
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(texts) and {(x.doc_id, x.taken) for x in rows} == {(x.doc_id, x.taken) for x in mixing.mix(docs).collect()}
    total = sum(x.size for x in rows)
    by = {}
    for x in rows:
        assert x.size == len((texts[x.doc_id] or "").split()) and 0 <= x.taken <= 2 * x.size
        by.setdefault(x.source, []).append(x)
    assert sum(v[0].target for v in by.values()) == pytest.approx(1.5 * total)
    for v in by.values():
        assert sum(x.taken for x in v) == pytest.approx(v[0].target, abs=max(20, 0.005 * v[0].target))
        assert v[0].target <= 2 * v[0].source_size + 1e-6


def test_packing_keeps_every_token_and_its_bound(spark):
    texts = [*ODD, *[prose(i, random.Random(i).randrange(1, 900)) for i in range(200)], prose(9, 3000)]
    docs = documents(spark, texts)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizers = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    pieces = packing.cut_into_pieces(docs, path)
    rows = packing.pack(pieces, group=60).collect()
    lengths = [len(tokenizers.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts]
    bins, per_doc = {}, {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append(r)
        per_doc.setdefault(r.doc_id, []).append(r)
    for v in bins.values():
        at = 0
        for r in sorted(v, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    for k, n in enumerate(lengths):
        v = sorted(per_doc[k], key=lambda r: r.piece)
        assert sum(r.length for r in v) == n and all(r.length == 1024 for r in v[1:])
    bound = packing.fewest_bins(np.array([r.length for r in rows]))
    assert bound <= len(bins) <= 1.02 * bound


def test_added_tokens_in_a_text_keep_their_ids(spark):
    r = random.Random(4)  # made-up texts full of control strings
    bits = ["<|endoftext|>", "<|", "|>", "endoftext", " ", "\n", "é", "one", " two", "7", "'s"]
    texts = ["x <|endoftext|> y", "<|endoftext|>" * 2000, *["".join(r.choices(bits, k=r.randrange(30))) for _ in range(300)]]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = packing.token_encoder(path)
    assert encode(texts[0]) == [87, 220, 50256, 331]
    tokenizers = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    ids = [tokenizers.encode(t, add_special_tokens=False).ids for t in texts]
    assert [encode(t) for t in texts] == ids
    for p in packing.cut_into_pieces(documents(spark, texts), path).collect():
        piece = [*ids[p.doc_id], packing.END][p.start : p.start + p.length]
        assert (len(piece), zlib.crc32(np.array(piece, "<u4").tobytes())) == (p.length, p.ids_crc32)


def test_bounds_never_exceed_a_packing():
    for seed in range(20):
        x = np.random.default_rng(seed).integers(1, 1025, 60)
        assert packing.fewest_bins(x) <= packing.best_fit_decreasing(x)[0].max() + 1
    assert packing.fewest_bins(np.full(5, 600)) == 5


def test_chat_reads_back_as_it_was(spark):
    r = random.Random(1)  # made-up turns full of control strings
    bits = ["<|", "|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "\\", "<", "[", "end", "\n", "é", "<|end|>", " "]
    turns = [(c, t, r.choice(["user", "assistant", None]), "".join(r.choices(bits, k=r.randrange(9))) or None) for c in range(80) for t in range(4)]
    talks = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(talks.select("conv_id", "turn", "role", chat.text_parts(F.col("text")).alias("parts")))
    got = made.select("conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for row in got.collect():
        want = [(a or "", b or "") for c, _, a, b in turns if c == row.conv_id]
        assert [tuple(t) for t in row.t] == want
        assert row.loss == "".join(b for a, b in want if a == "assistant")


def test_parts_leave_placeholders_in_order(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None), ("audio", None, "b.wav", None, None, 2.0, None)]
    talks = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(talks).first()
    assert "see <|image|><|audio|><|end|>" in row.formatted
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 50)]


def test_fingerprints_tell_texts_apart_and_find_edits(spark):
    a = "\n".join(prose(i, 12) for i in range(6)) + "\n\n" + prose(9, 30)
    lines = a.split("\n")
    b = "\n".join([*lines[:3], "changed", *lines[4:]])
    rows = [(1, a, b, None), (2, a, a, b), (3, None, "", "x"), (4, "a\n\nb", "a\n \nb", "a\nb")]
    got = {r.doc_id: r for r in merkle.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, next string")).collect()}
    assert got[1].fingerprint == got[2].fingerprint == got[2].edited_fingerprint != got[1].edited_fingerprint
    assert got[1].first_edit == 3 and got[2].first_edit is None
    assert 0.6 < got[1].near_edited < 1 and got[1].near_next == 0 and got[2].near_edited == 1
    assert got[3].fingerprint == got[3].edited_fingerprint and got[3].near_edited == 1
    assert got[4].fingerprint != got[4].edited_fingerprint


@pytest.mark.parametrize("index_bytes,query_bytes", [(top_products.INDEX_BYTES, top_products.QUERY_BYTES), (3000, 150)])
def test_top_products_match_brute_force(spark, monkeypatch, index_bytes, query_bytes):
    monkeypatch.setattr(top_products, "INDEX_BYTES", index_bytes)
    monkeypatch.setattr(top_products, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(top_products, "WAVE", 2)
    rng = np.random.default_rng(2)
    v = rng.normal(0, 0.4, (300, 9)).round(1)
    v[100:160] = v[5]
    rows = [(i, [float(y) for y in x]) for i, x in enumerate(v)]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")]), (920, [float("inf")] * 9), (940, [0.5])]
    table = top_products.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = top_products.top_products(table, table.where("vec_id % 20 = 0"), 7).collect()
    q = np.floor(64 * np.float32(v).astype(float)).astype(int)
    want = []
    for i in range(0, 300, 20):
        score = q @ q[i]
        best = [j for j in np.lexsort([np.arange(300), -score]) if j != i][:7]
        want += [(i, k + 1, int(j), int(score[j])) for k, j in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_language_models_on_unseen_texts(spark):
    kinds = {"aa": WORDS, "bb": [w[::-1] for w in WORDS]}
    models = language.train({k: [prose(i, 80, w) for i in range(30)] for k, w in kinds.items()})
    texts = [prose(100 + i, 20, kinds[k]) for i in range(20) for k in kinds] + [None, "", "12 !", "qqqq wwww xxxx " * 20]
    got = {r.doc_id: r for r in language.identify(documents(spark, texts), models).collect()}
    assert all(got[i].lang_pred == ("aa", "bb")[i % 2] and got[i].score > 0.9 for i in range(40))
    assert [got[i].lang_pred for i in (40, 41, 42)] == ["und"] * 3 and not got[43].reliable
    assert language.identify(documents(spark, texts[:1]), language.train({})).first().lang_pred == "und"


def test_languages_of_long_texts_alone_are_learned(spark):
    kinds = {"aa": WORDS, "bb": [w[::-1] for w in WORDS]}
    rows = [(i, prose(i, 60, kinds["aa"]), "aa") for i in range(40)]
    rows += [(i, "1 " * 15_000 + prose(i, 5000, kinds["bb"]), "bb") for i in range(40, 60)]
    rows += [(i, "12 !", "bb") for i in range(60, 100)]
    models = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=20)
    assert models.languages == ["aa", "bb"]
    new = documents(spark, [prose(200 + i, 20, kinds[k]) for i in range(10) for k in kinds])
    got = {r.doc_id: r.lang_pred for r in language.identify(new, models).collect()}
    assert all(got[i] == ("aa", "bb")[i % 2] for i in range(20))


def test_quality_network_on_unseen_texts(spark):
    texts = [prose(i, 90) if i % 2 else prose(i, 90).upper().replace(" ", "!! ") for i in range(120)]
    net = quality.train(texts, np.arange(120) % 2)
    new = [prose(500, 2000), prose(501, 2000).upper().replace(" ", "!! "), None, "", "a"]
    docs = documents(spark, new)
    got = {r.doc_id: r.quality_score for r in quality.score_documents(docs, net).collect()}
    assert got[0] > 0.8 and got[1] < 0.2 and all(0 <= s <= 1 for s in got.values())
    assert np.allclose([got[0]], quality.Scorer(net).score(new[:1]))


def test_empty_tables(spark):
    docs = documents(spark, ["a"]).limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for out in (
        near_duplicates.near_duplicate_groups(docs),
        repeated_bytes.remove_repeated_strings(docs),
        repeated_lines.drop_repeated_windows(docs),
        mixing.mix(docs),
        packing.pack_documents(docs, path),
        quality.score_documents(docs, quality.train([], np.array([]))),
        language.identify(docs, language.train({})),
        top_products.top_products(*[docs.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1)).cast("array<long>").alias("values"))] * 2),
    ):
        assert out.isEmpty()
