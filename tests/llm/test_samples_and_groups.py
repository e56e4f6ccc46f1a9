"""Infilling samples, the filter audit and SimHash groups against plain versions,
on small texts made up for the tests."""

import hashlib
import random
import re
from itertools import combinations, permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dimforge.llm import filter_audit, infilling, simhash
from tests.llm.test_text_operators import ODD, documents, prose


def drawn(doc_id, seed=7):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]


def sample(doc_id, text, percent=100, spm_percent=50):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    h = drawn(doc_id)
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text or ""
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    spm = h[3] % 100 < spm_percent
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), "spm" if spm else "psm", len(prefix), len(middle), out


@pytest.mark.parametrize("percent", [100, 40])
def test_infilling_matches_a_plain_version_and_reads_back(spark, percent):
    r = random.Random(2)
    bits = ["\n", "\n\n", "a", "é b", "<", "<S", "P>", "\r\n", "𝄞", "M>"]
    texts = [*ODD, "a\n<M>\nb", "<P>", "\n", "line\n" * 70_000, *["".join(r.choices(bits, k=r.randrange(40))) for _ in range(300)]]
    docs = documents(spark, texts).union(spark.createDataFrame([(None, "a\nb\nc", "a", "x"), (3, texts[3], "a", "x")], "doc_id long, text string, source string, n string"))
    made = infilling.fill_in_middle(docs, percent=percent)
    rows = made.withColumn("restored", infilling.restore(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "a\nb\nc" if row.doc_id is None else texts[row.doc_id]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == sample(row.doc_id, text, percent)
        assert row.restored == (text or "")
    assert {row.form for row in rows} == {"plain", "psm", "spm"}


def test_audit_matches_filters_applied_one_after_another(spark):
    r = random.Random(5)
    texts, sources, marks = [None, "", "one", "one"], {0: None, 1: "", 2: "a", 3: "b"}, []
    for i in range(4, 150):
        text = prose(i, r.choice([5, 230])) if r.random() < 0.7 else "again and " * r.choice([20, 150])
        text = text.upper() if r.random() < 0.2 else text
        text += r.choice(["", "", " # "])
        texts.append(r.choice(texts) if r.random() < 0.2 else text)
        sources[i] = r.choice(["a", "b", None])
    marks = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 150, 2)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.failure_cells(documents(spark, texts, sources), labels)).collect()

    def failed(i):
        text = texts[i] or ""
        words = text.split()
        return {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in text for c in "#$%&*|"),
            "E": any((texts[j] or "") == text for j in range(i)),
        }

    fails = [failed(i) for i in range(150)]
    good, toxic = {i for i, q, _ in marks if q == 1}, {i for i, _, t in marks if t == 1}
    parts = {}
    for i in range(150):
        parts.setdefault(sources[i] or "", set()).add(i)
    want = {}
    for part, ids in parts.items():
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if fails[i][f]}
                earlier = {i for i in ids - left if fails[i][f]}
                only = {i for i in ids if [k for k, v in fails[i].items() if v] == [f]}
                left -= gone
                removed_by[f] += len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), len(earlier), len(only), len(gone & good), len(gone & toxic)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    assert {(x.part, x.filter_order, x.step): list(x)[3:] for x in got} == want
    assert len(got) == len(want) == 3 * 120 * 5


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes, limit):
    group = list(range(len(codes)))
    for a, b in combinations(range(len(codes)), 2):
        if (codes[a] ^ codes[b]).bit_count() <= limit and group[a] != group[b]:
            x, y = sorted((group[a], group[b]))
            group = [x if g == y else g for g in group]
    return group


def test_simhash_groups_match_brute_force(spark, monkeypatch):
    base = prose(1, 300).split()
    texts = [*ODD, "two words", "É É É a", *[prose(s, 40) for s in range(60)]]
    for k in range(60):
        w = base[:]
        for j in range(k % 4):
            w[random.Random(k * 7 + j).randrange(len(w))] = f"new{k}"
        texts.append(" \n".join(w).upper() if k % 5 == 1 else " ".join(w))
    monkeypatch.setattr(simhash, "PIECE", 500)  # so that texts are read in many pieces
    codes = [plain_fingerprint(t) for t in texts]
    assert [simhash.fingerprint(t or "") for t in texts] == codes
    got = {r.doc_id: r for r in simhash.simhash_groups(documents(spark, texts)).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{c:016x}" for c in codes]
    assert [got[i].component_id for i in range(len(texts))] == components(codes, 2)


def test_every_near_fingerprint_is_found_through_the_tree(spark):
    r = random.Random(8)
    codes = {0, (1 << 64) - 1}
    for _ in range(40):  # dense clusters and chains beside lone fingerprints
        code = r.getrandbits(64)
        for _ in range(r.choice([1, 40])):
            codes.add(code)
            code ^= 1 << r.randrange(64) | 1 << r.randrange(64) | (1 << r.randrange(64)) * r.randrange(2)
    codes = sorted(codes)
    rows = spark.createDataFrame([(int(np.uint64(c).view(np.int64)),) for c in codes], "fingerprint long")
    found = simhash.links(rows, node=16).collect()
    at = {int(np.uint64(c).view(np.int64)): i for i, c in enumerate(codes)}
    group = list(range(len(codes)))
    for a, b in found:
        assert a != b
        x, y = sorted((group[at[a]], group[at[b]]))
        group = [x if g == y else g for g in group]
    assert group == components(codes, 2)


def test_no_documents_give_no_rows(spark):
    docs = documents(spark, ["a"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for out in (
        infilling.fill_in_middle(docs),
        filter_audit.audit(filter_audit.failure_cells(docs, labels)),
        simhash.simhash_groups(docs),
    ):
        assert out.isEmpty()
