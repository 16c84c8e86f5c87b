import random

import numpy as np
from corpus_rows import ODD, frame, stored, texts

from churnwise.llm import near_duplicates as near


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n):
    """Components by comparing every pair of texts."""
    sets = sorted((i, shingles(t, n)) for i, t in rows)
    least = {i: i for i, _ in sets}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i
    for k, (i, a) in enumerate(sets):
        for j, b in sets[k + 1:]:
            if a and b and 80 * max(len(a), len(b)) <= 100 * min(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((root(i), root(j)))
                least[y] = x
    return {i: (len(s), root(i)) for i, s in sets}


def test_groups_of_the_stored_documents(spark, data_dir):
    rows = [(r["doc_id"], r["text"]) for r in near.table(spark, data_dir, "documents").collect()]
    got = near.document_groups(spark, data_dir).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force(rows, 2)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_TEXTS", 20)
    draw = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    copies = []
    for _ in range(150):
        words = list(base)
        for _ in range(draw.randrange(8)):
            words[draw.randrange(60)] = f"x{draw.randrange(10**6)}"
        copies.append(" ".join(words))
    got = near.group_near_duplicates(texts(spark, copies), words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force(list(enumerate(copies)), 2)


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1, 300).selectExpr("id u", "id - 1 v")
    assert {(r["u"], r["v"]) for r in near.connected_components(links).collect()} == {(i, 0) for i in range(1, 300)}


def test_minima_estimate_similarity():
    a, b = np.arange(1000, dtype=np.uint64) * 977, np.arange(100, 1100, dtype=np.uint64) * 977
    assert (near.band_keys(a) == near.band_keys(b)).sum() >= 8
    assert (near.band_keys(a) == near.band_keys(a + np.uint64(1))).sum() == 0


def test_odd_rows(spark, tmp_path):
    got = near.document_groups(spark, stored(spark, ODD, tmp_path)).collect()
    assert len(got) == len(ODD)
    by_id = {r["doc_id"]: r for r in got if r["doc_id"] is not None}
    assert (by_id[5]["component_id"], by_id[5]["kept"], by_id[3]["n_shingles"]) == (4, False, 0)
    assert all(r["kept"] for r in got if r["doc_id"] is None)
    extra = frame(spark, ODD).selectExpr("*", "1 kept", "2 first_id")
    kept = near.drop_near_duplicates(extra)
    assert kept.columns == extra.columns and kept.count() == len(ODD) - 2
    assert near.drop_near_duplicates(frame(spark, [])).count() == 0
