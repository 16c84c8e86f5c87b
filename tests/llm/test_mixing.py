from collections import defaultdict

import pytest
from corpus_rows import ODD, frame, stored

from churnwise.llm import mixing


def reshared(sizes, weights=(5, 2, 1), most=3):
    """Share the total by weight; set aside what is full and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, out, free = float(sum(sizes.values())), {}, set(sizes)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > most * sizes[s]}
        if not full:
            return out | {s: weight[s] * unit for s in free}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        free -= full
    return out


def test_targets_and_taken_words(spark, data_dir):
    source = {r["doc_id"]: r["source"] for r in mixing.table(spark, data_dir, "documents").collect()}
    rows = mixing.mix_ledger(spark, data_dir).collect()
    assert len(rows) == len(source)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        s = source[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        largest[s] = max(largest[s], r["size"])
        assert r["taken"] <= 3 * r["size"]
    want = reshared(sizes)
    for r in rows:
        s = source[r["doc_id"]]
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(want[s])
    assert all(abs(taken[s] - want[s]) <= largest[s] / 2 + 1 for s in sizes)
    again = {(r["doc_id"], r["taken"]) for r in mixing.mix_ledger(spark, data_dir).collect()}
    assert again == {(r["doc_id"], r["taken"]) for r in rows}


def test_heavier_documents_come_first(spark):
    rows = [(i, "word " * 10, "en", "a" if i % 4 else "b", 50) for i in range(4000)]
    from pyspark.sql import functions as F
    mix = mixing.mix_documents(frame(spark, rows), weights=(1, 6), weight=F.when(F.col("doc_id") % 3 == 0, 4.0).otherwise(1.0))
    got = defaultdict(int)
    for r in mix.where("source = 'a'").groupBy("doc_id").count().collect():
        got[r["doc_id"] % 3 == 0] += r["count"]
    # 1000 documents of b fill up at 3000; 1000 of a's 3000 are drawn, a third of them with weight 4.
    assert 950 <= sum(got.values()) <= 1050 and got[True] > 1.3 * got[False]


def test_odd_rows(spark, tmp_path):
    rows = mixing.mix_ledger(spark, stored(spark, ODD, tmp_path)).collect()
    assert len(rows) == len(ODD) and sum(r["taken"] for r in rows) > 0
    assert all(r["taken"] == 0 for r in rows if r["size"] == 0)
    extra = frame(spark, ODD).selectExpr("*", "1 key", "2 cut", "3 size", "4 source_key", "5 copy", "6 epochs", "7 _source", "8 _copies")
    mix = mixing.mix_documents(extra)
    assert mix.columns == extra.columns
    assert {tuple(r)[5:] for r in mix.collect()} == {(1, 2, 3, 4, 5, 6, 7, 8)}
    assert mixing.mix_documents(frame(spark, [])).count() == 0


def test_rows_without_an_id_draw_one_by_one(spark):
    """Two sources of 1,000 rows; one is to give two thirds, the other fills up."""
    rows = [(None, f"{source} {i}" + " word" * 8, "en", source, 0) for source in "ab" for i in range(1000)]
    taken = mixing.mix_documents(frame(spark, rows), weights=(1, 2), most_epochs=1).groupBy("source").count().collect()
    assert {r["source"]: r["count"] for r in taken} == {"a": 1000, "b": 1000}
    taken = mixing.mix_documents(frame(spark, rows), weights=(1, 2)).groupBy("source").count().collect()
    assert {r["source"]: abs(r["count"] - n) <= 1 for r, n in zip(sorted(taken), (667, 1333))} == {"a": True, "b": True}
