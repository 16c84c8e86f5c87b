"""Tests of token totals, packing, quality grades and language-model scores."""

import math
import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from corpus_rows import ODD, frame, stored
from pyspark.sql import functions as F

from churnwise.llm import language_model as lm
from churnwise.llm import packing, quality, token_counts
from churnwise.llm.tokens import tokenizer


@pytest.fixture(scope="module")
def coder():
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", "rb") as f:
        return tokenizer(f.read())


def test_totals_follow_signed_changes_once(spark, tmp_path, coder):
    path, schema = str(tmp_path), "text string, source string, lang string, sign int"
    one = dict(tokenizers=["byte_bpe_50k"])
    first = spark.createDataFrame([("one two", "a", "en", 1), ("three", "a", "en", 1), ("gone", "b", None, 1), (None, None, "en", 1)], schema)
    later = spark.createDataFrame([("three", "a", "en", -1), ("three and four", "a", "en", 1), ("gone", "b", None, -1), ("?", "a", "en", None)], schema)
    for changes, batch in ((first, "1"), (later, "2"), (later, "2"), (first, "1")):
        token_counts.commit_batch(changes, batch, path, **one)
    got = {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in token_counts.token_totals(spark, path).collect()}
    size = sum(len(coder.encode_ordinary(t)) for t in ("one two", "three and four"))
    assert got == {("a", "en"): (2, size), (None, "en"): (1, 0)}


def test_an_unfinished_attempt_does_not_count(spark, tmp_path):
    path = str(tmp_path)
    changes = spark.createDataFrame([("one", "a", "en", 1)], "text string, source string, lang string, sign int")
    token_counts.commit_batch(changes, "1", path)
    spark.read.parquet(f"{path}/shares").withColumn("attempt", F.lit("lost")).write.mode("append").parquet(f"{path}/shares")
    assert {r["documents"] for r in token_counts.token_totals(spark, path).collect()} == {1}


def test_best_fit_matches_a_search_of_all_rows():
    draw = random.Random(4)
    lengths = [draw.choice([draw.randrange(1, 101), 100, 1]) for _ in range(400)]
    rooms, want = [], {}
    for i in sorted(range(400), key=lambda i: (-lengths[i], i)):
        fits = [r for r in range(len(rooms)) if rooms[r] >= lengths[i]]
        row = min(fits, key=lambda r: rooms[r]) if fits else len(rooms)
        if not fits:
            rooms.append(100)
        rooms[row] -= lengths[i]
    packed = packing.best_fit(lengths, 100)
    assert sorted(i for row in packed for i in row) == list(range(400))
    assert sorted(100 - sum(lengths[i] for i in row) for row in packed) == sorted(rooms)


def test_packed_texts_come_back_whole(spark, coder):
    rows = packing.pack_documents(frame(spark, [r for r in ODD if r[0] != 5]), row_tokens=512).collect()
    matrix, parts = packing.id_matrix(rows), []
    for row, line in zip(rows, matrix):
        ends = row["cumulative_lengths"]
        assert row["position_resets"] == ends[:-1] and ends[-1] == row["filled"] and (line[ends[-1]:] == packing.END).all()
        parts += [(str(d), at, line[a:b]) for d, at, a, b in zip(row["doc_ids"], row["doc_offsets"], ends, ends[1:])]
    got = {}
    for doc, at, ids in sorted((p for p in parts if p[0] != "None"), key=lambda p: p[:2]):
        assert at == len(got.setdefault(doc, []))
        got[doc] += ids.tolist()
    for doc, text, *_ in ODD:
        if doc not in (None, 5):
            assert got[str(doc)][-1] == packing.END and coder.decode(got[str(doc)][:-1]) == (text or "")
    assert packing.pack_documents(frame(spark, [])).count() == 0


def test_good_documents_are_kept_and_others_mostly_not(spark, data_dir):
    root = os.path.join(os.path.dirname(data_dir), "sf0.1")
    docs, labels = (quality.table(spark, root, t) for t in ("documents", "labels"))
    held_out = labels.where("doc_id % 4 = 1")
    kept = quality.keep_good_documents(docs.join(held_out, "doc_id", "left_semi"), labels.where("false"))
    assert kept.count() == held_out.count()
    ratings = labels.where("doc_id % 4 != 1").select("doc_id", quality.text_grade(F.col("quality"), F.col("toxic")).alias("grade"))
    model = quality.train_grades(docs, ratings, 3)
    kept = quality.select_documents(docs.join(held_out, "doc_id"), model, 2)
    share = {(r["quality"], r["toxic"]): r["count"] for r in kept.groupBy("quality", "toxic").count().collect()}
    of = {(r["quality"], r["toxic"]): r["count"] for r in held_out.groupBy("quality", "toxic").count().collect()}
    assert share[1, 0] >= 0.98 * of[1, 0]
    assert share.get((0, 0), 0) <= 0.15 * of[0, 0] and share.get((1, 1), 0) <= 0.5 * of[1, 1]
    odd = quality.select_documents(frame(spark, ODD).selectExpr("*", "1 expected_grade"), model, 2, keep_from=0.0)
    assert odd.count() == len(ODD) and odd.columns.count("expected_grade") == 1


def test_a_grade_that_no_text_has_does_not_bound_scores():
    """Otherwise texts with many bad words would keep the weight of each small, and ones with few would pass."""
    always = quality.FEATURES - 8
    rows = [(np.array([i % 30, (i + 7) % 30 + 30, always]), np.ones(3)) for i in range(600)]
    model = quality.fit_ordinal(rows, np.array([1 + (i % 30 > 9) for i in range(600)]), 3)
    above_lowest, above_middle = model.tails(np.array([-50.0]))[0]
    assert above_lowest > 0.999 and above_middle < 0.001


def test_probabilities_of_all_next_words_add_up_to_one():
    shares = 1 / np.arange(1, 3001)
    model = lm.first_model(shares / shares.sum())
    draws, every = np.random.default_rng(1), np.arange(3000)
    for values in (model.target, model.classes):
        values += draws.normal(0, 0.5, values.shape)
    for before, last in ((0, 1), (5, 7), (2999, 2)):
        chances = model.log_chances(np.full(3000, before), np.full(3000, last), every)
        assert np.exp(chances).sum() == pytest.approx(1, abs=1e-3)


def test_words_past_the_commonest_thousand_are_learned_from_context(spark):
    """Each text has words of one of two topics, so context is worth up to log10(2) a word."""
    draw = random.Random(8)
    rows = [(i, " ".join(f"w{draw.randrange(2000) * 2 + i % 2}" for _ in range(200)), "en", "a", 0) for i in range(4000)]
    scored = lm.score_texts(frame(spark, rows).coalesce(1), F.col("doc_id") >= 3800).where("held_out")
    assert scored.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0] > 0.15


def test_scores_beat_word_counts_on_texts_never_seen(spark, data_dir):
    docs = {r["doc_id"]: (r["text"] or "").encode().lower().split() + [b""] for r in lm.table(spark, data_dir, "documents").collect()}
    held = {d for d in docs if crc32(str(d).encode()) % 7 == 2}
    counts = Counter(w for d, words in docs.items() if d not in held for w in words)
    tokens = sum(counts.values())
    rows = lm.document_scores(spark, data_dir).collect()
    assert len(rows) == len(docs)
    for r in rows:
        words = docs[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (r["doc_id"] in held, len(words), tokens)
        assert r["n_known"] == sum(counts[w] > 0 for w in words)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (tokens + len(counts) + 1)) for w in words))
    assert sum(r["score"] for r in rows if r["held_out"]) > sum(r["base_score"] for r in rows if r["held_out"])


def test_odd_texts_are_scored(spark, tmp_path):
    rows = lm.document_scores(spark, stored(spark, ODD, tmp_path)).collect()
    assert len(rows) == len(ODD) and all(math.isfinite(r["score"]) and r["score"] < 0 for r in rows)
    assert lm.document_scores(spark, stored(spark, [], tmp_path / "none")).count() == 0
