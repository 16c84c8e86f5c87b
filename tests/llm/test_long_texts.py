"""Texts made up for the tests that are long in one respect or another."""

import random
import time

import numpy as np
import pytest
from corpus_rows import frame, texts
from pyspark.sql import functions as F

from churnwise.llm import secrets, tokens


@pytest.fixture(scope="module")
def coder(spark):
    return tokens.tokenizer(tokens.read_ranks(spark, "byte_bpe_50k"))


@pytest.mark.parametrize("text", ["a" + " " * 12_000 + "b c", "\n" * 15_000 + "x", "x" + "\t " * 8_000, " " * 10_000, "a  b", "one" + "\n" * 11_000 + " two"])
def test_long_blanks_have_the_tokens_of_the_pattern(coder, text):
    assert tokens.encode(coder, text).tolist() == coder.encode_ordinary(text)


def test_millions_of_blanks(coder):
    started = time.time()
    assert len(tokens.encode(coder, "a" + " " * 5_000_000 + "b")) > 2
    assert time.time() - started < 30


def plain_entropy(string, width=secrets.WINDOW):
    best = 0.0
    for i in range(len(string) - width + 1):
        counts = np.unique(list(string[i:i + width]), return_counts=True)[1] / width
        best = max(best, float(-(counts * np.log2(counts)).sum()))
    return best


def test_entropy_of_windows(spark):
    draw = random.Random(5)
    strings = ["".join(draw.choices(secrets.ALPHABET[:k], k=n)) for k in (2, 16, 66) for n in (19, 20, 21, 90)]
    got = texts(spark, strings).select("doc_id", secrets.highest_entropy(F.col("text")).alias("bits")).collect()
    assert [r["bits"] for r in sorted(got)] == pytest.approx([plain_entropy(s) for s in strings], abs=1e-9)


def test_long_random_strings_and_many_matches(spark):
    draw = random.Random(2)
    image = "".join(draw.choices(secrets.ALPHABET[:62], k=300_000))
    hexes = " ".join(f"{draw.getrandbits(128):032x}" for _ in range(30_000))
    keys = " ".join("".join(draw.choices(secrets.ALPHABET[:62], k=32)) + " " + f"{draw.getrandbits(128):032x}" for _ in range(3000))
    started = time.time()
    got = {r["doc_id"]: r for r in secrets.find_secrets(frame(spark, [(i, t, None, None, 0) for i, t in enumerate((image, hexes, keys))]))
           .select("doc_id", F.size("known").alias("known"), F.size("random").alias("random")).collect()}
    assert time.time() - started < 120
    assert (got[0]["random"], got[1]["known"], got[1]["random"]) == (1, 30_000, 0)
    assert got[2]["known"] == 3000 and got[2]["random"] > 2700


def test_candidates_that_known_spans_touch_are_left_out(spark):
    draw = random.Random(9)
    rows = []
    for _ in range(200):
        known = sorted((a := draw.randrange(60), 0, "k", a + draw.randrange(1, 9), "") for _ in range(draw.randrange(4)))
        cuts = sorted(draw.sample(range(70), 2 * draw.randrange(4)))
        rows.append((known, [(a, len(secrets.KNOWN_FORMS), "c", b, "") for a, b in zip(cuts[::2], cuts[1::2])]))
    span = "array<struct<start:int,rank:int,kind:string,end:int,match:string>>"
    got = spark.createDataFrame(rows, f"known {span}, candidates {span}").select("*", secrets.clear_of(F.col("candidates"), F.col("known")).alias("clear"))
    for r in got.collect():
        assert r["clear"] == [c for c in r["candidates"] if not any(k["start"] < c["end"] and c["start"] < k["end"] for k in r["known"])]
