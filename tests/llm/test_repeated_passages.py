import hashlib
import random

import pytest
from corpus_rows import ODD, frame, stored, texts

from churnwise.llm import repeated_passages as repeats


def brute_force(rows, words):
    """Which words stay, by looking every window up among all that start in smaller ids."""
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, found in split:
        for k in range(len(found) - words + 1 if i is not None else 0):
            window = tuple(found[k:k + words])
            first[window] = min(first.get(window, i), i)
    out = []
    for i, found in split:
        gone = {k + j for k in range(len(found) - words + 1 if i is not None else 0) if first[tuple(found[k:k + words])] < i for j in range(words)}
        kept = [w for k, w in enumerate(found) if k not in gone]
        out.append((i, len(found), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return sorted(out, key=str)


def test_stored_documents(spark, data_dir):
    rows = [(r["doc_id"], r["text"]) for r in repeats.table(spark, data_dir, "documents").collect()]
    got = sorted((tuple(r) for r in repeats.unrepeated_texts(spark, data_dir).collect()), key=str)
    assert got == brute_force(rows, 13)


@pytest.mark.parametrize("words", [3, 12, 50])
def test_windows_of_other_lengths(spark, words):
    draw = random.Random(words)
    base = [str(draw.randrange(40)) for _ in range(3000)]
    cuts = [(draw.randrange(2900), draw.randrange(90)) for _ in range(150)]
    made = [" ".join(base[a:a + n] + [f"x{i}"] + base[b:b + m]) for i, ((a, n), (b, m)) in enumerate(zip(cuts, reversed(cuts)))]
    got = repeats.drop_repeated_passages(texts(spark, made).repartition(7), words).selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256)")
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(list(enumerate(made)), words)


def test_lengths_double_up_to_the_window():
    assert repeats.part_lengths(13) == [7, 13] and repeats.part_lengths(50) == [7, 13, 25, 50] and repeats.part_lengths(5) == [5]


def test_odd_rows(spark, tmp_path):
    # A passage made up for the test, in rows with and without an id.
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [*ODD, (9, passage, "en", "b", 0), (9, passage, "en", "b", 0), (10, f"new {passage} end", "en", "b", 0), (None, passage, "en", "b", 0)]
    got = repeats.unrepeated_texts(spark, stored(spark, rows, tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == brute_force([r[:2] for r in rows], 13)
    clashing = frame(spark, rows).selectExpr("*", "1 repeats", "2 c0", "3 bucket", "4 n_words")
    out = repeats.drop_repeated_passages(clashing)
    assert out.columns == [*clashing.columns[:-1], "n_words", "n_removed"]
    last = out.where("doc_id = 10").first()
    assert (last["text"], last["n_words"], last["n_removed"], last["repeats"], last["c0"]) == ("new end", 22, 20, 1, 2)
    assert repeats.drop_repeated_passages(frame(spark, [])).count() == 0
