import re
from itertools import permutations

from corpus_rows import ODD, SCHEMA, frame, stored

from churnwise.llm import filter_audit as audit


def brute_force(rows, labels):
    """Run the filters one after another in every order."""
    firsts, marks = {}, {}
    for i, text, _ in rows:
        if i is not None:
            firsts[text or ""] = min(firsts.get(text or "", i), i)
    for i, quality, toxic in labels:
        good, bad = marks.get(i, (False, False))
        marks[i] = good or quality == 1, bad or toxic == 1
    documents = []
    for i, text, source in rows:
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and firsts[text] < i}
        documents.append((source or "", fails, *(marks.get(i, (False, False)) if i is not None else (False, False))))
    out, shapley = {}, {}
    for part in {d[0] for d in documents}:
        for order in permutations("ABCDE"):
            left = [d for d in documents if d[0] == part]
            for step, letter in enumerate(order, 1):
                failing = [d for d in documents if d[0] == part and d[1][letter]]
                removed = [d for d in left if d[1][letter]]
                left = [d for d in left if not d[1][letter]]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(removed)
                out[part, "".join(order), step] = [len(left), len(removed), len(failing) - len(removed), sum(sum(d[1].values()) == 1 for d in failing),
                                                   sum(d[2] for d in removed), sum(d[3] for d in removed)]
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def counted(frame):
    return {tuple(r)[:3]: tuple(r)[3:] for r in frame.collect()}


def test_stored_documents(spark, data_dir):
    docs, labels = (audit.table(spark, data_dir, name) for name in ("documents", "labels"))
    got = counted(audit.filter_overlaps(spark, data_dir))
    assert got == brute_force([tuple(r) for r in docs.select("doc_id", "text", "source").collect()],
                              [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])


def test_odd_rows(spark, tmp_path):
    labels = [(5, 1, 0), (5, None, 1), (None, 1, 1), (2, 0, None), (99, 1, 1)]
    folder = stored(spark, ODD, tmp_path)
    stored(spark, labels, tmp_path, "labels", "doc_id long, quality int, toxic int")
    assert counted(audit.filter_overlaps(spark, folder)) == brute_force([(r[0], r[1], r[3]) for r in ODD], labels)
    extra = frame(spark, ODD).selectExpr("*", "1 part", "2 failed", "3 digest")
    assert counted(audit.audit_filters(extra, audit.table(spark, folder, "labels"))) == counted(audit.filter_overlaps(spark, folder))
    assert audit.audit_filters(spark.createDataFrame([], SCHEMA), audit.table(spark, folder, "labels")).count() == 0


def test_words_that_share_a_hash_get_numbers_of_their_own(spark):
    # Equal hashes made up for the test.
    words = spark.createDataFrame([(7, b"one"), (7, b"two"), (7, b"three"), (8, b"four")], "term long, word binary")
    numbers = audit.renumbered(words)
    assert set(numbers) == {b"three", b"two"} and len({7, 8, *numbers.values()}) == 4
    texts = frame(spark, [(1, "two one two", None, None, 0), (2, "two", None, None, 0)]).select("doc_id", "text").coalesce(1)
    shard = audit.matrix_shards(texts, numbers).first()
    assert list(shard["starts"]) == [0, 2, 3] and sorted(shard["uses"][:2]) == [1, 2]
    assert shard["terms"][2] % 2**64 == numbers[b"two"] and shard["terms"][2] in shard["terms"][:2]
