import numpy as np
import pytest
from pyspark.sql import functions as F
from churnwise.operators.ranking import content_hash, split_quotas, stratified_folds, stratified_split


def test_split_quotas_match_published_counts():
    assert split_quotas({0: 5174, 1: 1869}) == {0: 4139, 1: 1495}


def _labelled(spark, n=997, pos_every=4):
    rows = [(f"c{i % 300}", i % pos_every == 0, float(i % 7)) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id string, y boolean, x double")
    df = df.withColumn("label", F.col("y").cast("int"))
    return df.withColumn("_h", content_hash(42, F.col("customer_id"), F.col("x"), F.col("label")))


def test_split_exact_and_partition_independent(spark):
    df = _labelled(spark)
    counts = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    quotas = split_quotas(counts)
    a = stratified_split(df, "label")
    got = {r["label"]: r["count"] for r in a.where("split = 'train'").groupBy("label").count().collect()}
    assert got == quotas
    b = stratified_split(df.repartition(7), "label")
    key = ["customer_id", "x", "label", "split"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))


def test_folds_balanced(spark):
    df = stratified_folds(_labelled(spark), "label", 3)
    per = {}
    for r in df.groupBy("label", "fold").count().collect():
        per.setdefault(r["label"], []).append(r["count"])
    for sizes in per.values():
        assert max(sizes) - min(sizes) <= 1
    totals = [r["count"] for r in df.groupBy("fold").count().collect()]
    assert max(totals) - min(totals) <= 1


def _brute(q, r, k, exclude):
    out = {}
    for qi, qv in q.items():
        d = sorted((float(np.sqrt(((np.array(qv) - np.array(rv)) ** 2).sum())), ri)
                   for ri, rv in r.items() if not (exclude and ri == qi))
        out[qi] = [x[0] for x in d[:k]]
    return out


def test_split_and_folds_with_a_hot_group_of_copies(spark):
    # one made-up customer row repeated 30,000 times plus ordinary rows
    hot = [("hot", 1, 1.0)] * 30000
    rest = [(f"c{i}", int(i % 4 == 0), float(i % 5)) for i in range(2000)]
    df = spark.createDataFrame(hot + rest, "customer_id string, label int, x double")
    df = df.withColumn("_h", content_hash(42, F.col("customer_id"), F.col("x"), F.col("label")))
    counts = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    quotas = split_quotas(counts)
    out = stratified_split(df, "label")
    assert out.count() == df.count()
    got = {r["label"]: r["count"] for r in out.where("split = 'train'").groupBy("label").count().collect()}
    assert got == quotas
    folds = stratified_folds(df, "label", 3)
    assert folds.count() == df.count()
    per = {}
    for r in folds.groupBy("label", "fold").count().collect():
        per.setdefault(r["label"], []).append(r["count"])
    for sizes in per.values():
        assert max(sizes) - min(sizes) <= 1
