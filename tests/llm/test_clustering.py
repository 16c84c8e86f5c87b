import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm import clustering


def plain_rounds(ids, vectors, clusters=8, rounds=10):
    """Every distance in every round."""
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centroids = vectors[order[:clusters]]
    for turn in range(rounds + 1):
        squares = clustering.squared_distances(vectors, centroids)
        owner = squares.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([vectors[owner == c].sum(axis=0) // max(1, (owner == c).sum()) if (owner == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    return owner, squares.min(axis=1), centroids


def test_stored_vectors_are_placed_as_by_measuring_all(spark, data_dir):
    rows = clustering.table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.floor(np.array([r["embedding"] for r in rows]) * 1024).astype(np.int64)
    owner, squares, centroids = plain_rounds([r["vec_id"] for r in rows], vectors)
    got = clustering.vector_clusters(spark, data_dir).orderBy("vec_id").collect()
    assert [(r["cluster"], r["distance"]) for r in got] == list(zip(owner.tolist(), squares.tolist()))
    for r in got:
        assert r["inertia"] == squares.sum() and r["cluster_inertia"] == squares[owner == r["cluster"]].sum()
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_bounds_hold_loosen_less_than_the_drift_and_save_measuring():
    draws = np.random.default_rng(4)
    old = draws.integers(-500, 500, (6, 5))
    new = old + draws.integers(-30, 30, old.shape)
    vectors = old[draws.integers(0, 6, 4000)] + draws.integers(-90, 90, (4000, 5))
    owner, (upper, lower) = np.zeros(4000, np.int64), np.zeros((2, 4000))
    clustering.measure(vectors, owner, upper, lower, old, np.arange(4000))
    radius = np.array([upper[owner == c].max() for c in range(6)])
    loose, drift = clustering.loosening(old.astype(float), new.astype(float), radius), np.sqrt(((new - old) ** 2).sum(axis=1))
    nearer = np.sqrt(clustering.squared_distances(vectors, old)) - np.sqrt(clustering.squared_distances(vectors, new))
    nearer[np.arange(4000), owner] = 0
    assert all(nearer[owner == c].max() <= loose[c] + 1e-9 for c in range(6))
    assert all(loose[c] <= np.delete(drift, c).max() + 1e-9 for c in range(6)) and loose.sum() < 0.95 * sum(np.delete(drift, c).max() for c in range(6))
    measured = clustering.reassign(vectors, owner, upper, lower, old, new)
    assert (owner == clustering.squared_distances(vectors, new).argmin(axis=1)).all() and measured < 1000


def test_odd_vectors(spark, tmp_path):
    one = [0.5] * 64
    rows = [(1, one), (2, one), (2, one), (3, [0.25] * 64), (4, None), (5, []), (6, one[1:]), (7, [None] + one[1:]), (8, [float("nan")] + one[1:]),
            (9, [float("inf")] + one[1:]), (10, [1e30] + one[1:]), (None, one), (11, [-0.0001] * 64)]
    made = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("taken"))
    made.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = clustering.vector_clusters(spark, str(tmp_path)).collect()
    assert sorted(r["vec_id"] for r in got) == [1, 2, 2, 3, 11] and all(r["distance"] == 0 for r in got)
    # Equal centroids: the first of them owns.
    assert len({r["cluster"] for r in got if r["vec_id"] in (1, 2)}) == 1
    made.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert clustering.vector_clusters(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("rounds", [0, 1, 3])
def test_any_number_of_rounds(spark, rounds):
    draws = np.random.default_rng(rounds)
    vectors = draws.integers(-9, 9, (300, 2))
    whole = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "id long, vector array<long>")
    start = clustering.first_centroids(whole, 5)
    placed, centroids = clustering.cluster_vectors(whole, start, rounds)
    owner, squares, wanted = plain_rounds(range(300), vectors, 5, rounds)
    assert (centroids == wanted).all()
    assert [tuple(r) for r in placed.orderBy("id").collect()] == list(zip(range(300), owner.tolist(), squares.tolist()))
